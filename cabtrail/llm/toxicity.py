"""Finds toxic passages as maximum-scoring runs of words and turns them into a calibrated score.

Words and their first letters get log-odds between toxic and clean documents
under a Dirichlet prior.  A linear scan keeps every maximal run whose summed
log-odds stand out.  Karlin-Altschul statistics of the clean documents say how
often chance alone would reach a run's score in a text of that length, which
makes scores of short and long documents comparable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.components import stored
from cabtrail.llm.labels import labelled_sample
from cabtrail.llm.words import NON_LETTERS, Words, mixed, prefix_hashes, split_words

PREFIX_BYTES = (4, 5, 6)
PRIOR_DOCUMENTS = 50.0
LEAST_Z = 1.96
LEAST_LOG_ODDS = 2.0
# A term must explain so many toxic documents that stronger terms leave unexplained, and this share of them.
LEAST_NEW_DOCUMENTS = 3
LEAST_NEW_SHARE = 0.002
# What a word without evidence takes off a passage's score.
PLAIN_WORD = -0.1
SAMPLE_PER_CLASS = 10_000
# Score from which a text counts as toxic.
TOXIC_FROM = 0.7
MOST_TERMS = 50_000


_PASSAGE = T.StructType(
    [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]
)


class ToxicityModel(NamedTuple):
    terms: np.ndarray  # sorted hashes of toxic words and word beginnings
    log_odds: np.ndarray
    decay: float  # by which the chance of a score falls, per unit of score
    toxic_share: float  # of all labelled documents


def _term_levels(words: Words) -> Iterator[np.ndarray]:
    """Hashes of each word and of its beginnings, told apart by level."""
    yield words.hashes
    for size in PREFIX_BYTES:
        yield np.where(words.length > size, mixed(prefix_hashes(words, size) + np.uint64(size)), words.hashes)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a term, from rows (text, label)."""
    for batch in small_batches(batches, 2048):
        words = split_words(batch.column(0).to_pylist(), NON_LETTERS)
        salt = mixed(words.text.astype(np.uint64) + np.uint64(1))
        terms = np.concatenate(list(_term_levels(words)))
        text = np.tile(words.text, 1 + len(PREFIX_BYTES))
        once = np.unique(terms ^ np.tile(salt, 1 + len(PREFIX_BYTES)), return_index=True)[1]
        found, which = np.unique(terms[once], return_inverse=True)
        toxic = np.bincount(which, batch.column(1).to_numpy(zero_copy_only=False)[text[once]], len(found))
        both = np.bincount(which, minlength=len(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array((both - toxic).astype(np.int64))],
            names=["term", "toxic", "clean"],
        )


def word_scores(words: Words, terms: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """The strongest log-odds of each word and its beginnings, or ``PLAIN_WORD``."""
    scores = np.full(len(words.start), PLAIN_WORD)
    if not len(terms):
        return scores
    listed = np.zeros(1 << 16, dtype=bool)
    listed[(terms >> np.uint64(48)).astype(np.intp)] = True
    for level in _term_levels(words):
        at = np.flatnonzero(listed[(level >> np.uint64(48)).astype(np.intp)])
        place = np.minimum(np.searchsorted(terms, level[at]), len(terms) - 1)
        hit = terms[place] == level[at]
        scores[at[hit]] = np.maximum(scores[at[hit]], log_odds[place[hit]])
    return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(first, last, score)`` of a sequence, last included, in one pass.

    Only positive scores can start or end a run, so the scan visits those and
    reads the sums between them off the running total.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[tuple[int, int, float, float]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, after = at, float(total[at]), float(total[at + 1])
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= before:
                k -= 1
            if k < 0 or runs[k][3] >= after:
                break
            first, before = runs[k][0], runs[k][2]
            del runs[k:]
        runs.append((first, at, before, after))
    return [(first, last, after - before) for first, last, before, after in runs]


def explaining_terms(document: np.ndarray, term: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """The terms that explain toxic documents, strongest first, from pairs of a document and a term it holds.

    A term counts only for documents that no term before it explains.
    """
    total, chosen = len(np.unique(document)), []
    while len(document):
        new = np.bincount(term, minlength=len(log_odds))
        best = int((new * log_odds).argmax())
        if new[best] < max(LEAST_NEW_DOCUMENTS, LEAST_NEW_SHARE * total):
            break
        chosen.append(best)
        open_documents = ~np.isin(document, document[term == best])
        document, term = document[open_documents], term[open_documents]
    return np.array(chosen, dtype=np.intp)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(decay * scores)) = 1``."""
    low, high = 0.0, 1.0
    excess = lambda x: float((share * np.exp(np.minimum(x * scores, 700.0))).sum()) - 1.0
    while excess(high) < 0:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel:
    """Learns from up to ``per_class`` labelled documents of each class.

    They give the terms' log-odds, but for a third of the clean ones, which
    give the scores that chance reaches in clean texts.  Copies of a toxic text
    share all their words, and each would look toxic.  So a term is taken if it
    follows too many different words for chance, or if it explains toxic
    documents that stronger terms don't.  Without toxic examples no term stands out,
    and every text gets the same low score.
    """
    sample = labelled_sample(docs, labels, label, per_class, doc_id, text)
    spared = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(3)) == 0
    learn = sample.where((F.col("label") == 1) | ~spared)
    calibrate = sample.where(spared & (F.col("label") == 0))
    sizes = dict(learn.groupBy("label").count().collect())
    toxic_docs, clean_docs = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    counts = learn.select("body", "label").mapInArrow(_term_counts, "term long, toxic long, clean long")
    counts = stored(counts.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")), "terms")
    prior = PRIOR_DOCUMENTS * (F.col("t") + F.col("c")) / max(1.0, toxic_docs + clean_docs)
    t, c = F.col("t") + prior, F.col("c") + prior
    odds = F.log(t / (toxic_docs + PRIOR_DOCUMENTS)) - F.log(c / (clean_docs + PRIOR_DOCUMENTS))
    scored = counts.select("term", odds.alias("odds"), (odds / F.sqrt(1 / t + 1 / c)).alias("z"))
    strong = scored.where((F.col("z") >= LEAST_Z) & (F.col("odds") >= LEAST_LOG_ODDS)).orderBy(F.desc("z"), "term")
    tested = counts.count()
    rows = strong.limit(MOST_TERMS).select("term", "odds").toPandas()
    terms = rows.term.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, log_odds = terms[order], rows.odds.to_numpy(float)[order]

    def held_terms(batches):
        for batch in small_batches(batches):
            words = split_words(batch.column(1).to_pylist(), NON_LETTERS)
            levels = np.concatenate(list(_term_levels(words)))
            known = np.isin(levels, terms)
            text = np.tile(words.text, 1 + len(PREFIX_BYTES))[known]
            before = np.concatenate([words.hashes[:1], words.hashes[:-1]]).view(np.int64)
            before = np.tile(before, 1 + len(PREFIX_BYTES))[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(np.searchsorted(terms, levels[known])), pa.array(before)],
                names=["id", "term", "before"],
            )

    held = learn.where("label = 1").select(F.col("id").cast("string"), "body")
    held = held.mapInArrow(held_terms, "id string, term long, before long").distinct().toPandas()
    contexts = np.bincount(held.drop_duplicates(["term", "before"]).term, minlength=len(terms))
    proven = np.flatnonzero(contexts * math.log(1 + clean_docs / max(1.0, toxic_docs)) > math.log(max(2, tested)))
    once = held.drop_duplicates(["id", "term"])
    leading = explaining_terms(once.id.factorize()[0], once.term.to_numpy(np.int64), log_odds)
    chosen = np.union1d(proven, leading).astype(np.intp)
    terms, log_odds = terms[chosen], log_odds[chosen]

    def clean_scores(batches):
        for batch in small_batches(batches):
            scores = word_scores(split_words(batch.column(0).to_pylist(), NON_LETTERS), terms, log_odds)
            value, n = np.unique(np.round(scores, 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(n.astype(np.int64))], names=["score", "n"])

    seen = calibrate.select("body").mapInArrow(clean_scores, "score double, n long").groupBy("score").sum("n").toPandas()
    value, n = seen.iloc[:, 0].to_numpy(float), seen.iloc[:, 1].to_numpy(float)
    # One strong and one plain word more than were seen, so that neither is impossible.
    value = np.concatenate([value, [log_odds.max() if len(log_odds) else 1.0, PLAIN_WORD]])
    n = np.concatenate([n, [1.0, 99.0]])
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    return ToxicityModel(terms, log_odds, _decay(value, n / n.sum()), min(max(share, 0.001), 0.999))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``toxicity`` from 0 to 1 and the toxic ``passages`` to the columns ``keep``, by default all.

    Passages are ``(start, end, score)`` in code points, end exclusive.  Texts
    without evidence, empty and null ones among them, get a score below the
    share of toxic documents.  Columns already named like the new ones are
    replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("toxicity", "passages")]
    schema = T.StructType(
        [
            *docs.select(*map(quoted, kept)).schema.fields,
            T.StructField("toxicity", T.DoubleType()),
            T.StructField("passages", T.ArrayType(_PASSAGE)),
        ]
    )
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    odds = model.toxic_share / (1 - model.toxic_share)

    def run(batches):
        for batch in small_batches(batches):
            words = split_words(batch.column(text).to_pylist(), NON_LETTERS)
            scores = word_scores(words, model.terms, model.log_odds)
            bounds = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
            chance = np.ones(batch.num_rows)
            passages: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in np.unique(words.text[scores > 0]).tolist():
                first, last = bounds[i], bounds[i + 1]
                runs = maximal_segments(scores[first:last])
                expected = (last - first) * math.exp(-model.decay * sum(score for *_, score in runs))
                chance[i] = max(-math.expm1(-expected), 1e-12)
                raw = words.buffer[words.bounds[i] : words.bounds[i + 1]].tobytes()
                for a, b, score in runs:
                    start = int(words.start[first + a] - words.bounds[i])
                    end = int(words.start[first + b] + words.length[first + b] - words.bounds[i])
                    before = len(raw[:start].decode("utf-8", "replace"))
                    inside = len(raw[start:end].decode("utf-8", "replace"))
                    passages[i].append({"start": before, "end": before + inside, "score": score})
            # A text without evidence is less likely toxic than any text; 20 to 1 is a cautious figure.
            likelihood = np.where(chance < 1, 1 / chance, 0.05)
            score = pa.array(odds * likelihood / (1 + odds * likelihood))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), score, pa.array(passages, pa.list_(passage))],
                names=[*kept, "toxicity", "passages"],
            )

    return docs.mapInArrow(run, schema)
