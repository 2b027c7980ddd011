"""Language identification of mixed texts by a linear-chain conditional random field over words.

Each word speaks for languages through its first and last letters, its pairs of
neighbouring letters and, as a lexicon, the word itself.  Learned transitions
say how readily the language changes from one word to the next.  The marginals
of the forward-backward algorithm add up to the languages of the whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.components import stored
from cabtrail.llm.words import NON_LETTERS, mixed, split_words

UNKNOWN = "und"
# The sample: so many texts of each language, and from each one stretch of so many characters.
TEXTS_PER_LANGUAGE = 200
STRETCH_CHARS = 400
# Weights of a group of features lie in a table of this size, by 16 bits of their hash.
_TABLE = 1 << 16
_GROUPS = 4
_AFFIX_BYTES = 4
# Words that move on together in the forward-backward algorithm.
_BLOCK = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per group of features and language
    step: np.ndarray  # weight of language j after language i


class Features(NamedTuple):
    """Places of the features in their tables, for the words of some texts."""

    words: np.ndarray  # one row each for first letters, last letters and whole words
    pairs: np.ndarray  # pairs of neighbouring bytes
    owner: np.ndarray  # where the pairs of each word start
    first: np.ndarray  # first word of each text, and the number of words


def word_features(texts: list[str | None]) -> Features:
    """Features of all words; a word is a run of letters, and every character outside ASCII counts as one."""
    found = split_words(texts, NON_LETTERS)
    letters = np.zeros(len(found.buffer) + 2 * _AFFIX_BYTES, dtype=np.uint8)
    inside = letters[_AFFIX_BYTES:-_AFFIX_BYTES]
    breaks = np.ones(256, dtype=np.uint8)
    breaks[list(NON_LETTERS)] = 0
    np.multiply(found.buffer, breaks[found.buffer], out=inside)
    start = found.start + _AFFIX_BYTES
    head, tail = np.zeros((2, len(start)), dtype=np.uint64)
    for k in range(_AFFIX_BYTES):
        within = found.length > k
        head = head * np.uint64(256) + letters[start + k] * within
        tail = tail * np.uint64(256) + letters[start + found.length - 1 - k] * within
    words = np.stack([mixed(head + np.uint64(1)), mixed(tail + np.uint64(1)), found.hashes]) & np.uint64(_TABLE - 1)
    pairs = letters[:-1].astype(np.uint16) * np.uint16(256) + letters[1:]
    return Features(words.astype(np.int64), pairs, start - 1, np.searchsorted(found.text, np.arange(len(texts) + 1)))


def emissions(features: Features, weights: np.ndarray) -> np.ndarray:
    """Log weight of each language for each word, one row per word."""
    out = np.zeros((features.words.shape[1], weights.shape[1]), dtype=np.float32)
    if len(out):
        for k in range(weights.shape[1]):
            out[:, k] = np.add.reduceat(weights[-1, k].take(features.pairs), features.owner)
            for group, at in enumerate(features.words):
                out[:, k] += weights[group, k].take(at)
    return out


def marginals(emission: np.ndarray, first: np.ndarray, step: np.ndarray, count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each language for each word, and the expected number of each pair of neighbours.

    Texts are cut into blocks of words.  The blocks' products carry the state
    from block to block, and then all blocks advance together, so a long text
    takes no longer than many short ones.
    """
    n, k = emission.shape
    own = np.exp(emission - emission.max(axis=1, keepdims=True, initial=-np.inf)).astype(np.float64) + 1e-30
    move = np.exp(step)
    blocks = -(-np.diff(first) // _BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = first[:-1][text] + place * _BLOCK
    size = np.minimum(begin + _BLOCK, first[1:][text]) - begin
    # Longer blocks come first, so those still running are always the first ones.
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    running = np.searchsorted(-size, -np.arange(_BLOCK), side="left")

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    def rescaled(x: np.ndarray, t: int) -> np.ndarray:
        # Every state can follow every other, so a few steps never take all weights to 0.
        return scaled(x) if t % 8 == 0 else x

    # The first word of a text follows no other.
    opens = begin == first[:-1][text][order]
    products = np.where(opens[:, None, None], np.eye(k), move) * own[begin][:, None, :]
    for t in range(1, _BLOCK):
        m = running[t]
        products[:m] = rescaled((products[:m].reshape(-1, k) @ move).reshape(-1, k, k) * own[begin[:m] + t][:, None, :], t)
    where = np.empty(len(order), dtype=np.int64)
    where[order] = np.arange(len(order))
    into, after = np.ones((len(begin), k)), np.ones((len(begin), k))
    ends = np.cumsum(blocks)
    longest = np.argsort(-blocks, kind="stable")
    active = np.searchsorted(-blocks[longest], -np.arange(int(blocks.max(initial=0))), side="left")
    for t in range(1, len(active)):
        texts = longest[: active[t]]
        before = where[ends[texts] - blocks[texts] + t - 1]
        into[where[ends[texts] - blocks[texts] + t]] = scaled((into[before][:, None, :] @ products[before])[:, 0])
        later = where[ends[texts] - t]
        after[where[ends[texts] - t - 1]] = scaled((products[later] @ after[later][:, :, None])[:, :, 0])

    forward = np.empty((n, k))
    state = np.where(opens[:, None], 1.0, into @ move) * own[begin]
    forward[begin] = state
    for t in range(1, _BLOCK):
        m = running[t]
        at = begin[:m] + t
        state = rescaled((state[:m] @ move) * own[at], t)
        forward[at] = state
    both = np.empty((n, k))
    pairs = np.zeros((k, k))
    back = after
    for t in range(_BLOCK - 1, -1, -1):
        m = running[t]
        at = begin[:m] + t
        both[at] = forward[at] * back[:m]
        ahead = own[at] * back[:m]
        if count_pairs:
            inner = ~opens[:m] if t == 0 else slice(None)
            pairs += scaled(forward[at[inner] - 1][:, :, None] * move * ahead[inner][:, None, :]).sum(axis=0)
        back[:m] = rescaled(ahead @ move.T, t)
    return both / both.sum(axis=1, keepdims=True), pairs


def train(texts: list[str], languages: list[str], rounds: int = 30) -> LanguageModel:
    """Fits the field by gradient ascent on stretches whose language is known.

    Every four stretches in a row form one sequence, so that changes of
    language occur in it.
    """
    known = sorted(set(languages))
    k = len(known)
    weights, step = np.zeros((_GROUPS, k, _TABLE), dtype=np.float32), np.zeros((k, k))
    features = word_features(texts)
    n = features.words.shape[1]
    if n == 0 or k < 2:
        return LanguageModel(known, weights, step)
    label = np.repeat(np.searchsorted(known, languages), np.diff(features.first))
    first = np.unique(np.append(features.first[:-1:4], n))
    truth = np.eye(k)[label]
    seen = np.zeros((k, k))
    inner = np.setdiff1d(np.arange(1, n), first)
    np.add.at(seen, (label[inner - 1], label[inner]), 1.0)
    pair_owner = np.repeat(np.arange(n), np.diff(np.append(features.owner, len(features.pairs))))
    pairs = features.pairs[features.owner[0] :]
    # A share of each language in the sample that differs from the others' must not speak for it.
    importance = (n / k / np.maximum(truth.sum(axis=0), 1))[label]
    sizes = [np.zeros_like(weights), np.zeros_like(step)]
    for _ in range(rounds):
        chance, expected = marginals(emissions(features, weights), first, step, count_pairs=True)
        error = (truth - chance) * importance[:, None] / n
        slope = np.empty_like(weights)
        for j in range(k):
            for group, at in enumerate(features.words):
                slope[group, j] = np.bincount(at, error[:, j], _TABLE)
            slope[-1, j] = np.bincount(pairs, error[pair_owner, j], _TABLE)
        slope -= 1e-6 * weights
        for value, change, size in ((weights, slope, sizes[0]), (step, (seen - expected) / n - 1e-4 * step, sizes[1])):
            size += change**2
            value += 0.3 * change / (np.sqrt(size) + 1e-5)
    # Gaps between words are no feature.
    weights[-1, :, 0] = 0
    return LanguageModel(known, weights, step)


def fit_languages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Learns from one stretch of 400 characters of up to ``per_language`` texts of each language.

    Only these stretches reach the driver.  The choice depends on the ids
    alone.  Rows without a language, an id or a text are left out.
    """
    source = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).cast("string").alias("body"), F.col(quoted(lang)).cast("string").alias("lang"))
    known = source.where("id is not null and lang is not null and body is not null").select("id", "lang").withColumn("place", F.xxhash64("id"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "id"))
    chosen = known.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank").dropDuplicates(["id"])
    begin = F.pmod("place", F.greatest(F.char_length("body") - STRETCH_CHARS, F.lit(0)) + 1).cast("int") + 1
    stretches = source.drop("lang").join(F.broadcast(chosen), "id").select("id", "lang", "place", F.substring("body", begin, F.lit(STRETCH_CHARS)).alias("body"))
    sample = stored(stretches, "languages").toPandas().sort_values(["place", "id", "body"], kind="stable")
    return train(sample.body.tolist(), sample.lang.tolist())


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script; reads on only as far as the first one."""
    return any(map(str.isalpha, text or ""))


def label_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its id, ``lang_pred``, ``score``, ``word_counts`` and ``switches``.

    ``score`` is the share of the text's words, weighted by their chance, that
    belong to the predicted language.  ``word_counts`` counts the words of each
    of the model's languages, and ``switches`` the changes between neighbours.
    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    source = docs.select(F.col(quoted(doc_id)), F.col(quoted(text)).cast("string"))
    k = len(model.languages)
    shared = source.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            features = word_features(texts)
            first, sizes = features.first, np.diff(features.first)
            owner = np.repeat(np.arange(len(texts)), sizes)
            counts = np.zeros((len(texts), k), dtype=np.int64)
            shares, switches = np.zeros((len(texts), k)), np.zeros(len(texts), dtype=np.int64)
            if k and len(owner):
                chance, _ = marginals(emissions(features, model.weights), first, model.step)
                best = chance.argmax(axis=1)
                np.add.at(counts, (owner, best), 1)
                for j in range(k):
                    shares[:, j] = np.bincount(owner, chance[:, j], len(texts)) / np.maximum(sizes, 1)
                changed = (best[1:] != best[:-1]) & (owner[1:] == owner[:-1])
                switches = np.bincount(owner[1:][changed], minlength=len(texts))
            found = shares.argmax(axis=1) if k else np.zeros(len(texts), dtype=np.int64)
            score = np.minimum(shares.max(axis=1, initial=0.0), 1.0)
            # Marks outside ASCII look like words; only a letter makes a text one of some language.
            for i, text in enumerate(texts):
                if not has_letter(text):
                    found[i], score[i] = k, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[found], pa.string()), pa.array(score), pa.array(list(counts), pa.list_(pa.int64())), pa.array(switches)],
                names=[doc_id, "lang_pred", "score", "word_counts", "switches"],
            )

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"{quoted(doc_id)} {kind}, lang_pred string, score double, word_counts array<long>, switches long")
