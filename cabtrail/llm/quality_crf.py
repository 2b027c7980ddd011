"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own shape and that of its neighbours speak for
one label, and a label tends to continue on the next line.  Forward-backward
marginals, weighted by the lines' lengths, add up to the document's quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.labels import labelled_sample
from cabtrail.llm.words import mixed, split_words

SAMPLE_PER_CLASS = 3000
_MARKS = (b"#*$%&<>@^~", b"|", b"!?", b"0123456789", b".,;:")
_SHAPE = 12
FEATURES = 3 * _SHAPE + 1


class Lines(NamedTuple):
    """The lines with at least one word of a list of texts, in order."""

    features: np.ndarray  # one row per line
    length: np.ndarray  # words in the line
    first: np.ndarray  # first line of each text, and the number of lines


class QualityModel(NamedTuple):
    weights: np.ndarray  # how much each feature speaks for a good line
    follows: np.ndarray  # log weight of label j after label i
    slope: float  # of the document's log-odds on the lines' mean
    offset: float


def line_features(texts: list[str | None]) -> Lines:
    """Shares between 0 and 1 that describe each line, then those of the lines before and after it."""
    words = split_words(texts)
    raw = np.frombuffer(b"\n".join([*((t or "").encode("utf-8", "surrogatepass") for t in texts), b""]), dtype=np.uint8)
    breaks = np.flatnonzero(raw == 10)
    line_of_word = np.searchsorted(breaks, words.start)
    lines, line_of_word, length = np.unique(line_of_word, return_inverse=True, return_counts=True)
    end = breaks[lines]
    start = np.where(lines > 0, breaks[lines - 1] + 1, 0)
    size = np.maximum(end - start, 1)

    def share(hit: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
        return (total[end] - total[start]) / size

    n, count = len(lines), lambda hit: np.bincount(line_of_word, hit, len(lines)) / np.maximum(length, 1)
    same_text = words.text[1:] == words.text[:-1]
    echo = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & same_text])[: len(words.start)]
    runs = words.hashes ^ mixed(words.text.astype(np.uint64) + np.uint64(1))
    for k in (1, 2):
        runs = mixed(runs + np.roll(words.hashes, -k) * np.uint64(2 * k + 1))
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = times[which] > 1 if len(runs) else np.zeros(0, dtype=bool)
    text_of_line = np.searchsorted(words.bounds, start, side="right") - 1
    text_words = np.bincount(words.text, minlength=len(texts))[text_of_line]

    shape = np.zeros((n, _SHAPE))
    shape[:, 0] = share(raw != words.buffer)
    for k, marks in enumerate(_MARKS):
        table = np.zeros(256, dtype=bool)
        table[list(marks)] = True
        shape[:, 1 + k] = np.minimum(4 * share(table[raw]), 1)
    shape[:, 6] = count(echo)
    shape[:, 7] = count(repeated)
    shape[:, 8] = np.minimum(size / np.maximum(length, 1) / 20, 1)
    shape[:, 9] = length < 4
    shape[:, 10] = text_words < 10
    shape[:, 11] = text_words < 25

    first = np.searchsorted(text_of_line, np.arange(len(texts) + 1))
    features = np.ones((n, FEATURES))
    features[:, :_SHAPE] = shape
    features[:, _SHAPE : 2 * _SHAPE] = np.roll(shape, 1, axis=0)
    features[:, 2 * _SHAPE : 3 * _SHAPE] = np.roll(shape, -1, axis=0)
    full = first[:-1] < first[1:]
    features[first[:-1][full], _SHAPE : 2 * _SHAPE] = 0
    features[first[1:][full] - 1, 2 * _SHAPE : 3 * _SHAPE] = 0
    return Lines(features, length, first)


def sample_features(texts: list[str | None], at_once: int = 256) -> Lines:
    """``line_features`` of many texts, some at a time, so that only the features stay in memory."""
    parts = [line_features(texts[i : i + at_once]) for i in range(0, max(len(texts), 1), at_once)]
    sizes = np.concatenate([np.diff(part.first) for part in parts])
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.length for p in parts]), first)


def marginals(emission: np.ndarray, first: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and the expected number of each label pair.

    ``emission`` is each line's log-odds for good.  All texts advance together,
    one line at a time, so the loop is as long as the longest text.
    """
    order = np.argsort(first[:-1] - first[1:], kind="stable")
    sizes = (first[1:] - first[:-1])[order]
    starts = first[:-1][order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    own = np.stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))], axis=1)
    own /= own.sum(axis=1, keepdims=True)
    step = np.exp(follows)
    forward, backward = np.empty_like(own), np.ones_like(own)
    for t in range(longest):
        at = starts[: active[t]] + t
        now = own[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = own[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        before = ahead @ step.T
        backward[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def _log_odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    return np.log(chance / (1 - chance))


def _text_means(chance: np.ndarray, lines: Lines) -> np.ndarray:
    """Length-weighted mean over each text's lines; a text without words has 0."""
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    total = np.bincount(text, chance * lines.length, len(lines.first) - 1)
    return total / np.maximum(np.bincount(text, lines.length, len(lines.first) - 1), 1)


def train(lines: Lines, good: np.ndarray, share: float, rounds: int = 150) -> QualityModel:
    """Fits the field by gradient ascent; every line starts from its document's label.

    ``share`` is the share of good documents outside the sample, for which the
    final log-odds are corrected.
    """
    text = np.repeat(np.arange(len(good)), np.diff(lines.first))
    label = good[text].astype(float)
    x, weights, follows = lines.features, np.zeros(FEATURES), np.zeros((2, 2))
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1].astype(int), label[inner].astype(int)), 1.0)
    n = max(len(x), 1)
    moments = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros((2, 2)), np.zeros((2, 2))]
    for k in range(1, rounds + 1):
        chance, pairs = marginals(x @ weights, lines.first, follows)
        slopes = ((label - chance) @ x / n - 1e-3 * weights, (seen - pairs) / n - 2e-2 * follows)
        for i, (value, slope) in enumerate(zip((weights, follows), slopes, strict=True)):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * slope
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * slope**2
            value += 0.2 * (moments[2 * i] / (1 - 0.9**k)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99**k)) + 1e-6)
    # Texts without words say nothing about the field's calibration.
    full = np.diff(lines.first) > 0
    odds = _log_odds(_text_means(marginals(x @ weights, lines.first, follows)[0], lines))[full]
    good = good[full]
    if not len(good):
        return QualityModel(weights, follows, 1.0, 0.0)
    importance = np.where(good == 1, share / max(good.mean(), 1e-9), (1 - share) / max(1 - good.mean(), 1e-9))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(slope * odds + offset)))
        error, bend = importance * (good - chance), importance * chance * (1 - chance)
        design = np.stack([odds, np.ones_like(odds)])
        curve = (design * bend) @ design.T + np.eye(2)
        change = np.linalg.solve(curve, design @ error - np.array([slope - 1.0, offset]))
        slope, offset = slope + float(change[0]), offset + float(change[1])
    return QualityModel(weights, follows, slope, offset)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_class: int = SAMPLE_PER_CLASS,
) -> QualityModel:
    """Learns from up to ``per_class`` labelled documents of each class, whose texts the driver reads."""
    sample = labelled_sample(docs, labels, label, per_class, doc_id, text).select("id", "body", "label").toPandas()
    sample = sample.sort_values("id", kind="stable")
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return train(sample_features(sample.body.tolist()), sample.label.to_numpy(int), 0.5 if share is None else share)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``score`` (chance of good quality) and ``bad_lines``, the numbers of lines labelled bad.

    Line numbers count the lines with a word from 0.  Null, empty and blank
    texts score 0.
    """
    source = docs.select(F.col(quoted(doc_id)), F.col(quoted(text)).cast("string"))

    def run(batches):
        for batch in small_batches(batches):
            lines = line_features(batch.column(1).to_pylist())
            chance, _ = marginals(lines.features @ model.weights, lines.first, model.follows)
            odds = model.slope * _log_odds(_text_means(chance, lines)) + model.offset
            score = np.where(np.diff(lines.first) > 0, 1 / (1 + np.exp(-odds)), 0.0)
            bad = [np.flatnonzero(chance[a:b] < 0.5) for a, b in zip(lines.first, lines.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array(bad, pa.list_(pa.int64()))], names=[doc_id, "score", "bad_lines"]
            )

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"{quoted(doc_id)} {kind}, score double, bad_lines array<long>")
