"""Packs tokenized documents into training sequences of one length with next to no padding.

A document is cut into full windows and a tail.  Tails are packed by their
length histogram: non-negative least squares over all combinations of two or
three lengths that fill a window gives how often to repeat each combination.
The counts are rounded down, and the tails left over are laid end to end and
cut where a window ends.

Every task packs its own documents, so nothing is shuffled, and only the last
sequence of a task is padded.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.bpe import PIECES, blank_safe_spans, byte_labels

WINDOW = 1024
END_OF_DOCUMENT = 0
# Tokens of tails that a task holds before it packs them.
_HELD_TOKENS = 8_000_000
_SOLVER_STEPS = 1500
_PIECE = pa.schema(
    [
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)


@functools.lru_cache(maxsize=1)
def _encoding(tokenizer_json: str) -> tiktoken.Encoding:
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {label: i for i, label in byte_labels(spec).items() if i not in special.values()}
    return tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def _document_ids(text: str | None, encoding: tiktoken.Encoding) -> np.ndarray:
    ids = [encoding.encode_to_numpy(span, allowed_special="all") for span in blank_safe_spans(text or "") if span]
    return np.concatenate([*ids, [END_OF_DOCUMENT]]).astype("<u4")


@functools.lru_cache(maxsize=2)
def _combinations(window: int) -> np.ndarray:
    """Every way to fill a window with two or three lengths, as ascending rows; a pair has 0 in front."""
    first, second = np.meshgrid(np.arange(window // 3 + 1), np.arange(window // 2 + 1), indexing="ij")
    rows = np.stack([first.ravel(), second.ravel(), window - first.ravel() - second.ravel()], axis=1)
    return rows[(rows[:, 0] <= rows[:, 1]) & (rows[:, 1] <= rows[:, 2]) & (rows[:, 1] > 0)]


def solve_repeats(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each combination of lengths, from ``histogram[length]`` tails.

    Non-negative least squares by greedy coordinate descent: the combination
    that gains most takes its exact step, up or down, until no step would
    change half a sequence.  The returned counts are whole and never ask for more
    tails than there are.
    """
    combinations = _combinations(window)
    missing = histogram.astype(float)
    missing[0] = 0
    # The squared length of each combination's column: the squares of how often it uses each length.
    a, b, c = combinations.T
    weight = 2.0 + (a > 0) + 2 * ((a == b) & (a > 0)) + 2 * (b == c) + 2 * (a == c)
    repeats = np.zeros(len(combinations))
    for _ in range(_SOLVER_STEPS):
        step = np.maximum((missing[a] + missing[b] + missing[c]) / weight, -repeats)
        best = int((step * step * weight).argmax())
        if abs(step[best]) < 0.5:
            break
        repeats[best] += step[best]
        np.subtract.at(missing, combinations[best][combinations[best] > 0], step[best])
    left, plan = histogram.copy(), []
    for best in np.argsort(-repeats)[: np.count_nonzero(repeats >= 1)].tolist():
        lengths, counts = np.unique(combinations[best][combinations[best] > 0], return_counts=True)
        times = min(int(repeats[best]), int((left[lengths] // counts).min()))
        if times:
            left[lengths] -= times * counts
            plan.append((tuple(np.repeat(lengths, counts).tolist()), times))
    return plan


class _Packer:
    """Sequences of one task: takes documents, gives pieces as Arrow batches."""

    def __init__(self, id_type: pa.DataType, name: str, window: int, first_sequence: int):
        self._schema = pa.schema([(name, id_type), *_PIECE])
        self._window, self._next = window, first_sequence
        self._tails: dict[int, list[tuple]] = {}
        self._held = 0
        self._rows: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        """One sequence from (document, start, document length, ids) pieces."""
        offset = 0
        for doc, start, total, ids in pieces:
            self._rows.append((doc, start, len(ids), total, self._next, offset, ids.tobytes()))
            offset += len(ids)
        self._next += 1

    def add(self, doc: object, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self._window
        for start in range(0, full, self._window):
            self._place([(doc, start, len(ids), ids[start : start + self._window])])
        if full < len(ids):
            self._tails.setdefault(len(ids) - full, []).append((doc, full, len(ids), ids[full:].copy()))
            self._held += len(ids) - full
        if self._held >= _HELD_TOKENS:
            self._fill()
            if self._held >= _HELD_TOKENS // 2:
                self._lay_out()

    def _fill(self) -> None:
        histogram = np.zeros(self._window, dtype=np.int64)
        for length, tails in self._tails.items():
            histogram[length] = len(tails)
        for lengths, repeats in solve_repeats(histogram, self._window):
            for _ in range(repeats):
                self._place([self._tails[n].pop() for n in lengths])
            self._held -= repeats * self._window

    def _lay_out(self) -> None:
        """Lays the waiting tails end to end, longest first, and cuts them where a window ends."""
        row: list[tuple] = []
        room = self._window
        for length in sorted(self._tails, reverse=True):
            for doc, start, total, ids in self._tails[length]:
                row.append((doc, start, total, ids[:room]))
                if len(ids) >= room:
                    self._place(row)
                    row = [(doc, start + room, total, ids[room:])] if len(ids) > room else []
                    room = self._window - (len(ids) - room)
                else:
                    room -= len(ids)
        if row:
            self._place(row)
        self._tails, self._held = {}, 0

    def finish(self) -> None:
        self._fill()
        self._lay_out()

    def take(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self._rows), 2048):
            columns = zip(*self._rows[start : start + 2048], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, self._schema, strict=True)], schema=self._schema
            )
        self._rows = []


def pack_documents(
    docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``window`` tokens.

    A document is its text's ids and one end-of-document id, so a null or empty
    text is that id alone.  Returns the id column, ``start`` (the document's
    ids before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence and ``token_ids`` (little-endian unsigned
    32-bit integers).  Repeated ids are packed as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = docs.select(F.col(quoted(doc_id)), F.col(quoted(text)).cast("string").alias("__text"))
    id_type = source.schema[0].dataType.simpleString()

    def run(batches):
        encoding = _encoding(shared.value)
        packer = None
        for batch in small_batches(batches):
            if packer is None:
                packer = _Packer(batch.schema.field(0).type, doc_id, window, TaskContext.get().partitionId() << 40)
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                packer.add(doc, _document_ids(body, encoding))
            yield from packer.take()
        if packer is not None:
            packer.finish()
            yield from packer.take()

    return source.mapInArrow(
        run,
        f"{quoted(doc_id)} {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )
