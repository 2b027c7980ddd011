"""Document fingerprints by winnowing, and how they hold up against an edit and against the next document.

Every window of consecutive k-gram hashes gives its least one, the rightmost of
equals, with its position.  Two texts that share ``K_GRAM + WINDOW - 1``
characters in a row therefore share a fingerprint entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted, small_batches
from cabtrail.llm.words import mixed

# Both are powers of two, so that hashes and minima build up by doubling.
K_GRAM = 32
WINDOW = 64


def winnow(text: str, k: int = K_GRAM, window: int = WINDOW) -> np.ndarray:
    """Fingerprint of a text: ``hash << 32 | position`` in order of position.

    A text shorter than ``k`` is one gram; a text with fewer grams than
    ``window`` is one window; an empty text has no fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.zeros(0, dtype=np.uint64)
    grams = mixed(codes.astype(np.uint64) + np.uint64(1))
    size = 1
    while size < k and len(grams) > size:
        grams = grams[:-size] * np.uint64(2 * size + 0x9E3779B97F4A7C15) + grams[size:]
        size *= 2
    place = np.arange(len(grams), dtype=np.uint64)
    # Later positions count as smaller, so that the rightmost of equal hashes wins.
    least = (mixed(grams) >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - place)
    size = 1
    while size < window and len(least) > size:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = least.min(keepdims=True)
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return chosen ^ np.uint64(0xFFFFFFFF)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared part of two fingerprints' distinct hashes; two empty ones are alike."""
    a, b = np.unique(one >> np.uint64(32)), np.unique(other >> np.uint64(32))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def _as_text(fingerprint: np.ndarray) -> str:
    return ",".join(f"{x >> 32:08x}:{x & 0xFFFFFFFF}" for x in fingerprint.tolist())


def with_next_document(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents in descending order of id within partitions, each partition followed by its next document.

    Columns ``id``, ``body`` and ``ahead``.  The partitions cut the ids into
    ranges of about equal count.  The first document of each range also goes,
    marked ``ahead``, to the end of the range before; the very first one
    follows the last.
    """
    number = F.coalesce(F.col(quoted(doc_id)).cast("long"), F.lit(-(1 << 63)))
    source = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).cast("string").alias("body"), number.alias("number"))
    ranges = max(2, 2 * source.rdd.getNumPartitions())
    place = source.select("number", F.col("number").cast("double").alias("place"))
    cuts = place.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges) or [0.0]
    cuts = [-float("inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=cuts, inputCol="place", outputCol="range").transform
    tops = ranged(place).groupBy("range").agg(F.max("number").alias("top")).orderBy("range").collect()
    # One row for each range, so this table is as small as the list of partitions.
    follow = [(t.top, int(tops[(i + 1) % len(tops)].range)) for i, t in enumerate(tops)]
    follow = docs.sparkSession.createDataFrame(follow, "top long, before int")
    placed = ranged(source.withColumn("place", F.col("number").cast("double"))).withColumn("range", F.col("range").cast("int"))
    placed = placed.join(F.broadcast(follow), F.col("number") == F.col("top"), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("ahead"))
    extra = F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead"))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, extra))
    dealt = placed.select("id", "body", "number", F.inline(copies))
    dealt = dealt.repartitionById(len(cuts) - 1, F.col("range"))
    return dealt.sortWithinPartitions("ahead", F.desc("number"), "body").select("id", "body", "ahead")


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its fingerprint and that of an edited copy.

    The edit replaces the last third of the text by as much of the start of the
    next document, in descending order of id.  Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (``hash:position``
    entries), ``near_edited`` and ``near_next`` (likeness from 0 to 1).  Null
    texts count as empty, rows without an id come last, and repeated ids follow
    each other in order of text.
    """
    ordered = with_next_document(docs, doc_id, text)
    kind = ordered.schema[0].dataType.simpleString()

    def run(batches):
        waiting = None
        for batch in small_batches(batches):
            rows = []
            for doc, body, ahead in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                own = body or ""
                prints = winnow(own)
                if waiting is not None:
                    rows.append(compared(*waiting, own, prints))
                waiting = None if ahead else (doc, own, prints)
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields(batch), strict=True)], schema=fields(batch))

    def compared(doc, own, prints, following, following_prints):
        cut = len(own) // 3
        edited = own[: len(own) - cut] + following[:cut]
        edited_prints = winnow(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        near = likeness(prints, edited_prints), likeness(prints, following_prints)
        return (doc, len(own), digest, _as_text(prints), _as_text(edited_prints), *near)

    def fields(batch):
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.schema([(doc_id, batch.schema.field(0).type), *zip(names, kinds, strict=True)])

    return ordered.mapInArrow(
        run,
        f"{quoted(doc_id)} {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
