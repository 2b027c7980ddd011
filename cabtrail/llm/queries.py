"""Corpus queries over a folder of tables: each applies one operator to its whole table and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm import bpe, packing
from cabtrail.llm.fingerprints import fingerprint_documents
from cabtrail.llm.html_text import extract_main_text
from cabtrail.llm.labels import fold
from cabtrail.llm.language_crf import fit_languages, label_languages
from cabtrail.llm.line_dedup import deduplicate_lines
from cabtrail.llm.near_duplicates import near_duplicate_components
from cabtrail.llm.periodic_runs import find_periodic_runs
from cabtrail.llm.quality_crf import fit_quality, score_quality
from cabtrail.llm.quality_rules import judge_quality
from cabtrail.llm.secret_scan import KINDS, scan_secrets
from cabtrail.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of at most 1,024 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; one row each, with digests of its ids and of the decoded text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, default_tokenizer()).drop("text")
    decoded = bpe.decode_ids(encoded, default_tokenizer())
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents at least 75 % alike in five-word shingles; one row each, with the group's least id."""
    return near_duplicate_components(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity with a model that never sees the held-out third of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for quality with a model that never sees the held-out fifth of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("bad_lines").alias("n_bad_lines"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and an edited copy, and compares both and the next document."""
    return fingerprint_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the article of every web page; one row each, with its length in code points."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by fixed limits and by rules whose accuracy is learnt from their votes."""
    return judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Finds credentials in every document; one row each, with counts by kind and all spans."""
    found = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ","
    )

    def count(kind: str) -> Column:
        found_here = F.filter("secrets", lambda s: s.kind == KINDS.index(kind))
        return F.size(found_here).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind < KINDS.index("entropy"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Removes lines that nearly repeat an earlier document's; one row per document with its remaining text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language with a model that never sees the held-out third of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    labelled = label_languages(docs, fit_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "switches")


def run_digests(docs: DataFrame) -> DataFrame:
    """Finds the periodic runs of every document; one row each, with the longest run and digests of all runs and of the text without repeats."""
    found = find_periodic_runs(docs)
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r.length).alias("n"), r.start.alias("start"), r.period.alias("period")))), F.lit(0))
    line = lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.n")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.n") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
