"""The operators of this package over whole tables, as functions of a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (alignment, byte_bpe, decontamination, license_scan, line_dedup, manifest, mixing, near_dedup,
                        passage_dedup, quality_classifier, quality_rules, token_counts)
from sluice.llm.places import numbered

QUALITY_KEPT_AT = 0.7
TOKEN_LIMIT = 4096
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5  # of all words
MIX_REPEATS = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict for every document; a quarter of the ids is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, data_dir, "labels").where(~held_out)
    return quality_classifier.classify_quality(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_KEPT_AT).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a SentencePiece model, and whether they exceed a context window."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that also stand elsewhere, equal or nearly so, with the first of each class."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return passage_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes into a mix in which sources weigh 5, 2, 1, 5, 2, 1, ... by name."""
    sized, sources = mixing.source_sizes(_table(spark, data_dir, "documents"))
    weight = F.array(*map(F.lit, MIX_WEIGHTS))[(F.col("place") % len(MIX_WEIGHTS)).cast("int")]
    weighted = numbered(sources, F.asc_nulls_last("source")).withColumn("weight", weight)
    return mixing.mix_to_targets(sized, mixing.with_targets(weighted, MIX_SHARE, MIX_REPEATS), MIX_REPEATS)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model go together in every document."""
    return alignment.align_tokens(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on texts of which half have lost their line breaks."""
    docs = _table(spark, data_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    return manifest.merkle_proofs(docs, changed).withColumn("verified", F.col("folded_root") == F.col("root"))
