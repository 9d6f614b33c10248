"""From raw documents to token ids: quality, repeated lines, near duplicates, benchmark leaks, tokens.

Each stage takes what the one before it kept, as a table in the shared folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import decode_documents, encode_documents
from sluice.llm.decontamination import drop_leaks
from sluice.llm.line_dedup import drop_repeated_lines
from sluice.llm.near_dedup import keep_one_of_each
from sluice.llm.quality_rules import apply_quality_rules
from sluice.session import settled, work_root

RANKS = "byte_bpe_multi_50k.tiktoken"


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = apply_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(judged.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier documents have."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, and whether these decode to the text again.

    Ids are settled before they are decoded: a task that does both keeps two Python workers, and
    executors hold on to these while later stages run.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = settled(encode_documents(docs.select("doc_id", "lang", "source", "text"), ranks))
    return decode_documents(encoded, ranks).selectExpr(
        "doc_id", "lang", "source", "ids", "cast(octet_length(ids) / 4 as long) as n_tokens",
        "decoded = cast(coalesce(text, '') as binary) as decodes")


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
