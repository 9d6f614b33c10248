"""Quality rules: fixed limits on a document, then boosted trees over its statistics.

The limits reject texts under twenty words and texts of which more than 30 per cent of
the words lie in repeated eight-word windows. For the others the verdict comes from trees
fitted to labelled documents. More symbols, repeats or repeated lines never raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.statistics import COUNTS, SHARES, document_statistics
from sluice.llm.trees import Trees, fit_trees, sigmoid
from sluice.session import settled

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_AT = 0.5
MAX_LABELLED = 20_000
MONOTONE = {"symbol_rate": -1, "repeat_share": -1, "dup_line_share": -1}


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to ``limit`` documents that ``labels`` marks 0 or 1, chosen by a hash of their id, with column ``label``."""
    marks = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
             .where(F.col("label").isin(0.0, 1.0)).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.join(marks, "doc_id")


def fit_quality_trees(statistics: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Trees | None:
    """Trees for ``labels.quality`` over ``SHARES``; None where the labels don't hold both classes."""
    rows = labelled_sample(statistics, labels, "quality", limit).select("label", *SHARES).toPandas()
    if rows["label"].nunique() < 2:
        return None
    names = list(SHARES)
    return fit_trees(rows[names].to_numpy(), rows["label"].to_numpy(),
                     monotone={names.index(k): v for k, v in MONOTONE.items()})


def judge(statistics: DataFrame, trees: Trees | None, keep_at: float = KEEP_AT) -> DataFrame:
    """For every row of ``document_statistics``: ``doc_id``, its counts, ``base_failed``, ``score`` (0 to 1) and ``kept``.

    Without trees every document scores 1, so the limits alone decide.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy() for c in SHARES])
            found = sigmoid(trees.margin(x)) if trees else np.ones(len(x))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *COUNTS)), pa.array(found)],
                                             names=["doc_id", *COUNTS, "score"])

    columns = [f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}", *(f"{c} long" for c in COUNTS), "score double"]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (statistics.mapInArrow(score, ", ".join(columns)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= keep_at)))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit trees to ``labels`` and judge every document.

    Null and empty texts have no words and fail the limits. Texts are read once.
    """
    statistics = settled(document_statistics(docs))
    return judge(statistics, fit_quality_trees(statistics, labels))
