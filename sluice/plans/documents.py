"""Word statistics over document texts.

A word is a maximal run of Unicode letters (general category L); everything
else - digits, marks, apostrophes, punctuation, white space - separates words,
and matching is case-sensitive. Word counts are partial aggregates, so very
frequent words are combined on each executor before the shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import letter_words, trim_control
from sluice.sinks.text import write_text
from sluice.sources.tables import read_table


def words(texts: DataFrame, col: str = "text") -> DataFrame:
    return texts.select(F.explode(letter_words(F.col(col))).alias("word"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word across all document texts."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count(spark: SparkSession, data_dir: str, path: str) -> dict:
    """Write 'word: count' lines; return line counters observed in the same pass.

    Texts are split into lines first (a line break also separates words, so the
    counts are unchanged) and the line counters ride along as observed metrics.
    """
    obs = Observation("document_lines")
    lines = read_table(spark, data_dir, "documents").select(F.explode(F.split("text", "\n", -1)).alias("line"))
    length = F.length("line")
    lines = lines.observe(obs, F.count(F.lit(1)).alias("lines"),
                          F.count_if(trim_control(F.col("line")) == "").alias("blank_lines"),
                          F.sum(length).alias("total_length"), F.min(length).alias("min_length"),
                          F.max(length).alias("max_length"))
    counts = words(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    write_text(counts.select(F.concat_ws(": ", "word", F.col("count").cast("string"))), path)
    return obs.get


def debugging_word_count_with_counters(spark: SparkSession, data_dir: str,
                                       pattern: str = "the|and") -> tuple[DataFrame, Observation]:
    """Word counts kept only for words whose whole text matches ``pattern``.

    The returned observation reports, once the frame is evaluated, how many
    distinct words matched and how many did not.
    """
    whole = rf"\A(?:{pattern})\z"
    obs = Observation("word_filter")
    counts = word_count(spark, data_dir).withColumn("_m", F.col("word").rlike(whole))
    counts = counts.observe(obs, F.count_if("_m").alias("matched_words"),
                            F.count_if(~F.col("_m")).alias("unmatched_words"))
    return counts.where("_m").drop("_m"), obs


def debugging_word_count(spark: SparkSession, data_dir: str, pattern: str = "the|and") -> DataFrame:
    """Counts of the words matching ``pattern`` as a whole."""
    return debugging_word_count_with_counters(spark, data_dir, pattern)[0]


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(text, '[^\p{L}]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

DEBUGGING_WORD_COUNT_SQL = f"SELECT * FROM ({WORD_COUNT_SQL}) WHERE word IN ('the', 'and')"
