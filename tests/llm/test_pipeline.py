"""Stages of the corpus pipeline on repeated ids, repeated rows and empty tables."""

import os
import random

import pytest

import corpus_pipeline
from sluice.llm.decontamination import drop_leaks

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    line = lambda: " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(9))
    return ["\n".join(line() for _ in range(6)) for _ in range(6)]


@pytest.fixture(scope="module")
def odd_rows(spark, texts):
    """Two texts under one id, a row that stands twice, null ids and null texts."""
    shared = texts[0].split("\n")[0]
    rows = [(1, texts[0]), (2, texts[1]), (2, f"{shared}\n{texts[2]}"), (3, texts[3]), (3, texts[3]), (None, texts[4]), (None, texts[5]),
            (7, None), (7, None), (8, None), (9, "")]
    return spark.createDataFrame([(k, t, "en", "a", len(t or "")) for k, t in rows], DOCS)


def test_lines_are_removed_from_the_text_that_repeats_them(spark, odd_rows, texts):
    found = sorted(((r.doc_id or 0, r.text or "") for r in corpus_pipeline.lines(spark, odd_rows, "").collect()))
    assert found == sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[3]), (3, texts[3]), (0, texts[4]), (0, texts[5]),
                            (7, ""), (7, ""), (8, ""), (9, "")])


def test_one_of_equal_rows_stays(spark, odd_rows, texts):
    found = corpus_pipeline.near_duplicates(spark, odd_rows, "").collect()
    assert sorted(((r.doc_id or 0, r.text is None, r.text or "") for r in found)) == sorted(
        [(1, False, texts[0]), (2, False, texts[1]), (2, False, texts[0].split("\n")[0] + "\n" + texts[2]), (3, False, texts[3]),
         (0, False, texts[4]), (0, False, texts[5]), (7, True, ""), (8, True, ""), (9, False, "")])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, empty_documents, name, stage):
    assert stage(spark, empty_documents, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() == 0


@pytest.fixture(scope="module")
def empty_documents(spark):
    return spark.createDataFrame([], DOCS)


def test_pipeline_keeps_whole_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in found}) == len(found) > len(docs) / 4
    assert all(r.decodes and r.n_tokens > 0 for r in found)


def test_tokens_take_one_python_worker_in_a_task(spark, odd_rows):
    """Executors hold on to every worker, so two in a task take memory from all stages that follow."""
    plan = corpus_pipeline.tokens(spark, odd_rows, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_leaks_are_found_without_python_rows(spark, odd_rows, texts, monkeypatch):
    """Python rows would be read by workers of a second kind, beside those that search."""
    benchmark = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    monkeypatch.setattr(spark.sparkContext, "parallelize", None)
    found = drop_leaks(odd_rows, benchmark).collect()
    assert len(found) == odd_rows.count() - 2 and texts[3] not in {r.text for r in found}
