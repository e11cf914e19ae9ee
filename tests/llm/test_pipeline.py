"""The stages of the corpus pipeline on small made-up documents."""

import os

import pytest

import corpus_pipeline
from txnrisk.llm import texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
STORY = "the old harbour master wrote every ship and every storm into a thick blue book that nobody else could read"
ITEM = "Which bird sleeps on the wing over the open sea for many months? It is the common swift that never lands."


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(1, STORY, "en", "a", len(STORY)), (2, STORY, "en", "b", len(STORY)), (3, None, "en", "a", 0),
            (4, "", None, "a", 0), (5, f"Some page. {ITEM} More of it.", "en", "c", 1),
            (6, "write to jane@example.org about the quiet garden behind the mill", None, "a", 64),
            (6, "write to jane@example.org about the quiet garden behind the mill", None, "a", 64), (7, "12 !?", "en", "a", 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_the_columns(spark, base_dir):
    docs, left = spark.read.parquet(f"{base_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, base_dir).collect(), SCHEMA)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[1, 2, 5, 6, 6], [1, 5, 6], [1, 6], [1, 6]]
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert rows[6]["text"] == "write to [email] about the quiet garden behind the mill"
    assert rows[6]["lang"] == "en" and rows[6]["n_chars"] == len(rows[6]["text"]) and rows[1]["text"] == STORY


def test_whole_run_and_empty_table(spark, base_dir, tmp_path):
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, base_dir).collect()) == [1, 6]
    os.symlink(f"{base_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workers_let_go_of_what_earlier_operators_kept():
    texts._started(lambda: texts.kept("first", b"", list))
    texts._started(lambda: texts.kept("second", b"", list))
    assert ("second", b"") in texts._KEPT and ("first", b"") not in texts._KEPT
