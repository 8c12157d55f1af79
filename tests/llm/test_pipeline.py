"""The corpus pipeline on small made-up documents with odd rows."""

import datetime

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copy string, times int, whole string, "
          "`row` int, part int, key string, seen timestamp")


def prose(k, n=80):
    return " ".join(f"w{k}x{j}" for j in range(n))


def rows():
    """Made-up texts: copies, a near copy, a repeated row, an id with two texts, none without an id, short and null ones."""
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(1) + " end"), (4, prose(4)), (4, prose(4)), (5, prose(5)),
             (5, prose(1)), (None, prose(7)), (8, None), (9, ""), (10, "too short"), (11, prose(11, 30000))]
    when = datetime.datetime(2024, 5, 1)
    return [(i, t, None, "s", len(t or ""), "own", 3, None, 1, 2, "k", when) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_quality_stage_keeps_whole_rows(spark, docs, folder):
    kept = corpus_pipeline.drop_boilerplate(spark, docs, folder)
    assert kept.columns == docs.columns
    key = lambda r: (r.doc_id or 0, len(r.text))
    assert sorted(kept.collect(), key=key) == sorted((r for r in docs.collect() if len(r.text or "") > 50), key=key)


def test_one_of_similar_documents_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 5, 8, 9, 10, 11]


def test_stages_work_on_what_the_last_one_kept(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in tokens.collect()} <= {None, 1, 4, 5, 11}
    assert tokens.where("NOT exact").isEmpty() and tokens.count() >= 5


def test_stages_take_an_empty_table(spark, docs, folder):
    none = docs.where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
