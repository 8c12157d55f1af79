"""Plan shape: jobs with a fixed answer stay in the JVM, filters reach the scan."""

import importlib
import pkgutil
import tempfile

import pytest

import qagauge.plans as plans
from qagauge.sources.tables import open_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
STREAM_MODULES = {"streams"}


def _sql_jobs():
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name in STREAM_MODULES:
            continue
        module = importlib.import_module(f"qagauge.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_") and callable(getattr(module, attr[:-4].lower(), None)):
                yield pytest.param(module, attr[:-4].lower(), id=attr[:-4].lower())


@pytest.mark.parametrize("module,job", list(_sql_jobs()))
def test_no_python_in_jobs_with_a_fixed_answer(spark, sf001, module, job):
    plan = getattr(module, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    from qagauge.plans import quality
    plan = quality.score_answers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "topic_log" in line and "FileScan" in line)
    assert "EqualTo(topic,respuestas-exitosas)" in scan
    assert "ReadSchema: struct<msg_id:bigint,topic:string,payload:string>" in scan


def test_open_table_gives_an_empty_typed_frame_when_absent(spark):
    missing = tempfile.mkdtemp(prefix="tables-") + "/answer_store"
    df = open_table(spark, missing, "answer_store")
    assert df.count() == 0 and df.columns[:2] == ["id", "question"]


@pytest.fixture
def no_size_based_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sampling_leaves_texts_where_they_are(spark, sf001, no_size_based_broadcast):
    from qagauge.plans import corpus
    plan = _plan(corpus.stratified_sample(spark, sf001))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_snapshots_do_not_join_on_the_topic_alone(spark, sf001, no_size_based_broadcast):
    from qagauge.plans import messages
    joins = [line for line in _plan(messages.progress_snapshots(spark, sf001)).split("\n") if "Join" in line]
    assert len(joins) == 1 and "_bucket" in joins[0]


def test_quality_report_runs_its_pipeline_once(spark, sf001):
    from qagauge.plans import quality
    # The corpus, the recorded calls, and the vectors of both texts.
    assert _plan(quality.answer_quality_report(spark, sf001)).count("FileScan parquet") == 4


@pytest.mark.parametrize("job", ["decode_messages", "dead_letter_messages", "union_requests", "release_due_retries"])
def test_payloads_are_parsed_once(spark, sf001, job):
    from qagauge.plans import messages
    plan = getattr(messages, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
