"""Streaming jobs equal their batch form over several micro-batches, and a
stop and restart from the checkpoint neither loses nor repeats work."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from qagauge.plans import streams
from qagauge.sources.tables import read_table


def _split(spark, data_dir):
    """The topic log cut by msg_id range into five files, in arrival order."""
    folder = tempfile.mkdtemp(prefix="split-log-")
    log = spark.read.parquet(f"{data_dir}/topic_log.parquet")
    bounds = log.agg(F.min("msg_id"), F.max("msg_id")).first()
    step = (bounds[1] - bounds[0]) // 5 + 1
    for i in range(5):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        part = log.filter((F.col("msg_id") >= lo) & (F.col("msg_id") < hi)).coalesce(1)
        part.write.parquet(f"{folder}/chunk-{i}")
        src = [f for f in os.listdir(f"{folder}/chunk-{i}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/chunk-{i}/{src}", f"{folder}/part-{i:02d}.parquet")
    return folder


@pytest.fixture(scope="module")
def split_log(spark, sf001):
    return _split(spark, sf001)


@pytest.fixture(scope="module")
def split_odd(spark, odd):
    return _split(spark, odd)


def _only_parts(folder):
    """A folder holding only the chunk files, as a stream source."""
    target = tempfile.mkdtemp(prefix="stream-src-")
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            os.link(f"{folder}/{name}", f"{target}/{name}")
    return target


@pytest.mark.parametrize("job", ["running_metrics", "quality_stream", "score_gate_stream",
                                 "error_retry_stream", "upsert_validated_stream", "generate_answers",
                                 "route_requests", "publish_once_stream", "hourly_traffic_stream"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_over_batches_matches_result_sql(spark, sf001, odd, split_log, split_odd, job, tables):
    data_dir, parts = (sf001, split_log) if tables == "sf0.01" else (odd, split_odd)
    source = _only_parts(parts)
    output = tempfile.mkdtemp(prefix=f"{job}-")
    result = getattr(streams, job)(spark, data_dir, output=output, source=source, files_per_batch=1)
    commits = [n for n in os.listdir(f"{output}/out/_commits") if not n.startswith(".")]
    assert len(commits) == 5
    expected = duck_for(data_dir).execute(getattr(streams, job.upper() + "_SQL"))
    names = [d[0] for d in expected.description]
    assert_same_rows(result.select(*names).collect(), expected.fetchall())


def test_restart_does_not_double_count(spark, sf001, split_log):
    """Process two files, stop, add the rest, resume from the checkpoint."""
    source = tempfile.mkdtemp(prefix="grow-src-")
    parts = sorted(n for n in os.listdir(split_log) if n.startswith("part-"))
    for name in parts[:2]:
        os.link(f"{split_log}/{name}", f"{source}/{name}")
    output = tempfile.mkdtemp(prefix="restart-")
    first = streams.running_metrics(spark, sf001, output=output, source=source, files_per_batch=1)
    assert first.agg(F.sum("messages")).first()[0] < read_table(spark, sf001, "topic_log").count()
    for name in parts[2:]:
        os.link(f"{split_log}/{name}", f"{source}/{name}")
    again = streams.running_metrics(spark, sf001, output=output, source=source, files_per_batch=1)
    expected = duck_for(sf001).execute(streams.RUNNING_METRICS_SQL).fetchall()
    assert_same_rows(again.collect(), expected)
    # A third run with no new input changes nothing.
    assert_same_rows(streams.running_metrics(spark, sf001, output=output, source=source).collect(), expected)


def test_upsert_replay_leaves_store_unchanged(spark, sf001, split_log):
    source = _only_parts(split_log)
    output = tempfile.mkdtemp(prefix="upsert-replay-")
    once = streams.upsert_validated_stream(spark, sf001, output=output, source=source,
                                           files_per_batch=2).collect()
    twice = streams.upsert_validated_stream(spark, sf001, output=output, source=source,
                                            files_per_batch=2).collect()
    assert_same_rows(twice, once)


def test_routing_restart_counts_each_request_once(spark, sf001, split_log):
    """The registry after a stopped and resumed stream equals one batch run."""
    from qagauge.plans import stores
    from qagauge.streaming import jobs

    source = tempfile.mkdtemp(prefix="route-src-")
    parts = sorted(n for n in os.listdir(split_log) if n.startswith("part-"))
    for name in parts[:3]:
        os.link(f"{split_log}/{name}", f"{source}/{name}")
    output = tempfile.mkdtemp(prefix="route-restart-")
    streams.route_requests(spark, sf001, output=output, source=source, files_per_batch=1)
    for name in parts[3:]:
        os.link(f"{split_log}/{name}", f"{source}/{name}")
    streams.route_requests(spark, sf001, output=output, source=source, files_per_batch=1)
    registry = jobs.current_registry(spark, f"{output}/out", read_table(spark, sf001, "question_registry"))
    got = {r.id: r.access_count for r in registry.collect()}
    batch = stores.route_requests(spark, sf001)
    known = batch.filter(F.col("known")).groupBy("question").count()
    old = read_table(spark, sf001, "question_registry")
    expected = {r.id: r.access_count + (r["count"] or 0)
                for r in old.join(known, old.question_text == known.question, "left").collect()}
    assert got == expected


def test_due_retries_are_published_once(spark, sf001):
    from qagauge.plans import messages
    log = tempfile.mkdtemp(prefix="releases-") + "/log"
    first, second = (messages.release_due_retries(spark, sf001, log=log).count() for _ in range(2))
    published = spark.read.option("recursiveFileLookup", "true").parquet(f"{log}/topic_log")
    assert first == second == published.count() > 0
    assert published.select("msg_id").distinct().count() == first
