"""Invariants of whole jobs: terminal states, partitions and replays."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from qagauge.operators.messages import decode, union_errors
from qagauge.plans import stores
from qagauge.sources.topics import read_topic_log


def test_known_and_new_partition_the_requests(spark, sf001):
    routed = stores.split_known(spark, sf001)
    total = routed.count()
    assert routed.filter(F.col("known")).count() + routed.filter(~F.col("known")).count() == total
    assert routed.select("msg_id").distinct().count() == total


@pytest.mark.parametrize("job", ["upsert_validated", "cache_lookup", "request_metrics", "hot_questions"])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(stores, job)(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(stores, job)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_replaying_a_batch_upsert_leaves_the_store_unchanged(spark, sf001):
    once = stores.upsert_validated(spark, sf001).collect()
    twice = stores.upsert_validated(spark, sf001).collect()
    assert_same_rows(once, twice)


def test_error_union_keeps_both_topics(spark, sf001):
    log = read_topic_log(spark, sf001)
    both = union_errors(decode(log.filter(F.col("topic") == "errores-cuota")),
                        decode(log.filter(F.col("topic") == "errores-sobrecarga")))
    one_scan = decode(read_topic_log(spark, sf001, ["errores-cuota", "errores-sobrecarga"]))
    assert_same_rows(both.select("msg_id", "topic").collect(), one_scan.select("msg_id", "topic").collect())
