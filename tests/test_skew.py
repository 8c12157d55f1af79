"""A reference answer shared by a third of the messages is split across tasks."""

import pytest
from pyspark.sql import functions as F

from qagauge.operators.scoring import vector_scores

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_messages(spark, n=30000):
    ids = spark.range(n)
    return ids.select(
        F.col("id").alias("msg_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot answer"))
        .otherwise(F.concat(F.lit("ref "), F.col("id").cast("string"))).alias("reference_answer"),
        F.concat(F.lit("ans "), (F.col("id") % 97).cast("string")).alias("generated_answer"))


def test_hot_reference_answer_is_split_and_scores_stay_exact(spark, small_partitions):
    msgs = skewed_messages(spark)
    texts = msgs.select(F.explode(F.array("reference_answer", "generated_answer")).alias("t")).distinct()
    vectors = texts.select(F.md5("t").alias("text_md5"),
                           F.array(F.lit(1.0), (F.length("t") % 7).cast("float")).cast("array<float>")
                           .alias("vector"))
    scored = vector_scores(msgs, vectors)
    got = {r.msg_id: r.score for r in scored.collect()}
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    exact = vector_scores(msgs, F.broadcast(vectors)).select("msg_id", "score").collect()
    assert got == {r.msg_id: r.score for r in exact}
