"""Streams over all messages: each one passed on once, and counts per hour of sending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import decode
from ..operators.ordering import with_neighbours
from .commits import BatchCommits
from .jobs import Publisher, start_stage, topic_rows

COPY_SECONDS = 3600
CLOSING_SECONDS = 600
RECENT_SCHEMA = "topic STRING, digest BINARY, received_at TIMESTAMP, msg_id BIGINT"
HOURS_SCHEMA = "topic STRING, hour TIMESTAMP, on_time BIGINT, too_late BIGINT"


def publish_once_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                        within: int = COPY_SECONDS, trigger: dict | None = None, files_per_batch: int | None = None,
                        publish: Publisher | None = None) -> StreamingQuery:
    """Pass messages on without copies: equal payloads of one topic that follow each
    other within ``within`` seconds.

    Each micro-batch keeps when each payload was last seen, for as long as that can
    matter after the newest message, and the next one starts from there.  Messages
    are expected about in the order they were received, as a topic delivers them.
    """
    commits = BatchCommits(spark, out)

    def process(batch: DataFrame, save) -> None:
        rows = save(batch.select("msg_id", "topic", F.col("payload").alias("value"), "received_at"), "arrived")
        seen = rows.filter(F.col("value").isNotNull()).select(
            "topic", F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("digest"), "received_at", "msg_id")
        before = commits.latest("recent")
        known = spark.read.schema(RECENT_SCHEMA).parquet(before) if before else spark.createDataFrame([], RECENT_SCHEMA)
        both = seen.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
        placed = with_neighbours(both, ["received_at", "msg_id"], ["topic", "digest"],
                                 previous={"_last": F.col("received_at")})
        gap = F.unix_micros("received_at") - F.unix_micros("_last")
        copies = placed.filter(F.col("_new") & (gap <= within * 1_000_000)).select("msg_id")
        save(rows.join(copies, "msg_id", "left_anti").select("msg_id", "topic", "value"), "messages")
        horizon = both.agg(F.max("received_at") - F.expr(f"make_dt_interval(0, 0, 0, {within})")).scalar()
        save(both.groupBy("topic", "digest").agg(F.max(F.struct("received_at", "msg_id")).alias("_at"))
             .filter(F.col("_at.received_at") >= horizon).select("topic", "digest", "_at.*"), "recent")

    return start_stage(topic_rows(spark, source, files_per_batch), process, out, checkpoint, trigger, publish, "once")


def hourly_traffic_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                          closing: int = CLOSING_SECONDS, trigger: dict | None = None,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Messages per topic and hour of sending, and those received after the hour closed.

    An hour closes ``closing`` seconds after its end.  Whether a message is late only
    depends on its own times, so a micro-batch writes its own counts and no hour is kept
    in memory; :func:`hourly_traffic` adds them up.
    """
    def process(batch: DataFrame, save) -> None:
        sent = F.when(F.year("event_time").between(1, 9999), F.col("event_time"))
        hours = decode(batch).select("topic", "received_at", F.date_trunc("hour", F.coalesce(sent, "received_at")).alias("hour"))
        late = F.unix_micros("received_at") >= F.unix_micros("hour") + (3600 + closing) * 1_000_000
        save(hours.groupBy("topic", "hour").agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("too_late")), "hours")

    return start_stage(topic_rows(spark, source, files_per_batch), process, out, checkpoint, trigger)


def hourly_traffic(spark: SparkSession, out: str) -> DataFrame:
    """Counts of all committed micro-batches since the stream began."""
    commits = BatchCommits(spark, out)
    last, path = commits.snapshot("traffic")
    rows = commits.read("hours", HOURS_SCHEMA, after=last)
    if path:
        rows = rows.unionByName(spark.read.schema(HOURS_SCHEMA).parquet(path))
    return rows.groupBy("topic", "hour").agg(F.sum("on_time").alias("on_time"), F.sum("too_late").alias("too_late"))


def save_traffic(spark: SparkSession, out: str) -> str:
    """Fold the counts of all micro-batches into one table and return its path."""
    return BatchCommits(spark, out).save_snapshot("traffic", lambda: hourly_traffic(spark, out))
