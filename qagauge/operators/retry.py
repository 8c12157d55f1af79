"""Error retries: discard requests out of attempts, re-queue the rest after
their delay.  Nothing sleeps: a retry carries ``due_at`` and is released by a
later run whose clock has passed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import add_seconds, exponential_backoff, linear_backoff
from .messages import error_attempt

DEFAULT_ERROR_LIMIT = 3
REQUEUE, DISCARD = "requeue", "discard"


def error_schedule(decoded: DataFrame, limit: int = DEFAULT_ERROR_LIMIT) -> DataFrame:
    """Attempt, delay, event time, action, next attempt and due time of each
    error message (decoded, JSON objects only)."""
    attempt = error_attempt()
    when = F.coalesce(F.col("event_time"), F.col("received_at"))
    out = decoded.withColumns({"attempt": attempt, "_when": when})
    requeue = F.col("attempt") < limit
    return (out.withColumn("action", F.when(requeue, REQUEUE).otherwise(DISCARD))
            .withColumn("next_attempt", F.when(requeue, F.col("attempt") + 1))
            .withColumn("due_at", F.when(requeue, add_seconds("_when", "delay_seconds")))
            .withColumnRenamed("_when", "retry_event_time"))


def backoff_delays(decoded: DataFrame) -> DataFrame:
    """Delay before each retry under the fixed, linear and exponential policies."""
    attempt = error_attempt()
    return decoded.select(
        "msg_id", attempt.alias("attempt"),
        F.col("delay_seconds").alias("fixed_seconds"),
        linear_backoff(attempt).alias("linear_seconds"),
        exponential_backoff("delay_seconds", attempt).alias("exponential_seconds"))


def release_due(pending: DataFrame, now, released: DataFrame | None = None) -> DataFrame:
    """Pending retries whose due time has passed at ``now``.

    ``released`` holds the ``msg_id`` of retries released by earlier runs;
    they are left out (anti-join), so a retry is published once.
    """
    due = pending.filter(F.col("due_at") <= F.lit(now).cast("timestamp"))
    if released is not None:
        due = due.join(released.select("msg_id"), "msg_id", "left_anti")
    return due


def retry_counts(schedule: DataFrame) -> DataFrame:
    a = F.col("action")
    return schedule.agg(F.count("*").alias("processed"), F.count_if(a == REQUEUE).alias("requeued"),
                        F.count_if(a == DISCARD).alias("discarded"))
