"""Quality gates: keep good answers, send low ones back within a budget.

Two gates exist in the service and both are kept:

* the stream-job gate rounds the cosine without clamping, splits at the
  threshold, raises the retry count of low answers and drops those out of
  budget (``reintentos + 1 < limit`` passes);
* the consumer gate clamps and rounds, validates at the threshold, retries
  while the quality attempt is below the limit and rejects the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import counter, is_absent
from ..functions.scores import DEFAULT_THRESHOLD, LOW_SCORE_REASON, retry_reason
from .messages import kind_col

DEFAULT_QUALITY_LIMIT = 2
VALIDATED, RETRY, REJECTED, DROPPED, EXHAUSTED = "validated", "retry", "rejected", "dropped", "exhausted"


def split_score() -> Column:
    """Score used by the split: a number as is, 0.0 when absent, null when
    null or not a number (null goes to the low branch)."""
    return (F.when(is_absent(F.col(kind_col("score"))), F.lit(0.0))
            .otherwise(F.col("score")))


def quality_split(decoded: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    s = split_score()
    return decoded.select("msg_id", F.when(s >= threshold, "high").otherwise("low").alias("branch"),
                          s.alias("score"))


def stream_gate(score: Column, retries: Column, threshold: float = DEFAULT_THRESHOLD,
                limit: int = DEFAULT_QUALITY_LIMIT) -> Column:
    """validated, retry (incremented count within budget) or dropped."""
    return (F.when(score >= threshold, VALIDATED)
            .when(retries + 1 < limit, RETRY)
            .otherwise(DROPPED))


def consumer_gate(score: Column, quality_attempt: Column, threshold: float = DEFAULT_THRESHOLD,
                  limit: int = DEFAULT_QUALITY_LIMIT) -> Column:
    """validated, retry (attempt below the limit) or rejected."""
    return (F.when(score >= threshold, VALIDATED)
            .when(quality_attempt < limit, RETRY)
            .otherwise(REJECTED))


def stream_retries() -> Column:
    """Stream-job retry count of a message, as sent: ``reintentos`` if a number,
    else what the carried quality attempt says, else 0."""
    return F.coalesce(F.col("n_reintentos"), F.col("n_intentos_calidad") - 1, F.lit(0.0))


def consumer_quality_attempt() -> Column:
    """Consumer quality attempt: the carried one, else ``intento`` if a number, else 1."""
    return counter(F.coalesce(F.col("n_intentos_calidad"), F.col("n_intento"), F.lit(1.0)))


def quality_gate(scored: DataFrame, score_col: str = "score", threshold: float = DEFAULT_THRESHOLD,
                 limit: int = DEFAULT_QUALITY_LIMIT, with_reason: bool = False) -> DataFrame:
    """Three-way consumer gate with the next quality attempt of retries."""
    qa = consumer_quality_attempt()
    status = consumer_gate(F.col(score_col), qa, threshold, limit)
    out = scored.withColumns({"status": status, "_qa": qa})
    out = out.withColumn("next_attempt", F.when(F.col("status") == RETRY, F.col("_qa") + 1))
    if with_reason:
        out = out.withColumn("retry_reason",
                             F.when(F.col("status") == RETRY, retry_reason(F.col(score_col))))
    return out.drop("_qa")


def mark_low_score_retries(decoded: DataFrame, now, limit: int = DEFAULT_QUALITY_LIMIT) -> DataFrame:
    """Stream-job retries: raise the count, stamp time and reason, keep those
    still within the budget."""
    retries = stream_retries()
    return (decoded.withColumn("retries_after", retries + 1)
            .filter(F.col("retries_after") < limit)
            .select("msg_id", counter(F.col("retries_after")).alias("retries_after"), F.lit(LOW_SCORE_REASON).alias("reason"),
                    F.lit(now).cast("timestamp").alias("retried_at")))
