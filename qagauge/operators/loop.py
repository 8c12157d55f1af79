"""Bounded retry rounds: the batch form of the generate-score-retry cycle.

A Spark plan has no cycles, so the cycle runs as at most ``max_attempts``
rounds driven from the driver over a shrinking set of pending requests.
Each round is a distributed plan; nothing but the round number lives on the
driver.  Each round's decisions are written as a table below the session's
shared working folder and read back, which cuts the lineage (round three does
not recompute rounds one and two), survives lost executors, and makes model
calls happen once per request and attempt even if a later step is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import DEFAULT_THRESHOLD
from ..session import run_dir
from .generation import EMPTY, SUCCESS, UNKNOWN

VALIDATED, DROPPED, REJECTED, EXHAUSTED, RETRY = "validated", "dropped", "rejected", "exhausted", "retry"

# generate(df with question, attempt) -> df plus outcome and generated_answer.
GenerateStep = Callable[[DataFrame], DataFrame]
# score(df with reference_answer, generated_answer) -> df plus score.
ScoreStep = Callable[[DataFrame], DataFrame]


def _materialize(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def feedback_rounds(requests: DataFrame, generate: GenerateStep, score: ScoreStep,
                    threshold: float = DEFAULT_THRESHOLD, max_attempts: int = 3,
                    quality_limit: int = 2, materialize: bool = True) -> DataFrame:
    """Run requests through generate, score and gate until each is terminal.

    After each call the first rule that matches applies: an empty or unknown
    outcome is ``dropped``; a success at or above the threshold is
    ``validated``; a low success at ``quality_attempt >= quality_limit`` is
    ``rejected``; at ``attempt >= max_attempts`` the request is ``exhausted``;
    otherwise it is retried with the next attempt (and the next quality
    attempt after a low score).  Adds ``status``, ``final_attempt`` and
    ``last_score`` (score of the last success, else null).
    """
    pending = requests.withColumns({"attempt": F.lit(1), "quality_attempt": F.lit(1),
                                    "last_score": F.lit(None).cast("double")})
    finished = []
    for _ in range(max_attempts):
        called = generate(pending)
        success = F.col("outcome") == SUCCESS
        scored = score(called).withColumn("_ok", success)
        low = F.col("_ok") & (F.col("score") < threshold)
        status = (F.when(F.col("outcome").isin(EMPTY, UNKNOWN), DROPPED)
                  .when(F.col("_ok") & (F.col("score") >= threshold), VALIDATED)
                  .when(low & (F.col("quality_attempt") >= quality_limit), REJECTED)
                  .when(F.col("attempt") >= max_attempts, EXHAUSTED)
                  .otherwise(RETRY))
        decided = scored.withColumns({
            "status": status,
            "last_score": F.when(F.col("_ok"), F.col("score")).otherwise(F.col("last_score")),
            "_low": low,
        })
        if materialize:
            decided = _materialize(decided)
        finished.append(decided.filter(F.col("status") != RETRY)
                        .withColumn("final_attempt", F.col("attempt")))
        pending = (decided.filter(F.col("status") == RETRY)
                   .withColumns({"attempt": F.col("attempt") + 1,
                                 "quality_attempt": F.col("quality_attempt")
                                 + F.when(F.col("_low"), 1).otherwise(0)})
                   .select(*requests.columns, "attempt", "quality_attempt", "last_score"))
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.drop("_ok", "_low")


def tries_rounds(pairs: DataFrame, generate: GenerateStep, succeeded: Callable[[], F.Column],
                 tries: int = 3, materialize: bool = True) -> DataFrame:
    """Try each pair up to ``tries`` times, stopping at the first success.

    Returns the successful rows with ``tries`` (the attempt that succeeded)
    and the generator's columns; pairs failing every try are absent.
    """
    pending = pairs
    done = []
    for attempt in range(1, tries + 1):
        called = generate(pending.withColumn("attempt", F.lit(attempt)))
        called = called.withColumn("_ok", succeeded())
        if materialize:
            called = _materialize(called)
        done.append(called.filter(F.col("_ok")).withColumn("tries", F.col("attempt")))
        pending = called.filter(~F.col("_ok")).select(*pairs.columns)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("_ok")
