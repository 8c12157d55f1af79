"""What the message log tells about time: outages, answer versions, journeys, quotas.

Events are put in order without a single-task sort, also where one question or one
outage holds a third of them: positions and neighbours come from
:mod:`qagauge.operators.ordering`, everything else is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import DEFAULT_RETRY_DELAY, exponential_backoff, linear_backoff
from ..sources.topics import ANSWERS, ERROR_TOPICS, OVERLOAD_ERRORS, REQUESTS, VALIDATED
from .ordering import running_totals, with_neighbours

ORDER = ["received_at", "msg_id"]
DAILY_QUOTA = 250


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def outages(log: DataFrame) -> DataFrame:
    """Longest runs of overload errors with no successful answer in between.

    ``log`` has topic, msg_id and received_at.  All errors after the n-th success and
    before the next one are one outage, so numbering the successes is enough.
    """
    events = log.filter(F.col("topic").isin(OVERLOAD_ERRORS, ANSWERS)).select(
        "msg_id", "received_at", (F.col("topic") == ANSWERS).alias("up"))
    numbered = running_totals(events, ORDER, sums={"successes": F.col("up").cast("long")}, position=None)
    runs = numbered.groupBy((F.col("successes") - F.col("up").cast("long")).alias("run")).agg(
        F.min(F.when(~F.col("up"), F.struct(*ORDER))).alias("first"), F.count_if(~F.col("up")).alias("errors"),
        F.min(F.when(F.col("up"), F.col("received_at"))).alias("recovered_at"))
    return runs.filter(F.col("errors") > 0).select(
        F.col("first.msg_id").alias("first_msg_id"), F.col("first.received_at").alias("started_at"), "errors",
        "recovered_at", seconds_between(F.col("first.received_at"), F.col("recovered_at")).alias("down_seconds"))


def answer_changes(messages: DataFrame) -> DataFrame:
    """Messages (question, answer, score, received_at, msg_id) that change what is in
    force for their question: the first one, and each that differs from the one before."""
    given = with_neighbours(messages, ORDER, ["question"], previous={
        "_answer": F.col("answer"), "_score": F.col("score")}, position="_position")
    same = F.col("answer").eqNullSafe(F.col("_answer")) & F.col("score").eqNullSafe(F.col("_score"))
    return given.filter((F.col("_position") == 1) | ~same).select(messages.columns)


def answer_versions(changes: DataFrame) -> DataFrame:
    """Numbered versions with their validity times from :func:`answer_changes`."""
    versions = with_neighbours(changes, ORDER, ["question"], previous={"_score": F.col("score")},
                               following={"valid_to": F.col("received_at")}, position="version")
    return versions.select(
        "question", F.col("version").cast("int").alias("version"), "answer", "score",
        F.col("received_at").alias("valid_from"), "valid_to", (F.col("score") - F.col("_score")).alias("score_change"))


def journeys(events: DataFrame) -> DataFrame:
    """How far each question got, from ``events(question, topic, received_at)``.

    Each stage counts from the one before it, so each takes one aggregate over the
    events, joined with the times found so far (one row per question).
    """
    at, topic = F.col("received_at"), F.col("topic")
    asked = events.filter(topic == REQUESTS).groupBy("question").agg(
        F.count("*").alias("requests"), F.min(at).alias("asked_at"))
    answered = (events.filter(topic.isin(ANSWERS, *ERROR_TOPICS)).join(asked, "question")
                .filter(at >= F.col("asked_at")).groupBy("question").agg(
                    F.min(F.when(topic == ANSWERS, at)).alias("answered_at"),
                    F.count_if(topic != ANSWERS).alias("errors")))
    validated = (events.filter(topic == VALIDATED).join(answered, "question").filter(at >= F.col("answered_at"))
                 .groupBy("question").agg(F.min(at).alias("validated_at")))
    found = asked.join(answered, "question", "left").join(validated, "question", "left")
    stage = (F.when(F.col("validated_at").isNotNull(), "validated").when(F.col("answered_at").isNotNull(), "answered")
             .when(F.col("errors") > 0, "failed").otherwise("waiting"))
    return found.select(
        "question", "requests", F.coalesce("errors", F.lit(0)).cast("long").alias("errors"), "asked_at", "answered_at",
        "validated_at", stage.alias("stage"), seconds_between(F.col("asked_at"), F.col("validated_at")).alias("wait_seconds"))


def _reached(counts: DataFrame, quota: int) -> DataFrame:
    """The row of ``counts(day, at, n)`` at which each day's running count reaches ``quota``."""
    upto = F.sum("n").over(Window.partitionBy("day").orderBy("at"))
    return counts.withColumn("upto", upto).filter((F.col("upto") >= quota) & (F.col("upto") - F.col("n") < quota))


def call_budget(events: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Model calls per UTC day, those for questions already validated, and the quota.

    ``events`` has question, topic and received_at.  The call that uses up the quota is
    found through counts per second, then counts per microsecond of that one second, so
    a day's calls are never sorted.
    """
    at = F.col("received_at")
    calls = events.filter(F.col("topic").isin(ANSWERS, *ERROR_TOPICS)).withColumn("day", F.to_date(at))
    first = events.filter(F.col("topic") == VALIDATED).groupBy("question").agg(F.min(at).alias("validated_at"))
    days = calls.join(first, "question", "left").groupBy("day").agg(
        F.count("*").alias("calls"), F.count_if(F.col("topic") != ANSWERS).alias("failed"),
        F.count_if(F.col("validated_at") < at).alias("avoidable"))
    seconds = calls.groupBy("day", F.date_trunc("second", at).alias("at")).agg(F.count("*").alias("n"))
    busy = _reached(seconds, quota).select("day", F.col("at").alias("second"), (F.col("upto") - F.col("n")).alias("before"))
    inside = calls.withColumn("second", F.date_trunc("second", at)).join(busy, ["day", "second"])
    moments = inside.groupBy("day", "before", at.alias("at")).agg(F.count("*").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("day").orderBy("at"))
    reached = moments.withColumn("upto", upto).filter(F.col("upto") >= quota).groupBy("day").agg(
        F.min("at").alias("quota_reached_at"))
    return days.join(reached, "day", "left").select(
        "day", "calls", "failed", "avoidable", "quota_reached_at",
        F.greatest(F.col("calls") - quota, F.lit(0)).cast("long").alias("over_quota"))


def retry_policies() -> dict[str, tuple[Column, Column]]:
    """Seconds before the first and the second retry under each policy."""
    base = F.lit(DEFAULT_RETRY_DELAY)
    return {"fixed": (base, base), "linear": tuple(linear_backoff(F.lit(n)) for n in (1, 2)),
            "exponential": tuple(exponential_backoff(base, F.lit(n)) for n in (1, 2))}


def replay_policies(log: DataFrame) -> DataFrame:
    """What each retry policy would have recovered of the overload errors in ``log``.

    The model is up at a time if the last call until then succeeded.  Every error puts
    the times of both retries under each policy among the events; a look-up takes the
    state of the last event before it, found by its running number.
    """
    policies = retry_policies()
    events = log.filter(F.col("topic").isin(OVERLOAD_ERRORS, ANSWERS)).select(
        "msg_id", F.unix_micros("received_at").alias("at"), (F.col("topic") == ANSWERS).alias("up"))
    looks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("policy"), F.lit(n).alias("retry"), F.round(wait * 1e6).cast("long").alias("wait"))
        for name, (one, two) in policies.items() for n, wait in ((1, one), (2, one + two))])).alias("look")
    points = events.filter(~F.col("up")).select("msg_id", "at", looks).select(
        "msg_id", (F.col("at") + F.col("look.wait")).alias("at"), F.lit(None).cast("boolean").alias("up"), "look")
    both = events.withColumn("look", F.lit(None).cast(points.schema["look"].dataType)).unionByName(points)
    numbered = running_totals(both.withColumn("_later", F.col("up").isNull()), ["at", "_later", "msg_id"],
                              sums={"seen": F.col("up").isNotNull().cast("long")}, position=None)
    states = numbered.filter(F.col("up").isNotNull()).select("seen", F.col("up").alias("is_up"))
    tried = numbered.filter(F.col("up").isNull()).select("msg_id", "seen", "look.*").join(states, "seen")
    ends = tried.groupBy("policy", "msg_id").agg(
        F.min(F.when(F.col("is_up"), F.struct("retry", "wait"))).alias("won"))
    figures = ends.groupBy("policy").agg(
        F.count("*").alias("errors"), F.sum(F.coalesce("won.retry", F.lit(2))).alias("retries"),
        F.count("won").alias("recovered"), (F.sum("won.wait") / F.count("won") / 1e6).alias("mean"))
    names = log.sparkSession.createDataFrame([(name,) for name in policies], "policy STRING")
    none = F.lit(0).cast("long")
    return names.join(figures, "policy", "left").select(
        "policy", *[F.coalesce(c, none).alias(c) for c in ("errors", "retries", "recovered")],
        F.when(F.col("recovered") > 0, F.col("mean")).alias("mean_wait_seconds"))
