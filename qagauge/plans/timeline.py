"""Jobs that read the topic log as a history: outages, versions, journeys, budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import question_key
from ..operators import messages as m
from ..operators import reuse
from ..operators import timeline as t
from ..operators.ordering import with_neighbours, with_positions
from ..session import run_dir
from ..sources.tables import write_snapshot
from ..sources.topics import ANSWERS, ERROR_TOPICS, OVERLOAD_ERRORS, QUOTA_ERRORS, REQUESTS, VALIDATED, read_topic_log
from . import sql_parts as q
from .common import decoded_topics, start


def _written(df: DataFrame, name: str) -> DataFrame:
    """Parse once: a slim table below the working folder, for steps that read it often."""
    path = write_snapshot(df, run_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def question_events(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Question, topic and time of every message that names a question."""
    rows = m.requests_with_question(decoded_topics(spark, data_dir, topics))
    return _written(rows.select("question", "topic", "received_at"), "question-events")


def overload_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the answer model was down, from its first error to the next answer."""
    start(spark)
    return t.outages(read_topic_log(spark, data_dir))


_CALL_EVENTS = f"""
e AS (SELECT msg_id, received_at, topic = '{ANSWERS}' AS up FROM topic_log
      WHERE topic IN ('{ANSWERS}', '{OVERLOAD_ERRORS}'))"""

OVERLOAD_OUTAGES_SQL = f"""
WITH {_CALL_EVENTS},
n AS (SELECT *, count(*) FILTER (WHERE up) OVER (ORDER BY received_at, msg_id) AS successes FROM e),
o AS (SELECT successes, arg_min(msg_id, (received_at, msg_id)) AS first_msg_id, min(received_at) AS started_at,
             count(*) AS errors FROM n WHERE NOT up GROUP BY successes)
SELECT first_msg_id, started_at, errors, n.received_at AS recovered_at,
       (epoch_us(n.received_at) - epoch_us(started_at)) / 1e6 AS down_seconds
FROM o LEFT JOIN n ON n.up AND n.successes = o.successes + 1"""


def answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer a question has had, with the time it was in force."""
    good = m.requests_with_question(decoded_topics(spark, data_dir, [VALIDATED])).filter(
        F.col("generated_answer").isNotNull() & F.col("score").isNotNull()).select(
        "question", F.col("generated_answer").alias("answer"), "score", "received_at", "msg_id")
    return t.answer_versions(_written(t.answer_changes(_written(good, "validated-answers")), "answer-changes"))


ANSWER_HISTORY_SQL = f"""
WITH {q.MESSAGES},
g AS (SELECT {q.jstr('pregunta')} AS question, {q.jstr('respuesta_llm')} AS answer, {q.jnum('score')} AS score,
             received_at, msg_id
      FROM msgs WHERE topic = '{VALIDATED}' AND {q.jstr('pregunta')} IS NOT NULL
        AND {q.jstr('respuesta_llm')} IS NOT NULL AND {q.jnum('score')} IS NOT NULL),
p AS (SELECT *, lag(answer) OVER w AS before, lag(score) OVER w AS score_before FROM g
      WINDOW w AS (PARTITION BY question ORDER BY received_at, msg_id)),
c AS (SELECT * FROM p WHERE before IS NULL OR before <> answer OR score_before <> score)
SELECT question, CAST(row_number() OVER w AS INTEGER) AS version, answer, score, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, score - lag(score) OVER w AS score_change
FROM c WINDOW w AS (PARTITION BY question ORDER BY received_at, msg_id)"""


def question_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each question was asked, answered and validated, or where it stopped."""
    return t.journeys(question_events(spark, data_dir))


_EVENTS = f"""
WITH {q.MESSAGES},
e AS (SELECT {q.jstr('pregunta')} AS question, topic, received_at AS ts FROM msgs WHERE {q.jstr('pregunta')} IS NOT NULL)"""

QUESTION_JOURNEYS_SQL = _EVENTS + f""",
a AS (SELECT question, count(*) AS requests, min(ts) AS asked_at FROM e WHERE topic = '{REQUESTS}' GROUP BY question),
b AS (SELECT a.*, min(ts) FILTER (WHERE topic = '{ANSWERS}' AND ts >= asked_at) AS answered_at,
             count(*) FILTER (WHERE topic IN ('{QUOTA_ERRORS}', '{OVERLOAD_ERRORS}') AND ts >= asked_at) AS errors
      FROM a JOIN e USING (question) GROUP BY ALL),
c AS (SELECT b.*, min(ts) FILTER (WHERE topic = '{VALIDATED}' AND ts >= answered_at) AS validated_at
      FROM b JOIN e USING (question) GROUP BY ALL)
SELECT question, requests, errors, asked_at, answered_at, validated_at,
  CASE WHEN validated_at IS NOT NULL THEN 'validated' WHEN answered_at IS NOT NULL THEN 'answered'
       WHEN errors > 0 THEN 'failed' ELSE 'waiting' END AS stage,
  (epoch_us(validated_at) - epoch_us(asked_at)) / 1e6 AS wait_seconds
FROM c"""


def call_budget(spark: SparkSession, data_dir: str, quota: int = t.DAILY_QUOTA) -> DataFrame:
    """Model calls per day, how many were avoidable, and when the quota ran out."""
    return t.call_budget(question_events(spark, data_dir, [ANSWERS, *ERROR_TOPICS, VALIDATED]), quota)


CALL_BUDGET_SQL = _EVENTS + f""",
v AS (SELECT question, min(ts) AS validated_at FROM e WHERE topic = '{VALIDATED}' GROUP BY question),
c AS (SELECT e.*, CAST(ts AS DATE) AS day, validated_at, row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY ts) AS n
      FROM e LEFT JOIN v USING (question) WHERE topic IN ('{ANSWERS}', '{QUOTA_ERRORS}', '{OVERLOAD_ERRORS}'))
SELECT day, count(*) AS calls, count(*) FILTER (WHERE topic <> '{ANSWERS}') AS failed,
       count(*) FILTER (WHERE validated_at < ts) AS avoidable, max(ts) FILTER (WHERE n = {t.DAILY_QUOTA}) AS quota_reached_at,
       greatest(count(*) - {t.DAILY_QUOTA}, 0) AS over_quota
FROM c GROUP BY day"""


def retry_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What fixed, linear and exponential retry delays would have recovered."""
    start(spark)
    return t.replay_policies(read_topic_log(spark, data_dir))


RETRY_POLICY_REPLAY_SQL = f"""
WITH {_CALL_EVENTS},
p(policy, d1, d2) AS (VALUES ('fixed', 60, 60), ('linear', 5, 10), ('exponential', 60, 120)),
u AS (SELECT received_at AS at, arg_max(up, msg_id) AS up FROM e GROUP BY 1),
f AS (SELECT policy, msg_id, d1, d2, received_at + to_seconds(d1) AS t1, received_at + to_seconds(d1 + d2) AS t2
      FROM e, p WHERE NOT up),
r AS (SELECT f.*, a.up AS up1, b.up AS up2 FROM f ASOF JOIN u a ON f.t1 >= a.at ASOF JOIN u b ON f.t2 >= b.at)
SELECT p.policy, count(msg_id) AS errors, coalesce(sum(CASE WHEN up1 THEN 1 WHEN NOT up1 THEN 2 END), 0) AS retries,
       count(*) FILTER (WHERE up1 OR up2) AS recovered,
       avg(CASE WHEN up1 THEN p.d1 WHEN up2 THEN p.d1 + p.d2 END) AS mean_wait_seconds
FROM p LEFT JOIN r USING (policy) GROUP BY p.policy"""


def cache_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that a least-recently-used answer cache would serve at each size."""
    asked = _written(m.requests_with_question(decoded_topics(spark, data_dir, [REQUESTS])).select(
        question_key("question").alias("key"), "received_at", "msg_id"), "asked-questions")
    placed = _written(with_positions(asked, t.ORDER).select("key", "position"), "placed-requests")
    chained = with_neighbours(placed, ["position"], ["key"], previous={"before": F.col("position")}, position="_time")
    return reuse.cache_size_curve(_written(chained.select("position", "before"), "repeated-requests"))


CACHE_SIZE_CURVE_SQL = f"""
WITH {q.MESSAGES},
r AS (SELECT {q.jstr('pregunta')} AS question, row_number() OVER (ORDER BY received_at, msg_id) AS i FROM msgs
      WHERE topic = '{REQUESTS}' AND {q.jstr('pregunta')} IS NOT NULL),
p AS (SELECT i, lag(i, 1, 0) OVER (PARTITION BY question ORDER BY i) AS before FROM r),
d AS (SELECT a.i, 1 + count(b.i) AS needed
      FROM p a LEFT JOIN p b ON b.i > a.before AND b.i < a.i AND b.before < a.before WHERE a.before > 0 GROUP BY a.i),
n AS (SELECT count(*) AS requests, count(*) FILTER (WHERE before = 0) AS questions FROM p),
c AS (SELECT CAST(2 ** k AS BIGINT) AS capacity FROM range(0, 40) g(k), n WHERE questions > 0 AND 2 ** k < 2 * questions)
SELECT capacity, requests, count(needed) AS hits, 100.0 * count(needed) / requests AS hit_percent
FROM c CROSS JOIN n LEFT JOIN d ON needed <= capacity GROUP BY capacity, requests"""
