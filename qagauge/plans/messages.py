"""Message jobs over the topic log: decoding, quarantine, times, request
envelopes, keys and prompts, error retries and storage checks."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import PROMPT_PREFIX, PROMPT_SUFFIX, build_prompt, question_key
from ..operators import messages as m
from ..operators import retry
from ..operators.reports import percent
from ..operators.reports import progress_snapshots as snapshots
from ..operators.store import store_schema_check
from ..session import work_dir
from ..sources.topics import ERROR_TOPICS, REQUESTS, VALIDATED, TopicLog, read_topic_log
from ..streaming.jobs import release_retries
from . import sql_parts as q
from .common import decoded_topics, start

# Clock of ``release_due_retries`` when none is given.
DEFAULT_RELEASE_TIME = dt.datetime(2026, 3, 16)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed once into typed fields."""
    return decoded_topics(spark, data_dir).select(
        "msg_id", "topic", "parsed", "question", "reference_answer", "generated_answer", "score",
        "intentos", "intento", "intentos_realizados", "reintentos", "error_type")


DECODE_MESSAGES_SQL = f"""
WITH {q.MESSAGES}
SELECT msg_id, topic, j IS NOT NULL AS parsed, {q.jstr('pregunta')} AS question,
       {q.reference()} AS reference_answer, {q.jstr('respuesta_llm')} AS generated_answer,
       {q.jnum('score')} AS score, {q.jint('intentos')} AS intentos, {q.jint('intento')} AS intento,
       {q.jint('intentos_realizados')} AS intentos_realizados, {q.jint('reintentos')} AS reintentos,
       {q.jstr('error_tipo')} AS error_type
FROM msgs"""


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable messages with the reason no stage can use them."""
    return m.dead_letters(decoded_topics(spark, data_dir))


DEAD_LETTER_MESSAGES_SQL = f"""
WITH {q.MESSAGES},
r AS (
  SELECT msg_id, topic,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT json_valid(payload) THEN 'malformed_json'
         WHEN j IS NULL THEN 'not_an_object'
         WHEN {q.jstr('pregunta')} IS NULL THEN 'missing_question' END AS reason
  FROM msgs)
SELECT * FROM r WHERE reason IS NOT NULL"""


def message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each message and its arrival lag in seconds."""
    return m.message_times(decoded_topics(spark, data_dir))


MESSAGE_TIMES_SQL = f"""
WITH {q.MESSAGES},
t AS (
  SELECT msg_id, topic, received_at,
    CASE WHEN {q.jtype('timestamp')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN make_timestamp(CAST(round(CAST(j->>'$.timestamp' AS DECIMAL(24, 6)) * 1000000) AS BIGINT))
         WHEN {q.jtype('timestamp')} = 'VARCHAR' THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMP) END AS event_time
  FROM msgs WHERE j IS NOT NULL)
SELECT msg_id, topic, event_time, (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS lag_seconds,
       (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 > 600 AS late
FROM t WHERE event_time IS NOT NULL"""


def union_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request envelope for fresh, error-retry, score-retry and stream-retry requests."""
    return m.union_requests(decoded_topics(spark, data_dir, [REQUESTS]))


UNION_REQUESTS_SQL = f"""
WITH {q.MESSAGES},
r AS (SELECT * FROM msgs WHERE topic = '{REQUESTS}' AND j IS NOT NULL AND {q.jstr('pregunta')} IS NOT NULL),
k AS (
  SELECT *, CASE WHEN {q.jtype('reintentos')} IS NOT NULL THEN 'stream_retry'
                 WHEN {q.jtype('motivo_reintento')} IS NOT NULL THEN 'score_retry'
                 WHEN {q.jtype('intento')} IS NOT NULL THEN 'error_retry' ELSE 'fresh' END AS kind
  FROM r)
SELECT msg_id, kind, {q.jstr('pregunta')} AS question, {q.reference()} AS reference_answer,
  CASE WHEN {q.jnum('intentos')} IS NOT NULL THEN CAST({q.jnum('intentos')} + 1 AS INTEGER)
       WHEN {q.jnum('intento')} IS NOT NULL AND {q.jtype('motivo_reintento')} IS NULL THEN CAST({q.jnum('intento')} AS INTEGER)
       ELSE 1 END AS attempt,
  CASE WHEN kind = 'score_retry' THEN CAST({q.jnum('intento')} AS INTEGER)
       WHEN kind = 'stream_retry' THEN CAST(coalesce({q.jnum('reintentos')}, 0) + 1 AS INTEGER) ELSE 1 END
    AS quality_attempt
FROM k"""


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages written to each topic, and how many are unreadable."""
    start(spark)
    return m.topic_counts(read_topic_log(spark, data_dir))


TOPIC_COUNTS_SQL = f"""
WITH {q.MESSAGES}
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE j IS NULL) AS unreadable FROM msgs GROUP BY topic"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated results serialised back to JSON with explicit nulls."""
    return m.encode_validated(decoded_topics(spark, data_dir, [VALIDATED]))


def build_prompts(spark: SparkSession, data_dir: str, prefix: str | None = None,
                  suffix: str | None = None) -> DataFrame:
    """The model prompt of every request with a question."""
    reqs = m.requests_with_question(decoded_topics(spark, data_dir, [REQUESTS]))
    return reqs.select("msg_id", build_prompt("question", prefix if prefix is not None else PROMPT_PREFIX,
                                              suffix if suffix is not None else PROMPT_SUFFIX).alias("prompt"))


_REQUESTS = f"""
WITH {q.MESSAGES},
r AS (SELECT msg_id, received_at, {q.jstr('pregunta')} AS question FROM msgs
      WHERE topic = '{REQUESTS}' AND j IS NOT NULL AND {q.jstr('pregunta')} IS NOT NULL)"""

BUILD_PROMPTS_SQL = _REQUESTS + """
SELECT msg_id, 'Responde la siguiente pregunta de forma clara y concisa:' || chr(10) || chr(10) || 'Pregunta: '
       || question || chr(10) || chr(10) || 'Respuesta:' AS prompt
FROM r"""


def question_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache key (hex MD5 of the exact UTF-8 question) of every request."""
    reqs = m.requests_with_question(decoded_topics(spark, data_dir, [REQUESTS]))
    return reqs.select("msg_id", question_key("question").alias("key"))


QUESTION_KEYS_SQL = _REQUESTS + "\nSELECT msg_id, md5(question) AS key FROM r"


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published more than once to a topic."""
    start(spark)
    return m.repeated_payloads(read_topic_log(spark, data_dir))


REPEATED_MESSAGES_SQL = """
SELECT topic, payload, count(*) AS copies, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM topic_log WHERE payload IS NOT NULL GROUP BY topic, payload HAVING count(*) > 1"""


def progress_snapshots(spark: SparkSession, data_dir: str, every: int = 10) -> DataFrame:
    """Cumulative counters per topic every ``every`` messages."""
    return snapshots(decoded_topics(spark, data_dir), every)


PROGRESS_SNAPSHOTS_SQL = f"""
WITH {q.MESSAGES},
n AS (
  SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY received_at, msg_id) AS upto,
         sum(CASE WHEN j IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY topic ORDER BY received_at, msg_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS readable,
         count(*) OVER (PARTITION BY topic) AS total
  FROM msgs)
SELECT topic, upto, upto AS processed, readable, upto - readable AS unreadable FROM n
WHERE upto % 10 = 0 OR upto = total"""


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.readable(decoded_topics(spark, data_dir, ERROR_TOPICS))


def retry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait in seconds each error message asks for (60 by default)."""
    return error_messages(spark, data_dir).select("msg_id", "delay_seconds")


_ERRORS = f"""
WITH {q.MESSAGES},
e AS (
  SELECT msg_id, received_at, j,
    CASE WHEN {q.jnum('retry_delay')} IS NOT NULL THEN {q.jnum('retry_delay')}
         WHEN {q.jtype('retry_delay')} = 'OBJECT' AND {q.jnum('retry_delay.seconds')} IS NOT NULL
           THEN {q.jnum('retry_delay.seconds')} ELSE 60.0 END AS delay,
    CAST(coalesce({q.jnum('intento')}, {q.jnum('intentos')}, 1) AS INTEGER) AS attempt
  FROM msgs WHERE topic IN ('errores-cuota', 'errores-sobrecarga') AND j IS NOT NULL)"""

RETRY_DELAYS_SQL = _ERRORS + "\nSELECT msg_id, delay AS delay_seconds FROM e"


def backoff_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry delay of each error message under fixed, linear and exponential policies."""
    return retry.backoff_delays(error_messages(spark, data_dir))


BACKOFF_DELAYS_SQL = _ERRORS + """
SELECT msg_id, attempt, delay AS fixed_seconds, CAST(least(5 * attempt, 20) AS DOUBLE) AS linear_seconds,
       delay * pow(2, attempt - 1) AS exponential_seconds
FROM e"""


def retry_metrics(spark: SparkSession, data_dir: str, limit: int = retry.DEFAULT_ERROR_LIMIT) -> DataFrame:
    """Counters of the error retrier: processed, re-queued, discarded."""
    return retry.retry_counts(retry.error_schedule(error_messages(spark, data_dir), limit))


RETRY_METRICS_SQL = _ERRORS + """
SELECT count(*) AS processed, count(*) FILTER (WHERE attempt < 3) AS requeued,
       count(*) FILTER (WHERE attempt >= 3) AS discarded FROM e"""


def error_schedule(spark: SparkSession, data_dir: str, limit: int = retry.DEFAULT_ERROR_LIMIT) -> DataFrame:
    """Action, next attempt and due time of every error message."""
    return retry.error_schedule(error_messages(spark, data_dir), limit)


def release_due_retries(spark: SparkSession, data_dir: str, now=None,
                        limit: int = retry.DEFAULT_ERROR_LIMIT, log: str | None = None) -> DataFrame:
    """Error retries whose delay has passed at ``now``, each published once.

    Returns all retries due by ``now``.  Those that no earlier run released are
    published as requests to ``{log}/topic_log``.  The release log is in one
    place for each data folder, so runs with default settings share it.
    """
    when = now or DEFAULT_RELEASE_TIME
    log = log or f"{work_dir(spark)}/released-retries/{hashlib.md5(data_dir.encode()).hexdigest()}"
    schedule = retry.error_schedule(
        error_messages(spark, data_dir).withColumn("quality_attempt", m.quality_attempt()), limit)
    release_retries(spark, schedule, log, TopicLog(f"{log}/topic_log"), when)
    return retry.release_due(schedule.filter(F.col("action") == retry.REQUEUE), when).select(
        "msg_id", "question", "next_attempt", "due_at")


RELEASE_DUE_RETRIES_SQL = _ERRORS + f""",
p AS (
  SELECT msg_id, {q.jstr('pregunta')} AS question, attempt + 1 AS next_attempt,
    make_timestamp(epoch_us(coalesce(
      CASE WHEN {q.jtype('timestamp')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN make_timestamp(CAST(round(CAST(j->>'$.timestamp' AS DECIMAL(24, 6)) * 1000000) AS BIGINT))
           WHEN {q.jtype('timestamp')} = 'VARCHAR' THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMP) END,
      received_at)) + CAST(round(delay * 1000000) AS BIGINT)) AS due_at
  FROM e WHERE attempt < 3)
SELECT * FROM p WHERE due_at <= TIMESTAMP '2026-03-16 00:00:00'"""


def validated_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_topics(spark, data_dir, [VALIDATED])


def enforce_store_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fields with defaults, or the reason a message cannot be stored."""
    return store_schema_check(validated_decoded(spark, data_dir)).select(
        "msg_id", "ok", "question", "reference_answer", "generated_answer", "score", "attempts", "reason")


_STORE_CHECK = f"""
WITH {q.MESSAGES},
v AS (SELECT * FROM msgs WHERE topic = '{VALIDATED}'),
c AS (
  SELECT *, CASE WHEN j IS NULL THEN 'unreadable'
    WHEN {q.jtype('pregunta')} = 'NULL' OR {q.jtype('respuesta_original')} = 'NULL' OR {q.jtype('respuesta_llm')} = 'NULL'
      OR {q.jtype('score')} = 'NULL' OR {q.jtype('intentos_realizados')} = 'NULL' THEN 'null_field'
    WHEN ({q.jtype('score')} IS NOT NULL AND {q.jnum('score')} IS NULL)
      OR ({q.jtype('intentos_realizados')} IS NOT NULL AND {q.jint('intentos_realizados')} IS NULL) THEN 'bad_number'
    END AS reason
  FROM v)"""

ENFORCE_STORE_SCHEMA_SQL = _STORE_CHECK + f"""
SELECT msg_id, reason IS NULL AS ok,
  CASE WHEN reason IS NULL THEN coalesce({q.jstr('pregunta')}, '') END AS question,
  CASE WHEN reason IS NULL THEN coalesce({q.jstr('respuesta_original')}, '') END AS reference_answer,
  CASE WHEN reason IS NULL THEN coalesce({q.jstr('respuesta_llm')}, '') END AS generated_answer,
  CASE WHEN reason IS NULL THEN coalesce({q.jnum('score')}, 0.0) END AS score,
  CASE WHEN reason IS NULL THEN coalesce({q.jint('intentos_realizados')}, 1) END AS attempts,
  reason
FROM c"""


def storage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the storage stage saves (updates included) and errors."""
    checked = store_schema_check(validated_decoded(spark, data_dir))
    return checked.agg(F.count_if(F.col("ok")).alias("saved"), F.count_if(~F.col("ok")).alias("errors"))


STORAGE_METRICS_SQL = _STORE_CHECK + """
SELECT count(*) FILTER (WHERE reason IS NULL) AS saved, count(*) FILTER (WHERE reason IS NOT NULL) AS errors FROM c"""


def late_messages(spark: SparkSession, data_dir: str, late_after_seconds: float = 600.0) -> DataFrame:
    """Lateness per topic: messages with an event time, how many arrived more
    than ``late_after_seconds`` after it, their share and the largest lag."""
    timed = m.message_times(decoded_topics(spark, data_dir), late_after_seconds)
    return (timed.groupBy("topic")
            .agg(F.count("*").alias("messages"), F.count_if(F.col("late")).alias("late"),
                 F.max("lag_seconds").alias("max_lag_seconds"))
            .withColumn("late_percent", percent("late", "messages"))
            .select("topic", "messages", "late", "late_percent", "max_lag_seconds"))


LATE_MESSAGES_SQL = f"""
WITH {q.MESSAGES},
t AS (
  SELECT topic, received_at,
    CASE WHEN {q.jtype('timestamp')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN make_timestamp(CAST(round(CAST(j->>'$.timestamp' AS DECIMAL(24, 6)) * 1000000) AS BIGINT))
         WHEN {q.jtype('timestamp')} = 'VARCHAR' THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMP) END AS event_time
  FROM msgs WHERE j IS NOT NULL),
l AS (SELECT topic, (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM t WHERE event_time IS NOT NULL)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE lag > 600) AS late,
       CAST(round(CAST(count(*) FILTER (WHERE lag > 600) AS DECIMAL(20, 0)) * 100 / count(*), 2) AS DOUBLE)
         AS late_percent,
       max(lag) AS max_lag_seconds
FROM l GROUP BY topic"""
