"""Streaming jobs run to completion over the stored topic log.

Each job streams ``topic_log`` with an available-now trigger (every file
present is processed, in micro-batches, then the query stops), commits its
outputs below a run folder of the session's working folder, publishes its messages
to ``out/topic_log`` there, and returns the committed result.  Run again on the same folders, a job resumes from its
checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import table_path
from ..sources.topics import REQUESTS, TopicLog
from ..streaming import jobs, traffic
from ..streaming.commits import BatchCommits
from ..streaming.service import AnswerService, ReplayClock
from . import sql_parts as q
from .common import run_time, start, table
from .generation import GENERATE_ANSWERS_SQL as _GENERATE_ANSWERS
from .messages import _ERRORS
from .quality import _ANSWER_VECTORS
from .stores import ROUTE_REQUESTS_SQL as _ROUTE_REQUESTS

AVAILABLE_NOW = {"availableNow": True}


def _folders(spark: SparkSession, name: str, output: str | None):
    root = output or run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def running_metrics(spark: SparkSession, data_dir: str, output: str | None = None,
                    source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Streaming counters per stage and status after all input."""
    start(spark)
    out, ckpt = _folders(spark, "running_metrics", output)
    jobs.running_metrics(spark, source or table_path(data_dir, "topic_log"), out, ckpt,
                         AVAILABLE_NOW, files_per_batch).awaitTermination()
    return jobs.running_metrics_result(spark, out)


def quality_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                   source: str | None = None, files_per_batch: int | None = None, now=None) -> DataFrame:
    """Stream-job quality path: score, route and retry each generated answer."""
    start(spark)
    out, ckpt = _folders(spark, "quality_stream", output)
    clock_time = run_time(now)
    jobs.quality_stream(spark, source or table_path(data_dir, "topic_log"), table(spark, data_dir, "text_vectors"),
                        out, ckpt, clock=lambda: clock_time, trigger=AVAILABLE_NOW,
                        files_per_batch=files_per_batch, publish=TopicLog(f"{out}/topic_log")).awaitTermination()
    return BatchCommits(spark, out).read("results", jobs.QUALITY_RESULT_SCHEMA)


def score_gate_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                      source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Scoring-consumer path: validate, re-queue or reject each generated answer."""
    start(spark)
    out, ckpt = _folders(spark, "score_gate_stream", output)
    jobs.score_gate_stream(spark, source or table_path(data_dir, "topic_log"),
                           table(spark, data_dir, "text_vectors"), out, ckpt, trigger=AVAILABLE_NOW,
                           files_per_batch=files_per_batch, publish=TopicLog(f"{out}/topic_log")).awaitTermination()
    return BatchCommits(spark, out).read("results", jobs.GATE_RESULT_SCHEMA)


def error_retry_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       source: str | None = None, files_per_batch: int | None = None, now=None) -> DataFrame:
    """Error retrier: discard or schedule each generation error, release due retries."""
    start(spark)
    out, ckpt = _folders(spark, "error_retry_stream", output)
    clock_time = run_time(now)
    jobs.error_retry_stream(spark, source or table_path(data_dir, "topic_log"), out, ckpt,
                            trigger=AVAILABLE_NOW, files_per_batch=files_per_batch).awaitTermination()
    jobs.release_retries(spark, out, f"{out}/releases", TopicLog(f"{out}/topic_log"), clock_time)
    return BatchCommits(spark, out).read("schedule", jobs.SCHEDULE_SCHEMA).select(
        "msg_id", "source_topic", "attempt", "action", "next_attempt", "due_at")


def upsert_validated_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                            source: str | None = None, files_per_batch: int | None = None, now=None) -> DataFrame:
    """The answer store after applying the validated-results stream."""
    start(spark)
    out, ckpt = _folders(spark, "upsert_validated_stream", output)
    clock_time = run_time(now)
    store = table(spark, data_dir, "answer_store")
    jobs.upsert_validated_stream(spark, source or table_path(data_dir, "topic_log"), out, ckpt,
                                 clock=lambda: clock_time, trigger=AVAILABLE_NOW,
                                 files_per_batch=files_per_batch).awaitTermination()
    return spark.read.parquet(jobs.save_store(spark, out, store)).select(
        "question", "id", "reference_answer", "generated_answer", "score", "attempts",
        F.col("updated").cast("boolean").alias("updated"))


RUNNING_METRICS_SQL = f"""
WITH {q.MESSAGES}
SELECT topic AS stage, CASE WHEN j IS NULL THEN 'unreadable' ELSE 'ok' END AS status, count(*) AS messages
FROM msgs GROUP BY ALL"""

QUALITY_STREAM_SQL = _ANSWER_VECTORS + f"""
, g AS (SELECT msg_id, {q.finish('raw', clamp=False)} AS score,
               CAST(coalesce({q.jnum('reintentos')}, 0) AS INTEGER) AS retries FROM raws)
SELECT msg_id, score,
  CASE WHEN score >= 0.6 THEN 'validated' WHEN retries + 1 < 2 THEN 'retry' ELSE 'dropped' END AS route,
  CASE WHEN score >= 0.6 THEN retries ELSE retries + 1 END AS retries_after
FROM g"""

SCORE_GATE_STREAM_SQL = _ANSWER_VECTORS + f"""
, g AS (SELECT msg_id, {q.finish('raw')} AS score,
               CAST(coalesce({q.jnum('intento')}, 1) AS INTEGER) AS qa FROM raws)
SELECT msg_id, score,
  CASE WHEN score >= 0.6 THEN 'validated' WHEN qa < 2 THEN 'retry' ELSE 'rejected' END AS status,
  CASE WHEN score < 0.6 AND qa < 2 THEN qa + 1 END AS next_attempt,
  CASE WHEN score < 0.6 AND qa < 2 THEN 'score_bajo_' || printf('%.4f', score) END AS retry_reason
FROM g"""

ERROR_RETRY_STREAM_SQL = _ERRORS + f""",
t AS (
  SELECT e.*, m.topic AS source_topic, coalesce(
      CASE WHEN {q.jtype('timestamp')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN make_timestamp(CAST(round(CAST(e.j->>'$.timestamp' AS DECIMAL(24, 6)) * 1000000) AS BIGINT))
           WHEN {q.jtype('timestamp')} = 'VARCHAR' THEN TRY_CAST(e.j->>'$.timestamp' AS TIMESTAMP) END,
      e.received_at) AS event_time
  FROM e JOIN topic_log m USING (msg_id))
SELECT msg_id, source_topic, attempt, CASE WHEN attempt >= 3 THEN 'discard' ELSE 'requeue' END AS action,
  CASE WHEN attempt < 3 THEN attempt + 1 END AS next_attempt,
  CASE WHEN attempt < 3 THEN make_timestamp(epoch_us(event_time) + CAST(round(delay * 1000000) AS BIGINT)) END
    AS due_at
FROM t"""

UPSERT_VALIDATED_STREAM_SQL = f"""
WITH {q.MESSAGES},
v AS (SELECT * FROM msgs WHERE topic = 'resultados-validados'),
good AS (
  SELECT msg_id, coalesce({q.jstr('pregunta')}, '') AS question,
         coalesce({q.jstr('respuesta_original')}, '') AS reference_answer,
         coalesce({q.jstr('respuesta_llm')}, '') AS generated_answer,
         coalesce({q.jnum('score')}, 0.0) AS score,
         CAST(coalesce({q.jnum('intentos_realizados')}, 1) AS INTEGER) AS attempts
  FROM v WHERE j IS NOT NULL
    AND coalesce({q.jtype('pregunta')}, '') <> 'NULL' AND coalesce({q.jtype('respuesta_original')}, '') <> 'NULL'
    AND coalesce({q.jtype('respuesta_llm')}, '') <> 'NULL' AND coalesce({q.jtype('score')}, '') <> 'NULL'
    AND coalesce({q.jtype('intentos_realizados')}, '') <> 'NULL'
    AND ({q.jtype('score')} IS NULL OR {q.jnum('score')} IS NOT NULL)
    AND ({q.jtype('intentos_realizados')} IS NULL OR {q.jnum('intentos_realizados')} IS NOT NULL)),
agg AS (
  SELECT question, min(msg_id) AS first_seq, arg_min(reference_answer, msg_id) AS first_ref,
         arg_max(generated_answer, msg_id) AS gen, arg_max(score, msg_id) AS sc, arg_max(attempts, msg_id) AS att
  FROM good GROUP BY question)
SELECT coalesce(s.question, a.question) AS question,
       coalesce(s.id, (SELECT max(id) FROM answer_store)
                 + row_number() OVER (PARTITION BY s.id IS NULL ORDER BY a.first_seq, a.question)) AS id,
       coalesce(s.reference_answer, a.first_ref) AS reference_answer,
       CASE WHEN a.question IS NOT NULL THEN a.gen ELSE s.generated_answer END AS generated_answer,
       CASE WHEN a.question IS NOT NULL THEN a.sc ELSE s.score END AS score,
       CASE WHEN a.question IS NOT NULL THEN a.att ELSE s.attempts END AS attempts,
       a.question IS NOT NULL AS updated
FROM answer_store s FULL OUTER JOIN agg a ON s.question = a.question"""


def generate_answers(spark: SparkSession, data_dir: str, output: str | None = None,
                     source: str | None = None, files_per_batch: int | None = None, now=None) -> DataFrame:
    """Generation stage as a stream: outcome and destination of every request."""
    start(spark)
    out, ckpt = _folders(spark, "generate_answers", output)
    clock_time = run_time(now)
    jobs.generate_answers_stream(spark, source or table_path(data_dir, "topic_log"),
                                 table(spark, data_dir, "model_responses"), out, ckpt,
                                 clock=lambda: clock_time, trigger=AVAILABLE_NOW, files_per_batch=files_per_batch,
                                 publish=TopicLog(f"{out}/topic_log")).awaitTermination()
    return BatchCommits(spark, out).read("results", jobs.GENERATION_RESULT_SCHEMA)


def route_requests(spark: SparkSession, data_dir: str, output: str | None = None,
                   source: str | None = None, files_per_batch: int | None = None, now=None) -> DataFrame:
    """Request routing as a stream: whether each request's question is stored."""
    start(spark)
    out, ckpt = _folders(spark, "route_requests", output)
    clock_time = run_time(now)
    jobs.route_requests_stream(spark, source or table_path(data_dir, "topic_log"),
                               lambda: table(spark, data_dir, "answer_store"), out, ckpt, clock=lambda: clock_time,
                               trigger=AVAILABLE_NOW, files_per_batch=files_per_batch,
                               publish=TopicLog(f"{out}/topic_log")).awaitTermination()
    jobs.save_registry(spark, out, table(spark, data_dir, "question_registry"))
    return BatchCommits(spark, out).read("results", jobs.ROUTE_RESULT_SCHEMA)


def publish_once_stream(spark: SparkSession, data_dir: str, output: str | None = None, source: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """All messages without the copies that producer retries made."""
    start(spark)
    out, ckpt = _folders(spark, "publish_once", output)
    traffic.publish_once_stream(spark, source or table_path(data_dir, "topic_log"), out, ckpt, trigger=AVAILABLE_NOW,
                                files_per_batch=files_per_batch, publish=TopicLog(f"{out}/topic_log")).awaitTermination()
    return BatchCommits(spark, out).read("messages", "msg_id BIGINT, topic STRING, value STRING").select(
        "msg_id", "topic", F.col("value").alias("payload"))


PUBLISH_ONCE_STREAM_SQL = """
WITH p AS (SELECT *, lag(received_at) OVER (PARTITION BY topic, payload ORDER BY received_at, msg_id) AS last FROM topic_log)
SELECT msg_id, topic, payload FROM p
WHERE payload IS NULL OR last IS NULL OR epoch_us(received_at) - epoch_us(last) > 3600000000"""


def hourly_traffic_stream(spark: SparkSession, data_dir: str, output: str | None = None, source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Messages per topic and hour of sending, on time and too late."""
    start(spark)
    out, ckpt = _folders(spark, "hourly_traffic", output)
    traffic.hourly_traffic_stream(spark, source or table_path(data_dir, "topic_log"), out, ckpt, trigger=AVAILABLE_NOW,
                                  files_per_batch=files_per_batch).awaitTermination()
    return spark.read.schema(traffic.HOURS_SCHEMA).parquet(traffic.save_traffic(spark, out))


HOURLY_TRAFFIC_STREAM_SQL = f"""
WITH {q.MESSAGES},
t AS (SELECT topic, received_at, date_trunc('hour', coalesce(
    CASE WHEN {q.jtype('timestamp')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN make_timestamp(CAST(round(CAST(j->>'$.timestamp' AS DECIMAL(24, 6)) * 1000000) AS BIGINT))
         WHEN {q.jtype('timestamp')} = 'VARCHAR' THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMP) END, received_at)) AS hour FROM msgs)
SELECT topic, hour, count(*) FILTER (WHERE received_at < hour + INTERVAL 70 MINUTE) AS on_time,
       count(*) FILTER (WHERE received_at >= hour + INTERVAL 70 MINUTE) AS too_late
FROM t GROUP BY topic, hour"""


def answer_service_stream(spark: SparkSession, data_dir: str, output: str | None = None, source: str | None = None,
                          files_per_batch: int | None = None, now=None) -> DataFrame:
    """The whole answer service, run until every fresh request is answered or given up.

    Waiting for retries moves the run's clock instead of the wall clock.  The new
    answer store is written as a snapshot; started again on ``output``, the service
    goes on where it stopped.
    """
    start(spark)
    clock = ReplayClock(run_time(now))
    service = AnswerService(
        spark, source or table_path(data_dir, "topic_log"), table(spark, data_dir, "model_responses"),
        table(spark, data_dir, "text_vectors"), table(spark, data_dir, "answer_store"),
        output or run_dir(spark, "answer_service"), clock, clock.wait, files_per_batch)
    service.run_until_idle()
    service.save()
    return service.results()


def _call(n: int) -> str:
    """Outcome of call ``n`` of each question: ok, low, error or none."""
    return f"""
c{n} AS (SELECT d.question, o.response_text AS text, {q.finish(q.cosine('a.vector', 'b.vector'))} AS score,
    CASE WHEN o.outcome = 'success' AND {q.finish(q.cosine('a.vector', 'b.vector'))} >= 0.6 THEN 'ok'
         WHEN o.outcome = 'success' THEN 'low' WHEN o.outcome IN ('quota', 'overload') THEN 'error' ELSE 'none' END AS end
  FROM d LEFT JOIN outcomes o ON o.question_md5 = md5(d.question) AND o.attempt = {n}
  LEFT JOIN text_vectors a ON a.text_md5 = md5(d.reference) AND d.reference <> ''
  LEFT JOIN text_vectors b ON b.text_md5 = md5(o.response_text))"""


ANSWER_SERVICE_STREAM_SQL = f"""
WITH {q.MESSAGES}, {q.CALLS},
d AS (SELECT {q.jstr('pregunta')} AS question, count(*) AS requests, arg_min({q.jstr('respuesta_original')}, msg_id) AS reference
      FROM msgs WHERE topic = '{REQUESTS}' AND {q.jnum('intentos')} = 0 AND {q.jstr('pregunta')} IS NOT NULL
        AND {q.jstr('respuesta_original')} IS NOT NULL GROUP BY 1),
k AS (SELECT question, arg_max(generated_answer, id) AS answer, arg_max(score, id) AS score FROM answer_store GROUP BY 1),
{_call(1)}, {_call(2)}, {_call(3)},
e AS (SELECT d.*, k.question IS NOT NULL AS known, k.answer AS stored, k.score AS stored_score,
    CASE WHEN c1.end IN ('ok', 'none') THEN 1 WHEN c2.end IN ('ok', 'none') OR (c1.end = 'low' AND c2.end = 'low') THEN 2
         ELSE 3 END AS n,
    [c1.end, c2.end, c3.end] AS ends, [c1.text, c2.text, c3.text] AS texts, [c1.score, c2.score, c3.score] AS scores
  FROM d LEFT JOIN k USING (question) JOIN c1 USING (question) JOIN c2 USING (question) JOIN c3 USING (question)),
s AS (SELECT *, CASE WHEN known THEN 'known' WHEN ends[n] = 'ok' THEN 'validated' WHEN ends[n] = 'none' THEN 'dropped'
    WHEN len(list_filter(ends[:n], lambda x: x = 'low')) >= 2 AND ends[n] = 'low' THEN 'rejected' ELSE 'exhausted' END AS status
  FROM e)
SELECT question, requests, status, CASE WHEN known THEN 0 ELSE n END AS attempt,
  CASE WHEN known THEN stored WHEN status = 'validated' THEN texts[n] END AS answer,
  CASE WHEN known THEN stored_score WHEN status = 'validated' THEN scores[n] END AS score
FROM s"""

GENERATE_ANSWERS_SQL = _GENERATE_ANSWERS
ROUTE_REQUESTS_SQL = _ROUTE_REQUESTS
