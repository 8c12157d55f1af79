"""Scoring and quality-gate jobs.

Answer messages are scored against the human answer by the cosine of stored
text embeddings.  Each path of the service finishes the cosine its own way:
the scoring service clamps and rounds, the stream job rounds without
clamping, the synchronous path clamps without rounding.  Failures (missing
text, vector or norm, NaN) always become 0.0, never a perfect score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_fields import is_absent
from ..functions.scores import DEFAULT_THRESHOLD, finish_score, retry_reason
from ..operators import gating, scoring
from ..operators.corpus import eligible_pairs, normalize_raw
from ..operators.generation import SUCCESS, recorded_outcomes
from ..operators.messages import readable
from ..operators.reports import band_report, percent, threshold_sweep as sweep
from ..sources.topics import ANSWERS, REQUESTS, VALIDATED
from . import sql_parts as q
from .common import decoded_topics, run_time, table


def answer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable generated-answer messages with reference and answer texts."""
    return readable(decoded_topics(spark, data_dir, [ANSWERS]))


def scored_answers(spark: SparkSession, data_dir: str, clamp: bool = True,
                   digits: int | None = 4) -> DataFrame:
    vectors = table(spark, data_dir, "text_vectors")
    return scoring.vector_scores(answer_messages(spark, data_dir), vectors, clamp=clamp, digits=digits)


def answer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good are first answers?  Per score band: pairs, share, mean score.

    Eligible corpus pairs (distinct question and human answer) are joined to
    the recorded first model call; successful calls are scored by vector
    cosine (clamped, rounded) and banded.
    """
    raw = table(spark, data_dir, "corpus_raw")
    pairs = eligible_pairs(normalize_raw(raw)).select("question", "reference_answer").distinct()
    calls = recorded_outcomes(pairs.withColumn("attempt", F.lit(1)),
                              table(spark, data_dir, "model_responses"))
    first = calls.filter(F.col("outcome") == SUCCESS).withColumnRenamed(
        "response_text", "generated_answer")
    scored = scoring.vector_scores(first, table(spark, data_dir, "text_vectors"))
    return band_report(scored, "pairs")


ANSWER_QUALITY_REPORT_SQL = f"""
WITH {q.ELIGIBLE},
pairs AS (SELECT DISTINCT question, reference_answer FROM eligible),
{q.CALLS},
firsts AS (
  SELECT p.question, p.reference_answer, o.response_text AS answer
  FROM pairs p JOIN outcomes o ON o.question_md5 = md5(p.question) AND o.attempt = 1
  WHERE o.outcome = 'success'),
scored AS (
  SELECT {q.finish(q.cosine('r.vector', 'a.vector'))} AS score
  FROM firsts f
  LEFT JOIN text_vectors r ON r.text_md5 = md5(f.reference_answer)
  LEFT JOIN text_vectors a ON a.text_md5 = md5(f.answer)),
banded AS (SELECT {q.BAND.format(s='score')} AS band, score FROM scored)
SELECT band, count(*) AS pairs,
       round(100.0 * count(*) / (SELECT count(*) FROM banded), 2) AS percent,
       round(avg(score), 4) AS mean_score
FROM banded GROUP BY band
"""


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cosine of each answer message's two texts, before any finishing."""
    return scored_answers(spark, data_dir).select("msg_id", "raw")


_ANSWER_VECTORS = f"""
WITH {q.MESSAGES},
answers AS (
  SELECT msg_id, {q.reference()} AS ref, {q.jstr('respuesta_llm')} AS ans, j
  FROM msgs WHERE topic = '{ANSWERS}' AND j IS NOT NULL),
raws AS (
  SELECT a.*, CASE WHEN a.ref IS NULL OR a.ref = '' OR a.ans IS NULL OR a.ans = '' THEN NULL
                   ELSE {q.cosine('r.vector', 'v.vector')} END AS raw
  FROM answers a
  LEFT JOIN text_vectors r ON r.text_md5 = md5(a.ref)
  LEFT JOIN text_vectors v ON v.text_md5 = md5(a.ans))"""

COSINE_SCORES_SQL = _ANSWER_VECTORS + "\nSELECT msg_id, raw FROM raws"


def finish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each path's final score from the raw cosine: clamp and round (default),
    round only (stream job), clamp only (synchronous path)."""
    raw = scored_answers(spark, data_dir).select("msg_id", "raw")
    return raw.select("msg_id",
                      finish_score("raw", clamp=True, digits=4).alias("clamped_rounded"),
                      finish_score("raw", clamp=False, digits=4).alias("rounded"),
                      finish_score("raw", clamp=True, digits=None).alias("clamped"))


FINISH_SCORES_SQL = _ANSWER_VECTORS + f"""
SELECT msg_id, {q.finish('raw')} AS clamped_rounded, {q.finish('raw', clamp=False)} AS rounded,
       {q.finish('raw', digits=False)} AS clamped
FROM raws"""


def score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped, rounded score of each answer message, failures 0.0 and tagged."""
    return scored_answers(spark, data_dir).select(
        "msg_id", "score", F.col("score_error").alias("error_type"))


SCORE_ANSWERS_SQL = _ANSWER_VECTORS + f"""
SELECT msg_id, {q.finish('raw')} AS score,
  CASE WHEN ref IS NULL OR ref = '' OR ans IS NULL OR ans = '' THEN 'empty_text'
       WHEN raw IS NULL OR isnan(raw) THEN 'no_vector' END AS error_type
FROM raws"""


def guard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer messages with an empty side: score 0.0 and which side is empty."""
    return scoring.guard_scores(answer_messages(spark, data_dir)).select("msg_id", "score", "error")


GUARD_SCORES_SQL = f"""
WITH {q.MESSAGES},
answers AS (
  SELECT msg_id, {q.reference()} AS ref, {q.jstr('respuesta_llm')} AS ans
  FROM msgs WHERE topic = '{ANSWERS}' AND j IS NOT NULL)
SELECT msg_id, 0.0 AS score,
       CASE WHEN ref IS NULL OR ref = '' THEN 'empty_reference' ELSE 'empty_answer' END AS error
FROM answers WHERE ref IS NULL OR ref = '' OR ans IS NULL OR ans = ''"""


def lexical_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline term-frequency cosine of each answer message's two texts."""
    return scoring.lexical_scores(answer_messages(spark, data_dir)).select("msg_id", "score")


LEXICAL_SCORES_SQL = f"""
WITH {q.MESSAGES},
answers AS (
  SELECT msg_id, {q.reference()} AS ref, {q.jstr('respuesta_llm')} AS ans
  FROM msgs WHERE topic = '{ANSWERS}' AND j IS NOT NULL),
toks AS (
  SELECT msg_id, 0 AS side, unnest(regexp_extract_all(lower(ref), '[\\p{{L}}\\p{{N}}]+')) AS t FROM answers
  UNION ALL
  SELECT msg_id, 1 AS side, unnest(regexp_extract_all(lower(ans), '[\\p{{L}}\\p{{N}}]+')) AS t FROM answers),
tf AS (
  SELECT msg_id, t, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
  FROM toks GROUP BY msg_id, t),
sums AS (
  SELECT msg_id, sum(a * b) AS dot, sum(a * a) AS na, sum(b * b) AS nb FROM tf GROUP BY msg_id)
SELECT x.msg_id,
  floor(coalesce(CASE WHEN s.na > 0 AND s.nb > 0 THEN s.dot / sqrt(CAST(s.na AS DOUBLE) * s.nb) END, 0.0)
        * 10000 + 0.5) / 10000 AS score
FROM answers x LEFT JOIN sums s USING (msg_id)"""


def gate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the stream-job gate and the consumer gate decide alike?"""
    scored = scored_answers(spark, data_dir)
    stream_score = finish_score("raw", clamp=False, digits=4)
    consumer_score = finish_score("raw", clamp=True, digits=4)
    decided = scored.select(
        gating.stream_gate(stream_score, gating.stream_retries()).alias("stream_decision"),
        gating.consumer_gate(consumer_score, gating.consumer_quality_attempt()).alias("consumer_decision"))
    return decided.groupBy("stream_decision", "consumer_decision").agg(F.count("*").alias("messages"))


GATE_AGREEMENT_SQL = _ANSWER_VECTORS + f"""
, decided AS (
  SELECT CASE WHEN {q.finish('raw', clamp=False)} >= 0.6 THEN 'validated'
              WHEN coalesce({q.jnum('reintentos')}, 0) + 1 < 2 THEN 'retry' ELSE 'dropped' END AS stream_decision,
         CASE WHEN {q.finish('raw')} >= 0.6 THEN 'validated'
              WHEN CAST(coalesce({q.jnum('intento')}, 1) AS INTEGER) < 2 THEN 'retry' ELSE 'rejected' END AS consumer_decision
  FROM raws)
SELECT stream_decision, consumer_decision, count(*) AS messages FROM decided GROUP BY ALL"""


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of the scoring stage, one count per message."""
    gated = gating.quality_gate(scored_answers(spark, data_dir))
    s = F.col("status")
    return (gated.agg(F.count("*").alias("processed"),
                      F.count_if(s == gating.VALIDATED).alias("validated"),
                      F.count_if(s == gating.RETRY).alias("retried"),
                      F.count_if(s == gating.REJECTED).alias("rejected"))
            .withColumn("validation_percent", percent("validated", "processed")))


VALIDATION_METRICS_SQL = _ANSWER_VECTORS + f"""
, gated AS (
  SELECT CASE WHEN {q.finish('raw')} >= 0.6 THEN 'validated'
              WHEN CAST(coalesce({q.jnum('intento')}, 1) AS INTEGER) < 2 THEN 'retry' ELSE 'rejected' END AS status
  FROM raws)
SELECT count(*) AS processed, count(*) FILTER (WHERE status = 'validated') AS validated,
       count(*) FILTER (WHERE status = 'retry') AS retried,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       coalesce(round(100.0 * count(*) FILTER (WHERE status = 'validated') / nullif(count(*), 0), 2), 0.0)
         AS validation_percent
FROM gated"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rate at thresholds 0.40, 0.45, ..., 0.80."""
    return sweep(scored_answers(spark, data_dir))


THRESHOLD_SWEEP_SQL = _ANSWER_VECTORS + f"""
, scores AS (SELECT {q.finish('raw')} AS score FROM raws),
ts AS (SELECT round(0.40 + 0.05 * i, 2) AS threshold FROM range(9) t(i))
SELECT threshold, (SELECT count(*) FROM scores) AS messages,
       (SELECT count(*) FROM scores WHERE score >= threshold) AS validated,
       coalesce(round(100.0 * (SELECT count(*) FROM scores WHERE score >= threshold)
                / nullif((SELECT count(*) FROM scores), 0), 2), 0.0) AS percent
FROM ts"""


def validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return readable(decoded_topics(spark, data_dir, [VALIDATED]))


def quality_split(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """High and low branches of validated-result messages at the threshold."""
    return gating.quality_split(validated_messages(spark, data_dir), threshold)


_VALIDATED = f"""
WITH {q.MESSAGES},
val AS (SELECT msg_id, j FROM msgs WHERE topic = '{VALIDATED}' AND j IS NOT NULL)"""

QUALITY_SPLIT_SQL = _VALIDATED + f"""
, s AS (SELECT msg_id, CASE WHEN {q.jtype('score')} IS NULL THEN 0.0 ELSE {q.jnum('score')} END AS score FROM val)
SELECT msg_id, CASE WHEN score >= 0.6 THEN 'high' ELSE 'low' END AS branch, score FROM s"""


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                 limit: int = gating.DEFAULT_QUALITY_LIMIT) -> DataFrame:
    """Consumer gate of validated-result messages: validated, retry or rejected."""
    msgs = validated_messages(spark, data_dir).withColumn(
        "_s", F.coalesce(F.col("score"), F.lit(0.0)))
    return gating.quality_gate(msgs, "_s", threshold, limit).select("msg_id", "status", "next_attempt")


QUALITY_GATE_SQL = _VALIDATED + f"""
, g AS (SELECT msg_id, coalesce({q.jnum('score')}, 0.0) AS s,
               CAST(coalesce({q.jnum('intento')}, 1) AS INTEGER) AS qa FROM val)
SELECT msg_id, CASE WHEN s >= 0.6 THEN 'validated' WHEN qa < 2 THEN 'retry' ELSE 'rejected' END AS status,
       CASE WHEN s < 0.6 AND qa < 2 THEN qa + 1 END AS next_attempt
FROM g"""


def retry_reasons(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Low-score reason tags of validated-result messages below the threshold."""
    msgs = validated_messages(spark, data_dir).filter(F.col("score") < threshold)
    return msgs.select("msg_id", retry_reason(F.col("score")).alias("reason"))


RETRY_REASONS_SQL = _VALIDATED + f"""
SELECT msg_id, 'score_bajo_' || printf('%.4f', floor({q.jnum('score')} * 10000 + 0.5) / 10000) AS reason
FROM val WHERE {q.jnum('score')} < 0.6"""


def low_score_retries(spark: SparkSession, data_dir: str, now=None,
                      limit: int = gating.DEFAULT_QUALITY_LIMIT) -> DataFrame:
    """Stream-job retries of requests still within the retry budget."""
    requests = readable(decoded_topics(spark, data_dir, [REQUESTS]))
    marked = requests.filter(~is_absent(F.col("k_reintentos")))
    return gating.mark_low_score_retries(marked, run_time(now), limit)


LOW_SCORE_RETRIES_SQL = f"""
WITH {q.MESSAGES},
r AS (SELECT msg_id, CAST(coalesce({q.jnum('reintentos')}, 0) AS INTEGER) AS retries
      FROM msgs WHERE topic = '{REQUESTS}' AND j IS NOT NULL AND {q.jtype('reintentos')} IS NOT NULL)
SELECT msg_id, retries + 1 AS retries_after, 'score_bajo' AS reason FROM r WHERE retries + 1 < 2"""
