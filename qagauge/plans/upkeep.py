"""Jobs that look after stored answers: new scores, copies in line, agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as m
from ..operators import upkeep as u
from ..session import run_dir
from ..sources.tables import write_snapshot
from ..sources.topics import ANSWERS, REQUESTS, TopicLog
from . import sql_parts as q
from .common import decoded_topics, run_time, table


def rescore_store(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Score every stored answer anew and ask again for those that no longer pass.

    Writes the re-scored store and publishes one fresh request for each answer to redo
    to ``topic_log`` beside it.
    """
    target, store = output or run_dir(spark, "rescored"), table(spark, data_dir, "answer_store")
    scored = u.rescore(store, table(spark, data_dir, "text_vectors"))
    saved = spark.read.parquet(write_snapshot(scored, f"{target}/scored"))
    write_snapshot(saved.withColumn("score", F.coalesce("new_score", "score")).select(store.columns), f"{target}/answer_store")
    request = F.to_json(F.struct(
        F.col("question").alias("pregunta"), F.col("reference_answer").alias("respuesta_original"),
        (F.unix_micros(F.lit(run_time(now)).cast("timestamp")) / 1e6).alias("timestamp"), F.lit(0).alias("intentos")))
    TopicLog(f"{target}/topic_log")(saved.filter(F.col("decision") == u.REDO).select(
        F.col("id").alias("msg_id"), F.lit(REQUESTS).alias("topic"), request.alias("value")), "redo")
    return saved.select("id", F.col("score").alias("old_score"), "new_score", "decision")


RESCORE_STORE_SQL = f"""
WITH r AS (
  SELECT s.id, s.score AS old_score, {q.cosine('a.vector', 'b.vector')} AS raw
  FROM answer_store s
  LEFT JOIN text_vectors a ON a.text_md5 = md5(s.reference_answer) AND s.reference_answer <> ''
  LEFT JOIN text_vectors b ON b.text_md5 = md5(s.generated_answer) AND s.generated_answer <> ''),
n AS (SELECT id, old_score, CASE WHEN NOT isnan(raw) THEN {q.finish('raw')} END AS new_score FROM r)
SELECT *, CASE WHEN new_score IS NULL THEN 'unscored' WHEN new_score >= 0.6 THEN 'keep' ELSE 'redo' END AS decision FROM n"""


def reconcile_stores(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Compare registry and cache with the answer store and write both corrected."""
    target = output or run_dir(spark, "reconciled")
    registry, cache = table(spark, data_dir, "question_registry"), table(spark, data_dir, "cache_entries")
    compared = spark.read.parquet(write_snapshot(
        u.compare_copies(table(spark, data_dir, "answer_store"), registry, cache), f"{target}/compared"))
    write_snapshot(u.correct_registry(registry, compared, run_time(now)), f"{target}/question_registry.parquet")
    write_snapshot(u.correct_cache(cache, compared), f"{target}/cache_entries.parquet")
    return compared.select("key_md5", "question", "registry_state", "cache_state")


def _state(present: str, answer: str) -> str:
    return (f"CASE WHEN {present} IS NULL THEN 'absent' WHEN s.key IS NULL THEN 'extra' "
            f"WHEN {answer} IS NOT DISTINCT FROM s.answer THEN 'same' ELSE 'stale' END")


RECONCILE_STORES_SQL = f"""
WITH s AS (SELECT md5(question) AS key, question, arg_max(generated_answer, id) AS answer FROM answer_store GROUP BY question),
r AS (SELECT md5(question_text) AS key, question_text, max(id) AS id, arg_max({{'a': generated_answer}}, id).a AS answer
      FROM question_registry GROUP BY question_text),
j AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM cache_entries),
c AS (SELECT key_md5 AS key, arg_max({{'a': {q.jstr('respuesta_llm')}}}, (counter, value)).a AS answer FROM j GROUP BY 1),
k AS (SELECT key FROM s UNION SELECT key FROM r UNION SELECT key FROM c)
SELECT k.key AS key_md5, coalesce(s.question, r.question_text) AS question, {_state('r.key', 'r.answer')} AS registry_state,
       {_state('c.key', 'c.answer')} AS cache_state
FROM k LEFT JOIN s USING (key) LEFT JOIN r USING (key) LEFT JOIN c USING (key)"""


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the different answers to each question agree."""
    answers = m.requests_with_question(decoded_topics(spark, data_dir, [ANSWERS])).filter(F.col("generated_answer") != "")
    return u.agreement(answers.select("question", F.col("generated_answer").alias("answer")),
                       table(spark, data_dir, "text_vectors"))


ANSWER_CONSISTENCY_SQL = f"""
WITH {q.MESSAGES},
a AS (SELECT DISTINCT {q.jstr('pregunta')} AS question, {q.jstr('respuesta_llm')} AS answer FROM msgs
      WHERE topic = '{ANSWERS}' AND {q.jstr('pregunta')} IS NOT NULL AND {q.jstr('respuesta_llm')} <> ''),
v AS (SELECT a.*, vector FROM a JOIN text_vectors t ON t.text_md5 = md5(answer)
      WHERE {q.cosine('vector', 'vector')} BETWEEN 0.5 AND 1.5)
SELECT x.question, (SELECT count(*) FROM v WHERE v.question = x.question) AS answers,
       avg({q.cosine('x.vector', 'y.vector')}) AS agreement
FROM v x JOIN v y ON x.question = y.question AND x.answer < y.answer GROUP BY x.question"""
