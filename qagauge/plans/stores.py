"""Store, registry, cache and report jobs.

The answer store and the result log are Parquet snapshots; jobs that change
them write a complete new snapshot below the session's working folder and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scores import score_band, similarity_level
from ..operators import cache as c
from ..operators import messages as m
from ..operators import reports as r
from ..operators import store as s
from ..session import run_dir
from ..sources.tables import read_snapshot, write_snapshot
from ..sources.topics import REQUESTS, VALIDATED, write_topic_files
from . import sql_parts as q
from .common import decoded_topics, run_time, table


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min and max score of the answer store."""
    return r.score_summary(table(spark, data_dir, "answer_store"))


SCORE_SUMMARY_SQL = """
SELECT count(*) AS total, CAST(round(avg(CAST(score AS DECIMAL(38, 18))), 4) AS DOUBLE) AS mean_score,
       CAST(round(CAST(min(score) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS min_score,
       CAST(round(CAST(max(score) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS max_score
FROM answer_store"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percent of the answer store per report band."""
    return r.score_distribution(table(spark, data_dir, "answer_store"))


SCORE_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT {q.BAND.format(s='score')} AS band,
             CASE WHEN score >= 0.7 THEN 1 WHEN score >= 0.6 THEN 2 WHEN score >= 0.5 THEN 3 ELSE 4 END AS band_rank
           FROM answer_store)
SELECT band, band_rank, count(*) AS rows,
       CAST(round(CAST(count(*) AS DECIMAL(20, 0)) * 100 / (SELECT count(*) FROM answer_store), 2) AS DOUBLE)
         AS percent
FROM b GROUP BY band, band_rank"""


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report band and similarity level of every stored answer."""
    return table(spark, data_dir, "answer_store").select(
        "id", score_band("score").alias("band"), similarity_level("score").alias("level"))


SCORE_BANDS_SQL = f"""
SELECT id, {q.BAND.format(s='score')} AS band, {q.LEVEL.format(s='score')} AS level FROM answer_store"""


def latest_results(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The newest stored answers."""
    return s.latest_results(table(spark, data_dir, "answer_store"), n)


LATEST_RESULTS_SQL = """
SELECT id, left(question, 70) AS question_start, CAST(round(CAST(score AS DECIMAL(38, 18)), 4) AS DOUBLE) AS score,
       created_at
FROM answer_store ORDER BY created_at DESC, id DESC LIMIT 5"""


def list_results(spark: SparkSession, data_dir: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of the result log, newest id first."""
    return s.list_results(table(spark, data_dir, "qa_results"), limit, offset)


LIST_RESULTS_SQL = """
SELECT id, question, reference_answer, generated_answer, similarity_score, level, created_at
FROM qa_results ORDER BY id DESC LIMIT 20"""


def get_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-log rows for the store's ids, with ``found`` for each id."""
    return s.get_results(table(spark, data_dir, "qa_results"), table(spark, data_dir, "answer_store"))


GET_RESULTS_SQL = """
SELECT i.id, r.id IS NOT NULL AS found, r.question, r.generated_answer, r.similarity_score, r.level
FROM (SELECT DISTINCT id FROM answer_store) i LEFT JOIN qa_results r ON r.id = i.id"""


def append_results(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Append the store's scored pairs to the result log, in store id order.

    Only the new rows are written; the result reads them together with the log.
    """
    rows = table(spark, data_dir, "answer_store").select(
        "id", "question", "reference_answer", "generated_answer", F.col("score").alias("similarity_score"))
    log = table(spark, data_dir, "qa_results")
    path = write_snapshot(s.new_results(log, rows, run_time(now), order="id"),
                          f"{output or run_dir(spark, 'qa_results')}/qa_results")
    new = read_snapshot(spark, path, "qa_results")
    return log.select(new.columns).unionByName(new)


APPEND_RESULTS_SQL = f"""
SELECT id, question, reference_answer, generated_answer, similarity_score, level FROM qa_results
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM qa_results) + row_number() OVER (ORDER BY id) AS id,
       question, reference_answer, generated_answer, score AS similarity_score,
       {q.LEVEL.format(s='score')} AS level
FROM answer_store"""


def validated_stream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_topics(spark, data_dir, [VALIDATED])


def upsert_validated(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Upsert well-formed validated messages into a new answer-store snapshot."""
    good = s.strict_validated(validated_stream_rows(spark, data_dir))
    target = output or run_dir(spark, "answer_store")
    latest = spark.read.parquet(write_snapshot(s.latest_per_question(good), f"{target}/latest"))
    merged = s.merge_latest(table(spark, data_dir, "answer_store"), latest, run_time(now))
    path = write_snapshot(merged.drop("updated"), f"{target}/answer_store")
    return spark.read.parquet(path).select("id", "question", "reference_answer", "generated_answer",
                                           "score", "attempts")


_GOOD_VALIDATED = f"""
WITH {q.MESSAGES},
good AS (
  SELECT msg_id, {q.jstr('pregunta')} AS question, {q.jstr('respuesta_original')} AS reference_answer,
         {q.jstr('respuesta_llm')} AS generated_answer, {q.jnum('score')} AS score,
         {q.jint('intentos_realizados')} AS attempts
  FROM msgs WHERE topic = '{VALIDATED}' AND j IS NOT NULL AND {q.jtype('pregunta')} = 'VARCHAR'
    AND {q.jtype('respuesta_original')} = 'VARCHAR' AND {q.jtype('respuesta_llm')} = 'VARCHAR'
    AND {q.jnum('score')} IS NOT NULL AND {q.jint('intentos_realizados')} IS NOT NULL),
agg AS (
  SELECT question, min(msg_id) AS first_seq, arg_min(reference_answer, msg_id) AS first_ref,
         arg_max(generated_answer, msg_id) AS gen, arg_max(score, msg_id) AS sc, arg_max(attempts, msg_id) AS att
  FROM good GROUP BY question)"""

UPSERT_VALIDATED_SQL = _GOOD_VALIDATED + """
SELECT coalesce(s.id, (SELECT max(id) FROM answer_store)
                 + row_number() OVER (PARTITION BY s.id IS NULL ORDER BY a.first_seq, a.question)) AS id,
       coalesce(s.question, a.question) AS question, coalesce(s.reference_answer, a.first_ref) AS reference_answer,
       CASE WHEN a.question IS NOT NULL THEN a.gen ELSE s.generated_answer END AS generated_answer,
       CASE WHEN a.question IS NOT NULL THEN a.sc ELSE s.score END AS score,
       CASE WHEN a.question IS NOT NULL THEN a.att ELSE s.attempts END AS attempts
FROM answer_store s FULL OUTER JOIN agg a ON s.question = a.question"""


def request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request messages with a question, exactly as sent."""
    return m.requests_with_question(decoded_topics(spark, data_dir, [REQUESTS]))


def split_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request's question is already in the answer store."""
    return s.split_known(request_rows(spark, data_dir), table(spark, data_dir, "answer_store")).select(
        "msg_id", "known")


_REQS = f"""
WITH {q.MESSAGES},
r AS (SELECT msg_id, received_at, {q.jstr('pregunta')} AS question FROM msgs
      WHERE topic = '{REQUESTS}' AND j IS NOT NULL AND {q.jstr('pregunta')} IS NOT NULL)"""

SPLIT_KNOWN_SQL = _REQS + """
SELECT msg_id, question IN (SELECT question FROM answer_store) AS known FROM r"""


def bump_access_counts(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Add each question's request count to the registry's access counters."""
    bumped = s.bump_access_counts(table(spark, data_dir, "question_registry"),
                                  request_rows(spark, data_dir), run_time(now))
    path = write_snapshot(bumped.drop("bumped"), f"{output or run_dir(spark, 'registry')}/question_registry")
    snap = spark.read.parquet(path)
    old = table(spark, data_dir, "question_registry").select("id", F.col("access_count").alias("_old"))
    return snap.join(old, "id").select("id", "question_text", "access_count",
                                       (F.col("access_count") > F.col("_old")).alias("bumped"), "updated_at")


BUMP_ACCESS_COUNTS_SQL = _REQS + """,
c AS (SELECT question, count(*) AS n FROM r GROUP BY question)
SELECT g.id, g.question_text, CAST(g.access_count + coalesce(c.n, 0) AS INTEGER) AS access_count,
       coalesce(c.n, 0) > 0 AS bumped
FROM question_registry g LEFT JOIN c ON c.question = g.question_text"""


def route_requests(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Split requests into known and new ones and bump the known questions.

    Writes the updated registry, the new requests to publish to generation
    and the dead letters below one run folder; returns each readable
    request with its ``known`` flag.
    """
    decoded = decoded_topics(spark, data_dir, [REQUESTS])
    routed = s.split_known(m.requests_with_question(decoded), table(spark, data_dir, "answer_store"))
    target = output or run_dir(spark, "route_requests")
    saved = spark.read.parquet(write_snapshot(
        routed.select("msg_id", "question", "payload", "known"), f"{target}/routed"))
    registry = s.bump_access_counts(table(spark, data_dir, "question_registry"),
                                    saved.filter(F.col("known")), run_time(now))
    write_snapshot(registry.drop("bumped"), f"{target}/question_registry")
    write_topic_files(saved.filter(~F.col("known")).select(F.lit(REQUESTS).alias("topic"),
                                                           F.col("payload").alias("value")),
                      f"{target}/topics")
    m.dead_letters(decoded).write.parquet(f"{target}/dead_letters")
    return saved.select("msg_id", "question", "known")


ROUTE_REQUESTS_SQL = _REQS + """
SELECT msg_id, question, question IN (SELECT question FROM answer_store) AS known FROM r"""


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic summary of the request topic.

    Requests are counted per question first (a hot question collapses
    map-side), then joined once with the stored questions.
    """
    decoded = decoded_topics(spark, data_dir, [REQUESTS])
    failed = ~F.col("parsed") | F.col("question").isNull()
    per_question = decoded.groupBy(F.when(~failed, F.col("question")).alias("question")).agg(
        F.count("*").alias("_n"), F.count_if(failed).alias("_failed"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    routed = s.split_known(per_question, table(spark, data_dir, "answer_store"))
    agg = routed.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("_n"))), F.lit(0)).cast("long").alias("known"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("failed"))
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)
    return agg.select(
        "total", "known", (F.col("total") - F.col("known")).alias("new"), "failed",
        r.percent("known", "total").alias("known_percent"),
        r.percent(F.col("total") - F.col("known"), "total").alias("new_percent"),
        r.percent(F.col("total") - F.col("failed"), "total").alias("ok_percent"),
        F.when(span > 0, F.col("total") / span).alias("per_second"))


REQUEST_METRICS_SQL = f"""
WITH {q.MESSAGES},
r AS (SELECT received_at, {q.jstr('pregunta')} AS question, j IS NULL OR {q.jstr('pregunta')} IS NULL AS failed
      FROM msgs WHERE topic = '{REQUESTS}'),
k AS (SELECT *, NOT failed AND question IN (SELECT question FROM answer_store) AS known FROM r),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE known) AS known, count(*) FILTER (WHERE failed) AS failed,
             (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS span FROM k)
SELECT total, known, total - known AS new, failed,
  coalesce(CAST(round(CAST(known AS DECIMAL(20, 0)) * 100 / nullif(total, 0), 2) AS DOUBLE), 0.0) AS known_percent,
  coalesce(CAST(round(CAST(total - known AS DECIMAL(20, 0)) * 100 / nullif(total, 0), 2) AS DOUBLE), 0.0) AS new_percent,
  coalesce(CAST(round(CAST(total - failed AS DECIMAL(20, 0)) * 100 / nullif(total, 0), 2) AS DOUBLE), 0.0) AS ok_percent,
  CASE WHEN span > 0 THEN total / span END AS per_second
FROM a"""


def cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache hits of each request, with the counter after each hit."""
    return c.cache_lookup(request_rows(spark, data_dir), table(spark, data_dir, "cache_entries")).select(
        "msg_id", "hit", "generated_answer", "score", "counter_after")


CACHE_LOOKUP_SQL = _REQS + """,
k AS (SELECT r.msg_id, e.key_md5 IS NOT NULL AS hit, e.value, e.counter, md5(r.question) AS key
      FROM r LEFT JOIN cache_entries e ON e.key_md5 = md5(r.question))
SELECT msg_id, hit,
  CASE WHEN hit THEN json_extract_string(value, '$.respuesta_llm') END AS generated_answer,
  CASE WHEN hit THEN CAST(json_extract(value, '$.puntuacion_similitud') AS DOUBLE) END AS score,
  CASE WHEN hit THEN coalesce(counter, 1) + row_number() OVER (PARTITION BY key, hit ORDER BY msg_id) END
    AS counter_after
FROM k"""


def cache_put(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the store's answers into a new cache snapshot."""
    new = c.cache_put(table(spark, data_dir, "cache_entries"), table(spark, data_dir, "answer_store"))
    path = write_snapshot(new.select("key_md5", "value", "counter"),
                          f"{output or run_dir(spark, 'cache')}/cache_entries")
    snap = spark.read.parquet(path)
    parsed = c.parse_value()
    return snap.select("key_md5", parsed["respuesta_llm"].alias("generated_answer"),
                       parsed["puntuacion_similitud"].alias("score"), "counter")


CACHE_PUT_SQL = """
WITH p AS (SELECT md5(question) AS key_md5, arg_max(generated_answer, id) AS generated_answer,
                  arg_max(score, id) AS score FROM answer_store GROUP BY 1)
SELECT key_md5, generated_answer, score, CAST(1 AS BIGINT) AS counter FROM p
UNION ALL
SELECT key_md5, json_extract_string(value, '$.respuesta_llm') AS generated_answer,
       CAST(json_extract(value, '$.puntuacion_similitud') AS DOUBLE) AS score, counter
FROM cache_entries WHERE key_md5 NOT IN (SELECT key_md5 FROM p)"""


def cache_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held and hit rate of the cache over the request batch."""
    return c.cache_stats(request_rows(spark, data_dir), table(spark, data_dir, "cache_entries"))


CACHE_STATS_SQL = _REQS + """,
h AS (SELECT md5(question) IN (SELECT key_md5 FROM cache_entries) AS hit FROM r)
SELECT (SELECT count(DISTINCT key_md5) FROM cache_entries) AS keys, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE NOT hit) AS misses, count(*) AS total,
       coalesce(round(100.0 * count(*) FILTER (WHERE hit) / nullif(count(*), 0), 2), 0.0) AS hit_percent
FROM h"""


def hot_questions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most requested questions and their share of requests."""
    return r.hot_questions(request_rows(spark, data_dir), k)


HOT_QUESTIONS_SQL = _REQS + """,
c AS (SELECT question, count(*) AS requests FROM r GROUP BY question)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, encode(question)) AS INTEGER) AS rank, question,
       requests, requests / (SELECT count(*) FROM r) AS share
FROM c ORDER BY requests DESC, encode(question) LIMIT 10"""


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and estimated distinct questions per UTC day."""
    return r.approx_distinct_per_day(request_rows(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of validated scores."""
    scores = m.readable(validated_stream_rows(spark, data_dir)).filter(F.col("score").isNotNull())
    return r.approx_quantiles(scores)


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messages, mean score and share at or above the threshold."""
    scores = m.readable(validated_stream_rows(spark, data_dir)).filter(F.col("score").isNotNull())
    return r.daily_quality(scores)


DAILY_QUALITY_SQL = f"""
WITH {q.MESSAGES},
v AS (SELECT CAST(received_at AS DATE) AS day, {q.jnum('score')} AS score FROM msgs
      WHERE topic = '{VALIDATED}' AND j IS NOT NULL AND {q.jnum('score')} IS NOT NULL)
SELECT day, count(*) AS messages, CAST(round(avg(CAST(score AS DECIMAL(38, 18))), 4) AS DOUBLE) AS mean_score,
       CAST(round(CAST(count(*) FILTER (WHERE score >= 0.6) AS DECIMAL(20, 0)) * 100 / count(*), 2) AS DOUBLE)
         AS high_percent
FROM v GROUP BY day"""


def attempt_quality(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Does retrying help?  Validated results per number of generator calls
    made: messages, mean score and share at or above the threshold."""
    scored = m.readable(validated_stream_rows(spark, data_dir)).filter(
        F.col("score").isNotNull() & F.col("intentos_realizados").isNotNull())
    return (scored.groupBy(F.col("intentos_realizados").alias("attempts"))
            .agg(F.count("*").alias("messages"),
                 F.avg(F.col("score").cast("decimal(38,18)")).alias("_mean"),
                 F.count_if(F.col("score") >= threshold).alias("_high"))
            .select("attempts", "messages", F.round("_mean", 4).cast("double").alias("mean_score"),
                    r.percent("_high", "messages").alias("high_percent")))


ATTEMPT_QUALITY_SQL = f"""
WITH {q.MESSAGES},
v AS (SELECT {q.jint('intentos_realizados')} AS attempts, {q.jnum('score')} AS score FROM msgs
      WHERE topic = '{VALIDATED}' AND j IS NOT NULL)
SELECT attempts, count(*) AS messages, CAST(round(avg(CAST(score AS DECIMAL(38, 18))), 4) AS DOUBLE) AS mean_score,
       CAST(round(CAST(count(*) FILTER (WHERE score >= 0.6) AS DECIMAL(20, 0)) * 100 / count(*), 2) AS DOUBLE)
         AS high_percent
FROM v WHERE score IS NOT NULL AND attempts IS NOT NULL GROUP BY attempts"""
