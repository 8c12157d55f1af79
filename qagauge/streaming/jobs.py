"""The stage jobs as Structured Streaming queries.

Every job reads topic-log rows as a stream, and in ``foreachBatch`` applies
the batch operators of :mod:`qagauge.operators` to the micro-batch, writes
the batch's outputs once and commits them (:class:`BatchCommits`).  Static
inputs (stored vectors, the model-call log) are joined stream-static.

``source`` is a folder of topic-log files or a stream of topic-log rows, such as
:func:`qagauge.sources.topics.kafka_topic_stream`; ``files_per_batch`` caps the
files read per micro-batch.  Messages for other stages are committed as outputs
named ``messages`` and handed to ``publish`` (a ``TopicLog`` or ``KafkaTopics`` of
:mod:`qagauge.sources.topics`) when one is given.  They carry the generator's and
the quality attempt, so a request's budget holds however often it goes round.

The stores are kept as what changed: each micro-batch writes its own questions
only.  :func:`save_store` and :func:`save_registry` fold the changes into a complete
new snapshot; readers start from the newest one and merge what came after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json_fields import counter, parse_sql
from ..functions.scores import DEFAULT_THRESHOLD, LOW_SCORE_REASON
from ..operators import gating, generation, retry, scoring
from ..operators.messages import (dead_letters, decode, generation_attempt, quality_attempt, readable,
                                  requests_with_question)
from ..operators.store import (add_counts, count_requests, fold_latest, latest_per_question, merge_latest,
                               split_known, store_schema_check)
from ..sources.topics import ANSWERS, ERROR_TOPICS, REQUESTS, UNANSWERED, VALIDATED, topic_stream
from .commits import BatchCommits

# Trigger of long-running jobs: a micro-batch, and so a checkpoint, every 10 s.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}

# The publishing stages; a stage's place here is part of the ids of its messages.
STAGES = ("generate", "quality", "gate", "retry", "route", "admit", "once")

# Takes (msg_id, topic, value) rows, a name for the batch and the stage's number.
Publisher = Callable[[DataFrame, str, int], None]
Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def topic_rows(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    return topic_stream(spark, source, files_per_batch) if isinstance(source, str) else source


def topic_messages(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None, *topics: str) -> DataFrame:
    return decode(topic_rows(spark, source, files_per_batch).filter(F.col("topic").isin(*topics)))


def _dropped(rows: DataFrame, reason: F.Column) -> DataFrame:
    return rows.select("msg_id", "topic", reason.alias("reason"))


def start_stage(stream: DataFrame, process: Callable, out: str, checkpoint: str, trigger: dict | None,
           publish: Publisher | None = None, stage: str = "", output_mode: str = "append") -> StreamingQuery:
    """Run ``process(batch, save)`` once for each micro-batch with rows, then publish.

    ``save(frame, name)`` writes an output of the batch and returns it as read back.
    """
    spark = stream.sparkSession
    commits = BatchCommits(spark, out)

    def run(batch: DataFrame, batch_id: int) -> None:
        if not commits.committed(batch_id):
            if batch.isEmpty():
                return
            attempt = commits.begin(batch_id)

            def save(frame: DataFrame, name: str) -> DataFrame:
                return spark.read.schema(frame.schema).parquet(commits.write(frame, name, attempt))

            process(batch, save)
            commits.commit(batch_id, attempt)
        if publish:
            commits.publish(batch_id, publish, stage, STAGES.index(stage))

    return (stream.writeStream.outputMode(output_mode).foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def _epoch(ts: F.Column) -> F.Column:
    return F.unix_micros(ts) / F.lit(1e6)


def _iso(ts: F.Column) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def message(topic: str, *fields: F.Column) -> list:
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return ["msg_id", F.lit(topic).alias("topic"), value.alias("value")]


PAIR = (("question", "pregunta"), ("reference_answer", "respuesta_original"))
ANSWERED = (*PAIR, ("generated_answer", "respuesta_llm"), ("score", "score"),
            ("intentos_realizados", "intentos_realizados"))


def named(columns) -> list[F.Column]:
    return [F.col(column).alias(key) for column, key in columns]


# ---------------------------------------------------------------- counters

def running_metrics(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Messages per stage (topic) and status (ok or unreadable), kept current.

    The counts live in the query's state store, so a restart from the
    checkpoint continues them without counting a message twice.
    """
    status = F.when(F.col("parsed"), "ok").otherwise("unreadable")
    counts = (topic_rows(spark, source, files_per_batch).selectExpr("topic AS stage", parse_sql())
              .select("stage", status.alias("status"))
              .groupBy("stage", "status").agg(F.count("*").alias("messages")))
    return start_stage(counts, lambda batch, save: save(batch, "counts"), out, checkpoint, trigger,
                  output_mode="complete")


def running_metrics_result(spark: SparkSession, out: str) -> DataFrame:
    latest = BatchCommits(spark, out).latest("counts")
    schema = "stage STRING, status STRING, messages BIGINT"
    return spark.read.schema(schema).parquet(latest) if latest else spark.createDataFrame([], schema)


# ------------------------------------------------------------ quality jobs

QUALITY_RESULT_SCHEMA = "msg_id BIGINT, score DOUBLE, route STRING, retries_after INT"


def quality_stream(spark: SparkSession, source: str | DataFrame, vectors: DataFrame, out: str, checkpoint: str,
                   threshold: float = DEFAULT_THRESHOLD, limit: int = gating.DEFAULT_QUALITY_LIMIT,
                   clock: Clock = utc_now, trigger: dict | None = None, files_per_batch: int | None = None,
                   publish: Publisher | None = None) -> StreamingQuery:
    """Stream-job quality path over the generated-answer topic.

    Each message is scored once (vector cosine, rounded, not clamped; any
    failure 0.0).  Scores at or above the threshold are published to the
    validated topic with ``score`` and ``timestamp_score``; lower ones within
    the retry budget go back to the request topic with ``reintentos``,
    ``timestamp_reintento`` and ``motivo_reintento``; the rest are dropped.
    Unreadable messages are dead-lettered.
    """
    def process(batch: DataFrame, save) -> None:
        stamp = _iso(F.lit(clock()).cast("timestamp"))
        retries = gating.stream_retries()
        routed = scoring.vector_scores(readable(batch), vectors, clamp=False, digits=4).withColumns({
            "route": gating.stream_gate(F.col("score"), retries, threshold, limit),
            "_retries": retries,
        }).withColumn("retries_after", counter(F.when(F.col("route") == gating.VALIDATED, F.col("_retries"))
                                              .otherwise(F.col("_retries") + 1)))
        saved = save(routed.select(
            "msg_id", "score", "route", "retries_after", "question", "reference_answer",
            "generated_answer", "event_time", "intentos_realizados"), "results")
        base = [*named(ANSWERED), _epoch(F.col("event_time")).alias("timestamp")]
        validated = saved.filter(F.col("route") == gating.VALIDATED).select(
            *message(VALIDATED, *base, stamp.alias("timestamp_score")))
        retried = saved.filter(F.col("route") == gating.RETRY).select(
            *message(REQUESTS, *base, F.col("intentos_realizados").alias("intentos"),
                      F.col("retries_after").alias("reintentos"), stamp.alias("timestamp_reintento"),
                      F.lit(LOW_SCORE_REASON).alias("motivo_reintento")))
        save(validated.unionByName(retried), "messages")
        save(dead_letters(batch, require_question=False), "dead_letters")

    return start_stage(topic_messages(spark, source, files_per_batch, ANSWERS), process, out, checkpoint, trigger,
                  publish, "quality")


GATE_RESULT_SCHEMA = "msg_id BIGINT, score DOUBLE, status STRING, next_attempt INT, retry_reason STRING"


def score_gate_stream(spark: SparkSession, source: str | DataFrame, vectors: DataFrame, out: str, checkpoint: str,
                      threshold: float = DEFAULT_THRESHOLD, limit: int = gating.DEFAULT_QUALITY_LIMIT,
                      trigger: dict | None = None, files_per_batch: int | None = None,
                      publish: Publisher | None = None, max_attempts: int | None = None) -> StreamingQuery:
    """Scoring-consumer path: score (clamped, rounded), then validate,
    re-queue without the generated answer, or reject to the dead letters.

    With ``max_attempts``, a low answer of the last generator call allowed is
    ``exhausted`` and dead-lettered instead of re-queued.
    """
    def process(batch: DataFrame, save) -> None:
        scored = scoring.vector_scores(readable(batch), vectors, clamp=True, digits=4)
        gated = gating.quality_gate(scored, "score", threshold, limit, with_reason=True)
        if max_attempts is not None:
            spent = (F.col("status") == gating.RETRY) & (F.col("intentos_realizados") >= max_attempts)
            gated = gated.withColumn("status", F.when(spent, gating.EXHAUSTED).otherwise(F.col("status")))
        saved = save(gated.select(
            "msg_id", "topic", "score", "status", "next_attempt", "retry_reason", "question",
            "reference_answer", "generated_answer", "intentos_realizados"), "results")
        validated = saved.filter(F.col("status") == gating.VALIDATED).select(*message(VALIDATED, *named(ANSWERED)))
        retried = saved.filter(F.col("status") == gating.RETRY).select(
            *message(REQUESTS, *named(PAIR), F.col("next_attempt").alias("intento"),
                      F.col("intentos_realizados").alias("intentos"),
                      F.col("next_attempt").alias("intentos_calidad"),
                      F.col("retry_reason").alias("motivo_reintento")))
        save(validated.unionByName(retried), "messages")
        rejected = saved.filter(F.col("status").isin(gating.REJECTED, gating.EXHAUSTED)).select(
            "msg_id", "topic", F.col("status").alias("reason"))
        save(dead_letters(batch, require_question=False).unionByName(rejected), "dead_letters")

    return start_stage(topic_messages(spark, source, files_per_batch, ANSWERS), process, out, checkpoint, trigger,
                  publish, "gate")


# ------------------------------------------------------------ error retries

SCHEDULE_SCHEMA = ("msg_id BIGINT, source_topic STRING, attempt INT, action STRING, next_attempt INT, "
                   "due_at TIMESTAMP, question STRING, reference_answer STRING, quality_attempt INT")


def error_retry_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                       limit: int = retry.DEFAULT_ERROR_LIMIT, trigger: dict | None = None,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Error retrier over both generation-error topics, without sleeping.

    Each micro-batch adds its messages to the schedule: discarded at the attempt
    limit, else re-queued at ``event_time + delay``.  :func:`release_retries`,
    run by the clock, publishes what has come due, with or without new errors.
    """
    def process(batch: DataFrame, save) -> None:
        errors = readable(batch).withColumn("quality_attempt", quality_attempt())
        saved = save(retry.error_schedule(errors, limit).select(
            "msg_id", F.col("topic").alias("source_topic"), "attempt", "action", "next_attempt", "due_at",
            "question", "reference_answer", "quality_attempt"), "schedule")
        save(retry.retry_counts(saved), "counts")
        spent = _dropped(saved.filter(F.col("action") == retry.DISCARD).withColumnRenamed("source_topic", "topic"),
                         F.lit(gating.EXHAUSTED))
        save(dead_letters(batch, require_question=False).unionByName(spent), "dead_letters")

    return start_stage(topic_messages(spark, source, files_per_batch, *ERROR_TOPICS), process, out, checkpoint, trigger)


RETRY_SCHEMA = ("msg_id BIGINT, question STRING, reference_answer STRING, next_attempt INT, due_at TIMESTAMP, "
                "quality_attempt INT")


def release_retries(spark: SparkSession, schedule: str | DataFrame, log: str, publish: Publisher | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Publish the scheduled retries that are due, each once.

    ``schedule`` is the ``out`` folder of :func:`error_retry_stream`: a run reads the
    retries still waiting after the last run and the batches scheduled since.  Given
    as rows, the schedule is compared with all retries released before.  ``log`` is
    the folder of the release log, the same for every run; run one release at a time.
    A run that was lost before it published is completed by the next one.  Returns the
    retries released by this run.
    """
    commits = BatchCommits(spark, log)
    run = len(commits.batches())
    if publish and run:
        commits.publish(run - 1, publish, "retry", STAGES.index("retry"))
    now = now or utc_now()
    attempt = commits.begin(run)

    def save(frame: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(frame.schema).parquet(commits.write(frame, name, attempt))

    columns = [field.split()[0] for field in RETRY_SCHEMA.split(", ")]
    if isinstance(schedule, str):
        scheduled = BatchCommits(spark, schedule)
        batches = scheduled.batches()
        pending = scheduled.read("schedule", SCHEDULE_SCHEMA, after=commits.last_note()).filter(
            F.col("action") == retry.REQUEUE).select(columns)
        waiting = commits.latest("waiting")
        if waiting:
            pending = pending.unionByName(spark.read.schema(RETRY_SCHEMA).parquet(waiting))
        due = retry.release_due(pending, now)
        save(pending.filter(F.col("due_at") > F.lit(now).cast("timestamp")), "waiting")
        commits.note(attempt, batches[-1] if batches else "")
    else:
        due = retry.release_due(schedule.filter(F.col("action") == retry.REQUEUE), now,
                                commits.read("released", "msg_id BIGINT"))
    released = save(due.select(columns), "released")
    save(released.select(*message(
        REQUESTS, *named(PAIR), F.col("next_attempt").alias("intento"),
        _iso(F.lit(now).cast("timestamp")).alias("timestamp"),
        F.col("quality_attempt").alias("intentos_calidad"))), "messages")
    commits.commit(run, attempt)
    if publish:
        commits.publish(run, publish, "retry", STAGES.index("retry"))
    return released


def next_release(spark: SparkSession, log: str) -> dt.datetime | None:
    """When the first of the retries still waiting comes due, if any does."""
    waiting = BatchCommits(spark, log).latest("waiting")
    if not waiting:
        return None
    first = spark.read.schema(RETRY_SCHEMA).parquet(waiting).agg(F.unix_micros(F.min("due_at"))).first()[0]
    return None if first is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=first)


# ----------------------------------------------------------------- upserts

LATEST_SCHEMA = ("question STRING, _first_seq BIGINT, _first_ref STRING, _last_seq BIGINT, "
                 "_last STRUCT<generated_answer: STRING, score: DOUBLE, attempts: INT>, _at TIMESTAMP")


def upsert_validated_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                            clock: Clock = utc_now, trigger: dict | None = None,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Apply validated results to the answer store as keyed upserts.

    Each micro-batch writes one row for each question of its well-formed
    messages; :func:`current_store` merges them into the store.  Bad messages
    are dead-lettered with a reason; saved and error counts are kept per batch.
    A replayed batch finds its commit and changes nothing.
    """
    def process(batch: DataFrame, save) -> None:
        checked = save(store_schema_check(batch, integer_attempts=False).select(
            "msg_id", "topic", "ok", "reason", "question", "reference_answer", "generated_answer",
            "score", "attempts"), "checked")
        save(latest_per_question(checked.filter(F.col("ok")))
             .withColumn("_at", F.lit(clock()).cast("timestamp")), "latest")
        save(checked.filter(~F.col("ok")).select("msg_id", "topic", "reason"), "dead_letters")
        save(checked.agg(F.count_if(F.col("ok")).alias("saved"), F.count_if(~F.col("ok")).alias("errors")), "counts")

    return start_stage(topic_messages(spark, source, files_per_batch, VALIDATED), process, out, checkpoint, trigger)


def _base(commits: BatchCommits, name: str, start: DataFrame) -> tuple[DataFrame, str]:
    """The table to merge changes into, and the last batch it holds already."""
    last, path = commits.snapshot(name)
    return (commits.spark.read.parquet(path) if path else start), last


def current_store(spark: SparkSession, out: str, store: DataFrame) -> DataFrame:
    """The store with all committed upserts; ``updated`` marks their questions."""
    commits = BatchCommits(spark, out)
    base, last = _base(commits, "answer_store", store)
    return merge_latest(base, fold_latest(commits.read("latest", LATEST_SCHEMA, after=last)), F.col("_at"))


def save_store(spark: SparkSession, out: str, store: DataFrame) -> str:
    """Write the current store as a complete new snapshot and return its path."""
    return BatchCommits(spark, out).save_snapshot("answer_store", lambda: current_store(spark, out, store))


def stored_answers(spark: SparkSession, out: str, store: DataFrame) -> DataFrame:
    """question, answer and score as stored now, one row per question: the last
    committed upsert, else the stored row with the greatest id."""
    commits = BatchCommits(spark, out)
    base, last = _base(commits, "answer_store", store)
    changes = commits.read("latest", LATEST_SCHEMA, after=last)
    rows = base.select("question", "generated_answer", "score", F.lit(0).alias("_age"), F.col("id").alias("_seq")).unionByName(
        changes.select("question", "_last.generated_answer", "_last.score", F.lit(1).alias("_age"),
                       F.col("_last_seq").alias("_seq")))
    return rows.groupBy("question").agg(
        F.max_by(F.struct("generated_answer", "score"), F.struct("_age", "_seq")).alias("_kept")).select(
        "question", F.col("_kept.generated_answer").alias("answer"), F.col("_kept.score").alias("score"))


# ------------------------------------------------------ generation, routing

GENERATION_RESULT_SCHEMA = "msg_id BIGINT, attempt INT, outcome STRING, topic STRING, generated_answer STRING"


def generate_answers_stream(spark: SparkSession, source: str | DataFrame, model: DataFrame | Callable, out: str,
                            checkpoint: str, clock: Clock = utc_now, trigger: dict | None = None,
                            files_per_batch: int | None = None, publish: Publisher | None = None,
                            topics: tuple[str, ...] = (REQUESTS,)) -> StreamingQuery:
    """Generation stage over the request topic.

    ``model`` is the log of recorded calls, looked up by (question, attempt), or
    a generate step such as :func:`~qagauge.operators.generation.live_outcomes`.
    Each readable request gets its outcome once; it is committed before its
    answer or error message is published.  Unreadable requests and those that got
    no usable answer are dead-lettered.  Behind a router, ``topics`` has the one it
    sends unanswered requests to.
    """
    generate = model if callable(model) else lambda requests: generation.recorded_outcomes(requests, model)

    def process(batch: DataFrame, save) -> None:
        requests = requests_with_question(batch).select(
            "msg_id", "question", "reference_answer", generation_attempt().alias("attempt"),
            quality_attempt().alias("quality_attempt"))
        saved = save(generate(requests).select(
            "msg_id", "attempt", "outcome", generation.outcome_topic().alias("topic"),
            F.when(F.col("outcome") == generation.SUCCESS, F.col("response_text")).alias("generated_answer"),
            "question", "reference_answer", "error_message", "quality_attempt"), "results")
        save(generation.routed_messages(saved, clock()), "messages")
        lost = saved.filter(F.col("topic").isNull()).withColumn("topic", F.lit(topics[0]))
        save(dead_letters(batch).unionByName(_dropped(lost, F.concat(F.lit("no_answer_"), "outcome"))), "dead_letters")

    return start_stage(topic_messages(spark, source, files_per_batch, *topics), process, out, checkpoint, trigger,
                  publish, "generate")


ROUTE_RESULT_SCHEMA = "msg_id BIGINT, question STRING, known BOOLEAN"
HITS_SCHEMA = "_q STRING, _hits BIGINT, _at TIMESTAMP"


def route_requests_stream(spark: SparkSession, source: str | DataFrame, store: DataFrame | Callable[[], DataFrame],
                          out: str, checkpoint: str, clock: Clock = utc_now, trigger: dict | None = None,
                          files_per_batch: int | None = None, publish: Publisher | None = None) -> StreamingQuery:
    """Request routing: known questions count in the registry, new ones go on.

    Each micro-batch splits its readable requests by the answer store, writes
    how often each known question was asked (:func:`current_registry` adds it
    up), sends the others on to generation under a topic of their own and
    dead-letters the rest.  Given as a function, the store is read anew for
    each batch, so an answer stored meanwhile is not paid for again.
    """
    def process(batch: DataFrame, save) -> None:
        routed = split_known(requests_with_question(batch), store() if callable(store) else store)
        saved = save(routed.select("msg_id", "question", "payload", "known"), "results")
        save(count_requests(saved.filter(F.col("known")), clock()), "hits")
        save(saved.filter(~F.col("known")).select("msg_id", F.lit(UNANSWERED).alias("topic"),
                                                  F.col("payload").alias("value")), "messages")
        save(dead_letters(batch), "dead_letters")

    return start_stage(topic_messages(spark, source, files_per_batch, REQUESTS), process, out, checkpoint, trigger,
                  publish, "route")


def current_registry(spark: SparkSession, out: str, registry: DataFrame) -> DataFrame:
    """The registry with the requests of all committed batches counted in."""
    commits = BatchCommits(spark, out)
    base, last = _base(commits, "question_registry", registry)
    hits = commits.read("hits", HITS_SCHEMA, after=last).groupBy("_q").agg(
        F.sum("_hits").alias("_hits"), F.max("_at").alias("_at"))
    return add_counts(base, hits).select(*registry.columns)


def save_registry(spark: SparkSession, out: str, registry: DataFrame) -> str:
    """Write the current registry as a complete new snapshot and return its path."""
    return BatchCommits(spark, out).save_snapshot("question_registry", lambda: current_registry(spark, out, registry))
