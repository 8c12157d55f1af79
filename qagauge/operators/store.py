"""The answer store, the question registry and the result log.

Questions are identified by their exact text.  Upserts keep the first id and
reference answer of a question and take the last generated answer, score and
attempts by message order; a later lower score still wins.  Stores are
written as complete new snapshots, never over the snapshot being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import counter, is_absent, is_integer, is_null, is_number, is_string
from ..functions.scores import round_decimal, similarity_level
from .messages import kind_col
from .ordering import with_positions

STORE_FIELDS = ("pregunta", "respuesta_original", "respuesta_llm", "score", "intentos_realizados")
UNREADABLE, NULL_FIELD, BAD_NUMBER = "unreadable", "null_field", "bad_number"


def split_known(requests: DataFrame, store: DataFrame, question: str = "question",
                stored_question: str = "question") -> DataFrame:
    """Add ``known``: the request's question is in the store, exactly."""
    stored = store.select(F.col(stored_question).alias("_stored_q")).distinct() \
                  .withColumn("_known", F.lit(True))
    joined = requests.join(stored, requests[question] == stored["_stored_q"], "left")
    return joined.withColumn("known", F.coalesce(F.col("_known"), F.lit(False))) \
                 .drop("_stored_q", "_known")


def count_requests(requests: DataFrame, now, question: str = "question") -> DataFrame:
    """Requests of each question and when they were counted (a partial aggregate,
    so a hot question collapses map-side)."""
    return requests.groupBy(F.col(question).alias("_q")).agg(
        F.count("*").alias("_hits"), F.lit(now).cast("timestamp").alias("_at"))


def bump_access_counts(registry: DataFrame, requests: DataFrame, now,
                       question: str = "question") -> DataFrame:
    """Add one per request to each registry question's counter."""
    return add_counts(registry, count_requests(requests, now, question))


def add_counts(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """Add counts of :func:`count_requests` (one row per question) to the registry."""
    joined = registry.join(counts, registry["question_text"] == counts["_q"], "left")
    hits = F.coalesce(F.col("_hits"), F.lit(0))
    return (joined.withColumn("bumped", hits > 0)
            .withColumn("access_count", (F.col("access_count") + hits).cast("int"))
            .withColumn("updated_at", F.when(F.col("bumped"), F.col("_at")).otherwise(F.col("updated_at")))
            .drop("_q", "_hits", "_at"))


def store_schema_check(decoded: DataFrame, integer_attempts: bool = True) -> DataFrame:
    """Default absent fields and flag messages that cannot be stored.

    ``ok`` messages get question, reference_answer, generated_answer ('' when
    absent), score (0.0 when absent) and attempts (1 when absent).  Others get
    a ``reason``: unreadable, null_field or bad_number.  With
    ``integer_attempts`` false, any JSON number is accepted as attempts.
    """
    def kind(key):
        return F.col(kind_col(key))

    any_null = None
    for key in STORE_FIELDS:
        cond = is_null(kind(key))
        any_null = cond if any_null is None else any_null | cond
    score_ok = is_absent(kind("score")) | is_number(kind("score"))
    attempts_kind = is_integer if integer_attempts else is_number
    attempts_ok = is_absent(kind("intentos_realizados")) | attempts_kind(kind("intentos_realizados"))
    reason = (F.when(~F.col("parsed"), UNREADABLE)
              .when(any_null, NULL_FIELD)
              .when(~score_ok | ~attempts_ok, BAD_NUMBER))
    staged = decoded.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    ok = F.col("ok")
    return staged.withColumns({
        "question": F.when(ok, F.coalesce(F.col("question"), F.lit(""))),
        "reference_answer": F.when(ok, F.coalesce(F.col("original_answer"), F.lit(""))),
        "generated_answer": F.when(ok, F.coalesce(F.col("generated_answer"), F.lit(""))),
        "score": F.when(ok, F.coalesce(F.col("score"), F.lit(0.0))),
        "attempts": F.when(ok, F.coalesce(F.col("intentos_realizados") if integer_attempts
                                          else counter(F.col("n_intentos_realizados")), F.lit(1))),
    })


def strict_validated(decoded: DataFrame) -> DataFrame:
    """Validated messages with every field present and well typed."""
    def kind(key):
        return F.col(kind_col(key))

    good = (F.col("parsed") & is_string(kind("pregunta")) & is_string(kind("respuesta_original"))
            & is_string(kind("respuesta_llm")) & is_number(kind("score"))
            & is_integer(kind("intentos_realizados")))
    return decoded.filter(good).withColumn("attempts", F.col("intentos_realizados"))


def latest_per_question(messages: DataFrame, order: str = "msg_id") -> DataFrame:
    """First message, first reference answer and last answer, score and
    attempts of each question, by ``order``.  A partial aggregate, so a hot
    question collapses map-side."""
    return messages.groupBy("question").agg(
        F.min(order).alias("_first_seq"),
        F.min_by("reference_answer", F.col(order)).alias("_first_ref"),
        F.max(order).alias("_last_seq"),
        F.max_by(F.struct("generated_answer", "score", "attempts"), F.col(order)).alias("_last"))


def fold_latest(parts: DataFrame) -> DataFrame:
    """One row per question from the :func:`latest_per_question` rows of several
    batches, each with the batch's time ``_at``."""
    return parts.groupBy("question").agg(
        F.min("_first_seq").alias("_first_seq"), F.min_by("_first_ref", "_first_seq").alias("_first_ref"),
        F.max("_last_seq").alias("_last_seq"), F.max_by("_last", "_last_seq").alias("_last"),
        F.max_by("_at", "_last_seq").alias("_at"))


def merge_latest(store: DataFrame, latest: DataFrame, now) -> DataFrame:
    """Merge per-question results (:func:`latest_per_question`) into the store.

    Stored questions keep their id and reference answer and take the latest
    answer, score and attempts; new questions get ids above the stored
    maximum, numbered by their first message.  ``updated`` marks questions
    with a new result (kept true once set, when the store carries it).
    """
    old = store.alias("s")
    new = latest.alias("m")
    hit = F.col("m.question").isNotNull()
    was = F.coalesce(F.col("s.updated"), F.lit(False)) if "updated" in store.columns else F.lit(False)
    kept = old.join(new, F.col("s.question") == F.col("m.question"), "left").select(
        F.col("s.id").alias("id"), F.col("s.question").alias("question"),
        F.col("s.reference_answer").alias("reference_answer"),
        F.when(hit, F.col("m._last.generated_answer")).otherwise(F.col("s.generated_answer"))
        .alias("generated_answer"),
        F.when(hit, F.col("m._last.score")).otherwise(F.col("s.score")).alias("score"),
        F.when(hit, F.col("m._last.attempts")).otherwise(F.col("s.attempts")).cast("int").alias("attempts"),
        F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("s.created_at")).alias("created_at"),
        (hit | was).alias("updated"))
    fresh = latest.join(store.select("question"), "question", "left_anti")
    max_id = F.coalesce(store.agg(F.max("id")).scalar(), F.lit(0))
    inserted = with_positions(fresh, ["_first_seq", "question"], name="_pos").select(
        (max_id + F.col("_pos")).alias("id"), "question", F.col("_first_ref").alias("reference_answer"),
        F.col("_last.generated_answer").alias("generated_answer"), F.col("_last.score").alias("score"),
        F.col("_last.attempts").cast("int").alias("attempts"),
        F.lit(now).cast("timestamp").alias("created_at"), F.lit(True).alias("updated"))
    return kept.unionByName(inserted)


def upsert_validated(store: DataFrame, messages: DataFrame, now, order: str = "msg_id") -> DataFrame:
    """Upsert validated messages into the store on the exact question.

    ``messages`` needs ``question, reference_answer, generated_answer, score,
    attempts`` and the ``order`` column.  Returns the complete new store with
    an ``updated`` flag.  Jobs over large inputs should write
    :func:`latest_per_question` once and call :func:`merge_latest`, since the
    merge reads the per-question table more than once.
    """
    return merge_latest(store, latest_per_question(messages, order), now)


def new_results(log: DataFrame, rows: DataFrame, now, order: str) -> DataFrame:
    """The rows to append to the result log, with new ids, level and time.

    ``rows`` needs ``question, reference_answer, generated_answer,
    similarity_score`` and the ``order`` column; ids continue from the log's
    maximum in ``order``.  No de-duplication: a logged question is appended
    again.
    """
    max_id = F.coalesce(log.agg(F.max("id")).scalar(), F.lit(0))
    numbered = with_positions(rows, [order], name="_pos")
    return numbered.select(
        (max_id + F.col("_pos")).alias("id"), "question", "reference_answer", "generated_answer",
        F.col("similarity_score").cast("double").alias("similarity_score"),
        similarity_level("similarity_score").alias("level"),
        F.lit(now).cast("timestamp").alias("created_at"))


def get_results(log: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of the log by id, with ``found`` false for unknown ids."""
    wanted = ids.select(F.col(id_col).alias("id")).distinct()
    found = log.select("id", "question", "generated_answer", "similarity_score", "level") \
               .withColumn("_found", F.lit(True))
    return (wanted.join(found, "id", "left")
            .withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")
            .select("id", "found", "question", "generated_answer", "similarity_score", "level"))


def list_results(log: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of the log, newest id first."""
    ordered = log.orderBy(F.desc("id"))
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def latest_results(store: DataFrame, n: int = 5, width: int = 70) -> DataFrame:
    """Newest stored answers: shortened question, rounded score, time."""
    return (store.orderBy(F.desc("created_at"), F.desc("id")).limit(n)
            .select("id", F.substring("question", 1, width).alias("question_start"),
                    round_decimal("score", 4).alias("score"), "created_at"))
