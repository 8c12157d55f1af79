"""Decoding, quarantining and re-encoding topic messages.

Every payload is parsed once.  ``decode`` returns the topic-log columns plus a
typed envelope whose fields accept the alias names the producers use; unused
envelope columns are pruned by the optimizer, so a job only pays for the
fields it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import (ABSENT, NULL, counter, get_as, integer_sql, is_absent, kind_sql, number_sql,
                                     parse_sql, string_sql)
from ..functions.times import delay_sql, event_time_sql

# Payload keys whose kind (absent, null, string, integer, ...) jobs inspect.
PAYLOAD_KEYS = (
    "pregunta", "respuesta_original", "respuesta_yahoo", "respuesta_llm", "score",
    "intentos", "intento", "intentos_realizados", "reintentos", "error_tipo",
    "error_mensaje", "motivo_reintento", "retry_delay", "timestamp",
    "timestamp_score", "timestamp_reintento", "intentos_calidad",
)


def kind_col(key: str) -> str:
    return f"k_{key}"


def decode(df: DataFrame) -> DataFrame:
    """Parse ``payload`` once and add typed fields.

    Added columns: ``parsed`` (payload is a JSON object), ``json_ok`` (it
    parses as JSON at all), ``k_<key>`` kinds for :data:`PAYLOAD_KEYS` (null
    when not parsed), and the envelope fields ``question``,
    ``reference_answer`` (``respuesta_original`` when given, else
    ``respuesta_yahoo``), ``original_answer``, ``generated_answer``,
    ``score``, ``intentos``, ``intento``, ``intentos_realizados``,
    ``reintentos`` (integers), ``n_intentos``, ``n_intento``,
    ``n_reintentos``, ``n_intentos_calidad`` (any number), ``error_type``, ``error_message``,
    ``retry_reason``, ``delay_seconds`` and ``event_time`` (null when absent
    or unreadable).

    The projection is written as SQL text so that the whole envelope is
    parsed and analysed in a few steps; unused columns are pruned.
    """
    parsed = df.selectExpr("*", parse_sql())
    parsed = parsed.selectExpr("*", *[f"{kind_sql('_v', k)} AS {kind_col(k)}" for k in PAYLOAD_KEYS])

    def k(key):
        return kind_col(key)

    ro = k("respuesta_original")
    reference = (f"CASE WHEN {ro} IS NOT NULL AND {ro} NOT IN ('{ABSENT}', '{NULL}') "
                 f"THEN {string_sql('_v', 'respuesta_original', ro)} "
                 f"ELSE {string_sql('_v', 'respuesta_yahoo', k('respuesta_yahoo'))} END")
    fields = {
        "question": string_sql("_v", "pregunta", k("pregunta")),
        "reference_answer": reference,
        "original_answer": string_sql("_v", "respuesta_original", ro),
        "generated_answer": string_sql("_v", "respuesta_llm", k("respuesta_llm")),
        "score": number_sql("_v", "score", k("score")),
        "intentos": integer_sql("_v", "intentos", k("intentos")),
        "intento": integer_sql("_v", "intento", k("intento")),
        "intentos_realizados": integer_sql("_v", "intentos_realizados", k("intentos_realizados")),
        "reintentos": integer_sql("_v", "reintentos", k("reintentos")),
        "n_intentos": number_sql("_v", "intentos", k("intentos")),
        "n_intento": number_sql("_v", "intento", k("intento")),
        "n_reintentos": number_sql("_v", "reintentos", k("reintentos")),
        "n_intentos_calidad": number_sql("_v", "intentos_calidad", k("intentos_calidad")),
        "n_intentos_realizados": number_sql("_v", "intentos_realizados", k("intentos_realizados")),
        "error_type": string_sql("_v", "error_tipo", k("error_tipo")),
        "error_message": string_sql("_v", "error_mensaje", k("error_mensaje")),
        "retry_reason": string_sql("_v", "motivo_reintento", k("motivo_reintento")),
        "delay_seconds": delay_sql("_v", k("retry_delay")),
        "event_time": event_time_sql("_v", k("timestamp")),
    }
    return parsed.selectExpr("*", *[f"{expr} AS {name}" for name, expr in fields.items()])


def readable(df: DataFrame) -> DataFrame:
    """Decoded messages whose payload is a JSON object."""
    return df.filter(F.col("parsed"))


def requests_with_question(df: DataFrame) -> DataFrame:
    """Decoded messages that are JSON objects with a string ``pregunta``."""
    return df.filter(F.col("parsed") & F.col("question").isNotNull())


def unreadable_reason(require_question: bool = True):
    """Why a decoded message cannot be used, or null when it can."""
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(~F.col("json_ok"), "malformed_json")
              .when(~F.col("parsed"), "not_an_object"))
    if require_question:
        reason = reason.when(F.col("question").isNull(), "missing_question")
    return reason


def dead_letters(decoded: DataFrame, require_question: bool = True) -> DataFrame:
    """Messages no stage can read, each with a reason; the rest are absent."""
    return (decoded.withColumn("reason", unreadable_reason(require_question))
            .filter(F.col("reason").isNotNull())
            .select("msg_id", "topic", "reason"))


def request_kind() -> F.Column:
    """Which producer wrote a request: stream-job retry, low-score retry,
    error retry or a fresh request."""
    def present(key):
        return ~is_absent(F.col(kind_col(key)))

    return (F.when(present("reintentos"), "stream_retry")
            .when(present("motivo_reintento"), "score_retry")
            .when(present("intento"), "error_retry")
            .otherwise("fresh"))


def generation_attempt() -> F.Column:
    """Generator call number of a request: ``intentos + 1`` when ``intentos``
    is a number; ``intento`` when a number on an error retry; else 1."""
    return (F.when(F.col("n_intentos").isNotNull(), counter(F.col("n_intentos") + 1))
            .when(F.col("n_intento").isNotNull() & is_absent(F.col(kind_col("motivo_reintento"))),
                  counter(F.col("n_intento")))
            .otherwise(F.lit(1)))


def quality_attempt() -> F.Column:
    """Which quality attempt a message belongs to, counted from 1.

    Messages between the stages carry it as ``intentos_calidad``; low-score
    retries by other producers as ``intento`` or as retries made, ``reintentos``.
    """
    low_score = ~is_absent(F.col(kind_col("motivo_reintento")))
    return counter(F.coalesce(F.col("n_intentos_calidad"), F.col("n_reintentos") + 1,
                              F.when(low_score, F.col("n_intento")), F.lit(1.0)))


def error_attempt() -> F.Column:
    """Attempt of an error message: ``intento``, else ``intentos``, else 1."""
    return counter(F.coalesce(F.col("n_intento"), F.col("n_intentos"), F.lit(1.0)))


def union_requests(decoded: DataFrame) -> DataFrame:
    """One request envelope for the four kinds of request message."""
    kind = request_kind()
    quality = (F.when(F.col("_kind") == "score_retry", counter(F.col("n_intento")))
               .when(F.col("_kind") == "stream_retry",
                     counter(F.coalesce(F.col("n_reintentos"), F.lit(0.0)) + 1))
               .otherwise(F.lit(1)))
    return (requests_with_question(decoded)
            .withColumn("_kind", kind)
            .select("msg_id", F.col("_kind").alias("kind"), "question", "reference_answer",
                    generation_attempt().alias("attempt"), quality.alias("quality_attempt")))


def union_errors(quota: DataFrame, overload: DataFrame) -> DataFrame:
    """Both generation-error topics as one frame, each row keeping its topic.

    Reading the two topics in one scan (``topic IN (...)``) gives the same
    rows; this form joins two separately read sources.
    """
    return quota.unionByName(overload, allowMissingColumns=True)


def encode_validated(decoded: DataFrame) -> DataFrame:
    """Serialise validated results back to JSON, writing null fields explicitly."""
    record = F.struct(
        F.col("question").alias("pregunta"),
        F.col("reference_answer").alias("respuesta_original"),
        F.col("generated_answer").alias("respuesta_llm"),
        F.col("score").alias("score"),
        F.col("intentos_realizados").alias("intentos_realizados"),
    )
    return readable(decoded).select(
        "msg_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def message_times(decoded: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Normalised event time of each message and how late it arrived."""
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1000000.0)
    return (readable(decoded).filter(F.col("event_time").isNotNull())
            .select("msg_id", "topic", "event_time", lag.alias("lag_seconds"))
            .withColumn("late", F.col("lag_seconds") > late_after_seconds))


def repeated_payloads(topic_log: DataFrame) -> DataFrame:
    """Payloads published more than once to the same topic."""
    return (topic_log.filter(F.col("payload").isNotNull())
            .groupBy("topic", "payload")
            .agg(F.count("*").alias("copies"), F.min("msg_id").alias("first_msg_id"),
                 F.max("msg_id").alias("last_msg_id"))
            .filter(F.col("copies") > 1))


def topic_counts(topic_log: DataFrame) -> DataFrame:
    """Messages per topic, as the end offsets report, and how many are unreadable."""
    return (topic_log.selectExpr("topic", parse_sql()).groupBy("topic")
            .agg(F.count("*").alias("messages"), F.count_if(~F.col("parsed")).alias("unreadable")))


__all__ = [
    "PAYLOAD_KEYS", "decode", "readable", "requests_with_question", "dead_letters",
    "union_requests", "union_errors", "encode_validated", "message_times", "repeated_payloads",
    "topic_counts", "generation_attempt", "quality_attempt", "error_attempt", "request_kind", "kind_col", "get_as",
]
