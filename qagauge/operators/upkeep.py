"""Keeping stored answers right: new scores, copies brought in line, agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import parse_sql, string_sql
from ..functions.scores import DEFAULT_THRESHOLD, finish_score
from ..functions.text import question_key
from .cache import encode_value
from .scoring import raw_vector_scores

KEEP, REDO, UNSCORED = "keep", "redo", "unscored"
SAME, STALE, ABSENT, EXTRA = "same", "stale", "absent", "extra"


def rescore(store: DataFrame, vectors: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The store with ``new_score`` and ``decision`` for each answer.

    The new score is null, and the answer ``unscored``, when a text is empty or has no
    usable vector; the old score plays no part.
    """
    scored = raw_vector_scores(store, vectors)
    usable = F.col("raw").isNotNull() & ~F.isnan("raw")
    new = F.when(usable, finish_score("raw"))
    return scored.select(*store.columns, new.alias("new_score")).withColumn(
        "decision", F.when(F.col("new_score").isNull(), UNSCORED).when(F.col("new_score") >= threshold, KEEP).otherwise(REDO))


def _answer_of(value: str) -> str:
    """SQL for the answer in a cached value parsed by :func:`parse_sql`."""
    return string_sql("_v", "respuesta_llm", "left(schema_of_variant(try_variant_get(_v, '$.respuesta_llm', 'variant')), 3)")


def _winner(table: DataFrame, key: Column, order: list[str], **values: str) -> DataFrame:
    """One row per key: the values of its row that comes last by ``order``."""
    kept = F.max_by(F.struct(*[F.col(c).alias(n) for n, c in values.items()]), F.struct(*order))
    return table.groupBy(key.alias("key_md5")).agg(kept.alias("_kept")).select("key_md5", "_kept.*")


def compare_copies(store: DataFrame, registry: DataFrame, cache: DataFrame) -> DataFrame:
    """How the registry's and the cache's copy of each question stand to the store.

    One row per question key in any of the three, with the store's answer and score,
    the registry row that counts (the greatest id), and both states: absent, extra
    (not in the store), same or stale.  Only answers are compared, byte for byte.
    """
    stored = _winner(store.withColumn("_in", F.lit(True)), question_key("question"), ["id"], in_store="_in",
                     stored_question="question", answer="generated_answer", score="score")
    listed = _winner(registry, question_key("question_text"), ["id"], registry_id="id", listed_question="question_text",
                     listed_answer="generated_answer")
    # Cache keys are unique; of rows that repeat one, the most used counts.
    parsed = cache.selectExpr("key_md5", "counter", "value", parse_sql("value")).selectExpr(
        "key_md5", "counter", "value", f"{_answer_of('value')} AS _answer", "true AS _in")
    cached = _winner(parsed, F.col("key_md5"), ["counter", "value"], in_cache="_in", cached_answer="_answer")

    def state(present: Column, answer: str) -> Column:
        return (F.when(~present, ABSENT).when(F.col("in_store").isNull(), EXTRA)
                .when(F.col(answer).eqNullSafe(F.col("answer")), SAME).otherwise(STALE))

    found = stored.join(listed, "key_md5", "full").join(cached, "key_md5", "full")
    return found.select(
        "key_md5", F.coalesce("stored_question", "listed_question").alias("question"),
        state(F.col("registry_id").isNotNull(), "listed_answer").alias("registry_state"),
        state(F.col("in_cache").isNotNull(), "cached_answer").alias("cache_state"), "registry_id", "answer", "score")


def correct_registry(registry: DataFrame, compared: DataFrame, now) -> DataFrame:
    """The registry with the store's answer and score in its stale rows; counters stay."""
    fixes = compared.filter(F.col("registry_state") == STALE).select(
        F.col("registry_id").alias("_id"), F.col("answer").alias("_answer"), F.col("score").alias("_score"))
    stale = F.col("_id").isNotNull()
    return registry.join(fixes, registry["id"] == fixes["_id"], "left").withColumns({
        "generated_answer": F.when(stale, F.col("_answer")).otherwise(F.col("generated_answer")),
        "score": F.when(stale, F.col("_score")).otherwise(F.col("score")),
        "updated_at": F.when(stale, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))}).select(registry.columns)


def correct_cache(cache: DataFrame, compared: DataFrame) -> DataFrame:
    """The cache with the store's answer and score in its stale entries; counters stay."""
    fixes = compared.filter(F.col("cache_state") == STALE).select("key_md5", encode_value("answer").alias("_fixed"))
    return cache.join(fixes, "key_md5", "left").withColumn("value", F.coalesce("_fixed", "value")).select(cache.columns)


def agreement(answers: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean cosine between the different answers to each question.

    ``answers`` has question and answer.  With all vectors at unit length, the squared
    length of their sum is the sum of all cosines, so no pairs are formed: each answer
    adds its elements to its question's sum.
    """
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    units = vectors.withColumn("_size", size).filter(
        (F.col("_size") > 0) & ~F.isnan("_size") & (F.col("_size") < float("inf"))).select(
        "text_md5", F.transform("vector", lambda x: F.try_divide(x.cast("double"), F.col("_size"))).alias("unit"))
    distinct = answers.select("question", F.md5("answer").alias("text_md5")).distinct()
    elements = distinct.join(units, "text_md5").select("question", F.posexplode("unit").alias("place", "x"))
    sums = elements.groupBy("question", "place").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    squares = sums.groupBy("question").agg(F.max("n").alias("answers"), F.sum(F.col("total") * F.col("total")).alias("square"))
    n = F.col("answers")
    return squares.filter(n >= 2).select("question", "answers", ((F.col("square") - n) / (n * (n - 1))).alias("agreement"))
