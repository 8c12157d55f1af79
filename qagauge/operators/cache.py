"""The answer cache as a keyed memo table.

Entries are keyed by the hex MD5 of the question and hold a JSON value with
the answer and its score, plus a counter (hits plus one).  Lookups are a left
join; the counter after each hit is the stored counter plus the hit's rank
among the hits of its key, computed with range-partitioned running totals so
a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import question_key
from .ordering import running_totals

CACHE_VALUE_SCHEMA = "respuesta_llm STRING, puntuacion_similitud DOUBLE"


def parse_value(value: str = "value") -> F.Column:
    return F.from_json(F.col(value), CACHE_VALUE_SCHEMA)


def encode_value(answer: str = "generated_answer", score: str = "score") -> F.Column:
    return F.to_json(F.struct(F.col(answer).alias("respuesta_llm"),
                              F.col(score).alias("puntuacion_similitud")),
                     {"ignoreNullFields": "false"})


def cache_lookup(requests: DataFrame, cache: DataFrame, question: str = "question",
                 order: str = "msg_id", count_hits: bool = True) -> DataFrame:
    """Hit flag, cached answer and score, and the counter after each hit."""
    entries = cache.select(F.col("key_md5").alias("_key"), parse_value().alias("_val"),
                           F.col("counter").alias("_counter"), F.lit(True).alias("_hit"))
    keyed = requests.withColumn("_key", question_key(question))
    if count_hits:
        # Whether a request hits depends only on its key, so numbering every
        # request within its key numbers the hits among the hits of that key.
        keyed = running_totals(keyed, [order], by=["_key"], position="_rank")
    joined = keyed.join(entries, "_key", "left").withColumn(
        "hit", F.coalesce(F.col("_hit"), F.lit(False)))
    out = joined.withColumns({
        "generated_answer": F.col("_val.respuesta_llm"),
        "score": F.col("_val.puntuacion_similitud"),
    })
    if not count_hits:
        return out.withColumn("counter_after", F.lit(None).cast("long")).drop(
            "_val", "_counter", "_hit", "_key")
    return (out.withColumn("counter_after", F.when(
        F.col("hit"), F.coalesce(F.col("_counter"), F.lit(1)) + F.col("_rank")).cast("long"))
        .drop("_rank", "_val", "_counter", "_hit", "_key"))


def cache_put(cache: DataFrame, puts: DataFrame, question: str = "question",
              order: str = "id") -> DataFrame:
    """New cache after writing ``puts`` (question, generated_answer, score).

    The last put of a key (by ``order``) wins and resets its counter to 1;
    other entries are kept as they were.  Columns: key_md5, generated_answer,
    score, counter, value.
    """
    last = (puts.withColumn("key_md5", question_key(question))
            .groupBy("key_md5")
            .agg(F.max_by(F.struct("generated_answer", "score"), F.col(order)).alias("_p"))
            .select("key_md5", F.col("_p.generated_answer").alias("generated_answer"),
                    F.col("_p.score").cast("double").alias("score"),
                    F.lit(1).cast("long").alias("counter")))
    kept = (cache.join(last.select("key_md5"), "key_md5", "left_anti")
            .select("key_md5", parse_value().alias("_v"), "counter")
            .select("key_md5", F.col("_v.respuesta_llm").alias("generated_answer"),
                    F.col("_v.puntuacion_similitud").alias("score"), "counter"))
    return last.unionByName(kept).withColumn("value", encode_value())


def cache_stats(requests: DataFrame, cache: DataFrame, question: str = "question") -> DataFrame:
    """Keys held, hits, misses, total and hit percent over a batch of lookups.

    Lookups are counted per key first (map-side), so a hot question reaches
    the join with the cache as one row.
    """
    keys = cache.select("key_md5").distinct()
    per_key = requests.groupBy(question_key(question).alias("key_md5")).agg(F.count("*").alias("_n"))
    looked = per_key.join(keys.withColumn("_hit", F.lit(True)), "key_md5", "left")
    counts = looked.agg(
        F.coalesce(F.sum(F.when(F.col("_hit").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("misses"))
    held = keys.agg(F.count("*").alias("n")).select("n").scalar()
    pct = F.coalesce(F.round(F.try_divide(F.col("hits") * 100.0, F.col("total")), 2), F.lit(0.0))
    return (counts.withColumn("keys", held).withColumn("total", F.col("hits") + F.col("misses"))
            .withColumn("hit_percent", pct)
            .select("keys", "hits", "misses", "total", "hit_percent"))
