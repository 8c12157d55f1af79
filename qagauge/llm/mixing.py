"""Mixing sources to target weights.

Documents get a hash-random key.  Within each source they are ordered by that
key through equal ranges of it, whose summed sizes give every range its start,
so the running total of a source holding a third of all rows is spread over
many tasks.  A source is taken whole as often as its target asks, and once more
up to the exact rest of its budget, where the last document is cut.

Defined results: sources weigh by their rank in code point order, a null source
last; a null text has size 0 and is never taken; repeated rows count like
others, and reruns agree; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .words import WORD_PATTERN

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
ADDED = ("source_size", "target", "copies", "part", "taken")
_SPACES = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space kept."""
    ends = f"(?<=[^{_SPACES}])(?=[{_SPACES}])"
    return F.array_join(F.slice(F.split(text, ends, (n + 1).cast("int")), F.lit(1), n.cast("int")), "")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target of every source from ``sizes(absent, named, source_size)``.

    The total is shared by weight; where a share exceeds ``max_repeats`` times
    the source, the source stops there and the others share the excess.  With
    sources ordered by size per weight, the share per unit of weight that ends
    this is the largest of the levels at which the smaller sources are full.
    """
    by_name = Window.orderBy("absent", "named")
    everything = Window.partitionBy(F.lit(1))
    fullest = everything.orderBy(F.col("limit") / F.col("weight"), "absent", "named")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1)) \
        .withColumn("limit", F.col("source_size") * float(max_repeats))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("absent", "named", "target"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 11) -> DataFrame:
    """Say how much of each row of ``docs(doc_id, source, size, ...)`` the mix takes.

    Adds ``source_size``, ``target``, ``copies`` (whole repeats), ``part`` (words
    taken once more from the start) and ``taken``, which replace columns of these
    names; all other columns stay.
    """
    ranges = 4 * shuffle_partitions(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    keyed = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() not in ADDED]).alias("row"),
        F.col("size").cast("long").alias("own"), F.col("doc_id").alias("name"),
        F.col("source").isNull().alias("absent"), F.coalesce("source", F.lit("")).alias("named"), key.alias("key")
    ).withColumn("range", F.shiftright((F.shiftright("key", 32) + F.lit(1 << 31)) * ranges, 32).cast("int"))
    within = Window.partitionBy("absent", "named")
    sums = (keyed.groupBy("absent", "named", "range").agg(F.sum("own").alias("range_size"))
            .withColumn("source_size", F.sum("range_size").over(within))
            .withColumn("range_start", F.sum("range_size").over(within.orderBy("range")) - F.col("range_size")))
    targets = source_targets(sums.groupBy("absent", "named").agg(F.sum("range_size").alias("source_size")),
                             weights, max_repeats)
    budgets = (sums.join(targets, ["absent", "named"])
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size")))
                           .otherwise(0).cast("int"))
               .withColumn("rest", F.col("budget") - F.col("copies") * F.col("source_size")))
    ordered = Window.partitionBy("absent", "named", "range").orderBy("key", "name", "own") \
        .rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("own").over(ordered))
    start = F.col("range_start") + F.col("upto") - F.col("own")
    part = F.greatest(F.lit(0), F.least("own", F.col("rest") - start))
    return (placed.join(budgets, ["absent", "named", "range"])
            .withColumn("part", part)
            .select("row.*", "source_size", "target", "copies", "part",
                    (F.col("copies") * F.col("own") + F.col("part")).alias("taken")))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 11) -> DataFrame:
    """The mix itself: rows of ``docs`` with text, each as often as it is taken.

    The one document a source's budget cuts ends after its last word taken.
    """
    held = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(held, weights, max_repeats, seed)
    text = F.col("doc.text")
    partial = F.when(F.col("part") >= F.col("size"), text).otherwise(first_words(text, F.col("part")))
    texts = F.concat(F.array_repeat(text, F.col("copies")),
                     F.when(F.col("part") > 0, F.array(partial)).otherwise(F.array().cast("array<string>")))
    rows = mixed.where("taken > 0").select("doc", F.explode(texts).alias("mixed_text"))
    changed = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text").cast("long")}
    return rows.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
