"""Exact per-class sampling without replacement, safe for skewed classes.

Each row gets a seeded 64-bit hash of its id; a class keeps the ``cap`` rows
with the smallest (hash, id).  Instead of sorting a whole class in one task,
the hash range is cut into buckets: a histogram of (class, bucket) counts,
aggregated map-side, gives each class's boundary bucket.  Rows below it are
all kept; only the boundary bucket (about ``rows / buckets`` rows) is ranked.
The result depends only on the seed and the rows, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of the hash used as histogram bucket: 2^16 buckets per class.
BUCKET_BITS = 16


def sample_hash(id_col: str, seed: int) -> F.Column:
    """Non-negative seeded hash of the row id."""
    return F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def stratified_sample(df: DataFrame, class_col: str, id_col: str, cap: int, seed: int = 42,
                      classes: Sequence[int] | None = None) -> DataFrame:
    """Exactly ``min(rows of class, cap)`` distinct rows per listed class.

    Rows of other classes (and null classes) never appear.  Returns the input
    columns of the chosen rows.
    """
    if classes is not None:
        df = df.filter(F.col(class_col).isin(list(classes)))
    else:
        df = df.filter(F.col(class_col).isNotNull())
    shift = 63 - BUCKET_BITS
    hashed = df.withColumns({"_h": sample_hash(id_col, seed)}) \
               .withColumn("_b", F.shiftright(F.col("_h"), shift))

    hist = hashed.groupBy(class_col, "_b").agg(F.count("*").alias("_n"))
    cum_w = (Window.partitionBy(class_col).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The histogram has at most 2^BUCKET_BITS rows per class, so this window
    # is bounded however large a class is.
    hist = hist.withColumn("_cum", F.sum("_n").over(cum_w))
    boundary = (hist.filter(F.col("_cum") >= cap)
                .groupBy(class_col)
                .agg(F.min_by(F.struct("_b", (F.col("_cum") - F.col("_n")).alias("_below")),
                              F.col("_b")).alias("_cut"))
                .select(class_col, F.col("_cut._b").alias("_cut_b"),
                        (F.lit(cap) - F.col("_cut._below")).alias("_need")))
    # One row per class that reaches the cap.  A given class list bounds them, so
    # they are broadcast and the rows stay where they are; else adaptive execution
    # decides from the measured size.
    marked = hashed.join(F.broadcast(boundary) if classes is not None else boundary, class_col, "left")
    below = marked.filter(F.col("_cut_b").isNull() | (F.col("_b") < F.col("_cut_b")))
    edge = marked.filter(F.col("_b") == F.col("_cut_b"))
    rank_w = Window.partitionBy(class_col).orderBy("_h", id_col)
    edge = edge.withColumn("_r", F.row_number().over(rank_w)) \
               .filter(F.col("_r") <= F.col("_need")).drop("_r")
    cols = df.columns
    return below.select(*cols).unionByName(edge.select(*cols))
