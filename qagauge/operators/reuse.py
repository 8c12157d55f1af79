"""How many requests a least-recently-used cache of each size would serve.

A cache serves a request if it holds as many questions as were asked since the same
question's last request, that question included.  These are the requests in between,
less those that repeat a question asked in between.  A request in between is such a
repetition if its own last request lies later than that of the request looked at, so
repetitions are counted as pairs of rows in opposite order.

No task sees all requests: rows are dealt into blocks of consecutive requests and into
blocks of consecutive last requests.  Pairs within a block of either kind are counted
in its task, all others through the numbers of rows in each pair of blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one task.  The table of block pairs stays smaller than that of requests up to
# twice the square of this number.
BLOCK_ROWS = 1 << 20


def larger_before(values: np.ndarray) -> np.ndarray:
    """For each of several different numbers, how many larger ones stand before it.

    Ranks are compared bit by bit, highest first.  Rows whose ranks agree so far lie
    side by side in their old order, so a running count of set bits finds the larger
    ones before each row with a clear bit.
    """
    n = len(values)
    rank = np.empty(n, dtype=np.int64)
    rank[np.argsort(values)] = np.arange(n)
    found, row = np.zeros(n, dtype=np.int64), np.arange(n)
    for bit in reversed(range(max(n - 1, 0).bit_length())):
        here = rank[row]
        start, high = here >> (bit + 1) << (bit + 1), here >> bit & 1
        running = np.concatenate([[0], np.cumsum(high)])
        larger = running[:-1] - running[start]
        found[row] += np.where(high, 0, larger)
        place = (here >> bit << bit) + np.where(high, larger, np.arange(n) - start - larger)
        row[place] = row.copy()
    return found


def _pairs_inside(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with parts of ``larger``, the larger ``before`` values earlier in ``order`` in each group.

    Places in a group are compared by digits of two bits.  An earlier row has the smaller
    digit where its place first differs, so it is counted once, among the rows whose
    higher digits agree.
    """
    whole = Window.partitionBy(group)
    placed = rows.withColumn("_place", F.row_number().over(whole.orderBy(*order)) - 1).withColumn("_size", F.count("*").over(whole))
    levels = placed.withColumn("_shift", F.explode(F.expr("sequence(0, length(bin(_size)), 2)")))
    digit = F.expr("shiftright(_place, _shift) & 3")
    larger = (Window.partitionBy(group, "_shift", F.expr("shiftright(_place, _shift) div 4")).orderBy(F.desc("before"))
              .rowsBetween(Window.unboundedPreceding, -1))
    smaller_digits = sum(F.when(digit > d, F.count_if(digit == d).over(larger)).otherwise(0) for d in range(3))
    return levels.select(*rows.columns, smaller_digits.alias("larger"))


def with_repeats(again: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``repeats`` to ``again(position, before)``: earlier rows with a larger ``before``."""
    rows = again.select("position", "before", F.expr(f"position div {block_rows}").alias("block"),
                        F.expr(f"before div {block_rows}").alias("source"))
    cells = rows.groupBy("block", "source").agg(F.count("*").alias("n"))
    grid = cells.select("block").distinct().select("block", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("source"))
    # Both windows run over one row for each block.
    later = Window.partitionBy("block").orderBy(F.desc("source")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    apart = (grid.join(cells, ["block", "source"], "left").withColumn("_larger", F.sum("n").over(later))
             .select("block", "source", F.coalesce(F.sum("_larger").over(earlier), F.lit(0)).alias("_apart")))
    # Ascending within a block, so only rows of earlier blocks are counted by source.
    near = (_pairs_inside(rows, "block", ["position"]).union(_pairs_inside(rows, "source", ["block", "before"]))
            .groupBy(*rows.columns).agg(F.sum("larger").alias("_near")))
    return near.join(apart, ["block", "source"]).select(
        "position", "before", (F.col("_near") + F.col("_apart")).alias("repeats"))


def _doublings(size: Column) -> Column:
    """How often 1 must be doubled to reach a size of at least 1."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def cache_size_curve(requests: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hits of a cache of 1, 2, 4, ... questions, up to a size that holds them all.

    ``requests`` has each request's ``position`` from 1 and in ``before`` the position of
    the same question's last request, null for its first.  Without requests there are no rows.
    """
    again = with_repeats(requests.filter(F.col("before").isNotNull()), block_rows)
    needed = F.col("position") - F.col("before") - F.col("repeats")
    served = again.groupBy(_doublings(needed).alias("doublings")).agg(F.count("*").alias("n"))
    totals = requests.agg(F.count("*").alias("requests"), F.count_if(F.col("before").isNull()).alias("questions"))
    sizes = totals.filter(F.col("requests") > 0).select(
        "requests", F.explode(F.sequence(F.lit(0), _doublings(F.col("questions")))).alias("doublings"))
    # One row for each doubling.
    upto = Window.partitionBy("requests").orderBy("doublings")
    hits = sizes.join(served, "doublings", "left").withColumn("hits", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    return hits.select(F.expr("shiftleft(1L, doublings)").alias("capacity"), "requests", "hits",
                       (F.lit(100.0) * F.col("hits") / F.col("requests")).alias("hit_percent"))
