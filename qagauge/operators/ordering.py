"""Dense positions and running totals that scale past one task.

A global ``row_number()`` (or one over a hot group) sorts every row of the
group in a single task.  Here rows are cut into buckets by approximate
quantiles of the leading order key (one small aggregate job), so
every bucket holds about ``rows / buckets`` rows whatever the group sizes.
The rows are hash-partitioned once on ``(bucket, group)``; inside that
partitioning a window numbers each bucket's rows and accumulates the sums,
and the totals of the earlier buckets of the same group are added from a
small table of per-(bucket, group) totals, aggregated map-side.

Each row finds its bucket by binary search over the sorted quantile array
inside one ``aggregate`` expression, so the cost per row is logarithmic in
the bucket count.  Buckets only change how work is split, never the result:
a bucket is a non-decreasing function of the leading key, so the buckets of
a group follow its order.

``order`` must be a total order within each group (end it with a unique key)
so that the numbering is deterministic and survives task retries.  A text key is
bucketed by the six bytes after the prefix that all its values share.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shuffle_partitions

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.TimestampType, T.TimestampNTZType, T.DateType)


def _text_key(df: DataFrame, first: str) -> Column:
    """Six bytes of a text as a number, after the prefix shared by all rows.

    Texts sort by their bytes, so what the smallest and the largest one share,
    every text between them shares too.
    """
    data = F.col(first).cast("binary")
    ends = df.agg(F.substring(F.min(data), 1, 256), F.substring(F.max(data), 1, 256)).first()
    shared = len(os.path.commonprefix([bytes(end or b"") for end in ends]))
    return F.conv(F.rpad(F.hex(F.substring(data, shared + 1, 6)), 12, "0"), 16, 10).cast("double")


def _leading_key(df: DataFrame, first: str) -> Column:
    """The leading order key as a double that never decreases with it."""
    dtype = df.schema[first].dataType
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return _text_key(df, first)
    if not isinstance(dtype, _NUMERIC):
        raise TypeError(f"cannot number rows by {first}: {dtype.simpleString()}")
    c = F.col(first)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    return c.cast("double")


def _bucket_of(key: Column, bounds: Column, count: int) -> Column:
    """Number of quantile bounds strictly below ``key`` (binary search)."""
    steps = max(1, math.ceil(math.log2(count + 1)) + 1)
    start = F.struct(F.lit(0).alias("lo"), F.lit(count).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        below = F.element_at(bounds, mid + 1) < key
        go_right = F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        go_left = F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        return F.when(acc["lo"] >= acc["hi"], acc).when(below, go_right).otherwise(go_left)

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])
    return F.coalesce(found, F.lit(0)) if count else F.lit(0)


def _bucketed(df: DataFrame, first: str, parts: int) -> DataFrame:
    """Add ``_bucket``, which never decreases with the leading order key."""
    if parts <= 1:
        return df.withColumn("_bucket", F.lit(0))
    key = _leading_key(df, first)
    probs = [i / parts for i in range(1, parts)]
    # At most one bound per partition: a bounded list, like the
    # sample a range partitioner takes.
    found = df.select(F.percentile_approx(key, probs, 10000).alias("b")).first()[0] or []
    bounds = F.from_json(F.lit(json.dumps([float(b) for b in found])), "array<double>")
    return df.withColumn("_bucket", _bucket_of(key, bounds, len(found)))


def running_totals(df: DataFrame, order: Sequence, by: Sequence[str] = (),
                   sums: Mapping[str, Column] | None = None, position: str | None = "position",
                   num_partitions: int | None = None, size: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` and running ``sums`` within each ``by`` group.

    ``order`` starts with a column name, sorted ascending.  ``sums`` maps output
    names to numeric expressions; each output is the sum of its expression over
    the rows up to and including the current one.  ``size`` names an output for
    the number of rows in the group (needs ``position``).
    """
    sums = dict(sums or {})
    if position:
        sums[position] = F.lit(1).cast("long")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    by = list(by)
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    values = {f"_val_{name}": expr.cast("long") if name == position else expr
              for name, expr in sums.items()}
    keyed = df.withColumns(values)
    if by:
        keyed = keyed.withColumn("_g", F.struct(*[F.col(c) for c in by]))
    keys = ["_bucket", "_g"] if by else ["_bucket"]

    keyed = _bucketed(keyed, order[0], parts)
    partitioned = keyed.repartition(parts, *keys)

    local_w = (Window.partitionBy(*keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = partitioned.withColumns({f"_run_{name}": F.sum(f"_val_{name}").over(local_w)
                                     for name in sums})

    # Totals per (bucket, group): aggregated map-side from the input, so only
    # one small row per task and pair is shuffled.
    totals = keyed.groupBy(*keys).agg(
        *[F.sum(f"_val_{name}").alias(f"_tot_{name}") for name in sums])
    # At most one row per (bucket, group): the window over a group spans its
    # buckets only (for global numbering, the bucket count).
    before_w = (Window.partitionBy(*keys[1:]).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"_tot_{name}").over(before_w), F.lit(0)).alias(f"_off_{name}")
          for name in sums],
        *([F.sum(f"_tot_{position}").over(Window.partitionBy(*keys[1:])).alias(size)] if size else []))
    joined = local.join(offsets, keys, "inner")
    out = joined.withColumns({name: F.col(f"_off_{name}") + F.col(f"_run_{name}")
                              for name in sums})
    helper = (keys + [f"_val_{n}" for n in sums] + [f"_run_{n}" for n in sums]
              + [f"_off_{n}" for n in sums])
    return out.drop(*helper)


def with_positions(df: DataFrame, order: Sequence, by: Sequence[str] = (),
                   name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based position in ``order`` within each ``by`` group."""
    return running_totals(df, order, by, position=name, num_partitions=num_partitions)


def with_neighbours(df: DataFrame, order: Sequence[str], by: Sequence[str], previous: Mapping[str, Column] | None = None,
                    following: Mapping[str, Column] | None = None, position: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add values of the row before and the row after, within each ``by`` group.

    ``previous`` and ``following`` map output names to expressions of the neighbour
    row; they are null at the ends of a group.  ``position`` counts from 1.  ``order``
    lists ascending columns without nulls.  Like :func:`running_totals`, this spreads
    one group over many tasks: each bucket looks at its own rows, and its first and
    last rows take their neighbours from a table of every bucket's end rows.
    """
    previous, following = dict(previous or {}), dict(following or {})
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    place = F.struct(*order)

    def ends(values: Mapping[str, Column]) -> Column:
        return F.struct(F.lit(True).alias("_given"), *[e.alias(n) for n, e in values.items()])

    keyed = _bucketed(df.withColumns({"_g": F.struct(*by), "_before": ends(previous), "_after": ends(following)}),
                      order[0], parts)
    keys = ["_bucket", "_g"]
    inside = Window.partitionBy(*keys).orderBy(*order)
    local = keyed.repartition(parts, *keys).withColumns({
        "_lag": F.lag("_before").over(inside), "_lead": F.lead("_after").over(inside),
        "_row": F.row_number().over(inside)})
    edges = keyed.groupBy(*keys).agg(F.count("*").alias("_rows"), F.max_by("_before", place).alias("_last"),
                                     F.min_by("_after", place).alias("_first"))
    # A group has at most one row for each bucket here.
    across = Window.partitionBy("_g").orderBy("_bucket")
    carried = edges.select(
        *keys, F.lag("_last").over(across).alias("_from"), F.lead("_first").over(across).alias("_to"),
        (F.sum("_rows").over(across) - F.col("_rows")).alias("_skipped"))
    joined = local.join(carried, keys)
    return joined.select(
        *df.columns, *[F.coalesce("_lag", "_from")[n].alias(n) for n in previous],
        *[F.coalesce("_lead", "_to")[n].alias(n) for n in following],
        (F.col("_skipped") + F.col("_row")).alias(position))
