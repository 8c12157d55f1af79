"""Sharding into contiguous ranges whose largest size is as small as it can be.

Rows with equal texts form one group, and groups are ordered by the digest of
their text.  The smallest capacity that lets a greedy cut end within the wished
number of shards is found by binary search.  The search runs over summed sizes
of digest ranges; only ranges that a cut may fall into are split further, down
to single groups, so the driver never holds more than a few thousand sums.

Defined results: a null text counts as empty and shares the group of empty
texts; a size is the UTF-8 length plus 1; a group larger than the capacity
cannot occur, since the capacity is at least the largest group; when there are
fewer groups than shards the last shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir, shuffle_partitions

FIRST_DIGITS = 3
MORE_DIGITS = 2


@dataclass(frozen=True, order=True)
class Span:
    """All groups whose digest begins with ``prefix``; ``whole`` if it is one group."""

    prefix: str
    size: int
    whole: bool


class Cutter:
    """Greedy cuts over ordered spans."""

    def __init__(self, spans: list[Span], shards: int):
        self.spans, self.shards = spans, shards
        self.ends = list(accumulate(s.size for s in spans))
        self.total = self.ends[-1] if spans else 0

    def cuts(self, capacity: int, divisible: bool) -> list[int] | None:
        """End of every shard in bytes; with ``divisible``, spans of several
        groups may be cut anywhere.  None if a shard can't take anything."""
        found, at = [], 0
        while at < self.total:
            end = at + capacity
            if end >= self.total:
                found.append(self.total)
                break
            k = bisect_right(self.ends, end)
            if self.spans[k].whole or not divisible:
                end = self.ends[k] - self.spans[k].size
            if end <= at:
                return None
            found.append(end)
            at = end
        return found

    def capacity(self, divisible: bool) -> int:
        """Smallest capacity with which the greedy cut needs no more than ``shards``."""
        low, high = 1, max(self.total, 1)
        while low < high:
            middle = (low + high) // 2
            cuts = self.cuts(middle, divisible)
            if cuts is not None and len(cuts) <= self.shards:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, low: int, high: int) -> list[str]:
        """Prefixes of the spans that a best cut may have to divide."""
        latest = self.cuts(high, True)
        found, at = set(), 0
        for k in range(min(self.shards, len(latest))):
            after = bisect_right(self.ends, min(at + low, self.total))
            at = self.ends[after - 1] if after else 0
            last = min(bisect_right(self.ends, latest[k]), len(self.spans) - 1)
            found.update(s.prefix for s in self.spans[after:last + 1] if not s.whole)
            at = min(at, latest[k])
        return sorted(found)


def _spans(rows: DataFrame, digits: int) -> list[Span]:
    sums = rows.groupBy(F.substring("digest", 1, digits).alias("prefix")).agg(
        F.sum("size").alias("size"), (F.min("digest") == F.max("digest")).alias("whole"))
    return [Span(r.prefix, r.size, r.whole) for r in sums.collect()]


def shard_starts(rows: DataFrame, shards: int) -> tuple[int, list[str]]:
    """Best capacity and the digest prefix at which each shard but the first
    begins, for ``rows(digest, size)`` with hexadecimal digests."""
    digits, spans = FIRST_DIGITS, sorted(_spans(rows, FIRST_DIGITS))
    while True:
        cutter = Cutter(spans, shards)
        low, high = cutter.capacity(True), cutter.capacity(False)
        if low >= high:
            break
        split = cutter.undecided(low, high) or [s.prefix for s in spans if not s.whole]
        lengths = sorted({len(p) for p in split})
        digits = lengths[0]
        split = {p for p in split if len(p) == digits}
        finer = _spans(rows.where(F.substring("digest", 1, digits).isin(*split)), digits + MORE_DIGITS)
        spans = sorted([s for s in spans if s.prefix not in split] + finer)
    cuts = cutter.cuts(high, False) or []
    return high, [spans[bisect_right(cutter.ends, c)].prefix for c in cuts[:-1]]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and place of every row of ``docs(doc_id, text)``.

    Returns doc_id, size, text_crc32, shard and slot; slots count from 0 without
    gaps in each shard, in hash order of the ids.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    path = run_dir(spark, "shard-sizes")
    docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("digest")
                ).write.parquet(path)
    rows = spark.read.parquet(path)
    _, starts = shard_starts(rows, shards)
    shard = sum(((F.col("digest") >= s).cast("int") for s in starts), F.lit(0))
    ranges = 4 * shuffle_partitions(spark)
    key = F.xxhash64("doc_id", "digest")
    placed = rows.withColumn("shard", shard).withColumn("key", key).withColumn(
        "range", F.shiftright((F.shiftright("key", 32) + F.lit(1 << 31)) * ranges, 32).cast("int"))
    counts = placed.groupBy("shard", "range").count()
    before = Window.partitionBy("shard").orderBy("range")
    offsets = counts.withColumn("first", F.sum("count").over(before) - F.col("count")).drop("count")
    inside = Window.partitionBy("shard", "range").orderBy("key", "doc_id")
    return (placed.withColumn("place", F.row_number().over(inside) - 1).join(offsets, ["shard", "range"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))
