"""Importance resampling: draw documents that look like a target collection.

Words and runs of words fall into buckets by the CRC-32 of their bytes.  A
bucket's gain says how much more often the target collection uses it than the
documents do; a document's weight is the mean gain of its features.  Weights plus
Gumbel noise, which depends on the seed and the id alone, turn the largest scores
into a weighted draw without replacement, the same in every run.

CRC-32 is linear: the checksum of a span is a constant of its length XOR one
contribution of each byte, which only depends on the byte and its distance from
the end.  So all spans of a batch are hashed at once: look up every byte's
contribution in a table and XOR them over each span.  Spans longer than the table
are cut into blocks from the end, whose sums are folded in pairs.

Defined results: a null text has no words; a document without features weighs 0; a
null id takes part with the noise of an empty id; repeated rows score and rank like
others; an empty table draws nothing; an empty target makes rare features gain.
"""

from __future__ import annotations

import math
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import run_dir
from .arrow import map_batches, written
from .words import blocks

BUCKETS = 10_000
MIN_WORDS = 20
TABLE_BYTES = 256

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# Words are runs of a-z, digits and all bytes of characters beyond ASCII.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_BLANK = np.uint8(0x20)


def _advance(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Contributions after more bytes have followed, by a table of :func:`_steps`."""
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


@cache
def _one_byte() -> np.ndarray:
    """Contribution of each value of the last byte of a span."""
    none = zlib.crc32(b"\0")
    return np.array([zlib.crc32(bytes([b])) ^ none for b in range(256)], dtype=np.uint32)


@cache
def _steps(doublings: int) -> np.ndarray:
    """Effect of 2**doublings following bytes on each byte of a contribution."""
    if doublings == 0:
        byte = np.arange(256, dtype=np.uint32)
        return np.stack([_one_byte()[byte], byte, byte << np.uint32(8), byte << np.uint32(16)])
    half = _steps(doublings - 1)
    return np.stack([_advance(column, half) for column in half])


@cache
def contributions() -> np.ndarray:
    """Table of every byte's contribution, by distance from the end of its span."""
    rows = [_one_byte()]
    for _ in range(TABLE_BYTES - 1):
        rows.append(_advance(rows[-1], _steps(0)))
    return np.concatenate(rows)


def _length_constants(sizes: np.ndarray) -> np.ndarray:
    """Checksum of as many zero bytes as each span is long."""
    different, place = np.unique(sizes, return_inverse=True)
    found, crc, at = np.empty(len(different), dtype=np.uint32), 0, 0
    for k, size in enumerate(different.tolist()):
        crc, at = zlib.crc32(bytes(size - at), crc), size
        found[k] = crc
    return found[place]


def _fold(sums: np.ndarray) -> int:
    """Contribution of a span from those of its blocks, first block first."""
    doublings = TABLE_BYTES.bit_length() - 1
    while len(sums) > 1:
        if len(sums) % 2:
            sums = np.concatenate([np.zeros(1, np.uint32), sums])
        sums = _advance(sums[0::2], _steps(doublings)) ^ sums[1::2]
        doublings += 1
    return int(sums[0])


def span_checksums(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """CRC-32 of every non-empty span ``data[start:stop]``; spans may overlap."""
    if len(start) == 0:
        return np.zeros(0, np.uint32)
    size = stop - start
    parts = -(-size // TABLE_BYTES)
    first = np.cumsum(parts) - parts
    # Blocks are full but for the first one of each span.
    left = np.repeat(parts + first, parts) - np.arange(parts.sum()) - 1
    end = np.repeat(stop, parts) - left * TABLE_BYTES
    begin = np.maximum(np.repeat(start, parts), end - TABLE_BYTES)
    length = end - begin
    offset = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(begin - offset, length)
    values = contributions()[((np.repeat(end, length) - 1 - at) << 8) | data[at]]
    sums = np.bitwise_xor.reduceat(values, offset)
    totals = sums[first]
    for k in np.flatnonzero(parts > 1):
        totals[k] = _fold(sums[first[k]:first[k] + parts[k]])
    return totals ^ _length_constants(size)


def _text_features(data: np.ndarray, offsets: np.ndarray, longest: int):
    """Row and CRC-32 of every run of up to ``longest`` words, joined by one blank,
    and the number of words of each row."""
    rows = len(offsets) - 1
    data = _FOLD[data]
    inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    stop = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    row = np.searchsorted(offsets, start, side="right") - 1
    words = np.bincount(row, minlength=rows)
    found = [(row, span_checksums(data, start, stop))]
    if longest > 1 and len(start):
        # Runs are spans of the words written one after another with one blank between them.
        size = stop - start + 1
        end = np.cumsum(size)
        at = np.arange(end[-1]) + np.repeat(start - end + size, size)
        joined = data[np.minimum(at, len(data) - 1)]
        joined[end - 1] = _BLANK
        for n in range(2, longest + 1):
            whole = np.flatnonzero(row[:len(row) - n + 1] == row[n - 1:])
            found.append((row[whole], span_checksums(joined, (end - size)[whole], end[whole + n - 1] - 1)))
    return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found]), words


def feature_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """Features of ``texts(text)`` in each bucket, added up by each task first."""
    def make():
        def work(batch: pa.RecordBatch):
            counts = np.zeros(buckets, dtype=np.int64)
            for block in blocks(batch.column("text")):
                _, crcs, _ = _text_features(block.data, block.offsets, longest)
                counts += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
            used = np.flatnonzero(counts)
            yield {"bucket": used, "n": counts[used]}
        return work

    sums = map_batches(texts.select("text"), make, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    # One row for each bucket, a bound that a parameter sets.
    for r in sums.collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and documents."""
    all_, wanted = (float(c.sum() + len(c)) for c in (counts, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_ / ((s + 1.0) * wanted)))
                     for s, t in zip(counts.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, words, features and weight (floored mean gain) of every row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def make():
        def work(batch: pa.RecordBatch):
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                row, crcs, words = _text_features(block.data, block.offsets, longest)
                features = np.bincount(row, minlength=block.rows)
                total = np.zeros(block.rows, dtype=np.int64)
                np.add.at(total, row, gains[crcs % np.uint32(len(gains))])
                yield {"doc_id": ids.slice(block.first, block.rows), "n_words": words, "n_features": features,
                       "weight": total // np.maximum(features, 1)}
        return work

    return map_batches(docs.select("doc_id", "text"), make,
                       f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of Gumbel noise drawn from the digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / F.lit(2.0 ** 32)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more by likeness to ``target``.

    ``docs`` has doc_id and text, ``target`` has text.  Returns doc_id, n_features,
    weight, score and rank (from 1, null if not drawn) of every row.
    """
    spark = docs.sparkSession
    gains = bucket_gains(feature_counts(docs, buckets, longest), feature_counts(target, buckets, longest))
    scored = written(weigh_documents(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed)),
                     run_dir(spark, "resampling-scores"))
    able = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    drawn = scored.where(able).count() * percent // 100
    placed = with_positions(scored.where(able).withColumn("_order", -F.col("score")), ["_order", "doc_id"], name="_place")
    rank = F.when(F.col("_place") <= drawn, F.col("_place"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
