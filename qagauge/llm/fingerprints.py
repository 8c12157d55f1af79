"""Fingerprints of texts by one-permutation MinHash, and how alike two of them are.

All runs of five lower-cased words are hashed once; the top bits of a hash choose
one of 128 bins, and each bin keeps its smallest hash.  An empty bin borrows from a
filled one, chosen by a hash of both bins, so that two texts borrow alike.  The
fingerprint holds the eight lowest bits of each bin in hexadecimal.  The share of
equal bins, corrected for bits that agree by chance, estimates the share of word
runs that two texts have in common.

Everything is built from Spark's own functions.  Defined results: a null text
counts as empty; a text of fewer than five words is one run; a text without words
has the empty fingerprint, which is like itself (1) and like no other (0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .words import WORD_PATTERN

RUN_WORDS = 5
BIN_BITS = 7
CODE_BITS = 8
BUCKET_BYTES = 64 << 20

_CODE = (1 << CODE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _bin(key: Column) -> Column:
    """Bin of a hash: its top bits as a signed number, so that bins sort as hashes do."""
    return F.shiftright(key, 64 - BIN_BITS)


def run_hashes(text: Column) -> Column:
    """Sorted 64-bit hashes of all runs of words of a text."""
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.xxhash64(w))
    return _let(words, lambda w: F.array_sort(
        F.when(F.size(w) >= RUN_WORDS, F.transform(
            F.sequence(F.lit(0), F.size(w) - RUN_WORDS), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(RUN_WORDS)))))
        .when(F.size(w) > 0, F.array(F.xxhash64(w)))
        .otherwise(F.array().cast("array<bigint>"))))


def _codes(smallest: Column) -> Column:
    """``bin * 2**CODE_BITS + code`` of all bins in order, from the filled bins' hashes."""
    half = 1 << (BIN_BITS - 1)
    own = F.transform(smallest, lambda x: F.shiftleft(_bin(x), CODE_BITS) + x.bitwiseAND(_CODE))
    empty = F.array_except(F.sequence(F.lit(-half).cast("long"), F.lit(half - 1).cast("long")),
                           F.transform(smallest, _bin))

    def borrow(b: Column) -> Column:
        choice = F.transform(smallest, lambda x: F.xxhash64(b, _bin(x)).bitwiseAND(~_CODE) + x.bitwiseAND(_CODE))
        return F.shiftleft(b, CODE_BITS) + F.array_min(choice).bitwiseAND(_CODE)

    return F.array_sort(F.concat(own, F.transform(empty, borrow)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: two hexadecimal digits for each bin, or none without words."""
    smallest = _let(run_hashes(F.coalesce(text, F.lit(""))), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))
    digits = _let(smallest, lambda s: F.when(F.size(s) > 0, F.transform(
        _codes(s), lambda c: F.substring(F.hex(c.bitwiseAND(_CODE) + _CODE + 1), 2, 2))))
    return F.lower(F.coalesce(F.array_join(digits, ""), F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs in common, 0 to 1, of two fingerprints."""
    chance = 1 / (1 << CODE_BITS)
    pairs = F.zip_with(*(F.regexp_extract_all(x, F.lit(".."), F.lit(0)) for x in (a, b)), lambda x, y: x == y)
    equal = F.size(F.filter(pairs, lambda same: same)) / float(1 << BIN_BITS)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))


def with_next(rows: DataFrame, columns: list[str], tie: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``.

    After the last row comes the first.  Ids are cut into ranges of about
    ``bucket_bytes`` of ``tie``, the text that orders rows of one id; each range is
    sorted on its own, and the first row of a range also visits the range before it.
    """
    spark = rows.sparkSession
    bytes_ = rows.agg(F.sum(F.octet_length(tie))).first()[0] or 0
    parts = max(shuffle_partitions(spark), -(-bytes_ // bucket_bytes))
    cuts = rows.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    limits = F.lit(sorted(set(cuts)) or [0])
    bucket = F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.size(F.filter(limits, lambda limit: limit < F.col("doc_id"))))
    # One row for each range.
    heads = sorted((r.bucket, r.head) for r in rows.groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("head")).collect())
    if not heads:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    places = {b: k for k, (b, _) in enumerate(heads)}
    place = F.element_at(F.lit([places.get(b, 0) for b in range(len(cuts) + 2)]), bucket + 1)
    head = F.element_at(F.array(*[F.lit(h) for _, h in heads]), F.col("_place") + 1)
    own = F.struct(F.col("_place").alias("_range"), F.lit(False).alias("_visits"))
    visit = F.struct(((F.col("_place") + 1) % len(heads)).alias("_range"), F.lit(True).alias("_visits"))
    dealt = rows.withColumn("_place", place).select(
        *rows.columns, F.inline(F.when(head.eqNullSafe(F.col("doc_id")), F.array(own, visit)).otherwise(F.array(own)))
    ).repartition(parts, "_range")
    order = Window.partitionBy("_range").orderBy("_visits", F.desc_nulls_last("doc_id"), tie)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).where(~F.col("_visits")).drop("_range", "_visits")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs(doc_id, text)``, and its edited form.

    The edited text is the first half followed by as many characters from the start of
    the next document's text, in descending order of ids.  Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and their likeness to each other (near_edited)
    and to the next document's (near_next).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    paired = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"], "text")
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = paired.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
