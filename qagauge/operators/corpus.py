"""Corpus preparation: raw rows to prepared question-answer pairs.

Preparation nulls the missing-value tokens, drops incomplete rows, composes
each question as ``title + ' ' + content`` (untrimmed), keeps questions of
20..2000 characters and samples at most ``cap`` rows per class 1..10.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import char_length, compose_question, is_present, null_if_missing, preview
from .ordering import with_positions
from .sampling import stratified_sample

TEXT_FIELDS = ("title", "content", "best_answer")
DEFAULT_CLASSES = tuple(range(1, 11))
MIN_CHARS = 20
MAX_CHARS = 2000
DEFAULT_CAP = 1000
DEFAULT_SEED = 42


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Turn missing-value tokens in the text fields into nulls."""
    return raw.withColumns({c: null_if_missing(c) for c in TEXT_FIELDS})


def complete_rows(raw: DataFrame) -> F.Column:
    return F.col("class_id").isNotNull() & is_present("title") & is_present("content") \
        & is_present("best_answer")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows whose class and three text fields are all present, unchanged."""
    return raw.filter(complete_rows(raw))


def compose_questions(raw: DataFrame) -> DataFrame:
    """Question and its length for rows with a title and a content."""
    return (raw.filter(is_present("title") & is_present("content"))
            .withColumn("question", compose_question("title", "content"))
            .withColumn("question_chars", char_length("question")))


def length_ok(question: str = "question", lo: int = MIN_CHARS, hi: int = MAX_CHARS) -> F.Column:
    return char_length(question).between(lo, hi)


def filter_question_length(raw: DataFrame, lo: int = MIN_CHARS, hi: int = MAX_CHARS) -> DataFrame:
    """Complete rows whose composed question has lo..hi characters."""
    return (drop_incomplete(raw).withColumn("question", compose_question("title", "content"))
            .filter(length_ok("question", lo, hi)))


def eligible_pairs(raw: DataFrame, lo: int = MIN_CHARS, hi: int = MAX_CHARS,
                   classes: Sequence[int] = DEFAULT_CLASSES) -> DataFrame:
    """Complete rows of the listed classes with a question of lo..hi characters.

    Columns: ``line_no, class_id, question, reference_answer``.
    """
    return (filter_question_length(raw, lo, hi)
            .filter(F.col("class_id").isin(list(classes)))
            .select("line_no", "class_id", "question",
                    F.col("best_answer").alias("reference_answer")))


class EmptyCorpusError(RuntimeError):
    """Raised when preparation would choose no row at all."""


def prepare_corpus(raw: DataFrame, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED,
                   classes: Sequence[int] = DEFAULT_CLASSES, lo: int = MIN_CHARS,
                   hi: int = MAX_CHARS, check: bool = True) -> DataFrame:
    """The prepared set: at most ``cap`` eligible rows per class, chosen by seed.

    With ``check`` the job fails, before anything is written, when no class
    has an eligible row.
    """
    pairs = eligible_pairs(raw, lo, hi, classes)
    if check and pairs.isEmpty():
        raise EmptyCorpusError("no eligible corpus row in any class")
    return stratified_sample(pairs, "class_id", "line_no", cap, seed, classes)


def preparation_report(raw: DataFrame, cap: int = DEFAULT_CAP,
                       classes: Sequence[int] = DEFAULT_CLASSES, lo: int = MIN_CHARS,
                       hi: int = MAX_CHARS) -> DataFrame:
    """Rows loaded, lost to missing fields, lost to length, and chosen per class.

    One pass over the corpus computes the per-class counts; the run-wide
    totals come from the same aggregate as scalar subqueries.
    """
    staged = raw.withColumns({
        "_complete": complete_rows(raw),
    }).withColumn("_long_ok", F.col("_complete") & length_ok(
        F.concat(F.col("title"), F.lit(" "), F.col("content")), lo, hi))
    per_class = (staged.groupBy("class_id")
                 .agg(F.count("*").alias("_rows"),
                      F.count_if(~F.col("_complete")).alias("_null_dropped"),
                      F.count_if(F.col("_complete") & ~F.col("_long_ok")).alias("_length_dropped"),
                      F.count_if(F.col("_long_ok")).alias("available")))
    totals = per_class.agg(F.sum("_rows").alias("loaded"),
                           F.sum("_null_dropped").alias("null_dropped"),
                           F.sum("_length_dropped").alias("length_dropped"))
    listed = F.col("class_id").isin(list(classes))
    return (per_class.filter(F.col("available") > 0)
            .select("class_id",
                    totals.select("loaded").scalar().alias("loaded"),
                    totals.select("null_dropped").scalar().alias("null_dropped"),
                    totals.select("length_dropped").scalar().alias("length_dropped"),
                    "available",
                    F.when(listed, F.least(F.col("available"), F.lit(cap))).otherwise(0)
                    .cast("long").alias("chosen")))


def slice_rows(df: DataFrame, order_col: str, start: int = 0, limit: int | None = None) -> DataFrame:
    """Rows numbered from 0 in ``order_col`` order, kept from ``start`` for
    ``limit`` rows (to the end without a limit)."""
    numbered = with_positions(df, [order_col], name="_pos1").withColumn(
        "position", F.col("_pos1") - 1).drop("_pos1")
    keep = F.col("position") >= start
    if limit is not None:
        keep = keep & (F.col("position") < start + limit)
    return numbered.filter(keep)


def preview_rows(pairs: DataFrame, n: int = 3, width: int = 200) -> DataFrame:
    """The first ``n`` pairs by line number with shortened texts."""
    return (pairs.orderBy("line_no").limit(n)
            .select("line_no", preview("question", width).alias("question_preview"),
                    preview("reference_answer", width).alias("answer_preview")))


def make_requests(pairs: DataFrame, now) -> DataFrame:
    """Fresh request envelopes: first attempt, first quality round, pending."""
    return pairs.select(
        F.col("line_no").alias("request_id"), "question", "reference_answer",
        F.lit(1).alias("attempt"), F.lit(1).alias("quality_attempt"),
        F.lit("pending").alias("status"), F.lit(now).cast("timestamp").alias("event_time"))
