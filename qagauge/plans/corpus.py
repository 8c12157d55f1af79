"""Corpus preparation jobs: from the raw corpus to prepared question-answer
pairs, with the counts preparation reports and the bulk-load slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corpus
from ..operators.sampling import stratified_sample as sample
from ..session import run_dir
from ..sources.csv_files import read_questions_csv, write_questions_csv
from ..sources.tables import write_snapshot
from . import sql_parts as q
from .common import run_time, table


def raw_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corpus with missing-value tokens nulled."""
    return corpus.normalize_raw(table(spark, data_dir, "corpus_raw"))


def read_raw_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corpus, fixed schema, missing-value tokens as nulls."""
    return raw_corpus(spark, data_dir).select("line_no", "class_id", "title", "content", "best_answer")


READ_RAW_CORPUS_SQL = f"WITH {q.CLEAN_CORPUS} SELECT * FROM clean"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with all four fields present, unchanged."""
    return corpus.drop_incomplete(table(spark, data_dir, "corpus_raw"))


DROP_INCOMPLETE_SQL = f"""
WITH {q.CLEAN_CORPUS}
SELECT line_no, class_id, title, content, best_answer FROM clean
WHERE class_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND best_answer IS NOT NULL"""


def compose_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question (title, space, content) and its length in characters."""
    return corpus.compose_questions(table(spark, data_dir, "corpus_raw")).select(
        "line_no", "question", "question_chars")


COMPOSE_QUESTIONS_SQL = f"""
WITH {q.CLEAN_CORPUS}
SELECT line_no, title || ' ' || content AS question, length(title || ' ' || content) AS question_chars
FROM clean WHERE title IS NOT NULL AND content IS NOT NULL"""


def filter_question_length(spark: SparkSession, data_dir: str, lo: int = corpus.MIN_CHARS,
                           hi: int = corpus.MAX_CHARS) -> DataFrame:
    """Complete rows whose question has lo..hi characters."""
    return corpus.filter_question_length(table(spark, data_dir, "corpus_raw"), lo, hi).select(
        "line_no", "question")


FILTER_QUESTION_LENGTH_SQL = f"""
WITH {q.CLEAN_CORPUS}
SELECT line_no, title || ' ' || content AS question FROM clean
WHERE class_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND best_answer IS NOT NULL
  AND length(title || ' ' || content) BETWEEN 20 AND 2000"""


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.eligible_pairs(table(spark, data_dir, "corpus_raw"))


def stratified_sample(spark: SparkSession, data_dir: str, cap: int = corpus.DEFAULT_CAP,
                      seed: int = corpus.DEFAULT_SEED, classes=corpus.DEFAULT_CLASSES) -> DataFrame:
    """Exactly min(size, cap) rows of each listed class, chosen by seed."""
    raw = table(spark, data_dir, "corpus_raw")
    # A listed class with one row gets at least one chosen row, so a pushed-down
    # limit-1 scan decides emptiness without computing the sample twice.
    if raw.filter(F.col("class_id").isin(list(classes))).isEmpty():
        raise corpus.EmptyCorpusError("no row chosen in any class")
    return sample(raw, "class_id", "line_no", cap, seed, classes).select("line_no", "class_id")


def prepare_corpus(spark: SparkSession, data_dir: str, cap: int = corpus.DEFAULT_CAP,
                   seed: int = corpus.DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """The prepared question-answer set, written as a CSV with header.

    Writes ``{output}/prepared.csv`` (question, answer), a Parquet copy
    with line and class numbers and the preparation report, then returns the
    Parquet copy.  Fails before writing anything when no class has an
    eligible row.
    """
    raw = table(spark, data_dir, "corpus_raw")
    prepared = corpus.prepare_corpus(raw, cap, seed)
    target = output or run_dir(spark, "prepared")
    snapshot = write_snapshot(prepared, f"{target}/prepared.parquet")
    back = spark.read.parquet(snapshot)
    write_questions_csv(back, f"{target}/prepared.csv", answer="reference_answer")
    write_snapshot(corpus.preparation_report(raw, cap), f"{target}/report")
    return back.select("line_no", "class_id", "question", "reference_answer")


def preparation_report(spark: SparkSession, data_dir: str, cap: int = corpus.DEFAULT_CAP) -> DataFrame:
    """Loaded, null-dropped and length-dropped rows, and per-class choices."""
    return corpus.preparation_report(table(spark, data_dir, "corpus_raw"), cap)


PREPARATION_REPORT_SQL = f"""
WITH {q.CLEAN_CORPUS},
st AS (
  SELECT *, (class_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND best_answer IS NOT NULL) AS complete,
         length(title || ' ' || content) BETWEEN 20 AND 2000 AS len_ok
  FROM clean),
tot AS (
  SELECT count(*) AS loaded, count(*) FILTER (WHERE NOT complete) AS null_dropped,
         count(*) FILTER (WHERE complete AND NOT len_ok) AS length_dropped FROM st)
SELECT s.class_id, t.loaded, t.null_dropped, t.length_dropped, count(*) AS available,
       CASE WHEN s.class_id BETWEEN 1 AND 10 THEN least(count(*), 1000) ELSE 0 END AS chosen
FROM st s, tot t WHERE s.complete AND s.len_ok
GROUP BY s.class_id, t.loaded, t.null_dropped, t.length_dropped"""


def slice_rows(spark: SparkSession, data_dir: str, start: int = 0, limit: int | None = None) -> DataFrame:
    """Rows of the corpus in line order from ``start``, at most ``limit``."""
    return corpus.slice_rows(table(spark, data_dir, "corpus_raw").select("line_no"), "line_no",
                             start, limit).select("position", "line_no")


SLICE_ROWS_SQL = "SELECT row_number() OVER (ORDER BY line_no) - 1 AS position, line_no FROM corpus_raw"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3, width: int = 200) -> DataFrame:
    """The first eligible pairs with texts cut to ``width`` characters."""
    return corpus.preview_rows(eligible(spark, data_dir), n, width)


PREVIEW_ROWS_SQL = f"""
WITH {q.ELIGIBLE}
SELECT line_no,
  CASE WHEN length(question) > 200 THEN left(question, 200) || '...' ELSE question END AS question_preview,
  CASE WHEN length(reference_answer) > 200 THEN left(reference_answer, 200) || '...' ELSE reference_answer END
    AS answer_preview
FROM eligible ORDER BY line_no LIMIT 3"""


def make_requests(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Fresh request envelopes for every eligible pair."""
    return corpus.make_requests(eligible(spark, data_dir), run_time(now))


MAKE_REQUESTS_SQL = f"""
WITH {q.ELIGIBLE}
SELECT line_no AS request_id, question, reference_answer, 1 AS attempt, 1 AS quality_attempt,
       'pending' AS status
FROM eligible"""


def prepared_csv_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write eligible pairs as a CSV with header and read them back."""
    path = f"{output or run_dir(spark, 'pairs')}/pairs.csv"
    write_questions_csv(eligible(spark, data_dir), path, answer="reference_answer")
    return read_questions_csv(spark, path)


PREPARED_CSV_ROUND_TRIP_SQL = f"""
WITH {q.ELIGIBLE}
SELECT question, reference_answer AS answer FROM eligible"""
