"""CSV corpora: the headerless raw corpus and the prepared pair file.

Values may hold newlines, double quotes, backslashes and outer blanks, so
files are written and read with RFC 4180 quoting (a quote inside a value is
doubled), no backslash escaping and no white-space trimming.  ``multiLine``
CSV files cannot be split, so large corpora should be converted to Parquet
once and read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import null_if_missing
from ..operators.ordering import with_positions

RAW_CORPUS_SCHEMA = "class_id INT, title STRING, content STRING, best_answer STRING"

# Reader and writer options that make values round-trip byte for byte.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

QUESTION_HEADERS = ("question", "pregunta")
ANSWER_HEADERS = ("answer", "respuesta", "mejor_respuesta")


def read_raw_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless four-column corpus with a fixed schema.

    Missing-value tokens become nulls; ``line_no`` numbers rows from 1 in
    file-name order, then file order.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("header", "false").schema(RAW_CORPUS_SCHEMA)
           .csv(path)
           .withColumns({"_file": F.input_file_name(), "_row": F.monotonically_increasing_id()}))
    # One row for each file: the rows in the files before it.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = raw.groupBy("_file").agg(F.count("*").alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = with_positions(raw, ["_row"], by=["_file"], name="_line").join(files, "_file")
    return numbered.select((F.col("_before") + F.col("_line")).alias("line_no"), "class_id", *[null_if_missing(c).alias(c)
                                                    for c in ("title", "content", "best_answer")])


def write_questions_csv(pairs: DataFrame, path: str, question: str = "question",
                        answer: str = "answer") -> str:
    """Write pairs as a CSV with header ``question,answer`` and no index.

    The jobs write each prepared file to a fresh folder of the run, which
    stands in for overwriting a fixed file: the writer never deletes a path
    it was handed, so an existing ``path`` is an error.
    """
    (pairs.select(F.col(question).alias("question"), F.col(answer).alias("answer"))
     .write.mode("errorifexists").options(**CSV_OPTIONS).option("header", "true")
     .option("quoteAll", "true").csv(path))
    return path


def read_questions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared pair file by header name.

    The answer column may be headed ``answer``, ``respuesta`` or
    ``mejor_respuesta``; the question ``question`` or ``pregunta``.
    """
    df = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path)
    q = next((c for c in QUESTION_HEADERS if c in df.columns), None)
    a = next((c for c in ANSWER_HEADERS if c in df.columns), None)
    if q is None or a is None:
        raise ValueError(f"{path}: no question or answer column in header {df.columns}")
    return df.select(F.col(q).alias("question"), F.col(a).alias("answer"))
