"""How document filters interact: every order of applying them, step by step.

Each document gets a bit mask of the filters it fails.  Documents with equal
masks behave alike, so counts per part and mask (cells) hold all that an order
of filters can show, and the work on orders doesn't grow with the documents.  A
recursive query starts from the empty order and extends each order by every
filter that it lacks; each level joins the cells and adds the figures of its step.

The copies filter fails every document whose text an earlier one holds.  Texts
travel as digests and are counted before they are shuffled, so a text that a
third of all rows repeat is one row for each task.

Defined results: a null text counts as empty; a null part is the empty string; of
equal texts the row with the smallest id is the first, and rows that repeat its id
or have none are copies; labels of one id add up to the worst; an empty table gives
no parts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .words import WORD_PATTERN

COPIES = "E"


def text_filters() -> dict[str, Column]:
    """Conditions that fail a text, by letter: A too short, B few different words,
    C many capital letters, D symbols of code and markup."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: str = "lang",
               copies: str = COPIES) -> DataFrame:
    """Documents, good and toxic ones for each part and mask of failed filters.

    ``docs`` has doc_id, text and ``part``; ``labels`` has doc_id, quality and toxic.
    Returns one row for each part, with its cells as an array of at most one
    struct for each mask.  The copies filter takes the bit after the others.
    """
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    copy_bit = 1 << len(filters)
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    ).where("good = 1 OR toxic = 1")
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    texts = (rows.join(marked, "doc_id", "left")
             .groupBy("digest", "part", "mask", F.coalesce("good", F.lit(0)).alias("good"),
                      F.coalesce("toxic", F.lit(0)).alias("toxic"))
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")))
    # A digest has at most four rows for each part here, however often its text occurs.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first_id"), "part"))
    first = F.when(F.col("place") == 1, 1).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("mask").alias("failed"), first.cast("long").alias("docs")),
                             F.struct((F.col("mask") + copy_bit).alias("failed"), (F.col("n") - first).alias("docs"))))
    return (texts.withColumn("place", place).select("part", "good", "toxic", split).where("docs > 0")
            .groupBy("part", "failed").agg(F.sum("docs").alias("n"), F.sum(F.col("docs") * F.col("good")).alias("good"),
                                           F.sum(F.col("docs") * F.col("toxic")).alias("toxic"))
            .groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells")))


def _total(field: str, condition: str) -> str:
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (a, x) -> a + x.{field})"


_FAILS, _PASSED = "x.failed & f.bit <> 0", "x.failed & w.applied = 0"
STEP_FIGURES = {
    "kept": _total("n", "x.failed & (w.applied | f.bit) = 0"),
    "removed": _total("n", f"{_FAILS} AND {_PASSED}"),
    "redundant": _total("n", f"{_FAILS} AND NOT {_PASSED}"),
    "unique_fails": _total("n", "x.failed = f.bit"),
    "good_lost": _total("good", f"{_FAILS} AND {_PASSED}"),
    "toxic_lost": _total("toxic", f"{_FAILS} AND {_PASSED}"),
}

# {cells}: part, cells.  {filters}: letter, bit.  LIMIT ALL lifts the limit on the rows
# that a recursion may make, which would otherwise bound the number of parts.
ORDERS = f"""
WITH RECURSIVE walk(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in STEP_FIGURES)}>>)
  FROM {{cells}}
  UNION ALL
  SELECT w.part, concat(w.filter_order, f.letter), w.applied | f.bit,
         concat(w.steps, array(struct({', '.join(f'{sql} AS {name}' for name, sql in STEP_FIGURES.items())})))
  FROM walk w JOIN {{filters}} f ON w.applied & f.bit = 0 JOIN {{cells}} c ON c.part = w.part)
SELECT part, filter_order, steps FROM walk LIMIT ALL"""


def order_steps(cells: DataFrame, letters: str) -> DataFrame:
    """Figures of every step of every order of the filters, for each part.

    ``shapley`` sums what the step's filter removes over all orders.
    """
    spark = cells.sparkSession
    filters = spark.range(len(letters), numPartitions=1).select(
        F.substring(F.lit(letters), F.col("id").cast("int") + 1, F.lit(1)).alias("letter"),
        F.expr("shiftleft(1, CAST(id AS INT))").alias("bit"))
    walks = spark.sql(ORDERS, cells=cells, filters=filters)
    steps = (walks.where(F.length("filter_order") == len(letters))
             .select("part", "filter_order", F.posexplode("steps").alias("before", "figures"))
             .select("part", "filter_order", (F.col("before") + 1).alias("step"), "figures.*"))
    letter = F.expr("substr(filter_order, step, 1)")
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
                  part: str = "lang", copies: str = COPIES) -> DataFrame:
    """Figures of every step of every order of ``filters`` and the copies filter."""
    filters = text_filters() if filters is None else filters
    path = run_dir(docs.sparkSession, "filter-cells")
    # Small whatever the input: each part has at most one cell for each mask.
    mask_cells(docs, labels, filters, part, copies).coalesce(1).write.parquet(path)
    return order_steps(docs.sparkSession.read.parquet(path), "".join(filters) + copies)
