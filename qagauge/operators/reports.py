"""Reports over the stores and topics: quality, traffic, stage counters and
capacity planning.  Totals that a report divides by are scalar subqueries of
the same plan, or sums over the few result rows, so no report collects data to
the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import DEFAULT_THRESHOLD, band_rank, round_decimal, score_band
from .ordering import running_totals


def over_bands(count: str) -> F.Column:
    """Sum over all rows of a band report, which has at most one for each band."""
    return F.sum(count).over(Window.partitionBy())


def percent(part, whole, digits: int = 2) -> F.Column:
    """``100 * part / whole`` rounded half up in decimal; 0.0 when whole is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    ratio = F.try_divide(part.cast("decimal(20,0)") * 100, whole.cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, digits).cast("double"), F.lit(0.0))


def score_summary(store: DataFrame) -> DataFrame:
    """Count and mean, min and max score, rounded to four places.

    The mean is summed in decimal, so the result does not depend on the
    order rows are added in.
    """
    exact = F.col("score").cast("decimal(38,18)")
    return store.agg(
        F.count("*").alias("total"),
        F.round(F.avg(exact), 4).cast("double").alias("mean_score"),
        round_decimal(F.min("score"), 4).alias("min_score"),
        round_decimal(F.max("score"), 4).alias("max_score"))


def score_distribution(store: DataFrame) -> DataFrame:
    """Rows and percent of the store per report band; empty bands are absent."""
    return (store.groupBy(score_band("score").alias("band"), band_rank("score").alias("band_rank"))
            .agg(F.count("*").alias("rows"))
            .withColumn("percent", percent("rows", over_bands("rows")))
            .select("band", F.col("band_rank").cast("int").alias("band_rank"), "rows", "percent"))


def band_report(scored: DataFrame, count_name: str = "pairs") -> DataFrame:
    """Rows, share and mean score per report band of a scored frame."""
    return (scored.groupBy(score_band("score").alias("band"))
            .agg(F.count("*").alias(count_name),
                 F.avg(F.col("score").cast("decimal(38,18)")).alias("_mean"))
            .select("band", count_name, percent(count_name, over_bands(count_name)).alias("percent"),
                    F.round("_mean", 4).cast("double").alias("mean_score")))


def daily_quality(validated: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Messages, mean score and share at or above the threshold per UTC day."""
    return (validated.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count("*").alias("messages"),
                 F.avg(F.col("score").cast("decimal(38,18)")).alias("_mean"),
                 F.count_if(F.col("score") >= threshold).alias("_high"))
            .select("day", "messages", F.round("_mean", 4).cast("double").alias("mean_score"),
                    percent("_high", "messages").alias("high_percent")))


def hot_questions(requests: DataFrame, k: int = 10, question: str = "question") -> DataFrame:
    """The ``k`` most requested questions and their share of all requests.

    Counting is a partial aggregation, so a hot question is pre-counted in
    every map task; the top ``k`` is a bounded ``TakeOrderedAndProject``.
    Ties go to the question first in UTF-8 byte order.
    """
    total = requests.agg(F.count("*")).scalar()
    counts = requests.groupBy(F.col(question).alias("question")).agg(F.count("*").alias("requests"))
    ranking = [F.desc("requests"), F.col("question").cast("binary")]
    top = counts.orderBy(*ranking).limit(k)
    # The window runs over the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*ranking)).cast("int")
    return top.select(rank.alias("rank"), "question", "requests",
                      (F.col("requests") / total).alias("share"))


def approx_distinct_per_day(requests: DataFrame, question: str = "question",
                            rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog distinct questions per UTC day."""
    return (requests.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count("*").alias("requests"),
                 F.approx_count_distinct(F.col(question), rsd).alias("distinct_questions")))


def approx_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile scores."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return scores.agg(F.count("*").alias("scores"), q.alias("_q")).select(
        "scores", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def threshold_sweep(scored: DataFrame, thresholds=None) -> DataFrame:
    """Validation rate at several thresholds, in one pass over the scores."""
    thresholds = thresholds or [round(0.40 + 0.05 * i, 2) for i in range(9)]
    aggs = [F.count("*").alias("messages")] + [
        F.count_if(F.col("score") >= t).alias(f"_v{i}") for i, t in enumerate(thresholds)]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_v{i}").alias("validated"))
        for i, t in enumerate(thresholds)])).alias("_r")
    return (wide.select("messages", rows)
            .select(F.col("_r.threshold").alias("threshold"), "messages",
                    F.col("_r.validated").alias("validated"))
            .withColumn("percent", percent("validated", "messages")))


def progress_snapshots(decoded: DataFrame, every: int = 10) -> DataFrame:
    """Cumulative counters per topic at every ``every``-th message and at the end.

    Positions and running counts come from range-partitioned running totals,
    so a topic holding most messages is numbered by many tasks.
    """
    rows = decoded.select("topic", "received_at", "msg_id", F.col("parsed").cast("long").alias("_ok"))
    numbered = running_totals(rows, order=["received_at", "msg_id"], by=["topic"],
                              sums={"readable": F.col("_ok")}, position="upto", size="_end")
    return (numbered.filter((F.col("upto") % every == 0) | (F.col("upto") == F.col("_end")))
            .select("topic", "upto", F.col("upto").alias("processed"), "readable",
                    (F.col("upto") - F.col("readable")).alias("unreadable")))
