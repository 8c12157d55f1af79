"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .arrow import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links(a, b)``: the smallest id reachable.

    Each round points every id to its smallest neighbour, follows that pointer
    once more, and contracts the links, until none is left.  Rounds are written
    to the shared folder, so a lost executor costs one round at most.  Links
    with a null end are ignored.
    """
    folder = run_dir(links.sparkSession, "components")

    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    left, nodes, number = written(tidy(links), f"{folder}/links-0"), None, 0
    while not left.isEmpty():
        number += 1
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        onward = to.select(F.col("node").alias("to"), F.col("to").alias("next"))
        pointers = written(to.join(onward, "to").select("node", F.col("next").alias("to")), f"{folder}/pointers-{number}")
        for end in ("a", "b"):
            left = left.join(pointers.select(F.col("node").alias(end), "to"), end).drop(end).withColumnRenamed("to", end)
        left = written(tidy(left), f"{folder}/links-{number}")
        if nodes is None:
            nodes = pointers.select("node", F.col("to").alias("component"))
        else:
            moved = pointers.select(F.col("node").alias("component"), "to")
            nodes = nodes.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    if nodes is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes
