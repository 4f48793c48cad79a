"""Connected components of links between nodes, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.staging import RunTables


def connected_components(links: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); root is the component's smallest node.

    Each pass points every neighbour at the smallest node next to it, first
    from the larger side and then from the smaller one, so that paths shrink to
    stars in a logarithmic number of passes. A pass is two aggregates of
    one minimum (combined before the shuffle) and two joins; it never gathers
    the neighbours of a node. Each pass is written out and the one before it
    removed.
    """
    def mark(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    step, edges = 0, tables.save(f"{name}_0", mark(links))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("low"))
        large = mark(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = mark(joined.select("a", F.col("low").alias("b")).union(joined.select("b", "low").toDF("a", "b")))
        step += 1
        new = tables.save(f"{name}_{step}", small)
        # Stars that a pass leaves as they are: the same links before and after.
        settled = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s"))
        again = new.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s"))
        done = settled.first() == again.first()
        tables.drop(f"{name}_{step - 1}")
        edges = new
        if done:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct().toDF("node", "root"))
