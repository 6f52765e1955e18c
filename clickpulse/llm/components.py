"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a`` and ``b`` of one type
    that can be ordered): columns ``node`` and ``component``, its smallest node.

    Alternates large-star and small-star steps: each node hangs its larger, then its
    smaller neighbours on the smallest node it knows, until nothing changes. That
    takes about as many steps as the logarithm of the longest path. Neighbours are only ever
    aggregated and joined, so a node with very many of them is split like any
    skewed key. Each step is written under ``spark.checkpoint.dir``, which ends the
    lineage. Edges with a null end and loops count for nothing.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")

    def written(step: int, rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows.write.parquet(f"{folder}/{step}")
        rows = spark.read.parquet(f"{folder}/{step}")
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    tree, mark = written(0, edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    step = 0
    while mark[0]:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        tree, after = written(step, small.union(least.select("a", "m")).distinct())
        if after == mark:
            break
        mark = after
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tree.select("b", "b").distinct())
