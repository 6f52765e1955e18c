"""Fixity audit of WARC archives: find the records in which two replicas differ.

Every record is a leaf of its archive's hash tree. Above it stand ranges of offsets,
each 16 times as wide as the one below, up to the whole archive. The audit compares
the archives' roots and follows only branches whose hashes differ, so that the
comparison of two sound replicas ends at the roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import new_work_dir

#: Width of the ranges as powers of two, from the leaves up: 64 KB to 4 GB.
LEVELS = (16, 20, 24, 28, 32)


def warc_record(kind: Column, uri: Column, content: Column) -> Column:
    """The bytes of one WARC/1.0 record; a null counts as empty."""
    body = F.coalesce(content.cast("binary"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def _leaves(records: DataFrame) -> DataFrame:
    hashed = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    # records at one offset make one leaf, whatever their order
    return (records.select("archive", "offset", hashed.alias("sha256"), F.octet_length("record").cast("long").alias("size"))
            .groupBy("archive", "offset").agg(F.sort_array(F.collect_list("sha256")).alias("all"), F.max("size").alias("size"))
            .select("archive", "offset", F.when(F.size("all") == 1, F.col("all")[0]).otherwise(F.sha2(F.array_join("all", ""), 256)).alias("sha256"), "size"))


def _ranges(nodes: DataFrame, width: int | None) -> DataFrame:
    """The nodes one level up: ranges of 2 ** ``width`` bytes, or whole archives."""
    start = F.lit(0).cast("long") if width is None else F.shiftleft(F.shiftright("offset", width), width)
    children = F.sort_array(F.collect_list(F.struct("offset", "sha256")))
    text = F.array_join(F.transform(children, lambda c: F.concat(c["offset"].cast("string"), F.lit(":"), c["sha256"])), ",")
    return nodes.groupBy("archive", start.alias("offset")).agg(F.sha2(text, 256).alias("sha256"))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which ``replica`` differs from ``original``.

    Both hold ``archive`` (string), ``offset`` (long, the record's place in the archive) and
    ``record`` (binary). Returns ``archive``, ``offset``, ``state`` (``changed``,
    ``missing`` from the replica, or ``extra`` in it), ``expected_sha256``,
    ``found_sha256`` and ``size`` (bytes in the original, else in the replica).

    Rows with a null archive or offset can't be placed and are left out. A null record
    counts as empty. Several records at one offset are compared as one.
    """
    spark, folder = original.sparkSession, new_work_dir(original.sparkSession, "fixity")
    trees = []
    for name, records in (("original", original), ("replica", replica)):
        _leaves(records.dropna(subset=["archive", "offset"])).write.parquet(f"{folder}/{name}")
        levels = [spark.read.parquet(f"{folder}/{name}")]
        for width in (*LEVELS, None):  # written, so that each node is hashed once
            _ranges(levels[-1], width).write.parquet(f"{folder}/{name}-{width}")
            levels.append(spark.read.parquet(f"{folder}/{name}-{width}"))
        trees.append(levels)

    def differing(level: int, within: DataFrame | None) -> DataFrame:
        sides = []
        for side, tree in zip(("expected", "found"), trees, strict=True):
            nodes = tree[level]
            if within is not None:
                width = (*LEVELS, None)[level]
                parent = F.lit(0).cast("long") if width is None else F.shiftleft(F.shiftright("offset", width), width)
                nodes = nodes.withColumn("parent", parent).join(
                    within.select("archive", F.col("offset").alias("parent")), ["archive", "parent"], "left_semi").drop("parent")
            sides.append(nodes.withColumnsRenamed({"sha256": f"{side}_sha256", "size": f"{side}_size"}))
        return sides[0].join(sides[1], ["archive", "offset"], "full").where("not (expected_sha256 <=> found_sha256)")

    found = None
    for level in range(len(LEVELS) + 1, -1, -1):
        found = differing(level, found)
        if level:
            found.select("archive", "offset").write.parquet(f"{folder}/differing-{level}")
            found = spark.read.parquet(f"{folder}/differing-{level}")
    state = F.when(F.col("found_sha256").isNull(), "missing").when(F.col("expected_sha256").isNull(), "extra").otherwise("changed")
    return found.select("archive", "offset", state.alias("state"), "expected_sha256", "found_sha256",
                        F.coalesce("expected_size", "found_size").alias("size"))
