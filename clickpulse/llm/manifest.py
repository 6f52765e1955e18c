"""Hash-tree manifest of a dataset: one root that vouches for every row.

A row is a leaf. The leaves of one group (a source, say), in order of their keys, are hashed
three by three into nodes, these again, up to the group's subroot; the subroots, in order of
their groups, make a tree of the same kind whose top is the root.

Every built node is a table row that names its parent. To verify a dataset, a recursive
query climbs from each row's present hash to the root: at each node it appends the
siblings' hashes and folds them in. The result equals the root only if the row is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.session import new_work_dir

#: Neighbouring nodes that are hashed into one.
RUN = 3
#: A node is sent to every task if it stands above at least 1 / WIDE of all leaves.
WIDE = 10_000
#: Levels are counted from 0 in a group's tree and from here in the tree of subroots.
_TOP = 64
_LEVEL = 1 << 56  # a node's number: its level times this, and its place
_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id counts a partition's rows here

#: One row for each start row, and one for each node above it with the siblings there.
_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT s.leaf, s.node, s.slot, s.step, s.hash, CAST(NULL AS BINARY) AS siblings
  FROM {start} s LEFT SEMI JOIN {nodes} n ON s.node = n.node
  UNION ALL
  SELECT c.leaf, n.parent, n.parent_slot, c.step + 1,
         unhex(sha2(concat(array_join(slice(n.children, 1, c.slot), ''), lower(hex(c.hash)), array_join(slice(n.children, c.slot + 2, 9), '')), 256)),
         unhex(concat(array_join(slice(n.children, 1, c.slot), ''), array_join(slice(n.children, c.slot + 2, 9), '')))
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT * FROM climb"""
#: The same without siblings; one row for each start row, with the hash at the root.
_FOLD = """
WITH RECURSIVE climb AS (
  SELECT leaf, node, slot, hash FROM {start}
  UNION ALL
  SELECT c.leaf, n.parent, n.parent_slot,
         unhex(sha2(concat(array_join(slice(n.children, 1, c.slot), ''), lower(hex(c.hash)), array_join(slice(n.children, c.slot + 2, 9), '')), 256))
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT leaf, lower(hex(hash)) AS folded_root FROM climb WHERE node IS NULL"""
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_NODES = "node long, parent long, parent_slot int, children array<string>, leaves long"


def _field(column: Column) -> Column:
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each column as text behind its length in bytes, a null as ``-``."""
    return F.sha2(F.concat(*[_field(F.col(c)) for c in columns]), 256)


def _link(level: int, trees: int) -> dict[str, Column]:
    """The parent's number of a node at ``level`` and the node's place among its children.

    A group's last node hangs in the tree of subroots, if there is more than one group.
    """
    inner, single = F.col("size") > 1, F.lit(trees > 1 and level < _TOP)
    above = F.col("start") + F.floor(F.col("place") / RUN) + F.lit((level + 1) * _LEVEL)
    top = F.floor(F.col("tree") / RUN) + F.lit((_TOP + 1) * _LEVEL)
    return {"parent": F.when(inner, above).when(single, top).cast("long"),
            "parent_slot": F.when(inner, F.col("place") % RUN).otherwise(F.col("tree") % RUN).cast("int")}


def _grow(nodes: DataFrame, largest: int, level: int, trees: int, folder: str) -> DataFrame:
    """Write all levels above ``nodes``; returns the last node of each tree."""
    spark, done = nodes.sparkSession, nodes.where("size = 1")
    while largest > 1:
        level += 1
        children = F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"]
        up = (nodes.where("size > 1").groupBy("start", "tree", F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("place") / RUN).alias("place"))
              .agg(children.alias("children"), F.sum("leaves").alias("leaves"))
              .withColumn("hash", F.sha2(F.array_join("children", ""), 256))
              .withColumn("node", F.col("start") + F.col("place") + F.lit(level * _LEVEL)).withColumns(_link(level, trees)))
        up.write.parquet(f"{folder}/nodes/level={level}")
        nodes = spark.read.parquet(f"{folder}/nodes/level={level}")
        done = done.unionByName(nodes.where("size = 1").select(done.columns))
        largest = -(-largest // RUN)
    return done


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted leaves with their group's place among all rows (``start``) and among the groups
    (``tree``), its ``size``, and their own place in it.

    Rows are numbered from counts for each partition and group, so no group meets in one task.
    """
    leaves = spark.read.parquet(f"{folder}/sorted")
    runs = leaves.groupBy("part", "group").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    groups = runs.groupBy("group").agg(F.min(F.struct("part", "first")).alias("at"), F.sum("n").alias("size")).select("group", "size", "at.*")
    begun = groups.groupBy("part").agg(F.count("*").alias("groups"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    parts = (runs.groupBy("part").agg(F.sum("n").alias("rows")).join(begun, "part", "left")
             .select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("rows", "groups")]))
    groups = groups.join(parts, "part").select(
        "group", "size", (F.col("rows") + F.col("first")).alias("start"),
        (F.col("groups") + F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1).alias("tree"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select("part", "group", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (leaves.join(shifts.join(groups, "group"), ["part", "group"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("part", "group", "row", "shift"))


def write_manifest(docs: DataFrame, folder: str, columns: Sequence[str], key: str = "doc_id", group: str = "source") -> str | None:
    """Write the manifest of ``docs`` into a new ``folder``; returns the root, or None for an empty table.

    ``columns`` are hashed in this order; others don't count. A null group is a group of its own, before
    the others, and a null key stands before the others of its group. Rows of equal keys stand in order of
    their hashes, so that repeated rows are leaves of their own. Texts of any length are hashed whole.
    """
    spark = docs.sparkSession
    # hashed first, so that sorting samples and moves no texts
    docs.select(F.col(key).alias("key"), F.col(group).alias("by"), row_hash(columns).alias("hash")).write.parquet(f"{folder}/hashes")
    order = [F.asc_nulls_first("by"), F.asc_nulls_first("key"), F.asc("hash")]
    (spark.read.parquet(f"{folder}/hashes").repartitionByRange(*order).sortWithinPartitions(*order)
     .select("key", _field(F.col("by")).alias("group"), "hash", F.spark_partition_id().alias("part"),
             F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("row")).write.parquet(f"{folder}/sorted"))
    _placed(spark, folder).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    largest, trees = (n or 0 for n in placed.agg(F.max("size"), F.max("tree") + 1).first())
    leaf = placed.withColumn("leaf", F.col("start") + F.col("place")).withColumns(_link(0, trees))
    leaf.select("key", "leaf", "hash", "tree", "parent", "parent_slot").write.parquet(f"{folder}/leaves")
    spark.createDataFrame([], _NODES).write.parquet(f"{folder}/nodes/level=0")  # a single row has no node above it
    subroots = _grow(placed.select("start", "tree", "size", "place", "hash", F.lit(1).cast("long").alias("leaves")), largest, 0, trees, folder)
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots").withColumns(
        {"place": F.col("tree"), "start": F.lit(0).cast("long"), "size": F.lit(trees).cast("long"), "tree": F.lit(0).cast("long")})
    last = _grow(subroots, trees, _TOP, trees, folder).first()
    root = last["hash"] if last else None
    spark.createDataFrame([(root,)], "root string").write.parquet(f"{folder}/root")
    return root


def _joined_siblings() -> Column:
    """A climb's siblings as text, in the order of its steps."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("step", "siblings"))), lambda s: F.lower(F.hex(s["siblings"]))), "")


def _climb(start: DataFrame, folder: str, rows: int) -> DataFrame:
    """For each leaf in ``start`` the hash of all siblings up to the root, and the hash that its own one folds to.

    Far from the root, a node stands above fewer than ``rows`` / ``WIDE`` leaves and is joined with
    them. Near the root all leaves meet in few nodes, which are sent to every task with the siblings
    above them, so that from there on a leaf carries its hash alone.
    """
    spark = start.sparkSession
    nodes = spark.read.schema(_NODES).parquet(f"{folder}/nodes")
    work, least = new_work_dir(spark, "manifest"), rows // WIDE
    near = nodes.where(F.col("leaves") >= least)
    none = F.lit(None).cast("binary")
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # a climb has a row for each leaf and level
    try:
        from_node = near.select(F.col("node").alias("leaf"), F.col("parent").alias("node"), F.col("parent_slot").alias("slot"),
                                F.lit(0).alias("step"), none.alias("hash"), none.alias("siblings"))
        (spark.sql(_CLIMB, start=from_node, nodes=F.broadcast(near)).groupBy(F.col("leaf").alias("node"))
         .agg(_joined_siblings().alias("above")).write.parquet(f"{work}/above"))
        if least > 1:
            (spark.sql(_CLIMB, start=start, nodes=nodes.where(F.col("leaves") < least)).where("siblings IS NOT NULL")
             .write.parquet(f"{work}/low"))
            start = start.unionByName(spark.read.parquet(f"{work}/low"))
        arrived = start.groupBy("leaf").agg(F.max_by(F.struct("node", "slot", "hash"), "step").alias("at"), _joined_siblings().alias("below"))
        met = near.select("node", "children").join(spark.read.parquet(f"{work}/above"), "node", "left")
        here = [F.array_join(F.slice("children", 1, F.col("slot")), ""), F.array_join(F.slice("children", F.col("slot") + 2, 9), "")]
        (arrived.select("leaf", "at.*", "below").join(F.broadcast(met), "node", "left")
         .select("leaf", "node", "slot", "hash", F.sha2(F.array_join(F.array("below", *here, "above"), ""), 256).alias("proof_sha256"))
         .write.parquet(f"{work}/arrived"))
        arrived = spark.read.parquet(f"{work}/arrived")
        spark.sql(_FOLD, start=arrived, nodes=F.broadcast(near)).write.parquet(f"{work}/folded")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    return arrived.select("leaf", "proof_sha256").join(spark.read.parquet(f"{work}/folded"), "leaf")


def verify_rows(received: DataFrame, folder: str, columns: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Whether the rows that :func:`write_manifest` saw still stand in ``received``.

    Returns one row for each row of the manifest: ``key``, ``leaf``, ``subroot`` and ``root`` as written,
    ``proof_sha256`` (of all siblings on the way up), ``folded_root`` (what the received row's hash folds to)
    and ``verified``.

    A row is compared with an equal one of its key if there is any, else with the one of the smallest hash.
    A missing row has a null ``folded_root`` and isn't verified; rows of keys that the manifest lacks are not
    listed. Null keys are equal to each other here.
    """
    spark, work = received.sparkSession, new_work_dir(received.sparkSession, "manifest")
    root = spark.read.parquet(f"{folder}/root").first()["root"]
    received.select(_field(F.col(key)).alias("name"), row_hash(columns).alias("hash")).write.parquet(f"{work}/received")
    now = spark.read.parquet(f"{work}/received")
    leaves = spark.read.parquet(f"{folder}/leaves").withColumn("name", _field(F.col("key")))
    found = (leaves.join(now.distinct().withColumn("same", F.lit(True)), ["name", "hash"], "left")
             .join(now.groupBy("name").agg(F.min("hash").alias("other")), "name", "left"))
    found.select("leaf", F.col("parent").alias("node"), F.col("parent_slot").alias("slot"), F.lit(0).alias("step"),
                 F.unhex(F.when(F.col("same"), F.col("hash")).otherwise(F.col("other"))).alias("hash"),
                 F.lit(None).cast("binary").alias("siblings")).write.parquet(f"{work}/start")
    start = spark.read.parquet(f"{work}/start")
    folded = _climb(start, folder, start.count())
    subroots = spark.read.parquet(f"{folder}/subroots").select("tree", F.col("hash").alias("subroot"))
    return leaves.join(folded, "leaf").join(subroots, "tree").select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
