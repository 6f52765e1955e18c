"""Rankings: top-k with the dashboard's tie order, full rankings and approximate top-k.

Ties in a count are broken by the key in descending UTF-8 byte order, which is
how Spark compares strings, so ``desc(key)`` is the tie rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Feed sizes of the dashboard.
TOP_CITIES = 5
TOP_KEYWORDS = 7
#: Items an approximate ranking tracks; its count error is at most about
#: 3.5 / APPROX_TRACKED of the number of items counted.
APPROX_TRACKED = 10_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _order(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).desc()]


def _ahead(count: str, key: str):
    """Array-sort comparator: greater count first, then greater key."""
    def compare(a, b):
        return (F.when(a[count] > b[count], -1).when(a[count] < b[count], 1)
                .when(a[key] > b[key], -1).when(a[key] < b[key], 1).otherwise(0))
    return compare


def top_k(counts: DataFrame, count: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest counts, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    k rows per partition, so only k rows per task ever move; the k winners are
    then numbered as one sorted array of at most k entries.
    """
    columns = counts.columns
    best = counts.orderBy(*_order(count, key)).limit(k)
    rows = best.agg(F.array_sort(F.collect_list(F.struct(*columns)), _ahead(count, key))
                    .alias("_rows"))
    ranked = rows.select(F.posexplode("_rows").alias("_i", "_r"))
    return ranked.select((F.col("_i") + 1).cast("int").alias("rank"),
                         *[F.col(f"_r.{c}").alias(c) for c in columns])


def rank_all(counts: DataFrame, count: str, key: str, checkpoint: bool = True) -> DataFrame:
    """Every row ranked 1..n by count descending, key descending, without a one-task window.

    The rows are range-partitioned and sorted in that order; a row's rank is its
    position inside its partition plus the sizes of all earlier partitions, taken
    from a per-partition count (one row per partition). The sorted rows are
    checkpointed so that both passes see the same partitioning.
    """
    order = _order(count, key)
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (counts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    if checkpoint:
        placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # one entry per partition: the offset of a partition is the sum of the sizes before it
    parts_in_order = sizes.agg(F.array_sort(F.collect_list(F.struct("_part", "_size")))
                               .alias("_p"))
    offsets = parts_in_order.select(F.posexplode("_p").alias("_i", "_e"), "_p").select(
        F.col("_e._part").alias("_part"),
        F.aggregate(F.slice("_p", F.lit(1), F.col("_i")), F.lit(0).cast("bigint"),
                    lambda acc, e: acc + e["_size"]).alias("_offset"))
    ranked = placed.join(F.broadcast(offsets), "_part")
    columns = [c for c in counts.columns]
    return ranked.select((F.col("_offset") + F.col("_pos") + 1).cast("int").alias("rank"),
                         *columns)


def approx_top_k(items: DataFrame, item: str, k: int, count_name: str,
                 tracked: int = APPROX_TRACKED) -> DataFrame:
    """Approximate top-k of ``item`` from a mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``tracked`` items and sketches merge, so
    state stays bounded however many distinct items there are. Reported counts
    are estimates; ties are broken as in :func:`top_k`.
    """
    sketch = items.filter(F.col(item).isNotNull()).agg(
        F.expr(f"approx_top_k({item}, {int(k)}, {int(tracked)})").alias("_top"))
    rows = sketch.select(F.inline("_top")).select(
        F.col("item").alias(item), F.col("count").cast("bigint").alias(count_name))
    return top_k(rows, count_name, item, k)


def sketch_of(items: DataFrame, item: str, tracked: int = APPROX_TRACKED) -> DataFrame:
    """One row holding a mergeable frequent-items sketch of ``item`` (column ``sketch``).

    Its size is bounded by ``tracked``, however many distinct items there are, so a
    stream can keep it as state instead of one counter per item.
    """
    return items.filter(F.col(item).isNotNull()).agg(
        F.expr(f"approx_top_k_accumulate(`{item}`, {int(tracked)})").alias("sketch"))


def merge_sketches(sketches: DataFrame, tracked: int = APPROX_TRACKED) -> DataFrame:
    """Fold a few rows of sketches (column ``sketch``) into one sketch.

    The rows are brought into one partition first: each sketch is bounded, and the
    combining aggregate cannot serialize the partial state of an empty partition.
    """
    return sketches.coalesce(1).agg(
        F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))


def top_k_of_sketch(sketch: DataFrame, k: int, item: str, count_name: str) -> DataFrame:
    """The ``k`` items with the greatest estimated counts in a sketch, ranked as :func:`top_k`."""
    rows = sketch.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(k)})"))).select(
        F.col("item").alias(item), F.col("count").cast("bigint").alias(count_name))
    return top_k(rows, count_name, item, k)


#: Tasks that merge weighted sketches before the last one does.
_MERGERS = 32


def weighted_sketch(rows: DataFrame, item: str, weight: str, tracked: int = APPROX_TRACKED) -> DataFrame:
    """At most ``tracked`` frequent items with their summed weights, from rows that may be counts already.

    A task adds up weights until it holds twice as many items as it may keep; then the largest stay,
    less the weight of the first one that goes. Sketches merge in the same way, so no task
    holds more, whatever the number of items. A weight is too low by the total weight / ``tracked`` at most.
    Null items and weights don't count; weights must not be negative.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"item": pa.array([], pa.string()), "weight": pa.array([], pa.int64())})

        def keep(table: pa.Table) -> pa.Table:
            table = table.sort_by([("weight", "descending")])
            left = table.column("weight").to_numpy()[:tracked] - table.column("weight")[tracked].as_py()
            return pa.table({"item": table.column("item")[:tracked], "weight": left}).filter(pa.array(left > 0))

        for batch in batches:
            both = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)]).group_by("item").aggregate([("weight", "sum")])
            held = pa.table({"item": both.column("item"), "weight": both.column("weight_sum")})
            if held.num_rows > 2 * tracked:
                held = keep(held)
        if held.num_rows > tracked:
            held = keep(held)
        yield from held.combine_chunks().to_batches()

    schema = "item string, weight long"
    found = rows.select(F.col(item).cast("string").alias("item"), F.col(weight).cast("long").alias("weight")).dropna()
    for tasks in (None, _MERGERS, 1):
        found = (found.repartition(tasks) if tasks else found).mapInArrow(fold, schema)
    return found.select(F.col("item").alias(item), F.col("weight").alias(weight))
