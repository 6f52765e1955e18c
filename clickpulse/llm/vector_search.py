"""Exact top-k search by inner product over Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells; their centres are vectors of the data, picked by a hash of the key.
CELLS = 96
#: Vectors that one task compares with its queries at once, about.
BLOCK = 4096
#: Queries that one task holds, about.
QUERY_BLOCK = 1 << 16


def whole_components(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null
    or not finite, or the vector is empty."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products: by doubles while every sum fits them."""
    if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * data.shape[1] < 2**53:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.astype(np.int64).T


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                       vector: str = "vector", cells: int = CELLS, block: int = BLOCK,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each query its ``k`` rows of ``vectors`` with the highest inner products.

    Both tables hold ``key`` (long) and ``vector`` (array of whole numbers); a row never answers
    itself, which its key tells. Ties go to the smaller key. Returns ``query_id``,
    ``rank`` from 1, ``key`` and ``score``; fewer than ``k`` rows where there are
    fewer. Rows with a null vector take no part, nor do those whose length is not the most
    common one.

    Each vector joins the cell of its nearest centre. A cell's count, radius and
    smallest distances bound what a query can score there from both sides, so a query
    goes only to cells that can hold one of its answers. Cells are cut into blocks by
    a hash, however many vectors share one, and each block returns ``k`` rows a query at most.
    Queries are cut into blocks by a hash too, and a block of vectors meets each of those
    that need its cell on its own, so that a task's memory does not grow with either table.
    """
    lengths = vectors.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("n")).count()
    common = lengths.orderBy(F.desc("count"), "n").first()
    schema = f"query_id long, rank int, `{key}` long, score long"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    named = lambda rows: rows.where(F.size(vector) == common["n"]).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    data, asked = named(vectors), named(queries)
    picked = data.orderBy(F.xxhash64("id"), "id").limit(cells).collect()
    centres = np.unique(np.array([r["vector"] for r in picked], np.float64), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                apart = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
                cell = apart.argmin(axis=1)
                distance = np.linalg.norm(x - centres[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)],
                                                 ["id", "vector", "cell", "distance"])

    placed = data.mapInArrow(place, "id long, vector array<long>, cell int, distance double")
    # k + 1 distances: one of these vectors may be the query itself
    nearest = Window.partitionBy("cell").orderBy("distance", "id")
    inner = {(r["cell"], r["n"]): r["distance"] for r in
             placed.select("cell", "distance", F.row_number().over(nearest).alias("n")).where(F.col("n") <= k + 1).collect()}
    summary = {r["cell"]: (r["count"], r["radius"]) for r in
               placed.groupBy("cell").agg(F.count("*").alias("count"), F.max("distance").alias("radius")).collect()}
    used = np.array(sorted(summary))
    radius = np.array([summary[c][1] for c in used])
    blocks = np.array([-(-summary[c][0] // block) for c in used])
    close = np.array([[inner.get((c, n), np.inf) for n in range(1, k + 2)] for c in used])
    there = np.isfinite(close)  # no bound for vectors that a cell lacks, whatever the query's length

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                q = _matrix(part.column("vector"))
                size = np.linalg.norm(q, axis=1)[:, None]
                middle = q @ centres[used].T
                sure = middle[:, :, None] - size[:, :, None] * np.where(there, close, 0)
                sure = np.where(there, sure, -np.inf).reshape(len(q), -1)
                floor = np.full(len(q), -np.inf) if sure.shape[1] <= k else -np.partition(-sure, k, axis=1)[:, k]
                floor = floor - 1e-6 * (1 + np.where(np.isfinite(floor), np.abs(floor), 0))
                row, cell = np.nonzero(middle + size * radius * (1 + 1e-9) + 1e-6 >= floor[:, None])
                copies = blocks[cell]
                row, cell = np.repeat(row, copies), np.repeat(cell, copies)
                number = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(used[cell].astype(np.int32)), pa.array(number.astype(np.int32)), pa.array(floor[row])],
                    ["id", "vector", "cell", "block", "floor"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, x = left.column("id").to_numpy(), _matrix(left.column("vector"))
            for first in range(0, right.num_rows, 256):
                part = right.slice(first, 256)
                asks = part.column("id").to_numpy()
                score = _scores(_matrix(part.column("vector")), x)
                fits = (score >= part.column("floor").to_numpy()[:, None]) & (asks[:, None] != ids)
                if x.shape[0] > k + 1:
                    fits &= score >= -np.partition(-score, k, axis=1)[:, [k]]
                row, col = np.nonzero(fits)
                order = np.lexsort((ids[col], -score[row, col], row))
                row, col = row[order], col[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, col = row[place < k], col[place < k]
                out["query_id"].append(asks[row])
                out["id"].append(ids[col])
                out["score"].append(score[row, col])
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.int64()) for n, v in out.items()})

    count = F.element_at(F.create_map(*[F.lit(int(x)) for c, b in zip(used, blocks, strict=True) for x in (c, b)]), F.col("cell"))
    parts = max(-(-asked.count() // query_block), 1)
    asked = (asked.mapInArrow(route, "id long, vector array<long>, cell int, block int, floor double")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))
    # a cell is copied to the blocks of queries that need it
    cut = (placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), count).cast("int").alias("block"))
           .join(asked.select(F.col("cell").alias("cell"), F.col("part").alias("part")).distinct(), "cell"))
    group = ["cell", "block", "part"]
    found = (cut.groupBy(*group).cogroup(asked.groupBy(*group))
             .applyInArrow(solve, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score"))
