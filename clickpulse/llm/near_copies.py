"""Groups of near copies among documents, by bottom-k sketches and exact Jaccard.

A document's set holds the 64-bit hashes of its distinct word shingles, in ascending
order, so the first k of them are its bottom-k sketch under that one hash function.

1. A shingle that no other set holds counts against its own document whatever that is compared
   with. Documents with too many of them can't reach the threshold and are
   finished; in most corpora that is nearly all of them.
2. The smallest values of the others form inverted lists. Linked sets share one of
   these values but for a chance of (1 - threshold) ** LISTED.
3. In each list, the union of two sketches estimates the similarity, and the full
   sets confirm it.

Equal sets count as one throughout. Long lists are cut into blocks that meet in pairs, and a
list returns one edge a member, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.text_arrays import mix, shingle_sets, slices
from clickpulse.session import new_work_dir

#: Sketch size of the estimate.
SKETCH = 128
#: Values of each sketch that get an inverted list.
LISTED = 12
#: Members of a list that meet in one task.
MEMBERS = 1500
#: Shingles that are counted in one task, about.
BUCKET = 2_000_000
_ROW = ["_row_a", "_row_b"]


def _row_hashes(key: str, text: str) -> dict[str, Column]:
    """Two hashes that tell documents apart by key and text."""
    return {"_row_a": F.xxhash64(key, text), "_row_b": F.xxhash64(F.lit(1), text, key)}


def _set_names(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit names for each set; equal for equal sets only."""
    names = np.zeros((len(offsets) - 1, 2), np.uint64)
    if len(values):
        full = np.flatnonzero(np.diff(offsets))
        for k, salt in enumerate((0x51ED270B, 0xB5297A4D)):
            names[full, k] = mix(np.add.reduceat(mix(values + np.uint64(salt)), offsets[full]))
    return names


def _lone_shingles(rows: DataFrame, percent: int, words: int) -> DataFrame:
    """Every row's set name and size, and whether enough of its shingles stand in
    another set: ``_row_a``, ``_row_b``, ``name``, ``n_shingles``, ``open``.

    Slices of documents ask about their values in packed arrays, one row for each slice and
    bucket of values; a value that two sets of the slice share is asked about once.
    """
    text_mb = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, int(text_mb / 6) // BUCKET + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id = TaskContext.get().partitionId() << 32
        for batch, flat, offsets in slices(batches, "text", 2 << 20):
            values, bounds = shingle_sets(flat, offsets, words)
            names, size = _set_names(values, bounds), np.diff(bounds)
            _, first, same = np.unique(names[:, 0], return_index=True, return_inverse=True)
            owner = np.repeat(np.arange(len(size)), size)
            once = first[same][owner] == owner  # one row for each distinct set
            values, owner = values[once], same[owner[once]].astype(np.uint32)
            order = np.argsort(values)
            values, owner = values[order], owner[order]
            start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[:len(values)])
            count = np.diff(np.append(start, len(values)))
            shared = np.bincount(owner[np.repeat(count > 1, count)], minlength=len(first))
            # owner of a value: a set of this slice, or the number of sets for "several"
            values, owner = values[start], np.where(count > 1, len(first), owner[start]).astype(np.uint32)
            bucket = (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            ids = np.stack([batch.column(c).to_numpy() for c in _ROW], axis=1)
            about = b"".join([np.array([len(size), len(first)], np.int64).tobytes(), ids.tobytes(), names.tobytes(),
                              size.astype(np.int64).tobytes(), same.astype(np.int64).tobytes(), shared.astype(np.int64).tobytes()])
            home = hash(slice_id) % buckets
            out = []
            for k in range(buckets):
                if cuts[k] == cuts[k + 1] and k != home:
                    continue
                by_owner = np.argsort(owner[cuts[k]:cuts[k + 1]], kind="stable")
                who, n = np.unique(owner[cuts[k]:cuts[k + 1]], return_counts=True)
                known = np.append(names[first, 0], np.uint64(0))[who]
                out.append((k, slice_id, (values[cuts[k]:cuts[k + 1]][by_owner] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(),
                            who.tobytes(), known.tobytes(), n.astype(np.uint32).tobytes(), about if k == home else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                pa.int32(), pa.int64(), *[pa.binary()] * 5), strict=True)], ["bucket", "slice", "value", "who", "known", "n", "about"])
            slice_id += 1

    def answer(table: pa.Table) -> pa.Table:
        column = lambda c, t: [np.frombuffer(x, t) for x in table.column(c).to_pylist()]
        values, who, known, n = column("value", np.uint32), column("who", np.uint32), column("known", np.uint64), column("n", np.uint32)
        value = np.concatenate(values)
        names = np.repeat(np.concatenate(known), np.concatenate(n))
        order = np.argsort(value)
        start = np.flatnonzero(np.concatenate(([True], value[order][1:] != value[order][:-1]))[:len(value)])
        shared = np.zeros(len(value), bool)
        if len(value):
            low, high = np.minimum.reduceat(names[order], start), np.maximum.reduceat(names[order], start)
            shared[order] = np.repeat((low != high) | (low == 0), np.diff(np.append(start, len(value))))
        total = np.concatenate(([0], np.cumsum(shared)))
        ends = np.cumsum(np.concatenate(n), dtype=np.int64)
        counts = total[ends] - total[ends - np.concatenate(n)]
        parts = np.split(counts.astype(np.uint32), np.cumsum([len(w) for w in who])[:-1])
        return pa.table([table.column("slice"), table.column("who"), pa.array([p.tobytes() for p in parts], pa.binary()),
                         table.column("about")], ["slice", "who", "n", "about"])

    def close(table: pa.Table) -> pa.Table:
        about = next(x for x in table.column("about").to_pylist() if x is not None)
        rows, sets = np.frombuffer(about, np.int64, 2).tolist()
        data = np.frombuffer(about, np.int64, offset=16)
        ids, names, size, same, shared = np.split(data, np.cumsum([2 * rows, 2 * rows, rows, rows]))
        shared = np.append(shared, 0)
        for who, n in zip(table.column("who").to_pylist(), table.column("n").to_pylist(), strict=True):
            shared[np.frombuffer(who, np.uint32)] += np.frombuffer(n, np.uint32)
        names = [x.tobytes() if k else None for x, k in zip(names.reshape(-1, 2), size, strict=True)]
        return pa.table([pa.array(ids[::2]), pa.array(ids[1::2]), pa.array(names, pa.binary()), pa.array(size),
                         pa.array((100 * shared[same] >= percent * size) & (size > 0))], [*_ROW, "name", "n_shingles", "open"])

    asked = rows.select(*_ROW, "text").mapInArrow(
        ask, "bucket int, slice long, value binary, who binary, known binary, n binary, about binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "slice long, who binary, n binary, about binary")
    return answered.groupBy("slice").applyInArrow(close, "_row_a long, _row_b long, name binary, n_shingles long, open boolean")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(at, minlength=len(values)) > 1
    place = np.cumsum(common) - 1
    row, at = row[common[at]], place[at[common[at]]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, int(common.sum()), 4096):  # exact: counts stay far below 2 ** 24
        held = np.zeros((len(sets), min(4096, int(common.sum()) - k)), np.float32)
        here = (at >= k) & (at < k + 4096)
        held[row[here], at[here] - k] = 1
        total += held @ held.T
    return total


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set (ascending values) the first set of its group, where sets are linked
    if 100 * intersection >= ``percent`` * union."""
    size = np.array([len(s) for s in sets], np.float64)
    limit = min(int(s[min(SKETCH, len(s)) - 1]) if len(s) > SKETCH else 2**64 - 1 for s in sets)
    sketches = [s[:np.searchsorted(s, np.uint64(limit), "right")] for s in sets]
    count = np.array([len(s) for s in sketches], np.float64)
    shared, t = _overlaps(sketches), percent / 100
    union = np.maximum(count[:, None] + count - shared, 1)
    # six standard deviations below the threshold
    likely = shared >= union * t - 6 * np.sqrt(union * t * (1 - t)) - 1
    likely &= np.minimum(size[:, None], size) * 100 >= np.maximum(size[:, None], size) * percent
    np.fill_diagonal(likely, False)
    group = np.arange(len(sets))
    if not likely.any():
        return group
    rows = np.flatnonzero(likely.any(axis=1))
    shared = _overlaps([sets[k] for k in rows])
    linked = likely[np.ix_(rows, rows)] & (100 * shared >= percent * (size[rows][:, None] + size[rows] - shared))
    np.fill_diagonal(linked, True)
    label = np.arange(len(rows))
    while True:
        least = np.where(linked, label, len(rows)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    group[rows] = rows[label]
    return group


def near_copy_groups(docs: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies that every document belongs to.

    Documents are linked if 100 * intersection >= ``percent`` * union of their sets of
    ``words``-word shingles (A-Z lower-cased, split at ASCII white space); a group is
    all that links reach. Returns ``key``, ``n_shingles``, ``component_id`` (the group's smallest
    key), ``kept`` (whether the row is the group's first) and the row's two hashes.

    A text with fewer words has one shingle of them all. A text without words, or a
    null, is linked with nothing. Repeated rows are near copies of each other, and all of
    them are ``kept`` if one is.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-copies")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumns(_row_hashes("key", "text"))
    facts = written("facts", _lone_shingles(rows, percent, words))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches):
            values, bounds = shingle_sets(flat, offsets, words)
            packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(packed, pa.binary())], ["name", "set"])

    one = facts.where("open").groupBy("name").agg(F.min(F.struct(*_ROW)).alias("row")).select("name", "row.*")
    held = written("sets", rows.join(one, _ROW).select("name", "text").mapInArrow(sets, "name binary, set binary").dropDuplicates(["name"]))

    lists = held.select("name", F.explode(F.transform(
        F.sequence(F.lit(0), F.least(F.lit(LISTED), F.expr("cast(length(set) / 8 as int)")) - 1),
        lambda k: F.substring("set", k * 8 + 1, F.lit(8)))).alias("value"))
    # lists with the same members are one list
    members = (lists.groupBy("value").agg(F.count("*").alias("n"), F.sum(F.xxhash64("name") % (1 << 40)).alias("who")).where("n > 1")
               .groupBy("n", "who").agg(F.min("value").alias("value")))
    blocks = F.ceil(F.col("n") / MEMBERS).cast("int")
    own = F.pmod(F.hash("name"), F.col("blocks"))
    met = (lists.join(members, "value").withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or own != other")
           .select("name", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def link(table: pa.Table) -> pa.Table:
        names = table.column("name").to_pylist()
        group = link_sets([np.frombuffer(s, np.uint64) for s in table.column("set").to_pylist()], percent)
        pairs = [(names[k], names[g]) for k, g in enumerate(group.tolist()) if k != g]
        return pa.table([pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.binary())], ["a", "b"])

    edges = met.join(held, "name").groupBy("value", "i", "j").applyInArrow(link, "a binary, b binary")
    groups = connected_components(edges)

    placed = (rows.select("key", *_ROW).join(facts.drop("open").dropDuplicates(_ROW), _ROW)
              .join(groups.withColumnRenamed("node", "name"), "name", "left")
              .withColumn("group", F.coalesce("component", "name")))
    # written, so that a group with very many documents can be split in the join
    first = written("first", placed.where("group is not null").groupBy("group").agg(F.min(F.struct("key", *_ROW)).alias("first")))
    return placed.join(first, "group", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("first").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("component_id"),
        (F.col("first").isNull() | ((F.col("first._row_a") == F.col("_row_a")) & (F.col("first._row_b") == F.col("_row_b")))).alias("kept"), *_ROW)


def drop_near_copies(docs: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies of a smaller key: one row of each group of
    :func:`near_copy_groups`, with all columns, and every text without words."""
    groups = near_copy_groups(docs, percent, words, key, text).where("kept").select(*_ROW).distinct()
    rows = docs.withColumns(_row_hashes(key, text))
    return rows.join(groups, _ROW, "left_semi").dropDuplicates(_ROW).select(*docs.columns)
