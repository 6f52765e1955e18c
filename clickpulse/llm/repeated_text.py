"""Remove passages that stand anywhere else in the corpus, byte for byte.

A suffix array sorted only through its first ``length`` bytes groups the positions
whose next ``length`` bytes are equal. This module finds the groups with more than
one member by most-significant-digit passes that drop a position as soon as it is
alone:

1. Digit one is an anchor: of the short hashes inside a window of ``length`` bytes,
   the smallest. Equal windows have equal anchors at equal distances, so windows are
   handled in runs that share an anchor, not one by one. Runs whose anchor stands
   nowhere else are dropped, which leaves little but real repeats.
2. A run that is equal to another one as a whole is done: all its windows repeat.
   If its anchor also has other runs, one of the equal ones goes on with these.
3. These windows, at the edges of repeats, are compared in blocks of ``BLOCK`` by the
   bytes that all windows of a block share, and then one by one by all their bytes.
   Each pass again drops what is alone and settles whole copies.

Groups are counted by aggregates and marked by joins with one row a group, so a
passage that very many documents share never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text_arrays import SpanHash, mix, slices, text_bytes
from clickpulse.session import new_work_dir

#: Windows that are compared together before they are compared one by one.
BLOCK = 16
_ROW = ["_row_a", "_row_b"]
_RUNS = "_row_a long, _row_b long, anchor long, whole long, at int, first int, n int"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).reshape(-1)
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def window_runs(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: row, anchor hash, hash of the whole
    run, anchor place, first window and window count; places count from the row's start."""
    anchor = max(length // 6, 1)
    if len(flat) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    spans = SpanHash(flat)
    short = spans.windows(anchor)
    # high bits of the hash, then the place: the leftmost of equal hashes is taken
    least = _sliding_minimum(short & np.uint64(0xFFFFFFFF00000000) | np.arange(len(short), dtype=np.uint64), length - anchor + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + length <= offsets[row + 1]
    start = inside.copy()
    start[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (row[1:] != row[:-1])
    first = np.flatnonzero(start)
    total = np.concatenate(([0], np.cumsum(inside)))
    n = np.diff(np.append(total[first], total[-1]))
    row, at = row[first], (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = mix(spans.spans(first, first + n - 1 + length) + (at - first).astype(np.uint64))
    begin = offsets[row]
    return row, short[at], whole, at - begin, first - begin, n


def _blocks(flat: np.ndarray, begin: np.ndarray, at: np.ndarray, first: np.ndarray, n: np.ndarray,
            length: int, size: int) -> tuple[np.ndarray, ...]:
    """Cut runs of windows into blocks of ``size`` by their distance from the anchor:
    the run of each block, the hash of what all windows of such a block share, the hash
    of the block as a whole, its first window and window count. ``begin`` is where each
    run's text starts in ``flat``; other places count from the document's start, and so
    does ``begin``'s own text from the run's ``first`` window on."""
    far, near = at - first, at - first - n + 1
    top, low = far // size, near // size
    made = top - low + 1
    run = np.repeat(np.arange(len(at)), made)
    grid = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(made) - made, made)
    last_window = at[run] - np.maximum(grid * size, near[run])
    first_window = at[run] - np.minimum(grid * size + size - 1, far[run])
    shift = begin[run]
    spans = SpanHash(flat)
    core = at[run] - grid * size + shift
    shared = mix(spans.spans(core, core - size + 1 + length) + grid.astype(np.uint64))
    whole = mix(spans.spans(first_window + shift, last_window + shift + length)
                + ((at[run] - first_window) << 1).astype(np.uint64))
    return run, shared, whole, first_window, last_window - first_window + 1


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, pa.int64())


def _ints(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int32))


def repeated_spans(rows: DataFrame, length: int, keep_one: bool = False) -> DataFrame:
    """For each row (``_row_a``, ``_row_b``, ``text``) with a repeated passage, its
    ``spans``: (first, last) byte places of repeated windows, which may overlap. With
    ``keep_one`` the first of equal windows, by row hash and place, isn't among them."""
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "repeated-text")
    number = count()

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def twice(table: DataFrame, digit: str) -> DataFrame:
        return table.groupBy(digit).count().where("count > 1").select(digit)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches):
            row, anchor, whole, at, first, n = window_runs(flat, offsets, length)
            ids = [batch.column(c).take(pa.array(row)) for c in _ROW]
            yield pa.RecordBatch.from_arrays([*ids, _longs(anchor), _longs(whole), _ints(at), _ints(first), _ints(n)],
                                             [*_ROW, "anchor", "whole", "at", "first", "n"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches):
            runs = batch.column("runs")
            row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            at, first, n = (runs.flatten().field(k).to_numpy() for k in ("at", "first", "n"))
            begin = offsets[row] + first
            texts = [flat[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + n - 1 + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in _ROW), _ints(at), _ints(first),
                                              _ints(n), pa.array(texts, pa.binary())], [*_ROW, "at", "first", "n", "text"])

    def blocks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches):
            at, base = (batch.column(c).to_numpy().astype(np.int64) for c in ("at", "first"))
            if size == 1:  # the blocks that are left of each run
                left = batch.column("left")
                row = np.repeat(np.arange(len(left)), left.value_lengths().to_numpy())
                first, n = (left.flatten().field(k).to_numpy().astype(np.int64) for k in ("first", "n"))
            else:
                row, first, n = np.arange(len(at)), base, batch.column("n").to_numpy().astype(np.int64)
            run, shared, whole, start, windows = _blocks(flat, (offsets[:-1] - base)[row], at[row], first, n, length, size)
            ids = [batch.column(c).take(pa.array(row[run])) for c in [*_ROW, "first"]]
            yield pa.RecordBatch.from_arrays([*ids, _longs(shared), _longs(whole), _ints(start), _ints(windows)],
                                             [*_ROW, "base", "shared", "whole", "first", "n"])

    made = "_row_a long, _row_b long, base int, shared long, whole long, first int, n int"
    span = F.struct("first", (F.col("first") + F.col("n") + F.lit(length - 1)).cast("int").alias("last")).alias("span")

    def among(table: DataFrame, digit: str, groups: DataFrame) -> DataFrame:
        """The rows of ``table`` whose digit is in ``groups``. Spark splits a skewed side of
        a join only where no aggregate stands below it, so the groups are written first."""
        return table.join(written(f"groups-{next(number)}", groups), digit, "left_semi")

    def others(table: DataFrame, groups: DataFrame, digit: str) -> DataFrame:
        """The spans of all that have copies, with ``keep_one`` but for one of each group."""
        groups = groups.where("copies > 1")
        if not keep_one:
            return table.join(groups.select(digit), digit, "left_semi").select(*_ROW, span)
        kept = groups.select(digit, *[F.col(f"one.{c}").alias(f"kept_{c}") for c in (*_ROW, "first")])
        same = F.lit(True)
        for c in (*_ROW, "first"):
            same &= F.col(c) == F.col(f"kept_{c}")
        return table.join(kept, digit).where(~same).select(*_ROW, span)

    def settle(table: DataFrame, digit: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        """The spans of whole copies, and one of each different row with a common digit."""
        groups = table.groupBy(digit, "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*_ROW, *columns)).alias("one"))
        groups = written(f"groups-{next(number)}", groups)
        mixed = among(groups, digit, twice(groups, digit)).select("one.*")
        return others(table, groups, "whole"), mixed

    runs = written("runs", rows.select(*_ROW, "text").mapInArrow(find, _RUNS))
    runs = written("anchored", among(runs, "anchor", twice(runs, "anchor")))
    copied_runs, mixed = settle(runs, "anchor", "at", "first", "n")
    mixed = mixed.groupBy(*_ROW).agg(F.collect_list(F.struct("at", "first", "n")).alias("runs"))
    texts = rows.select(*_ROW, "text").join(mixed, _ROW)
    texts = written("edges", texts.mapInArrow(edges, "_row_a long, _row_b long, at int, first int, n int, text binary"))

    parts = written("blocks", texts.mapInArrow(lambda b: blocks(BLOCK, b), made))
    parts = written("shared", among(parts, "shared", twice(parts, "shared")))
    copied_blocks, mixed = settle(parts, "shared", "base", "first", "n")
    mixed = mixed.groupBy(*_ROW, F.col("base").alias("start")).agg(F.collect_list(F.struct("first", "n")).alias("left"))
    texts = texts.withColumnRenamed("first", "start").join(mixed, [*_ROW, "start"])
    single = written("windows", texts.select(*_ROW, "at", F.col("start").alias("first"), "left", "text").mapInArrow(
        lambda b: blocks(1, b), made).select(*_ROW, "shared", "first", "n"))
    equal = single.groupBy("shared").agg(F.count("*").alias("copies"), F.min(F.struct(*_ROW, "first")).alias("one"))
    windows = others(single, written("groups-windows", equal.where("copies > 1")), "shared")

    together = copied_runs.union(copied_blocks).union(windows)
    return together.groupBy(*_ROW).agg(F.collect_list("span").alias("_spans"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", raw: bool = False, keep_one: bool = False) -> DataFrame:
    """Drop from every text the bytes covered by a ``length``-byte string that also
    starts anywhere else in the column, in the same text included.

    Returns the rows with the shortened text and two more columns: ``n_removed``
    (bytes) and ``n_spans`` (gaps they leave). With ``raw`` the text is returned as
    bytes; else a character that lost some of its bytes goes as a whole. Strings are judged
    on the texts as given, so all copies of a passage go; with ``keep_one`` one of them
    stays. Repeated rows repeat each other, but with ``keep_one`` they count as one. A null text stays null (empty with ``raw``) and loses nothing, as does a
    text under ``length`` bytes.
    """
    docs = docs.drop("n_removed", "n_spans")
    rows = docs.withColumns({"_row_a": F.xxhash64(*docs.columns), "_row_b": F.xxhash64(F.lit(1), *reversed(docs.columns))})
    spans = repeated_spans(rows.select(*_ROW, F.col(text).alias("text")), length, keep_one)
    names = docs.columns
    fields = [f"`{f.name}` {'binary' if raw and f.name == text else f.dataType.simpleString()}" for f in docs.schema]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches, text):
            found = batch.column("_spans")
            row = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
            first, last = (found.flatten().field(k).to_numpy() + offsets[row] for k in ("first", "last"))
            depth = np.bincount(first, minlength=len(flat) + 1) - np.bincount(last, minlength=len(flat) + 1)
            gone = np.cumsum(depth)[:len(flat)] > 0
            start = gone.copy()
            start[1:] &= ~gone[:-1]
            start[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            sums = [np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, start, ~gone)]
            left, bounds = flat[~gone].tobytes(), sums[2].tolist()
            kept = [left[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            if raw:
                kept = pa.array(kept, pa.binary())
            else:
                null = batch.column(text).is_null().to_pylist()
                kept = pa.array([None if x else k.decode(errors="ignore") for k, x in zip(kept, null, strict=True)], pa.string())
            columns = [kept if n == text else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(sums[0])), pa.array(np.diff(sums[1]))],
                                             [*names, "n_removed", "n_spans"])

    return (rows.join(spans, _ROW, "left").select(*docs.columns, "_spans")
            .mapInArrow(cut, ", ".join([*fields, "n_removed long", "n_spans long"])))
