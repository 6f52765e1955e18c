"""How well a corpus predicts each of its texts: n-gram perplexity, counted by Spark.

The model is a modified Kneser-Ney model of five neighbouring bytes, so it needs no
vocabulary and grows with what the corpus holds. Texts are dealt into two halves by a hash,
and each text is judged by the counts of the other half: a text, or its exact copies, can't
vouch for itself.

Tasks count n-grams slice by slice, Spark adds them up, and windows over contexts (256
continuations at most) and joins with the next shorter n-grams turn counts into
probabilities. These are stored in arrays sorted by n-gram key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.text_arrays import slices, text_bytes
from clickpulse.session import new_work_dir

#: Bytes of an n-gram.
ORDER = 5
#: Largest model, in bytes, that is sent whole to every task.
MODEL_BYTES = 128 << 20
#: Text bytes that are scored together where the model is too large for that.
BLOCK_BYTES = 8 << 20
#: Discounts where a half holds too few n-grams to fit them.
_DISCOUNTS = (0.5, 1.0, 1.5)
_HALF = "_half"


def ngram_keys(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each byte: itself and the ``ORDER`` - 1 bytes before it, line breaks before a text's start."""
    before = ORDER - 1
    padded = np.full(len(flat) + before * (len(offsets) - 1), ord("\n"), np.uint8)
    at = np.arange(len(flat)) + before * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded[at] = flat
    keys = np.zeros(len(flat), np.uint64)
    for k in range(before, -1, -1):
        keys = keys << np.uint64(8) | padded[at - k]
    return keys


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with how often each stands there."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each n-gram's count in the two halves, added up over a task's texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if parts:
            keys, counts = _counted(*map(np.concatenate, zip(*parts, strict=True)))
            for k in range(0, len(keys), 1 << 18):
                key, n, half = keys[k:k + (1 << 18)] >> np.uint64(1), counts[k:k + (1 << 18)], keys[k:k + (1 << 18)] & np.uint64(1)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(np.where(half == 0, n, 0)),
                                                  pa.array(np.where(half == 1, n, 0))], ["key", "n0", "n1"])

    for batch, flat, offsets in slices(batches):
        half = np.repeat(batch.column(_HALF).to_numpy().astype(np.uint64), np.diff(offsets))
        held.append(_counted(ngram_keys(flat, offsets) << np.uint64(1) | half))
        if sum(len(keys) for keys, _ in held) > 1 << 21:
            held = [_counted(*map(np.concatenate, zip(*held, strict=True)))]
            if len(held[0][0]) > 1 << 20:
                yield from flush(held)
                held = []
    yield from flush(held)


def _discounts(counts: DataFrame) -> list[tuple[float, float, float]]:
    """Each half's three discounts, from how many n-grams stand there once to four times."""
    found = counts.agg(*[F.count_if(F.col(f"n{half}") == n) for half in (0, 1) for n in (1, 2, 3, 4)]).first()
    out = []
    for ones in (found[:4], found[4:]):
        share = ones[0] / (ones[0] + 2 * ones[1]) if ones[0] else 0
        fitted = [k - (k + 1) * share * ones[k] / max(ones[k - 1], 1) for k in (1, 2, 3)]
        out.append(tuple(d if 0 < d < k else plain for k, d, plain in zip((1, 2, 3), fitted, _DISCOUNTS, strict=True)))
    return out


def _probabilities(counts: DataFrame, shorter: DataFrame | None, order: int) -> DataFrame:
    """Every n-gram's probability after its context in both halves' models: ``key``, ``p0``, ``p1``."""
    context = Window.partitionBy(F.shiftright("key", 8))
    rest = F.col("key").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
    found = counts.withColumn("rest", rest)
    if shorter is None:
        found = found.withColumns({"q0": F.lit(1 / 256), "q1": F.lit(1 / 256)})
    else:
        found = found.join(shorter.select(F.col("key").alias("rest"), F.col("p0").alias("q0"), F.col("p1").alias("q1")), "rest")

    def interpolated(half: int, discounts: tuple[float, float, float]) -> Column:
        n, lower = F.col(f"n{half}"), F.col(f"q{half}")
        off = F.when(n >= 3, discounts[2]).when(n == 2, discounts[1]).when(n == 1, discounts[0]).otherwise(0.0)
        total = F.sum(n).over(context)
        return F.when(total > 0, (n - off + F.sum(off).over(context) * lower) / total).otherwise(lower)

    return found.select("key", *[interpolated(half, d).alias(f"p{half}") for half, d in enumerate(_discounts(counts))])


def ngram_model(texts: DataFrame) -> DataFrame:
    """The model of a table of ``text`` and ``_half`` (0 or 1), in arrays sorted by key: ``keys`` (64-bit), and
    ``bits0`` and ``bits1`` (32-bit), what each n-gram's last byte costs by the counts of half 0 and of half 1."""
    spark, folder = texts.sparkSession, new_work_dir(texts.sparkSession, "perplexity")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = {ORDER: written(f"counts-{ORDER}", texts.mapInArrow(_count, "key long, n0 long, n1 long").groupBy("key").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))}
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count by how many different bytes stand before them
        longer = counts[order + 1].groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("key"))
        counts[order] = written(f"counts-{order}", longer.agg(*[F.count_if(F.col(n) > 0).alias(n) for n in ("n0", "n1")]))
    known = None
    for order in range(1, ORDER + 1):
        known = written(f"model-{order}", _probabilities(counts[order], known, order))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [(-np.log2(batch.column(p).to_numpy())).astype(np.float32).tobytes() for p in ("p0", "p1")]
            yield pa.RecordBatch.from_pydict({"keys": [batch.column("key").to_numpy().tobytes()], "bits0": [bits[0]], "bits1": [bits[1]]})

    return written("arrays", known.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        pack, "keys binary, bits0 binary, bits1 binary"))


def _text_costs(keys: np.ndarray, offsets: np.ndarray, half: np.ndarray, known: np.ndarray, bits: list[np.ndarray]) -> np.ndarray:
    """The mean bits a byte of each text, by the model of the half that it isn't in; 0 for an empty one."""
    size = np.diff(offsets)
    width = np.uint64(64 - 8 * ORDER)  # a slice has fewer rows than fit beside a key
    rows = np.sort(keys << width | np.repeat(np.arange(len(size), dtype=np.uint64), size))
    first = np.flatnonzero(np.concatenate(([True], rows[1:] >> width != rows[:-1] >> width))[:len(rows)])
    at = np.searchsorted(known, (rows[first] >> width).astype(np.int64))
    at = np.repeat(at, np.diff(np.append(first, len(rows))))
    row = (rows & (np.uint64(1) << width) - np.uint64(1)).astype(np.int64)
    cost = np.where(half[row] == 0, bits[1][at], bits[0][at])
    return np.bincount(row, cost, len(size)) / np.maximum(size, 1)


def with_text_bits(docs: DataFrame, measure: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], measures: str,
                   keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of all rows, with ``n_bytes`` and ``bits``: what a byte of the text costs on average by the
    model of the other texts, the binary logarithm of its perplexity.

    ``measure`` may take more figures from the texts while they are read: it gets their bytes and offsets
    and returns the columns that ``measures`` declares. A null text counts as empty and costs nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(_HALF, (F.crc32(F.col("_text").cast("binary")) % 2).cast("int"))
    model = ngram_model(rows.select(F.col("_text").alias("text"), _HALF))
    kept = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    schema = f"{kept}, n_bytes long, bits double, {measures}"

    def scored(batch: pa.RecordBatch | pa.Table, flat: np.ndarray, offsets: np.ndarray, known: np.ndarray, bits: list[np.ndarray]) -> dict[str, pa.Array]:
        half = batch.column(_HALF).to_numpy()
        own = {"n_bytes": np.diff(offsets), "bits": _text_costs(ngram_keys(flat, offsets), offsets, half, known, bits)} | measure(flat, offsets)
        return {name: batch.column(name) for name in keep} | {name: pa.array(values) for name, values in own.items()}

    size = model.agg(F.coalesce(F.sum(F.length("keys") * 2), F.lit(0))).first()[0]
    if size <= MODEL_BYTES:
        parts = sorted((r["keys"], r["bits0"], r["bits1"]) for r in model.collect())
        arrays = [np.concatenate([np.frombuffer(p[k], kind) for p in parts] or [np.zeros(0, kind)]) for k, kind in enumerate((np.int64, np.float32, np.float32))]
        order = np.argsort(arrays[0], kind="stable")
        sent = spark.sparkContext.broadcast([a[order] for a in arrays])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, *bits = sent.value
            for batch, flat, offsets in slices(batches, "_text"):
                yield pa.RecordBatch.from_pydict(scored(batch, flat, offsets, known, bits))

        return rows.mapInArrow(score, schema)

    # Otherwise each block of texts is sent the n-grams that it holds.
    folder = new_work_dir(spark, "perplexity")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch, _, _ in slices(batches, "_text", BLOCK_BYTES):
            yield batch.append_column("_block", pa.array(np.full(batch.num_rows, block)))
            block += 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches, "_text"):
            block = np.repeat(batch.column("_block").to_numpy(), np.diff(offsets))
            keys = ngram_keys(flat, offsets).astype(np.int64)
            for b in np.unique(block):
                wanted = np.unique(keys[block == b])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(wanted), b)), pa.array(wanted)], ["_block", "key"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row[n], t)) for n, t in (
                    ("keys", np.int64), ("bits0", np.float32), ("bits1", np.float32))], ["key", "bits0", "bits1"])

    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        flat, offsets = text_bytes(left.column("_text"))
        right = right.sort_by("key")
        known, *bits = (right.column(n).to_numpy() for n in ("key", "bits0", "bits1"))
        return pa.table(scored(left, flat, offsets, known, bits))

    rows.mapInArrow(number, f"{kept}, _text string, {_HALF} int, _block long").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    table = model.mapInArrow(unpack, "key long, bits0 float, bits1 float")
    answers = blocks.select("_text", "_block").mapInArrow(ask, "_block long, key long").distinct().join(table, "key")
    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score_block, schema)
