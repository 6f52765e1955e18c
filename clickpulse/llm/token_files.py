"""Token files: documents' ids in patched frame-of-reference blocks.

A file holds whole documents. Its ids are cut into blocks of 256; a block stores its
smallest id, the distance of each id from it at a width that most of them fit, and
the others in an exception list. An index of block starts lets a reader take any
span of ids without reading the rest.

Layout, little-endian: the magic, the counts of documents, ids and blocks (int64);
document keys and lengths (int64 each); the block index (int64, one more than
blocks); the blocks. A block: minimum (uint32), width (uint8), a zero, exception
count (uint16), the packed distances, exception places (uint8) and values (uint32).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.text_arrays import slices
from clickpulse.llm.token_ids import token_encoder

MAGIC = b"PFORTOK1"
BLOCK = 256
#: Share of a block's ids that its width must fit.
FIT = 0.98
#: A file ends at the first document that reaches so many ids.
FILE_IDS = 4_000_000
_GROUP = 2048


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of an id array (uint32)."""
    blocks: list[bytes] = []
    for first in range(0, len(ids), BLOCK * _GROUP):
        part = ids[first:first + BLOCK * _GROUP]
        size = np.minimum(BLOCK, len(part) - np.arange(0, len(part), BLOCK))
        rows = np.full((len(size), BLOCK), part[-1], np.uint32)
        rows.reshape(-1)[:len(part)] = part
        low = rows.min(axis=1)
        rows = rows - low[:, None]
        most = np.partition(rows, int(BLOCK * FIT) - 1, axis=1)[:, int(BLOCK * FIT) - 1]
        width = np.ceil(np.log2(most.astype(np.float64) + 1)).astype(np.int64)
        over = rows >> np.minimum(width, 31)[:, None].astype(np.uint32) != 0
        over[width == 32] = False
        packed: list[bytes] = [b""] * len(size)
        for w in np.unique(width[width > 0]):
            here = np.flatnonzero(width == w)
            bits = np.unpackbits(rows[here].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - w:]
            body = np.packbits(bits.reshape(len(here), -1), axis=1)
            for k, b in zip(here, body, strict=True):
                packed[k] = b.tobytes()
        for k in range(len(size)):
            at = np.flatnonzero(over[k])
            blocks.append(b"".join([int(low[k]).to_bytes(4, "little"), bytes([width[k], 0]), len(at).to_bytes(2, "little"),
                                    packed[k], at.astype(np.uint8).tobytes(), rows[k, at].astype("<u4").tobytes()]))
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids (uint32) of blocks that begin at ``starts`` in ``data``, the last one padded."""
    out = np.zeros((len(starts), BLOCK), np.uint32)
    if not len(starts):
        return out.reshape(-1)
    flat = np.frombuffer(data, np.uint8)
    head = flat[starts[:, None] + np.arange(8)]
    low = head[:, :4].copy().view("<u4")[:, 0]
    width, odd = head[:, 4].astype(np.int64), head[:, 6:8].copy().view("<u2")[:, 0].astype(np.int64)
    for w in np.unique(width[width > 0]):
        for here in np.array_split(np.flatnonzero(width == w), -(-int((width == w).sum()) // _GROUP)):
            body = flat[starts[here][:, None] + 8 + np.arange(BLOCK * w // 8)]
            bits = np.zeros((len(here) * BLOCK, 32), np.uint8)
            bits[:, 32 - w:] = np.unpackbits(body, axis=1).reshape(-1, w)
            out[here] = np.packbits(bits, axis=1).view(">u4").reshape(-1, BLOCK)
    for k in np.flatnonzero(odd):
        at = int(starts[k]) + 8 + BLOCK * int(width[k]) // 8
        out[k, flat[at:at + odd[k]]] = np.frombuffer(data, "<u4", odd[k], at + odd[k])
    return (out + low[:, None]).reshape(-1)


def file_bytes(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole token file."""
    blocks = pack_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)], dtype=np.int64)
    head = np.array([len(keys), len(ids), len(blocks)], np.int64)
    return b"".join([MAGIC, head.tobytes(), keys.astype(np.int64).tobytes(), lengths.astype(np.int64).tobytes(),
                     starts.tobytes(), *blocks])


class TokenFile:
    """Reads a token file by its index; ``source`` is anything with seek and read."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        source.seek(0)
        if source.read(8) != MAGIC:
            raise ValueError("not a token file")
        documents, self.n_ids, blocks = np.frombuffer(source.read(24), np.int64)
        self.keys, self.lengths = (np.frombuffer(source.read(8 * documents), np.int64) for _ in range(2))
        self.starts = np.frombuffer(source.read(8 * (blocks + 1)), np.int64)
        self.body = 32 + 16 * documents + 8 * (blocks + 1)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` up to ``last``; reads only the blocks that hold them."""
        last = min(last, int(self.n_ids))
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, (last - 1) // BLOCK + 1
        self.source.seek(int(self.body + self.starts[a]))
        data = self.source.read(int(self.starts[b] - self.starts[a]))
        return unpack_blocks(data, self.starts[a:b] - self.starts[a])[first - a * BLOCK:last - a * BLOCK]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text", special_tokens: bool = False) -> DataFrame:
    """Write all documents' ids in ascending ``key`` order; returns the list of files.

    ``folder`` is one that all executors share, as a path or a URI that Arrow's file
    systems know. Each key range is one task, which writes its files under names of
    its own attempt; the list, kept as Parquet beside them, names only those of
    tasks that succeeded, so a lost executor leaves nothing behind that is read.
    Columns: ``file``, ``part`` (its place in the order), ``n_documents``, ``n_ids``.

    A null text counts as empty; ``end_id``, if given, ends every document. Rows with
    a null key come first, under the smallest key a file can hold. Equal keys stay
    together, in order of their texts. The strings of special tokens in a text get those
    tokens' ids only with ``special_tokens``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, path) = token_encoder(tokenizer_file, special_tokens), _store(folder)
        task = TaskContext.get()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, number
            keys, lengths, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            name = f"tokens-{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.pfor"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(file_bytes(keys, lengths, ids))
            row = {"file": [name], "part": [task.partitionId() << 20 | number], "n_documents": [len(keys)], "n_ids": [len(ids)]}
            held, number = [], number + 1
            return pa.RecordBatch.from_pydict(row)

        for batch, flat, offsets in slices(batches, "text", 2 << 20):
            ids, bounds = encoder.ids(flat, offsets)
            if end_id is not None:
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            held.append((batch.column("key").to_numpy(zero_copy_only=False), np.diff(bounds), ids.astype(np.uint32)))
            if sum(len(h[2]) for h in held) >= FILE_IDS:
                yield flush()
        if held:
            yield flush()

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("key"), F.col(text).alias("text"))
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    files = (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
             .mapInArrow(run, "file string, part long, n_documents long, n_ids long"))
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, digests: bool = False) -> DataFrame:
    """The documents of a folder written by :func:`write_token_files`.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    and ``ids`` (array of int) or, with ``digests``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers). Each file is one task.
    """
    files = spark.read.parquet(f"{folder}/files")
    # one row for each file of millions of ids: small enough to number in one task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{name}") as source:
                    file = TokenFile(source)
                    ids = file.ids(0, int(file.n_ids))
                ends = np.cumsum(file.lengths)
                begins = ends - file.lengths
                if digests:
                    last = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(begins, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(file.keys), pa.array(begins + start), pa.array(file.lengths), last],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32" if digests else "ids"])

    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(
        run, "doc_id long, start long, n_tokens long, " + ("ids_crc32 long" if digests else "ids array<int>"))
