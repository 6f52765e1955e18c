"""SentencePiece BPE encoding and decoding in merge rounds over distinct words."""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickpulse.llm.merge_rounds import PairTable, merge_in_runs
from clickpulse.llm.text_arrays import slices
from clickpulse.llm.word_chunks import ChunkEncoder

_SPACE = "▁"
codecs.register_error("each-byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """The ids that a SentencePiece BPE model gives, and the text that ids stand for.

    The model must leave texts as they are but for spaces, mark the start of a text
    with a space, fall back to bytes, and have no piece with a space after another
    character.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("a piece holds a space after another character")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # characters without a piece of their own get symbols above the ids
        symbols = dict(pieces)
        for piece in pieces:
            for c in piece:
                symbols.setdefault(c, len(ids) + len(symbols))
        self.n_ids = len(ids)
        self.of_character = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.of_character[ord(text)] = i
        self.of_character[0x20] = self.of_character[ord(_SPACE)]
        alone = np.flatnonzero(self.of_character[:0x80] < 0)  # ASCII in no piece: always a byte
        self.of_character[alone] = self.byte_ids[alone]
        scores = sorted({model.get_score(i) for i in plain}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        pairs = [(symbols[p[:k]], symbols[p[k:]], rank[model.get_score(i)], i)
                 for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        self.table = PairTable(*(np.array(x, np.int32) for x in zip(*pairs, strict=True)))
        surface = [b""] * len(ids)
        for piece, i in pieces.items():
            surface[i] = piece.replace(_SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            surface[i] = bytes([b])
        surface[model.unk_id()] = " ⁇ ".encode()
        self.size = np.array([len(s) for s in surface], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.chunks = ChunkEncoder(self._encode_chunks, after_letters=False, alone=bytes(alone.tolist()))

    def _encode_chunks(self, words: list[bytes]) -> list[bytes]:
        """The ids of each chunk, after the byte fallback, as int32 bytes."""
        if not words:
            return []
        texts = [w.decode() for w in words]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols, size = self.of_character[points], np.fromiter(map(len, texts), np.int64, len(texts))
        # a character in no piece can't merge; it stands as -2 - code point until the end
        symbols = np.where(symbols < 0, -2 - points.astype(np.int64), symbols).astype(np.int32)
        symbols, size = merge_in_runs(symbols, size, self.table)
        end = np.cumsum(size)
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.n_ids))
        out = [symbols[a:b].tobytes() for a, b in zip((end - size).tolist(), end.tolist(), strict=True)]
        for k in np.unique(np.searchsorted(end, odd, "right")):
            ids = []
            for s in symbols[end[k] - size[k]:end[k]]:
                if 0 <= s < self.n_ids:
                    ids.append(np.array([s], np.int32))
                else:
                    point = -2 - int(s) if s < 0 else int(np.flatnonzero(self.of_character == s)[0])
                    ids.append(self.byte_ids[list(chr(point).encode())])
            out[k] = np.concatenate(ids).tobytes()
        return out

    def encode(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 rows, and each row's offset in them."""
        full = np.diff(offsets) > 0  # a text starts with a space of its own; no text has none
        spaced = np.full(len(flat) + int(full.sum()), 0x20, np.uint8)
        shift = np.concatenate(([0], np.cumsum(full)))
        spaced[np.arange(len(flat)) + np.repeat(shift[1:], np.diff(offsets))] = flat
        return self.chunks.ids(spaced, offsets + shift)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The text of each row's ids in UTF-8; a byte that fits no character becomes U+FFFD."""
        size = self.size[ids]
        end = np.cumsum(size)
        at = np.repeat(self.start[ids] - (end - size), size)
        at += np.arange(len(at))
        flat = self.surface[at]
        bounds = np.concatenate(([0], end))[offsets].tolist()
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            row = flat[a + (b > a and flat[a] == 0x20):b].tobytes()
            try:
                row.decode()
            except UnicodeDecodeError:
                row = row.decode(errors="each-byte").encode()
            rows.append(row)
        return rows


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def decimal_lists(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Each row's ids as decimal numbers joined by commas."""
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids).cast(pa.string()))
    return pc.binary_join(lists, ",").cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id",
                  digests: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``key``, ``ids`` (array of int) and ``decoded`` (string); with
    ``digests``, instead of them ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256``, so that no long rows leave the task.
    A null text counts as empty; an empty text has no ids. Rows are kept as they
    come, repeated ones too. Each file split is one map task without a shuffle.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = ("n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
               else "ids array<int>, decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch, flat, offsets in slices(batches, "text", 4 << 20):
            ids, bounds = codec.encode(flat, offsets)
            decoded = codec.decode(ids, bounds)
            if digests:
                sha = lambda rows: pa.array([hashlib.sha256(r).hexdigest() for r in rows], pa.string())
                made = [pa.array(np.diff(bounds)), sha(decimal_lists(ids, bounds)), sha(decoded)]
            else:
                made = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                        pa.array([r.decode() for r in decoded], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *made],
                                             [key, *[c.split()[0] for c in columns.split(", ")]])

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, f"`{key}` {kind}, {columns}")
