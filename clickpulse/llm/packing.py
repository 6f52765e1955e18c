"""Pack documents into training sequences without changing their order.

The ids of a run of documents form one line, cut into windows of at most ``width``
ids. A cut may stand at a document's end for free, at a sentence's end for a
penalty, and elsewhere only where neither comes within ``width`` ids. The cheapest
set of cuts, counting padded ids and penalties, is found by dynamic programming; the
best start for each end comes from a monotone queue.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickpulse.llm.text_arrays import slices
from clickpulse.llm.token_ids import token_encoder

#: What a cut inside a document costs, in padded ids.
CUT_COST = 24
#: Shortest window that may go unpadded because its length is a power of two.
SHORTEST = 256


def cut_windows(ends: np.ndarray, cost: np.ndarray, width: int) -> np.ndarray:
    """The chosen cuts, from 0 to the last of ``ends``.

    ``ends`` are the places where a cut may stand, ascending, none over ``width``
    after the one before; ``cost`` is the penalty of each. A window is padded to
    ``width`` unless its length is a power of two from ``SHORTEST``.
    """
    places = np.concatenate(([0], ends))
    exact: dict[int, list[int]] = {}
    step = width // 2
    while step >= SHORTEST and step & (step - 1) == 0:
        start = np.searchsorted(places, places - step)
        for j in np.flatnonzero((places >= step) & (places[np.minimum(start, len(places) - 1)] == places - step)).tolist():
            exact.setdefault(j, []).append(int(start[j]))
        step //= 2
    places, penalty = places.tolist(), [0, *cost.tolist()]
    total, back = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0, 0)])  # (total + place, place, index): rising from the best start on
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - width:
            queue.popleft()
        best, _, start = queue[0]
        best += width - here
        for i in exact.get(j, ()):
            if total[i] + 1 < best:  # an unpadded short window costs 1: full ones come first
                best, start = total[i] + 1, i
        total[j], back[j] = best + penalty[j], start
        value = total[j] + here
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, here, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = back[j]
    return np.array([0, *cuts[::-1]], np.int64)


def cut_places(bounds: np.ndarray, sentence_ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where cuts may stand, with their penalties: documents' ends, sentence ends, and
    every ``width`` ids where both are farther apart."""
    places = np.union1d(sentence_ends, bounds[1:])
    places = places[places > 0]
    before = np.concatenate(([0], places[:-1]))
    steps = (places - before - 1) // width
    if steps.any():
        far = np.flatnonzero(steps)
        more = np.concatenate([before[k] + width * np.arange(1, steps[k] + 1) for k in far])
        places = np.union1d(places, more)
    return places, np.where(np.isin(places, bounds), 0, CUT_COST)


@lru_cache(maxsize=2)
def _sentence_end_ids(tokenizer_file: str) -> np.ndarray:
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    # a byte-level vocabulary writes a line break as U+010A
    ends[[i for piece, i in vocabulary.items() if piece[-1:] in ".!?Ċ"]] = True
    return ends


def pack_documents(docs: DataFrame, tokenizer_file: str, width: int = 2048, end_id: int | None = None,
                   key: str = "doc_id", text: str = "text", digests: bool = False,
                   special_tokens: bool = False) -> DataFrame:
    """Lay all documents' ids into sequences of at most ``width`` ids, in the order of
    the rows.

    Returns one row for each piece of a document: ``key``, ``start`` (the document's
    ids before the piece), ``length``, ``ids`` (array of int) or, with ``digests``,
    ``ids_crc32`` (of little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the piece's place in the sequence).

    Every file split is packed on its own, a few megabytes of text at a time, so
    there is no shuffle, and sequence ids are unique but not consecutive. ``end_id``,
    if given, ends every document. A null text counts as empty; a document without
    ids has no piece. Repeated rows are packed each on its own. The strings of special
    tokens in a text get those tokens' ids only with ``special_tokens``.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids_crc32" if digests else "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sentence_end = token_encoder(tokenizer_file, special_tokens), _sentence_end_ids(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 36
        for batch, flat, offsets in slices(batches, "text", 4 << 20):
            ids, bounds = encoder.ids(flat, offsets)
            if end_id is not None:
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            if not len(ids):
                continue
            places, cost = cut_places(bounds, np.flatnonzero(sentence_end[ids]) + 1, width)
            cuts = cut_windows(places, cost, width)
            edges = np.union1d(cuts, bounds)
            first, last = edges[:-1], edges[1:]
            doc = np.searchsorted(bounds, first, "right") - 1
            window = np.searchsorted(cuts, first, "right") - 1
            if digests:
                body = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.int64())
            else:
                body = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(doc)), pa.array(first - bounds[doc]), pa.array(last - first), body,
                 pa.array((bounds[1:] - bounds[:-1])[doc]), pa.array(window + sequence), pa.array(first - cuts[window])], names)
            sequence += len(cuts) - 1

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"`{key}` {kind}, start long, length long, {'ids_crc32 long' if digests else 'ids array<int>'}, "
             "doc_tokens long, sequence_id long, offset long")
