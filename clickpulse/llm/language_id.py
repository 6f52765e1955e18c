"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter triplet is the product of
its letters' vectors, each rotated by its place; a text is the sum of its triplets,
and a language the sum of its texts. A text belongs to the language whose vector has
the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text_arrays import slices

DIMENSIONS = 1024
#: Labelled texts of each language that a profile is made of, at most (about).
SAMPLE_TEXTS = 20_000
UNDETERMINED = "und"
_LETTERS = 4096
_ROWS = 128


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A code under 4096 for each Unicode letter, the same for both cases; else 0."""
    codes = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0]) % (_LETTERS - 1) + 1
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """Three rotations of each code's vector; code 0 stands for a word's edge."""
    base = np.random.default_rng(7).integers(0, 2, (_LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return np.stack([np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base])


def text_vectors(flat: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Vectors of length 1 for runs of rows (first, last, one vector a row); all zeros
    for a text without letters."""
    points = np.frombuffer(flat.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum(flat & 0xC0 != 0x80)))[offsets]
    codes = _letter_codes()[points]
    before, after = np.zeros_like(codes), np.zeros_like(codes)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = 0
    after[bounds[1:][filled] - 1] = 0
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = (row << 36 | before << 24 | codes << 12 | after)[codes > 0]
    keys, counts = np.unique(keys, return_counts=True)
    row, triplets = keys >> 36, keys & (1 << 36) - 1
    turned = _letter_vectors()
    for first in range(0, len(bounds) - 1, _ROWS):
        last = min(first + _ROWS, len(bounds) - 1)
        a, b = np.searchsorted(row, [first, last])
        kinds, at = np.unique(triplets[a:b], return_inverse=True)
        bundle = np.zeros((last - first, DIMENSIONS), np.float32)
        for k in range(0, len(kinds), 4096):
            part = kinds[k:k + 4096]
            bound = turned[0][part >> 24] * turned[1][part >> 12 & 4095] * turned[2][part & 4095]
            weight = np.zeros((last - first, len(part)), np.float32)
            here = (at >= k) & (at < k + 4096)
            weight[row[a:b][here] - first, at[here] - k] = counts[a:b][here]
            bundle += weight @ bound.astype(np.float32)
        norm = np.linalg.norm(bundle, axis=1, keepdims=True)
        yield first, last, bundle / np.maximum(norm, 1e-9)


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                      sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """One vector for each language among the labelled rows.

    Rows with a null text or language teach nothing. Of a language with more than
    ``sample_texts`` texts, about so many are taken, chosen by a hash of the text.
    The driver receives one number for each language and dimension.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_texts / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch, flat, offsets in slices(batches):
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, last, vectors in text_vectors(flat, offsets):
                for name in set(names[first:last]):
                    sums[name] = sums.get(name, 0) + vectors[names[first:last] == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "vector": [total.tolist()]})

    parts = chosen.mapInArrow(run, "lang string, vector array<double>")
    totals = parts.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for r in totals.collect():
        profiles.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["at"]] = r["value"]
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(profiles.items())}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                       keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to every row.

    Only the text is looked at. A null text or one without letters gets ``und`` and 0,
    as do all texts when there are no profiles; of equal scores the first language in
    alphabetical order wins. Columns of these two names are replaced.
    Without ``keep_text`` the text column is left out, which saves its way back from Python.
    """
    docs = docs.drop("lang_pred", "score")
    names = [*profiles] or [UNDETERMINED]
    matrix = np.stack([*profiles.values()] or [np.zeros(DIMENSIONS)]).astype(np.float32)
    kept = [f for f in docs.schema if keep_text or f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, offsets in slices(batches, text):
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            lettered = np.zeros(batch.num_rows, bool)
            for first, last, vectors in text_vectors(flat, offsets):
                cosines = vectors @ matrix.T
                best[first:last], score[first:last] = cosines.argmax(axis=1), cosines.max(axis=1)
                lettered[first:last] = vectors.any(axis=1)
            lang = np.where(lettered, np.array(names, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(lang, pa.string()), pa.array(np.where(lettered, score.clip(0, 1), 0.0), pa.float64())],
                [*(f.name for f in kept), "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{schema + ', ' if kept else ''}lang_pred string, score double")


def held_out(key: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the part kept from training: by the CRC-32 of its key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
