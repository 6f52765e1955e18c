"""Which texts are worth keeping: simple rules on words, lines and repeats, then perplexity.

A text that the rest of the corpus predicts far better or worse than usual for its language is
boilerplate or noise. Each language has a band around its median; the band narrows as
texts get longer, because chance moves the mean of a short text more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.perplexity import with_text_bits
from clickpulse.llm.text_arrays import SpanHash, is_white, mix, word_hashes
from clickpulse.session import new_work_dir

#: Fewer words, or a larger share of words in repeated 5-word windows, fail a text.
LEAST_WORDS = 10
REPEATED_PERCENT = 20
#: Half the width of a language's band, in robust standard deviations.
BAND = 5.0
#: From about this many bytes on, longer texts don't differ less from each other.
LONG_TEXT = 3000
#: A language of fewer texts has no band, and its texts stay.
LEAST_TEXTS = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_WINDOW = 5


def _each(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def text_measures(flat: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Each text's counts of words, characters in words, symbols, repeated lines and repeated words."""
    words, first = word_hashes(flat, offsets, lower=False)
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    windows = np.zeros(max(len(words) - _WINDOW + 1, 0), np.uint64)
    for k in range(_WINDOW):
        windows = mix(windows * np.uint64(31) + words[k:k + len(windows)])
    whole = np.flatnonzero(row[:len(windows)] == row[_WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    _, kind, times = np.unique(mix(windows[whole] + row[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = whole[times[kind] > 1]
    open_windows = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + _WINDOW, minlength=len(words) + 1)
    repeated = np.cumsum(open_windows)[:len(words)] > 0

    inside = ~is_white(flat)
    begins = np.zeros(len(flat) + 1, bool)
    begins[offsets] = True
    begins[1:] |= flat == ord("\n")
    start = np.flatnonzero(begins[:-1])
    end = np.append(start, len(flat))[1:]
    end = end - (flat[end - 1] == ord("\n"))
    line = np.searchsorted(offsets, start, "right") - 1
    total = np.concatenate(([0], np.cumsum(inside)))
    wordy = total[end] > total[start]
    start, end, line = start[wordy], end[wordy], line[wordy]
    names = mix(SpanHash(flat).spans(start, end) + line.astype(np.uint64))
    _, distinct = np.unique(names, return_index=True)
    return {"n_words": count, "word_chars": _each(inside & (flat & 0xC0 != 0x80), offsets), "n_symbols": _each(_SYMBOLS[flat], offsets),
            "n_dup_lines": np.bincount(line, minlength=len(count)) - np.bincount(line[distinct], minlength=len(count)),
            "n_repeat_words": np.bincount(row[repeated], minlength=len(count))}


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Whether each text is worth keeping, and why.

    Returns for every row ``key``, ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in 5-word windows that the text holds twice or more), ``base_failed``, ``bits`` (what a byte costs on
    average by the model of the other texts), ``lowest`` and ``highest`` (the band of its language at its length; null
    if the language has too few texts) and ``kept``.

    Only texts that pass the rules shape the bands. A null or empty text has no words and fails. Rows without a
    language are judged as one of their own. Repeated rows are judged alike, and no text is cut, however long.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "quality")
    language = F.coalesce(F.concat(F.lit(":"), F.col(lang).cast("string")), F.lit("none")).alias("language")
    rows = docs.select(F.col(key).alias("key"), language, F.col(text).alias("text"))
    with_text_bits(rows, text_measures, ", ".join(f"{m} long" for m in _MEASURES), ["key", "language"]).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured").withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")),
        "unit": F.sqrt(1 / F.greatest("n_bytes", F.lit(1)) + 1 / LONG_TEXT)})
    sound = measured.where("not base_failed")

    def written(name: str, table: DataFrame) -> DataFrame:  # so that Spark knows how few languages there are
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    middle = written("middle", sound.groupBy("language").agg(
        F.percentile_approx("bits", 0.5, 10_000).alias("middle"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).drop("texts"))
    apart = F.abs(F.col("bits") - F.col("middle")) / F.col("unit")
    bands = written("bands", sound.join(middle, "language").groupBy("language", "middle").agg(
        (F.percentile_approx(apart, 0.5, 10_000) * 1.4826).alias("spread")))
    width = BAND * F.col("spread") * F.col("unit")
    judged = measured.join(bands, "language", "left").withColumns({"lowest": F.col("middle") - width, "highest": F.col("middle") + width})
    inside = F.coalesce(F.col("bits").between(F.col("lowest"), F.col("highest")), F.lit(True))
    return judged.select(F.col("key").alias(key), *_MEASURES, "base_failed", "bits", "lowest", "highest", (~F.col("base_failed") & inside).alias("kept"))
