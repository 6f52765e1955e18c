"""Spelling variants: words that one edit turns into a much more frequent word.

The vocabulary is an automaton that accepts its words. Composed with a transducer that
inserts, deletes or replaces one letter, and with itself again, it accepts exactly the pairs of
words that are one edit apart.

Two such words share all letters before the edit and all after it. Each word is therefore filed
under what it would share with a partner for every stretch of its letters that may hold the edit. Each
entry is an initial state with an automaton of its own over the letters in that stretch; it is small
however common a beginning or ending is, and many of them are composed in one go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text_arrays import mix
from clickpulse.session import new_work_dir

#: Letters of a stretch that may hold the edit: so many, or a quarter of a long word.
STRETCH = 3
#: Entries that one task composes at once, about.
ENTRIES = 500_000
#: A word's form is at least so many times as frequent as the word.
RATIO = 10
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = 1  # the letter after a word's last one; 0 fills up the rows


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 7) -> DataFrame:
    """``key`` and ``word`` for each run of at least ``shortest`` Latin letters, A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}+"), 0)
    return docs.select(F.col(key), F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


class Acceptor:
    """The automaton of sorted rows of letters; the first column numbers the initial states.

    Nodes of one depth lie together in order of their parents and letters. Nodes with equal ``rest``
    accept the same endings: they are one state of the minimised automaton.
    """

    def __init__(self, rows: np.ndarray) -> None:
        new = np.ones(rows.shape, bool)
        new[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
        there = rows > 0
        there[:, 0] = True
        new &= there
        size = new.sum(axis=0)
        start = np.concatenate(([0], np.cumsum(size)))
        first = [np.flatnonzero(new[:, d]) for d in range(rows.shape[1])]
        self.word = np.concatenate(first)
        self.words = np.concatenate([np.add.reduceat(there[:, d].astype(np.int64), f) if len(f) else f for d, f in enumerate(first)])
        self.letter = np.concatenate([rows[f, d] for d, f in enumerate(first)])
        parent = [np.full(size[0], -1)] + [(np.cumsum(new[:, d - 1]) - 1)[first[d]] + start[d - 1] for d in range(1, rows.shape[1])]
        self.parent = np.concatenate(parent)
        self.rest = np.zeros(len(self.word), np.uint64)
        for d in range(rows.shape[1] - 1, 0, -1):  # endings of the children make those of the parent
            nodes = np.arange(start[d], start[d + 1])
            if len(nodes):
                arcs = mix(self.rest[nodes] * np.uint64(31) + self.letter[nodes].astype(np.uint64))
                heads = np.flatnonzero(np.concatenate(([True], np.diff(self.parent[nodes]) > 0)))
                self.rest[self.parent[nodes][heads]] = mix(np.add.reduceat(arcs, heads))
        self.first_child = np.searchsorted(self.parent, np.arange(len(self.parent)))
        self.children = np.bincount(self.parent[self.parent >= 0], minlength=len(self.parent))
        self.arcs = self.parent * (1 << 21) + self.letter

    def step(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that pairs of states reach by a letter both have."""
        at = _each(self.first_child[a], self.children[a])
        b = np.repeat(b, self.children[a])
        arc = b * (1 << 21) + self.letter[at]
        found = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
        same = self.arcs[found] == arc
        return at[same], found[same]


def _each(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers in all."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def one_edit_pairs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one initial state that are one edit apart, by composing their automaton with a
    one-edit transducer and itself. A pair can come more than once, in either order."""
    if len(rows) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    machine = Acceptor(rows)
    inner = np.flatnonzero((machine.parent >= 0) & (machine.letter != _END))
    parent = machine.parent[inner]
    later = machine.first_child[parent] + machine.children[parent] - 1 - inner
    # before the edit both read the same letters, so they are in one state: a letter is replaced, or one reads a letter more
    a = np.concatenate((np.repeat(inner, later), inner))
    b = np.concatenate((_each(inner + 1, later), parent))
    left, right = [], []
    while len(a):
        same = machine.rest[a] == machine.rest[b]  # all endings fit, in the same order
        for states, out in ((a[same], left), (b[same], right)):
            out.append(_each(machine.word[states], machine.words[states]))
        a, b = machine.step(a[~same], b[~same])
    return np.concatenate(left), np.concatenate(right)


def _compose(entries: pa.Table) -> pa.Table:
    """The pairs among entries of many initial states: ``word``, ``near`` and the count ``n`` of ``near``, both ways."""
    entries = entries.combine_chunks()
    state = entries.column("state").combine_chunks().dictionary_encode().indices.to_numpy()
    texts = entries.column("stretch").to_pylist()
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.zeros((len(texts), size.max(initial=0) + 2), np.int64)
    rows[:, 0] = state
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    rows[np.repeat(np.arange(len(size)), size), 1 + _each(np.zeros(len(size), np.int64), size)] = letters
    rows[np.arange(len(size)), size + 1] = _END
    order = np.lexsort(rows.T[::-1])
    a, b = (order[x] for x in one_edit_pairs(rows[order]))
    word, near = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
    return pa.table({"word": entries.column("word").take(word), "near": entries.column("word").take(near), "n": entries.column("n").take(near)})


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` of a table of distinct words and counts ``n``, every word one inserted, deleted or
    replaced character away: ``word``, ``near`` and the count ``n`` of ``near``. Null and empty words have none."""
    whole, size = F.col("whole"), F.length("word")
    width = F.greatest(F.lit(STRETCH), F.ceil(whole / 4)).cast("int")
    # a partner is as long, or one letter longer or shorter; ``whole`` is the length of the longer one
    filed = (words.where("word != ''").withColumn("whole", F.explode(F.array(size, size + 1)))
             .withColumn("begin", F.explode(F.sequence(F.lit(0), whole - 1, width)))
             .withColumn("end", size - F.greatest(whole - F.col("begin") - width, F.lit(0))))
    entries = filed.select(
        F.concat_ws("/", "whole", "begin", F.substring("word", F.lit(1), F.col("begin")), F.substring("word", F.col("end") + 1, size)).alias("state"),
        F.substring("word", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("stretch"), "word", "n")
    tasks = max(1, words.count() * 8 // ENTRIES)
    pairs = entries.groupBy(F.pmod(F.xxhash64("state"), F.lit(tasks)).alias("task")).applyInArrow(
        _compose, "word string, near string, n long")
    return pairs.distinct()


def spelling_forms(found: DataFrame, shortest: int = 7, least: int = 2, ratio: int = RATIO) -> DataFrame:
    """The usual spelling of each word in ``found`` (one ``word`` a row, as often as it occurs).

    Words of at least ``shortest`` characters that occur ``least`` times count. Returns ``word``, its count ``n``,
    ``n_near`` (how many words are one edit away), ``form`` (the most frequent of these, of equals the first in code-point
    order, if it is at least ``ratio`` times as frequent; else null), its count ``form_n``, and ``root``, where following
    the forms ends: the word itself if it has none. Null words don't count.
    """
    spark, folder = found.sparkSession, new_work_dir(found.sparkSession, "spelling")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written("words", found.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    named = written("forms", words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")))
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
    # each form is ``ratio`` times as frequent as the last, so a chain has few links
    step = 0
    while roots.join(after, "root", "left_semi").limit(1).count():
        roots = written(f"roots-{step}", roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        step += 1
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
