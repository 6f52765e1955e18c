"""Small documents made up for the tests: copies, odd rows and nulls."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented prose; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ta", "ne", "so", "li", "mé", "ku", "ra")) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts with copies, near copies, shared passages, and rows that break assumptions."""
    passage, base = prose(1, 90), prose(2, 120)
    words = base.split(" ")
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (0, 60, 119)]
    return [None, "", " ", "\n\t ", "one", "one", "ONE", "two words", base, base, *near, base + " " + prose(3, 60),
            prose(4, 40) + passage + prose(5, 40), passage + prose(6, 10), prose(7, 8) + passage, passage,
            "ab" * 700, "ab" * 500 + "c", "x" * 30_000, "日本語 " * 90, "é" * 200 + "日" * 150, "a  b   c\r\n d", "<|endoftext|> ▁x",
            prose(8, 3000)]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [(k, t, None if k % 5 == 0 else "xx", f"s{k % 2}", None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
