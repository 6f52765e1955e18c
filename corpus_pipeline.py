"""From crawled documents to training sequences.

Each stage takes the documents that the one before kept and is written as Parquet,
so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.language_id import UNDETERMINED, identify_languages, language_profiles
from clickpulse.llm.near_copies import drop_near_copies
from clickpulse.llm.packing import pack_documents
from clickpulse.llm.queries import tokenizer_file
from clickpulse.llm.repeated_text import remove_repeats
from clickpulse.session import new_work_dir
from pyspark.sql import functions as F

#: Repeated passages from this many bytes on are cut out: less than 50 words of prose.
PASSAGE_BYTES = 240
#: A text of this many characters that is less like every language is as far from them as random letters are.
LEAST_COSINE, LONG_ENOUGH = 0.15, 500
#: Shorter texts are too short to judge: one real word can be unlike all others.
TOO_SHORT = 100


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the corpus.

    The least likeness rises with the length of the text; short ones only need a letter.
    """
    found = identify_languages(docs, language_profiles(docs))
    size = F.length("text")
    least = F.when(size >= TOO_SHORT, LEAST_COSINE * F.least(size / LONG_ENOUGH, F.lit(1.0))).otherwise(0.0)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return drop_near_copies(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one copy of each long passage that stands in several places; a document left without text goes."""
    left = remove_repeats(docs, PASSAGE_BYTES, keep_one=True).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents into sequences of 2,048 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2048, end_id=50256)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the pieces of the sequences."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
