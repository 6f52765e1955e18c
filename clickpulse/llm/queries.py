"""Corpus jobs: each applies one operator to a stored table of the folder it is given.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.language_id import held_out, identify_languages, language_profiles
from clickpulse.llm.near_copies import near_copy_groups
from clickpulse.llm.packing import pack_documents
from clickpulse.llm.piece_codec import encode_pieces
from clickpulse.llm.quality_rules import judge_quality
from clickpulse.llm.repeated_text import remove_repeats
from clickpulse.llm.token_files import read_token_files, write_token_files
from clickpulse.llm.url_filter import UrlRule, alias_edges, judge_urls
from clickpulse.llm.vector_search import top_inner_products, whole_components
from clickpulse.session import new_work_dir

#: Verdict, host and path of the crawl's URL rules.
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    left = remove_repeats(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), 400, raw=True)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), digests=True)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near copies, at 85 % of shared five-word shingles."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_copy_groups(docs, percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page may be used, by the URL rules and its aliases."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return judge_urls(pages, URL_RULES, alias_edges(pages))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select(
        "vec_id", whole_components(F.col("embedding"), 1024).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus to token files in order of doc_id and list what they hold."""
    folder = new_work_dir(spark, "token-files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder, end_id=2, special_tokens=True)
    return read_token_files(spark, folder, digests=True)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2,048 ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2048, end_id=1, digests=True, special_tokens=True)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by profiles of three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), profiles, keep_text=False)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth keeping, by rules on their words and their perplexity."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
