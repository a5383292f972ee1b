"""The text operators applied to a folder of tables, with the settings used in production.

Each function takes the session and the folder, reads whole tables and returns a lazy
result. Tokenizer files are looked for in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from . import chunk_encoding, decontamination, embedding_dedup, packing, page_text, perspectives, simhash, token_counts, token_files, toxicity, url_filter, whitening

CONTEXT_TOKENS = 1024
WORD_END_ID = 2
SHINGLE_WORDS, MOST_BITS_APART = 4, 4
WINDOW_WORDS = 10
LEAST_COSINE = 0.9
TOXIC_FROM = 0.3
URL_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and which ones exceed the context length."""
    return token_counts.count_tokens(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS)


def dialogue_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as each of its participants would have spoken it."""
    return perspectives.rotate_perspectives(table(spark, sf_dir, "conversations"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as token files and lists its documents as read back from them."""
    path = new_work_path(spark, "token-files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer("word_bpe_49k.json"), WORD_END_ID)
    return token_files.read_token_files(spark, path)


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return chunk_encoding.encode_digests(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return decontamination.contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), WINDOW_WORDS)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), SHINGLE_WORDS, MOST_BITS_APART)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_vectors(table(spark, sf_dir, "embeddings"), LEAST_COSINE)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules let through."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.main_text(table(spark, sf_dir, "pages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    return toxicity.score_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), TOXIC_FROM)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus packed into training sequences of related documents, with a checksum for each piece."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"), WORD_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's first sixteen whitened components."""
    whitened = whitening.whiten_vectors(table(spark, sf_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("bigint"))
