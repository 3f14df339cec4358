"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontamination, exact_dedup, jaccard_join, product_search, quality, repeated_passages, sentencepiece_codec, token_files, toxicity, url_filter
from loanlens.session import read_table


def run_exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which row of each group stays."""
    return exact_dedup.exact_groups(read_table(spark, sf_dir, "documents")).drop("n_bytes")


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents as token-id files in the shared work area, indexed from the files themselves."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.token_file_index(read_table(spark, sf_dir, "documents"), tokenizer)


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def run_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.judged_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items."""
    return decontamination.benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, sf_dir, "documents"))


def run_sentencepiece(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encoded_ids(read_table(spark, sf_dir, "documents"), model)


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without passages of earlier ones."""
    return repeated_passages.repeat_digest(read_table(spark, sf_dir, "documents"))


def run_product_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth one."""
    return product_search.largest_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
