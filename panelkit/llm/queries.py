"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.byte_bpe import encoding_digests
from panelkit.llm.decontamination import benchmark_matches
from panelkit.llm.filter_audit import filter_audit
from panelkit.llm.flat_files import flat_token_counts
from panelkit.llm.html_text import main_text
from panelkit.llm.near_duplicates import near_duplicates
from panelkit.llm.quality import quality_table
from panelkit.llm.repeated_passages import without_repeats
from panelkit.llm.secret_scan import secret_table
from panelkit.llm.sharding import shard_table
from panelkit.llm.token_files import token_file_digests
from panelkit.llm.vector_search import top_k
from panelkit.session import new_table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with a multilingual byte vocabulary and decode it again."""
    return encoding_digests(_table(spark, source_dir, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word runs."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle=3, percent=85)


def shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into eight contiguous shards of near equal size."""
    return shard_table(_table(spark, source_dir, "documents"), shards=8)


def benchmark_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the documents that contain a benchmark item."""
    return benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document to flat token files and count its tokens there."""
    return flat_token_counts(_table(spark, source_dir, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds."""
    return without_repeats(_table(spark, source_dir, "documents"), length=50)


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back."""
    return token_file_digests(_table(spark, source_dir, "documents"), new_table_path(spark, "token-files"),
                              tokenizer("word_bpe_49k.json"), end_id=2)


def vector_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth vector, find the 20 others with the highest inner products."""
    vectors = _table(spark, source_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return quality_table(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the places of secrets in every document."""
    return secret_table(_table(spark, source_dir, "documents"))


def filter_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count what five filters remove from each source, for every order of applying them."""
    return filter_audit(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text(_table(spark, source_dir, "pages"))
