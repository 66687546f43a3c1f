"""Token counts from flat files equal the library's counts for every document."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from panelkit.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from panelkit.llm.flat_files import join_counts
from panelkit.llm.queries import token_counts_job


def test_counts_equal_library(spark):
    import tiktoken

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={t: k for k, t in enumerate(ranks)})
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    expected = sorted((r["doc_id"], len(coder.encode_ordinary(r["text"] or ""))) for r in texts)
    assert sorted((r["doc_id"], r["n_tokens"]) for r in token_counts_job(spark, folder).collect()) == expected


def test_counts_do_not_depend_on_how_scans_are_cut(spark, tmp_path):
    # Made-up texts: document k has k words of one token each; small row groups let Spark cut the files anywhere.
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" the"), F.col("id").cast("int")).alias("text"))
    rows.repartition(3).write.option("parquet.block.size", 4096).option("parquet.page.size.row.check.min", 10).option(
        "parquet.block.size.row.check.min", 10).parquet(str(tmp_path / "documents.parquet"))
    spark.conf.set("spark.sql.files.minPartitionNum", 7)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        counts = token_counts_job(spark, str(tmp_path))
        scan = lambda: spark.read.parquet(str(tmp_path / "documents.parquet")).rdd.getNumPartitions()
        before = scan()
        # Executors that come or go between the two scans change the number of splits in the same way.
        spark.conf.set("spark.sql.files.minPartitionNum", 2)
        assert scan() != before
        assert sorted((r["doc_id"], r["n_tokens"]) for r in counts.collect()) == [(k, k) for k in range(600)]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_documents_without_a_count_raise_an_error(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    none = spark.createDataFrame([], "path string, document bigint, n_tokens bigint, ended boolean")
    with pytest.raises(Exception, match="no count"):
        join_counts(docs, none).collect()


def test_workers_find_the_package_from_any_folder(tmp_path):
    """In a fresh session started elsewhere, only the driver's program knows where the package lies."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    code = f"""
import sys
from pyspark.sql import SparkSession
sys.path.insert(0, {root!r})
from panelkit.llm.queries import token_counts_job
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").write.parquet("documents.parquet")
assert sorted(r["n_tokens"] for r in token_counts_job(spark, {str(tmp_path)!r}).collect()) == [0, 2]
assert token_counts_job(spark, {str(tmp_path)!r}).where("false").count() == 0
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=180)
    assert done.returncode == 0, done.stderr[-3000:]
