"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before it left and returns those it
keeps.  ``run`` writes every stage's result as a Parquet table in the session's
shared folder and hands the table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.byte_bpe import encode
from panelkit.llm.decontamination import benchmark_matches
from panelkit.llm.near_duplicates import near_duplicates
from panelkit.llm.quality import held_out, score_quality, train_quality
from panelkit.llm.queries import tokenizer
from panelkit.llm.secret_scan import redacted, secret_spans
from panelkit.session import materialize, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    # Learn from the raw documents, so that the model does not depend on what reaches this stage.
    model = train_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return score_quality(docs, model, score_col="__score").where("__score >= 0.5").drop("__score")


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique ``__key``, since ids may be missing or repeated.

    The key is made of a document's file and its row there, so every scan of the
    table gives the same one, and no copy of the texts is needed.
    """
    if not docs.inputFiles():
        docs = write_table(docs, spark, "documents")
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    # One row for each file of the table.
    files = materialize(placed.select("__file").distinct().select("__file", F.monotonically_increasing_id().alias("__part")))
    dense = files.select("__file", (F.row_number().over(Window.orderBy("__part")) - 1).alias("__number"))
    return placed.join(F.broadcast(dense), "__file").withColumn("__key", F.col("__number") * F.lit(1 << 36) + F.col("__row")).select(*docs.columns, "__key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    docs = _with_keys(spark, docs)
    groups = near_duplicates(docs, id_col="__key").select(F.col("doc_id").alias("__key"), "n_shingles", "component_id")
    # Texts without words are in no group, but rows that repeat one and its id are copies.
    wordless = F.when(F.col("n_shingles") == 0, F.struct(F.col("doc_id"), F.col("digest")))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    # A document without an id is kept only if its whole group has none.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__key"))["__key"]
    kept = (docs.select("__key", "doc_id", F.sha2("text", 256).alias("digest")).join(groups, "__key")
            .groupBy(group.alias("group"), wordless.alias("wordless")).agg(first.alias("__key")).select("__key"))
    return docs.join(kept, "__key", "left_semi").drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _with_keys(spark, docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = benchmark_matches(docs, items, id_col="__key").select(F.col("doc_id").alias("__key")).distinct()
    return docs.join(leaks, "__key", "left_anti").drop("__key")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark and keep the rest of each document."""
    found = secret_spans(docs.withColumn("__scanned", F.col("text")), "__scanned")
    text = redacted(F.col("text"), F.col("spans"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode(docs, tokenizer("byte_bpe_multi_50k.tiktoken")).drop("text", "n_chars")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("byte-level encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
