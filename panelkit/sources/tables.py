"""Companion tables: late corrections, the request log, saved cluster runs and
the indicator catalog.  Each is read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.panel import PANEL_COLUMNS, type_panel

CORRECTION_META = [T.StructField("delivery_id", T.LongType()),
                   T.StructField("delivered_at", T.TimestampNTZType())]
RAW_CORRECTIONS_SCHEMA = T.StructType(
    CORRECTION_META + [T.StructField(c, T.StringType()) for c in PANEL_COLUMNS])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("view", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("anchor_date", T.StringType()),
    T.StructField("delta", T.IntegerType()),
    T.StructField("per_million", T.BooleanType()),
    T.StructField("quantile", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("client_info", T.StringType()),
])

ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("indicator", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("default_feature", T.BooleanType()),
    T.StructField("column_position", T.IntegerType()),
])


def _path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed correction rows with their delivery metadata first."""
    raw = spark.read.schema(RAW_CORRECTIONS_SCHEMA).parquet(_path(source_dir, "panel_corrections"))
    return type_panel(raw, keep=("delivery_id", "delivered_at"))


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(_path(source_dir, "view_requests"))


def read_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(ASSIGNMENTS_SCHEMA).parquet(_path(source_dir, "saved_assignments"))


def read_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(_path(source_dir, "indicator_catalog"))


def first_run_id(assignments: DataFrame) -> int | None:
    """The smallest saved run id (a scalar), or None when there are no runs."""
    row = assignments.agg(F.min("run_id").alias("r")).first()
    return None if row is None else row["r"]
