"""Continuous ingestion of export files into the typed panel table.

The file source remembers which files it has read and the Parquet sink
commits each micro-batch exactly once, so a restart from the same checkpoint
neither loses nor repeats a file.  Typing is the same projection as the batch
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.panel import RAW_PANEL_SCHEMA, TYPED_PANEL_SCHEMA, type_panel
from panelkit.streaming.common import read_files, run_until_caught_up, stream_paths


def panel_ingest_stream_job(spark: SparkSession, source_dir: str, table: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    paths = stream_paths(spark, "panel_ingest", table, checkpoint)
    rows = read_files(spark, source_dir, "country_days", RAW_PANEL_SCHEMA, max_files_per_trigger)
    writer = (type_panel(rows).writeStream.format("parquet")
              .option("path", paths.table).option("checkpointLocation", paths.checkpoint)
              .outputMode("append"))
    run_until_caught_up(writer)
    return spark.read.schema(TYPED_PANEL_SCHEMA).parquet(paths.table)
