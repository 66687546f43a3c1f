"""Incrementally maintained tables: latest-value snapshots, quantile bands,
the corrected panel and hourly request counts.

Each job processes micro-batches with ``foreachBatch``.  The merge of a batch
into the table is idempotent (a maximum of ranking structs, or a recount of
the groups the batch touched from durably stored facts), so a batch replayed
after a failure, or a row delivered twice, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.distribution import band_values, quantile_bands, BAND_COLUMNS
from panelkit.operators.panel import SNAPSHOT_COLUMNS
from panelkit.operators.upsert import UPSERT_COLUMNS, as_versions, latest_versions
from panelkit.session import materialize
from panelkit.sources.panel import RAW_PANEL_SCHEMA, read_panel, type_panel
from panelkit.sources.tables import RAW_CORRECTIONS_SCHEMA, REQUESTS_SCHEMA
from panelkit.streaming.common import (latest_version, newest_partitions, path_exists, read_files,
                                       run_until_caught_up, stream_paths, version_before, versions)

SNAPSHOT_FIELDS = ["iso_code", "continent", *SNAPSHOT_COLUMNS]


# ------------------------------------------------------------ snapshots

def _snapshot_state(rows: DataFrame) -> DataFrame:
    """Per location and column, the (date, value) pair that currently wins."""
    dated = rows.where(F.col("date").isNotNull())
    return dated.groupBy("location").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("date").alias("d"), F.col(c).alias("v"))))
        .alias(c) for c in SNAPSHOT_FIELDS])


def _merge_snapshot_states(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("location").agg(*[F.max(c).alias(c) for c in SNAPSHOT_FIELDS])


def snapshot_stream_job(spark: SparkSession, source_dir: str, table: str | None = None,
                        checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest-value snapshot of every unit name up to date as rows stream in."""
    paths = stream_paths(spark, "snapshot", table, checkpoint)
    state_root = paths.table

    def merge(batch: DataFrame, batch_id: int) -> None:
        update = _snapshot_state(type_panel(batch))
        prev = version_before(spark, state_root, batch_id)
        if prev is not None:
            update = _merge_snapshot_states(
                spark.read.parquet(f"{state_root}/batch_id={prev}"), update)
        update.write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")

    rows = read_files(spark, source_dir, "country_days", RAW_PANEL_SCHEMA, max_files_per_trigger)
    run_until_caught_up(rows.writeStream.foreachBatch(merge)
                        .option("checkpointLocation", paths.checkpoint))
    return read_snapshot(spark, state_root)


def read_snapshot(spark: SparkSession, state_root: str) -> DataFrame:
    last = latest_version(spark, state_root)
    if last is None:
        schema = "location string, iso_code string, continent string, " + ", ".join(
            f"{c} double" for c in SNAPSHOT_COLUMNS)
        return spark.createDataFrame([], schema)
    state = spark.read.parquet(f"{state_root}/batch_id={last}")
    return state.select("location", *[F.col(f"{c}.v").alias(c) for c in SNAPSHOT_FIELDS])


# --------------------------------------------------------- quantile bands

def quantile_bands_stream_job(spark: SparkSession, source_dir: str, q=0.9,
                              per_million: bool = True, table: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-date quantile bands of total cases while panel rows stream in.

    Each batch stores its band values under ``values/batch_id=N/month=M``,
    then recomputes the bands of exactly the dates it touched from the values
    of all batches so far, read with partition pruning on month.  Exact
    quantiles need a date's values, and only touched dates are recounted.
    """
    paths = stream_paths(spark, "quantile_bands", table, checkpoint)
    values_root = f"{paths.table}/values"
    bands_root = f"{paths.table}/bands"

    def merge(batch: DataFrame, batch_id: int) -> None:
        values = materialize(band_values(type_panel(batch), per_million)
                             .withColumn("month", F.date_format("date", "yyyy-MM")))
        (values.write.mode("overwrite").partitionBy("month")
         .parquet(f"{values_root}/batch_id={batch_id}"))
        touched = [r["date"] for r in values.select("date").distinct().collect()]
        months = sorted({d.strftime("%Y-%m") for d in touched})
        prev = version_before(spark, bands_root, batch_id)
        old = spark.read.parquet(f"{bands_root}/batch_id={prev}") if prev is not None else None
        if touched:
            stored = spark.read.parquet(values_root).where(
                (F.col("batch_id") <= batch_id) & F.col("month").isin(months))
            fresh = quantile_bands(stored.where(F.col("date").isin(touched)).select("date", "value"), q)
            kept = old.where(~F.col("date").isin(touched)) if old is not None else None
            new = fresh if kept is None else kept.unionByName(fresh)
        else:
            new = old if old is not None else None
        if new is None:
            new = spark.createDataFrame([], ", ".join(f"{c} double" if c != "date" else "date date"
                                                      for c in BAND_COLUMNS))
        materialize(new).write.mode("overwrite").parquet(f"{bands_root}/batch_id={batch_id}")

    rows = read_files(spark, source_dir, "country_days", RAW_PANEL_SCHEMA, max_files_per_trigger)
    run_until_caught_up(rows.writeStream.foreachBatch(merge)
                        .option("checkpointLocation", paths.checkpoint))
    last = latest_version(spark, bands_root)
    if last is None:
        return spark.createDataFrame([], ", ".join(f"{c} double" if c != "date" else "date date"
                                                   for c in BAND_COLUMNS))
    return spark.read.parquet(f"{bands_root}/batch_id={last}").select(*BAND_COLUMNS).orderBy("date")


# ---------------------------------------------------------- corrections

def correction_stream_upsert_job(spark: SparkSession, source_dir: str, table: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply streamed corrections to the panel table, keeping each key's latest version.

    The table is partitioned by month of date, and a batch re-ranks only the
    months it touches: their rows before the batch plus the batch's versions,
    reduced with the same ranking as the batch merge.  They are written as a
    new version beside the older ones, which stay as they are, so a crash at
    any point loses nothing and a replayed batch writes the same version again.
    A month's content is that of the latest version that holds it.
    """
    paths = stream_paths(spark, "corrected_panel", table, checkpoint)
    root = paths.table
    month = F.date_format("date", "yyyy-MM")

    def write_version(rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("month", month).write.mode("overwrite").partitionBy("month")
         .parquet(f"{root}/batch_id={batch_id}"))

    if not versions(spark, root):
        # Dealt by date, each task writes to few months.
        write_version(latest_versions(as_versions(read_panel(spark, source_dir)), ["date"]), -1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fixes = type_panel(batch, keep=("delivery_id", "delivered_at")).where(F.col("date").isNotNull())
        fixes = materialize(fixes)
        months = {f"month={r['m']}" for r in fixes.select(month.alias("m")).distinct().collect()}
        if not months:
            return
        newest = newest_partitions(spark, root, before=batch_id)
        touched = [newest[m] for m in sorted(months & newest.keys())]
        current = spark.read.parquet(*touched) if touched else fixes.where(F.lit(False))
        write_version(latest_versions(as_versions(current, fixes), ["date"]), batch_id)

    rows = read_files(spark, source_dir, "panel_corrections", RAW_CORRECTIONS_SCHEMA,
                      max_files_per_trigger)
    run_until_caught_up(rows.writeStream.foreachBatch(merge)
                        .option("checkpointLocation", paths.checkpoint))
    newest = newest_partitions(spark, root)
    if not newest:
        return latest_versions(as_versions(read_panel(spark, source_dir)))
    return spark.read.parquet(*newest.values()).select(*UPSERT_COLUMNS)


# ------------------------------------------------------- request activity

def _hour(column: str) -> Column:
    """The hour of a timestamp without time zone, whatever zone the session has."""
    return F.expr(f"{column} - make_dt_interval(0, 0, minute({column}), extract(SECOND FROM {column}))")


def request_activity_stream_job(spark: SparkSession, source_dir: str, table: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request and session counts per view from the streamed request log.

    Each batch's requests (de-duplicated within the batch; a resent request is
    an exact copy) are stored as facts partitioned by day, and the days the
    batch touches are recounted from all facts with exact distinct counts,
    then written back with dynamic partition overwrite.  No row is ever
    dropped for lateness: a late row only makes its day be recounted, however
    late it is, so the usual three-day bound needs no watermark state.
    """
    paths = stream_paths(spark, "request_activity", table, checkpoint)
    facts_root = f"{paths.table}/facts"
    counts_root = f"{paths.table}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        facts = materialize(batch.dropDuplicates(["request_id"]).select(
            _hour("requested_at").alias("hour"),
            F.lower(F.regexp_replace("view", r"^\s+|\s+$", "")).alias("view"),
            "request_id", "session_id").withColumn("day", F.to_date("hour")))
        days = [r["day"] for r in facts.select("day").distinct().collect()]
        if not days:
            return
        (facts.write.mode("overwrite").partitionBy("day")
         .parquet(f"{facts_root}/batch_id={batch_id}"))
        stored = spark.read.parquet(facts_root).where(
            (F.col("batch_id") <= batch_id) & F.col("day").isin(days))
        counts = (stored.groupBy("day", "hour", "view")
                  .agg(F.count_distinct("request_id").alias("requests"),
                       F.count_distinct("session_id").alias("sessions")))
        (materialize(counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(counts_root))

    log = read_files(spark, source_dir, "view_requests", REQUESTS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(log.writeStream.foreachBatch(merge)
                        .option("checkpointLocation", paths.checkpoint))
    if not path_exists(spark, counts_root):
        return spark.createDataFrame([], "hour timestamp_ntz, view string, requests bigint, sessions bigint")
    return spark.read.parquet(counts_root).select(
        F.col("hour").cast("timestamp_ntz").alias("hour"), "view", "requests", "sessions")
