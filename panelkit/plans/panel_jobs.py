"""Jobs over the typed panel: loading, validation, merging and panel queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.scaling import check_metric
from panelkit.operators import panel as ops
from panelkit.operators.changes import change_counts, keyed_changes
from panelkit.operators.distribution import band_values, quantile_bands
from panelkit.operators.peers import peer_comparison
from panelkit.operators.publish import delivery_report, publish, set_aside
from panelkit.operators.quality import duplicate_report, panel_quality_report
from panelkit.operators.rolling import continent_totals, death_lag, incidence
from panelkit.operators.upsert import before_corrections, panel_upsert, upsert_with_previous
from panelkit.session import new_table_path, write_table
from panelkit.sources.csv_export import read_csv_export
from panelkit.sources.panel import as_date, panel_path, read_panel, read_raw_panel, type_panel
from panelkit.sources.tables import read_corrections


def panel_load_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Type the raw export and write it as the typed panel table.

    Without ``output`` the session's typed table (written on first use) is
    the result; with it, the typed rows are written there as well."""
    if output is None:
        return read_panel(spark, source_dir)
    return write_table(read_panel(spark, source_dir), spark, "typed_panel", output)


def csv_panel_load_job(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """Type a comma-separated export and write it as a typed panel table."""
    return write_table(type_panel(read_csv_export(spark, csv_path)), spark, "typed_panel", output)


def panel_quality_report_job(spark: SparkSession, source_dir: str,
                             output: str | None = None) -> DataFrame:
    report = panel_quality_report(read_raw_panel(spark, panel_path(source_dir)))
    return write_table(report, spark, "panel_quality_report", output)


def duplicate_report_job(spark: SparkSession, source_dir: str,
                         output: str | None = None) -> DataFrame:
    return write_table(duplicate_report(read_panel(spark, source_dir)), spark,
                       "duplicate_report", output)


def panel_upsert_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    merged = panel_upsert(read_panel(spark, source_dir), read_corrections(spark, source_dir))
    return write_table(merged, spark, "panel_upsert", output)


def incidence_7d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """New cases and deaths of the last seven days for every unit and date, corrections merged."""
    return incidence(panel_upsert_job(spark, source_dir), days=7)


def continent_totals_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write cases and deaths per continent for every date, corrections merged."""
    return write_table(continent_totals(panel_upsert_job(spark, source_dir)), spark, "continent_totals", output)


def location_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.location_conflicts(read_panel(spark, source_dir))


def death_lag_job(spark: SparkSession, source_dir: str, max_lag: int = 8) -> DataFrame:
    """By how many weeks reported deaths follow reported cases in each unit, corrections merged."""
    return death_lag(panel_upsert_job(spark, source_dir), max_lag)


def panel_publish_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the panel that analyses read; rows it cannot use go to a table of their own, with the reason."""
    folder = output or new_table_path(spark, "published")
    panel, corrections = read_panel(spark, source_dir), read_corrections(spark, source_dir)
    write_table(set_aside(panel, corrections), spark, "quarantine", f"{folder}/quarantine")
    return write_table(publish(panel_upsert_job(spark, source_dir), panel), spark, "panel", f"{folder}/panel")


def peer_comparison_job(spark: SparkSession, source_dir: str, peers: int = 5) -> DataFrame:
    """Compare each unit of the published panel with the units most like it."""
    return peer_comparison(ops.latest_snapshot(panel_publish_job(spark, source_dir)), peers)


def delivery_report_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write what each delivery of corrections did to the panel as it stood then."""
    report = delivery_report(read_panel(spark, source_dir), read_corrections(spark, source_dir))
    return write_table(report, spark, "delivery_report", output)


#: The tables that a dashboard is served from: their keys and how a panel yields them.
DASHBOARD_TABLES = {
    "entity_directory": (["iso_code"], ops.entity_directory),
    "latest_snapshot": (["location"], ops.latest_snapshot),
    "first_attribute": (["location"], ops.first_attribute),
    "quantile_bands": (["date"], lambda panel: quantile_bands(band_values(panel, True), 0.9)),
}


def dashboard_refresh(spark: SparkSession, panel: DataFrame, corrections: DataFrame, output: str | None = None) -> DataFrame:
    """Merge corrections, rebuild the dashboard's tables and count what changed in each.

    Writes ``panel`` (the merged one, with the rows that corrections replaced beside
    theirs) and the rebuilt tables into folders under ``output``.  One row per table:
    table_name, row_count, added, removed, changed.
    """
    folder = output or new_table_path(spark, "dashboard")
    # Both panels come from one merge: choosing among wide rows and writing them is most of the work.
    after = write_table(upsert_with_previous(panel, corrections), spark, "panel", f"{folder}/panel")
    before = before_corrections(after)
    counts = []
    for name, (keys, build) in DASHBOARD_TABLES.items():
        rebuilt = write_table(build(after), spark, name, f"{folder}/{name}")
        counts.append(change_counts(keyed_changes(build(before), rebuilt, keys)).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    return dashboard_refresh(spark, read_panel(spark, source_dir), read_corrections(spark, source_dir), output)


def cumulative_decrease_check_job(spark: SparkSession, source_dir: str,
                                  output: str | None = None) -> DataFrame:
    violations = ops.cumulative_decrease_check(read_panel(spark, source_dir))
    return write_table(violations, spark, "cumulative_decreases", output)


def entity_directory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.entity_directory(read_panel(spark, source_dir))


def distinct_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.distinct_dates(read_panel(spark, source_dir))


def active_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.active_dates(read_panel(spark, source_dir))


def ordered_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.ordered_panel(read_panel(spark, source_dir))


def nth_entity_job(spark: SparkSession, source_dir: str,
                   positions: Sequence[int] = (0, 10)) -> DataFrame:
    return ops.nth_entity(ops.entity_directory(read_panel(spark, source_dir)), positions)


def default_subject(spark: SparkSession, source_dir: str, position: int = 0) -> str | None:
    """The code at a directory position (a scalar), used as a default report subject."""
    row = nth_entity_job(spark, source_dir, [position]).first()
    return None if row is None else row["iso_code"]


def entity_series_job(spark: SparkSession, source_dir: str, iso_code: str | None = None,
                      per_million: bool = True) -> DataFrame:
    code = iso_code if iso_code is not None else default_subject(spark, source_dir)
    if code is None:
        return ops.entity_series(read_panel(spark, source_dir).where(F.lit(False)), per_million)
    return ops.entity_series(read_panel(spark, source_dir, iso_code=code), per_million)


def geo_snapshot_job(spark: SparkSession, source_dir: str, date: str | dt.date = "2021-03-07",
                     per_million: bool = True) -> DataFrame:
    d = as_date(date)
    return ops.geo_snapshot(read_panel(spark, source_dir, dates=[d]), per_million)


def per_million_values_job(spark: SparkSession, source_dir: str, metric: str = "total_cases",
                           mode: str = "guarded") -> DataFrame:
    return ops.per_million_values(read_panel(spark, source_dir), check_metric(metric), mode)


def latest_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.latest_snapshot(read_panel(spark, source_dir))


def first_attribute_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.first_attribute(read_panel(spark, source_dir))


def reporting_cadence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.reporting_cadence(read_panel(spark, source_dir))
