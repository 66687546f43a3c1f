"""Jobs for distribution statistics, comparisons and bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.scaling import check_metric
from panelkit.operators import distribution as dist
from panelkit.operators import weekly
from panelkit.operators.features import DEFAULT_FEATURES
from panelkit.operators.panel import latest_snapshot
from panelkit.sources.panel import as_date, read_panel


def distribution_summary_job(spark: SparkSession, source_dir: str, metric: str = "total_cases",
                             date: str | dt.date = "2021-03-07") -> DataFrame:
    d = as_date(date)
    return dist.distribution_summary(read_panel(spark, source_dir, dates=[d]),
                                     check_metric(metric), d)


def summary_stats_by_date_job(spark: SparkSession, source_dir: str,
                              metric: str = "new_cases") -> DataFrame:
    return dist.summary_stats_by_date(read_panel(spark, source_dir), check_metric(metric))


def distribution_histogram_job(spark: SparkSession, source_dir: str, metric: str = "total_cases",
                               date: str | dt.date = "2021-03-07", bins: int = 50) -> DataFrame:
    d = as_date(date)
    values = dist.histogram_values(read_panel(spark, source_dir, dates=[d]), check_metric(metric))
    return dist.distribution_histogram(values, bins)


def pearson_correlation_job(spark: SparkSession, source_dir: str,
                            a: str = "total_cases_per_million",
                            b: str = "human_development_index",
                            date: str | dt.date = "2021-03-07") -> DataFrame:
    d = as_date(date)
    return dist.pearson_correlation(read_panel(spark, source_dir, dates=[d]), a, b)


def correlation_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot = latest_snapshot(read_panel(spark, source_dir)).where(F.col("continent").isNotNull())
    return dist.correlation_matrix(snapshot, DEFAULT_FEATURES)


def quantile_bands_job(spark: SparkSession, source_dir: str, q=0.9,
                       per_million: bool = True) -> DataFrame:
    return dist.quantile_bands(dist.band_values(read_panel(spark, source_dir), per_million), q)


def quantile_bands_approx_job(spark: SparkSession, source_dir: str, q=0.9,
                              per_million: bool = True) -> DataFrame:
    return dist.quantile_bands(dist.band_values(read_panel(spark, source_dir), per_million), q,
                               approx=True)


def distinct_reporters_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.distinct_reporters_approx(read_panel(spark, source_dir))


def _comparison(spark, source_dir, metric, anchor, delta, per_million, include_rollups):
    dates = [d for _, d in weekly.comparison_dates(as_date(anchor), delta)]
    rows = read_panel(spark, source_dir, dates=dates)
    return weekly.weekly_comparison(rows, metric, as_date(anchor), delta, per_million,
                                    include_rollups)


def weekly_total_comparison_job(spark: SparkSession, source_dir: str,
                                anchor: str | dt.date = "2021-06-06", delta: int = 1,
                                per_million: bool = True) -> DataFrame:
    return _comparison(spark, source_dir, "total_cases", anchor, delta, per_million, False)


def weekly_new_comparison_job(spark: SparkSession, source_dir: str,
                              anchor: str | dt.date = "2021-09-05", delta: int = 1,
                              per_million: bool = True) -> DataFrame:
    return _comparison(spark, source_dir, "new_cases", anchor, delta, per_million, False)


def weekly_metric_comparison_job(spark: SparkSession, source_dir: str,
                                 metric: str = "total_deaths",
                                 anchor: str | dt.date = "2020-09-06", delta: int = 1,
                                 per_million: bool = False) -> DataFrame:
    return _comparison(spark, source_dir, check_metric(metric), anchor, delta, per_million, True)


def _box_rows(spark, source_dir, anchor, delta):
    dates = [d for _, d in weekly.comparison_dates(as_date(anchor), delta)]
    return read_panel(spark, source_dir, dates=dates)


def box_summary_job(spark: SparkSession, source_dir: str, metric: str = "total_deaths",
                    anchor: str | dt.date = "2020-09-06", delta: int = 1,
                    per_million: bool = False) -> DataFrame:
    return weekly.box_summary(_box_rows(spark, source_dir, anchor, delta), check_metric(metric),
                              as_date(anchor), delta, per_million)


def box_points_job(spark: SparkSession, source_dir: str, metric: str = "total_deaths",
                   anchor: str | dt.date = "2020-09-06", delta: int = 1,
                   per_million: bool = False) -> DataFrame:
    return weekly.box_points(_box_rows(spark, source_dir, anchor, delta), check_metric(metric),
                             as_date(anchor), delta, per_million)


def weekly_comparison_all_anchors_job(spark: SparkSession, source_dir: str,
                                      metric: str = "new_cases", delta: int = 1,
                                      per_million: bool = True) -> DataFrame:
    return weekly.weekly_comparison_all_anchors(read_panel(spark, source_dir), metric, delta,
                                                per_million)
