"""Five-week comparisons: a metric's distribution across units on five dates
spaced by whole weeks around an anchor, and the box-plot figures behind them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.scaling import per_million_plain
from panelkit.functions.stats import describe, fill_empty_groups, sort_small
from panelkit.session import bounded_broadcast, materialize

OFFSETS = (-2, -1, 0, 1, 2)
COMPARISON_COLUMNS = ["offset", "date", "n", "mean", "std", "min", "p25", "median", "p75",
                      "max", "mad"]


def comparison_dates(anchor: dt.date, delta: int = 1) -> list[tuple[int, dt.date]]:
    if delta is None or int(delta) < 1:
        raise ValueError("delta must be an integer of at least 1")
    return [(j, anchor + dt.timedelta(days=7 * j * int(delta))) for j in OFFSETS]


def comparison_values(rows: DataFrame, metric: str, per_million: bool,
                      include_rollups: bool) -> DataFrame:
    """Values of ``metric`` above 0 on the given rows, optionally per million (plain rule)."""
    keep = F.col(metric) > 0
    if not include_rollups:
        keep = keep & F.col("continent").isNotNull()
    value = per_million_plain(F.col(metric), F.col("population")) if per_million else F.col(metric)
    return (rows.where(keep)
            .select("date", "iso_code", "location", value.alias("value"))
            .where(F.col("value").isNotNull()))


def _with_offsets(values: DataFrame, dates: Sequence[tuple[int, dt.date]]) -> DataFrame:
    offset = None
    for j, d in dates:
        test = F.col("date") == F.lit(d)
        offset = F.when(test, F.lit(j)) if offset is None else offset.when(test, F.lit(j))
    return values.withColumn("offset", offset.cast("int")).where(F.col("offset").isNotNull())


def _offset_frame(spark: SparkSession, dates: Sequence[tuple[int, dt.date]]) -> DataFrame:
    return spark.createDataFrame([(j, d) for j, d in dates], "offset int, date date")


def weekly_comparison(rows: DataFrame, metric: str, anchor: dt.date, delta: int = 1,
                      per_million: bool = True, include_rollups: bool = False) -> DataFrame:
    """One row per offset -2..2 with n, mean, std, min, quartiles, max and mean abs deviation."""
    dates = comparison_dates(anchor, delta)
    values = _with_offsets(comparison_values(rows, metric, per_million, include_rollups), dates)
    stats = describe(values, ["offset", "date"])
    grid = _offset_frame(rows.sparkSession, dates)
    return sort_small(fill_empty_groups(grid, stats, ["offset", "date"]).select(*COMPARISON_COLUMNS),
                      "offset")


def _fences(values: DataFrame) -> DataFrame:
    stats = describe(values, ["offset", "date"], mad=False)
    iqr = F.col("p75") - F.col("p25")
    return materialize(stats.select(
        "offset", "date", "n", F.col("p25").alias("q1"), "median", F.col("p75").alias("q3"),
        "mean", "std",
        (F.col("p25") - 1.5 * iqr).alias("_low_fence"),
        (F.col("p75") + 1.5 * iqr).alias("_high_fence")))


def box_summary(rows: DataFrame, metric: str, anchor: dt.date, delta: int = 1,
                per_million: bool = False, include_rollups: bool = True) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR, mean, std and outlier count per compared date."""
    dates = comparison_dates(anchor, delta)
    values = _with_offsets(comparison_values(rows, metric, per_million, include_rollups), dates)
    fences = _fences(values)
    x = F.col("value")
    inside_low = x >= F.col("_low_fence")
    inside_high = x <= F.col("_high_fence")
    whiskers = (values.join(bounded_broadcast(fences.select("offset", "_low_fence", "_high_fence"),
                                              materialized=True), "offset")
                .groupBy("offset")
                .agg(F.min(F.when(inside_low, x)).alias("lower_whisker"),
                     F.max(F.when(inside_high, x)).alias("upper_whisker"),
                     F.count_if(~inside_low | ~inside_high).alias("n_outliers")))
    return (fences.join(whiskers, "offset")
            .select("offset", "date", "n", "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", "mean", "std", F.col("n_outliers").cast("long"))
            .transform(lambda d: sort_small(d, "offset")))


def box_points(rows: DataFrame, metric: str, anchor: dt.date, delta: int = 1,
               per_million: bool = False, include_rollups: bool = True) -> DataFrame:
    """Every value behind the box plots, flagged when beyond the 1.5 IQR fences."""
    dates = comparison_dates(anchor, delta)
    values = _with_offsets(comparison_values(rows, metric, per_million, include_rollups), dates)
    fences = bounded_broadcast(_fences(values).select("offset", "_low_fence", "_high_fence"),
                               materialized=True)
    x = F.col("value")
    return (values.join(fences, "offset")
            .select("offset", "date", "iso_code", "location", "value",
                    ((x < F.col("_low_fence")) | (x > F.col("_high_fence"))).alias("is_outlier")))


def weekly_comparison_all_anchors(panel: DataFrame, metric: str = "new_cases",
                                  delta: int = 1, per_million: bool = True) -> DataFrame:
    """The five-week comparison for every Sunday of the panel at once.

    Each (anchor, offset) names exactly one date, so the statistics are
    computed once per date and looked up for every anchor that uses it; the
    anchor grid is derived from the panel's distinct dates.
    """
    if metric not in ("total_cases", "new_cases"):
        raise ValueError("metric must be total_cases or new_cases")
    if delta is None or int(delta) < 1:
        raise ValueError("delta must be an integer of at least 1")
    dated = panel.where(F.col("date").isNotNull())
    values = comparison_values(dated, metric, per_million, include_rollups=False)
    stats = describe(values, ["date"])
    anchors = (dated.select(F.col("date").alias("anchor")).distinct()
               .where(F.dayofweek("anchor") == 1))
    grid = (anchors.select("anchor", F.explode(F.array(*[F.lit(j) for j in OFFSETS])).alias("offset"))
            .withColumn("date", F.date_add("anchor", F.col("offset") * 7 * int(delta)))
            .withColumn("offset", F.col("offset").cast("int")))
    return (fill_empty_groups(grid, stats, ["date"])
            .select("anchor", *COMPARISON_COLUMNS).transform(lambda d: sort_small(d, "anchor", "offset")))
