"""Distribution statistics across units: one-date summaries, histograms,
correlations, quantile bands over time and distinct-reporter counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.scaling import RATE_METRICS, per_million_guarded, per_million_plain
from panelkit.functions.stats import describe, describe_approx, fill_empty_groups, sort_small, valid_quantile
from panelkit.session import bounded_broadcast, materialize

SUMMARY_COLUMNS = ["n", "mean", "median", "min", "max", "std", "mad"]
BAND_COLUMNS = ["date", "mean", "std", "lower", "upper", "p25", "median", "p75", "pq"]


def positive_values(rows: DataFrame, metric: str, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Rows' keys with the unscaled metric as ``value``, keeping values above 0."""
    return (rows.where(F.col(metric) > 0)
            .select(*keys, F.col(metric).alias("value")))


def _single_key_frame(spark: SparkSession, name: str, value, type_name: str) -> DataFrame:
    return spark.range(1).select(F.lit(value).cast(type_name).alias(name))


def distribution_summary(rows: DataFrame, metric: str, date: dt.date) -> DataFrame:
    """n, mean, median, extremes, sample std and mean absolute deviation of one date.

    Always one row: a date without values gives n = 0 and nulls.
    """
    values = positive_values(rows.where(F.col("date") == F.lit(date)), metric)
    stats = describe(values, ["date"], quantiles=(("median", 0.5),))
    day = _single_key_frame(rows.sparkSession, "date", date, "date")
    return fill_empty_groups(day, stats, ["date"]).select(*SUMMARY_COLUMNS)


def summary_stats_by_date(panel: DataFrame, metric: str = "new_cases") -> DataFrame:
    values = positive_values(panel.where(F.col("date").isNotNull()), metric)
    stats = describe(values, ["date"], quantiles=(("median", 0.5),))
    return stats.select("date", *SUMMARY_COLUMNS)


def histogram_values(rows: DataFrame, metric: str, rate_metrics=RATE_METRICS) -> DataFrame:
    """Positive unscaled values, scaled per million (guarded) unless a rate."""
    x = F.col(metric)
    scaled = x if metric in rate_metrics else per_million_guarded(x, F.col("population"))
    return rows.where(x > 0).select(scaled.alias("value"))


def distribution_histogram(values: DataFrame, bins: int = 50) -> DataFrame:
    """Exactly ``bins`` equal-width bins between the minimum and maximum value.

    The range is one scalar pair computed by a global aggregate; bin numbers are
    then plain column arithmetic followed by a map-side-combined count.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = values.sparkSession
    bounds = values.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    lo0, hi0 = bounds["lo"], bounds["hi"]
    schema = "bin int, lo double, hi double, count bigint"
    if lo0 is None:
        return spark.createDataFrame([], schema)
    if lo0 == hi0:
        n = values.count()
        return spark.createDataFrame([(1, float(lo0), float(hi0), n)], schema)
    width = (hi0 - lo0) / bins
    b = F.least(F.lit(bins).cast("long"),
                F.floor((F.col("value") - F.lit(lo0)) / F.lit(width)) + 1).cast("int")
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .transform(lambda d: sort_small(d, "bin")))


def _pearson(a: F.Column, b: F.Column):
    """n and Pearson r over rows where both are non-null; null if n < 2 or a side is constant."""
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a), F.when(both, b)
    n = F.count_if(both)
    sa, sb = F.stddev_pop(xa), F.stddev_pop(xb)
    r = F.when((n >= 2) & (sa > 0) & (sb > 0),
               F.try_divide(F.covar_pop(xa, xb), sa * sb))
    return n, r


def pearson_correlation(rows: DataFrame, a: str, b: str) -> DataFrame:
    n, r = _pearson(F.col(a), F.col(b))
    return rows.agg(n.cast("long").alias("n"), r.alias("r"))


def correlation_matrix(snapshot: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson r for every pair of features (earlier, later) in one aggregation."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        n, r = _pearson(F.col(a), F.col(b))
        aggs += [n.cast("long").alias(f"n{i}"), r.alias(f"r{i}")]
    wide = snapshot.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)]))
    return wide.select(rows.alias("p")).select("p.feature_a", "p.feature_b", "p.n", "p.r")


def band_values(panel: DataFrame, per_million: bool = True, metric: str = "total_cases") -> DataFrame:
    """Positive values of non-aggregate rows, per million with unusable populations dropped."""
    rows = panel.where(F.col("date").isNotNull() & F.col("continent").isNotNull()
                       & (F.col(metric) > 0))
    if per_million:
        rows = rows.where(F.col("population").isNotNull())
        value = per_million_plain(F.col(metric), F.col("population"))
    else:
        value = F.col(metric)
    return rows.select("date", value.alias("value")).where(F.col("value").isNotNull())


def quantile_bands(values: DataFrame, q=0.9, approx: bool = False) -> DataFrame:
    """Per date: mean, a one-standard-deviation band clipped at 0, quartiles and quantile q."""
    qv = valid_quantile(q)
    quantiles = [("p25", 0.25), ("median", 0.5), ("p75", 0.75)]
    if qv is not None:
        quantiles.append(("pq", qv))
    stats = (describe_approx(values, ["date"], quantiles=quantiles) if approx
             else describe(values, ["date"], quantiles=quantiles, mad=False))
    std = F.coalesce(F.col("std"), F.lit(0.0))
    pq = F.col("pq") if qv is not None else F.lit(None).cast("double")
    return (stats.select("date", "mean", std.alias("std"),
                         F.greatest(F.col("mean") - std, F.lit(0.0)).alias("lower"),
                         (F.col("mean") + std).alias("upper"),
                         "p25", "median", "p75", pq.alias("pq"))
            .transform(lambda d: sort_small(d, "date")))


def distinct_reporters_approx(panel: DataFrame, exact_below: int = 150,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting codes per date, exact for small dates.

    A HyperLogLog sketch per date gives the estimate; dates whose estimate is
    small are recounted exactly from their (date, code) pairs, so small counts
    carry no sketch error.
    """
    rows = panel.where(F.col("date").isNotNull() & F.col("continent").isNotNull()
                       & (F.col("new_cases") > 0)).select("date", "iso_code")
    estimate = materialize(rows.groupBy("date")
                           .agg(F.approx_count_distinct("iso_code", rsd).alias("approx")))
    small = bounded_broadcast(estimate.where(F.col("approx") <= exact_below).select("date"),
                              materialized=True)
    exact = (rows.join(small, "date").select("date", "iso_code").distinct()
             .groupBy("date").agg(F.count(F.lit(1)).alias("exact")))
    return (estimate.join(exact, "date", "left")
            .select("date", F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("reporters"))
            .transform(lambda d: sort_small(d, "date")))
