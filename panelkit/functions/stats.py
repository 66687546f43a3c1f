"""Grouped descriptive statistics.

``describe`` gives exact statistics, quantiles and mean absolute deviations in
two passes, ``describe_approx`` gives approximate quantiles in one.  Every pass
aggregates map-side first, so a group that holds a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import bounded_broadcast

QUARTILES = (("p25", 0.25), ("median", 0.5), ("p75", 0.75))
#: Value ranges that a factor of two is divided into when ranks are located.
RANGES_PER_DOUBLING = 256
#: Equal steps at which the approximate summaries are read.
GRID = 512


def valid_quantile(q) -> float | None:
    """A quantile in [0, 1] as float, or None when absent or out of range."""
    if q is None:
        return None
    try:
        value = float(q)
    except (TypeError, ValueError):
        return None
    if value != value or value < 0.0 or value > 1.0:
        return None
    return value


def _value_range(x: Column) -> Column:
    """A whole number that never falls as the finite value rises; neighbours differ by about 0.3%."""
    size = F.floor(F.log2(F.abs(x)) * RANGES_PER_DOUBLING) + 1100 * RANGES_PER_DOUBLING
    return F.when(x > 0, size).when(x < 0, -size).otherwise(F.lit(0).cast("long"))


def describe(values: DataFrame, keys: Sequence[str], value: str = "value", *,
             quantiles: Sequence[tuple[str, float]] = QUARTILES, mad: bool = True) -> DataFrame:
    """Per-group statistics of the non-null ``value`` column.

    Output columns: keys, n, mean, std (sample, null below two values), min,
    max, one column per named, linearly interpolated quantile and, with ``mad``,
    the mean absolute deviation from the mean.  Values must be finite and at least
    one quantile wanted; groups with a null key are left out.

    The first pass sums up each group's values by value range.  All statistics
    follow from these sums, except where single values matter: in the ranges that
    hold a wanted rank or the mean.  The second pass counts the distinct values in
    those few ranges.
    """
    keys = list(keys)
    x = F.col(value).cast("double")
    v = values.where(F.col(value).isNotNull()).select(*keys, x.alias("_x"), _value_range(x).alias("_range"))
    group = Window.partitionBy(*keys)
    position = [(F.col("n") - 1) * F.lit(float(p)) for _, p in quantiles]
    ranks = [(F.floor(at), F.ceil(at)) for at in position]
    upto = F.col("_upto")
    holds = lambda rank: (rank >= upto - F.col("_n")) & (rank < upto)
    off = F.col("_sum") - F.col("_n") * F.col("mean")
    around = (F.col("_low") < F.col("mean")) & (F.col("_high") > F.col("mean"))
    statistics = ["n", "mean", "std", "min", "max", "_far"]
    ranges = (v.groupBy(*keys, "_range")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("_x").alias("_sum"), F.var_pop("_x").alias("_var"),
                   F.min("_x").alias("_low"), F.max("_x").alias("_high"))
              .withColumn("_upto", F.sum("_n").over(group.orderBy("_range")))
              .withColumn("n", F.sum("_n").over(group))
              .withColumn("mean", F.sum("_sum").over(group) / F.col("n"))
              .withColumn("_squares", F.sum(F.col("_n") * F.col("_var") + off * off / F.col("_n")).over(group))
              .withColumn("std", F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1))))
              .withColumn("min", F.min("_low").over(group)).withColumn("max", F.max("_high").over(group))
              .withColumn("_far", F.sum(F.when(around, 0.0).otherwise(F.abs(off))).over(group))
              .withColumn("_around", around if mad else F.lit(False))
              .where(reduce(or_, [holds(rank) for pair in ranks for rank in pair], F.col("_around")))
              .select(*keys, "_range", *statistics, "_around", (upto - F.col("_n")).alias("_before")))
    near = (v.join(bounded_broadcast(ranges), [*keys, "_range"])
            .groupBy(*keys, "_range", *statistics, "_around", "_before", "_x").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_upto", F.col("_before") + F.sum("_n").over(
                Window.partitionBy(*keys, "_range").orderBy("_x"))))
    ends = near.groupBy(*keys, *statistics).agg(
        F.sum(F.when(F.col("_around"), F.col("_n") * F.abs(F.col("_x") - F.col("mean"))).otherwise(0.0)).alias("_close"),
        *[F.max(F.when(holds(rank), F.col("_x"))).alias(f"_{side}{i}")
          for i, pair in enumerate(ranks) for side, rank in zip(("low", "high"), pair)])
    return ends.select(*keys, "n", "mean", "std", "min", "max", *[
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}"))
        .otherwise((high - at) * F.col(f"_low{i}") + (at - low) * F.col(f"_high{i}")).alias(name)
        for i, ((name, _), at, (low, high)) in enumerate(zip(quantiles, position, ranks))],
        *([((F.col("_far") + F.col("_close")) / F.col("n")).alias("mad")] if mad else []))


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Sequence[tuple[str, float]]) -> DataFrame:
    """Linearly interpolated quantiles per group: the keys and one column per named quantile."""
    return describe(values, keys, value, quantiles=quantiles, mad=False).select(*keys, *[name for name, _ in quantiles])


def describe_approx(values: DataFrame, keys: Sequence[str], value: str = "value", *,
                    quantiles: Sequence[tuple[str, float]] = QUARTILES) -> DataFrame:
    """``describe`` in one pass, each quantile being a value of its group near the exact rank.

    One summary per group answers a fixed grid of shares, and the share that
    fits the wanted rank depends on the group's size.  Groups of up to ``GRID``
    values get the value at the whole rank nearest to the exact one; larger
    groups err by at most 1 + 0.003 n ranks.
    """
    x = F.col(value).cast("double")
    stats = values.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.percentile_approx(x, [i / GRID for i in range(GRID + 1)], 10_000).alias("_grid"))
    rank = lambda p: F.round((F.col("n") - 1) * F.lit(float(p))) + 1
    return stats.select(*keys, "n", "mean", "std", "min", "max", *[
        F.get("_grid", F.floor(rank(p) * GRID / F.col("n")).cast("int")).alias(name) for name, p in quantiles])


def fill_empty_groups(groups: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join statistics onto a fixed set of groups; empty groups get n = 0."""
    out = groups.join(stats, list(keys), "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Order a result whose size is bounded by the calendar or by parameters
    (one row per date, bin or offset).  Gathering it into one partition and
    sorting there avoids the sampling job of a global range sort; use only
    where the row count does not grow with the data."""
    return df.repartition(1).sortWithinPartitions(*cols)
