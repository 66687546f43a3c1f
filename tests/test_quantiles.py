"""Exact quantiles against Spark's own percentile, with a group that holds most rows."""

import pytest
from pyspark.sql import functions as F

from panelkit.functions.stats import describe, describe_approx, exact_quantiles

WANTED = [("low", 0.0), ("p25", 0.25), ("median", 0.5), ("p90", 0.9), ("high", 1.0)]


@pytest.mark.parametrize("scale", [1.0, 1e-300, 1e300])
def test_quantiles_equal_percentile(spark, scale):
    # Group 0 has two thirds of the rows; values are of both signs, with zeros, repeats and nulls.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 100).alias("g"),
        F.when(F.col("id") % 11 > 0, (F.pmod(F.xxhash64("id"), F.lit(2001)) - 1000) * F.lit(scale)).alias("x"))
    expected = rows.groupBy("g").agg(*[F.percentile("x", p).alias(name) for name, p in WANTED])
    found = exact_quantiles(rows, ["g"], "x", WANTED)
    assert sorted(found.collect()) == sorted(expected.select("g", *found.columns[1:]).collect())


def test_quantiles_of_close_and_single_values(spark):
    rows = spark.createDataFrame([("a", 7.0), ("b", 1.0), ("b", 1.0000001), ("c", None), ("d", 1.0), ("d", 2.0)],
                                 "g string, x double")
    found = {r["g"]: r["m"] for r in exact_quantiles(rows, ["g"], "x", [("m", 0.5)]).collect()}
    assert found == {"a": 7.0, "b": pytest.approx(1.00000005), "d": 1.5}


def test_statistics_equal_plain_aggregates(spark):
    # Groups of 1 to 700 values; group 0 has more, many of them equal.
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.floor(F.sqrt("id"))).alias("g"),
        F.when(F.col("id") % 13 > 0, (F.pmod(F.xxhash64("id"), F.lit(5000)) - 1000) / 7).alias("x"))
    mean = rows.groupBy("g").agg(F.avg("x").alias("mean"))
    expected = {r["g"]: r for r in rows.join(mean, "g").groupBy("g").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
        F.max("x").alias("max"), F.median("x").alias("median"), F.avg(F.abs(F.col("x") - F.col("mean"))).alias("mad")).where("n > 0").collect()}
    found = {r["g"]: r for r in describe(rows, ["g"], "x", quantiles=[("median", 0.5)]).collect()}
    assert found.keys() == expected.keys()
    for g, row in found.items():
        for name in ("n", "mean", "std", "min", "max", "median", "mad"):
            assert row[name] == pytest.approx(expected[g][name], rel=1e-9, abs=1e-9), (g, name)


def test_approximate_quantiles_hold_the_nearest_rank(spark):
    # Group g holds the values 1 to g, so that values are ranks.
    sizes = [*range(1, 130), 511, 512, 513, 2000, 30_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "g int").select("g", F.explode(F.sequence(F.lit(1), "g")).alias("x"))
    for row in describe_approx(rows.repartition(5), ["g"], "x", quantiles=WANTED).collect():
        for name, p in WANTED:
            off = abs(row[name] - (1 + (row["g"] - 1) * p))
            assert off <= max(0.5, 0.01 * row["g"] if row["g"] > 512 else 0), (row["g"], name)
