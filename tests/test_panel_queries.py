import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.functions.scaling import per_million_guarded, per_million_plain
from panelkit.operators import distribution as dist
from panelkit.operators import panel as ops
from panelkit.operators import weekly
from tests.panel_fixture import typed_panel

D3, D10, D17 = dt.date(2021, 1, 3), dt.date(2021, 1, 10), dt.date(2021, 1, 17)


@pytest.fixture(scope="module")
def f1(spark):
    return typed_panel(spark).cache()


def test_dates(f1):
    assert [r["date"] for r in ops.distinct_dates(f1).collect()] == [D3, D10, D17]
    assert [r["date"] for r in ops.active_dates(f1).collect()] == [D3, D10]


def test_entity_series_fills_gaps_with_zero(f1):
    rows = ops.entity_series(f1.where(F.col("iso_code") == "AAA"), per_million=False).collect()
    assert [r["total_cases"] for r in rows] == [100, 300, 0]
    assert [r["total_deaths"] for r in rows] == [1, 0, 4]


def test_per_million_rules(f1):
    day = f1.where(F.col("date") == D10)
    guarded = {r["location"]: r["v"] for r in day.select(
        "location", per_million_guarded(F.col("total_cases"), F.col("population")).alias("v")).collect()}
    assert guarded == {"Alda": 300, "Brin": 400, "Cora": 5e7, "Dune": 1e7, "World": 280}
    plain = {r["location"]: r["v"] for r in day.select(
        "location", per_million_plain(F.col("total_cases"), F.col("population")).alias("v")).collect()}
    assert plain["Cora"] is None and plain["Dune"] is None and plain["Alda"] == 300


def test_distribution_summary_keeps_rollups(f1):
    r = dist.distribution_summary(f1, "total_cases", D10).first()
    assert r["n"] == 5 and r["mean"] == pytest.approx(224) and r["median"] == 200
    assert r["min"] == 10 and r["max"] == 560
    assert r["std"] == pytest.approx(220.975112, rel=1e-6)
    assert r["mad"] == pytest.approx(164.8)


def test_distribution_summary_of_empty_date(f1):
    r = dist.distribution_summary(f1, "total_cases", dt.date(1999, 1, 1)).collect()
    assert len(r) == 1 and r[0]["n"] == 0 and r[0]["mean"] is None


def test_weekly_comparison_has_five_rows(f1):
    rows = {r["offset"]: r for r in weekly.weekly_comparison(
        f1, "total_cases", D10, 1, per_million=False).collect()}
    assert sorted(rows) == [-2, -1, 0, 1, 2]
    mid = rows[0]
    assert mid["n"] == 4 and mid["mean"] == 140
    assert mid["std"] == pytest.approx(134.412301, rel=1e-6)
    assert (mid["p25"], mid["median"], mid["p75"]) == (40, 125, 225)
    assert mid["mad"] == pytest.approx(110)
    assert rows[-1]["n"] == 1 and rows[-1]["std"] is None
    assert rows[-2]["n"] == 0 and rows[1]["n"] == 0 and rows[2]["n"] == 0


def test_metric_comparison_keeps_rollups(f1):
    rows = {r["offset"]: r for r in weekly.weekly_comparison(
        f1, "total_cases", D10, 1, per_million=False, include_rollups=True).collect()}
    assert rows[0]["n"] == 5


def test_quantile_bands(f1):
    rows = {r["date"]: r for r in dist.quantile_bands(dist.band_values(f1, per_million=False), 0.9).collect()}
    assert rows[D3]["std"] == 0 and rows[D3]["mean"] == 100 and rows[D3]["pq"] == 100
    assert rows[D10]["pq"] == pytest.approx(270)
    assert rows[D10]["lower"] == pytest.approx(5.587699, rel=1e-6)
    assert rows[D10]["upper"] == pytest.approx(274.412301, rel=1e-6)


def test_bad_quantile_is_left_out(f1):
    rows = dist.quantile_bands(dist.band_values(f1, per_million=False), 1.2).collect()
    assert rows and all(r["pq"] is None for r in rows)


def test_latest_snapshot_mixes_dates_and_ignores_undated_rows(f1):
    snap = {r["location"]: r for r in ops.latest_values(
        f1, "location", ["total_cases", "total_deaths", "human_development_index"]).collect()}
    assert snap["Alda"]["total_cases"] == 300 and snap["Alda"]["total_deaths"] == 4
    assert snap["Alda"]["human_development_index"] == 0.9
    assert snap["Cora"]["total_deaths"] is None
    assert snap["Dune"]["total_cases"] == 10


def test_histogram_bins(spark):
    values = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "value double")
    bins = dist.distribution_histogram(values, 3).collect()
    assert [b["count"] for b in bins] == [2, 1, 1]
    assert sum(b["count"] for b in bins) == 4
    same = dist.distribution_histogram(spark.createDataFrame([(3.0,), (3.0,)], "value double"), 5).collect()
    assert [(b["bin"], b["lo"], b["hi"], b["count"]) for b in same] == [(1, 3.0, 3.0, 2)]


def test_pearson_uses_complete_pairs(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (None, 9.0), (4.0, 8.0)], "a double, b double")
    r = dist.pearson_correlation(rows, "a", "b").first()
    assert r["n"] == 3 and r["r"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "a double, b double")
    assert dist.pearson_correlation(const, "a", "b").first()["r"] is None


def test_cumulative_decreases(spark):
    from tests.panel_fixture import typed_panel as make
    csv = """iso_code,continent,location,date,total_cases,total_deaths
X,C,Xa,2021-01-03,10,1
X,C,Xa,2021-01-10,8,1
X,C,Xa,2021-01-10,7,
X,C,Xa,2021-01-17,,0
X,C,Xa,2021-01-24,12,0"""
    rows = ops.cumulative_decrease_check(make(spark, csv)).orderBy("metric", "date").collect()
    got = [(r["metric"], r["date"].isoformat(), r["previous_value"], r["drop"]) for r in rows]
    assert got == [("total_cases", "2021-01-10", 10.0, 2.0), ("total_deaths", "2021-01-17", 1.0, 1.0)]


def test_ordered_panel_ranks_ties_together(spark):
    from tests.panel_fixture import typed_panel as make
    csv = """iso_code,continent,location,date
B,C,b,2021-01-01
A,C,a,
A,C,a,2021-01-02
A,C,a,2021-01-02
A,C,a,2021-01-01"""
    rows = ops.ordered_panel(make(spark, csv).repartition(3)).collect()
    assert [(r["iso_code"], r["date"] and r["date"].isoformat(), r["row_rank"]) for r in rows] == [
        ("A", "2021-01-01", 1), ("A", "2021-01-02", 2), ("A", "2021-01-02", 2), ("A", None, 4),
        ("B", "2021-01-01", 5)]
