"""Comparing table versions, the dashboard refresh, and windows over merged panels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.operators.changes import change_counts, keyed_changes
from panelkit.operators.graph import run_cohesion
from panelkit.operators.rolling import continent_totals, incidence
from panelkit.plans.panel_jobs import dashboard_refresh
from panelkit.sources.panel import PANEL_COLUMNS
from tests.panel_fixture import typed_panel


def test_changes_are_told_apart(spark):
    schema = "k string, name string, x double"
    before = spark.createDataFrame([("a", "n", 1.0), ("a", "n", 1.0), ("b", None, None), ("c", "n", 1e12), ("d", "n", 1.0), (None, "n", 1.0)], schema)
    after = spark.createDataFrame([("a", "n", 1.0 + 1e-12), ("b", None, 0.0), ("c", "N", 1e12 + 1), ("e", "n", 1.0), (None, "n", 1.0)], schema)
    changes = keyed_changes(before, after, ["k"])
    assert {r["k"]: r["change"] for r in changes.collect()} == {
        "a": "same", "b": "changed", "c": "changed", "d": "removed", "e": "added", None: "same"}
    assert tuple(change_counts(changes).first()) == (5, 1, 1, 2)
    assert tuple(change_counts(keyed_changes(before, before, ["k"])).first()) == (5, 0, 0, 0)


def correction(spark, **cells):
    row = typed_panel(spark).where("iso_code = 'AAA' and date = '2021-01-10'").select(
        F.lit(1).cast("long").alias("delivery_id"), F.lit(dt.datetime(2021, 2, 1)).cast("timestamp_ntz").alias("delivered_at"), *PANEL_COLUMNS)
    return row.withColumns({c: F.lit(v).cast(dict(row.dtypes)[c]) for c, v in cells.items()})


@pytest.mark.parametrize("cells,expected", [
    (None, {"entity_directory": (5, 0, 0, 0), "latest_snapshot": (5, 0, 0, 0), "first_attribute": (4, 0, 0, 0), "quantile_bands": (3, 0, 0, 0)}),
    # A unit that the panel did not have comes with a date of its own.
    ({"iso_code": "EEE", "location": "Eden", "date": "2021-01-24"},
     {"entity_directory": (6, 1, 0, 0), "latest_snapshot": (6, 1, 0, 0), "first_attribute": (5, 1, 0, 0), "quantile_bands": (4, 1, 0, 0)}),
    # The only dated row of a unit gets another name.
    ({"iso_code": "CCC", "location": "Core", "population": None},
     {"entity_directory": (5, 0, 0, 1), "latest_snapshot": (5, 1, 1, 0), "first_attribute": (4, 1, 1, 0), "quantile_bands": (3, 0, 0, 0)}),
])
def test_refresh_reports_what_corrections_changed(spark, tmp_path, cells, expected):
    panel = typed_panel(spark)
    # The fixture's codes without dates or positive cases on a day leave no band there.
    fixes = correction(spark, **(cells or {})).where(F.lit(cells is not None))
    got = {r["table_name"]: tuple(r)[1:] for r in dashboard_refresh(spark, panel, fixes, str(tmp_path / "out")).collect()}
    expected = dict(expected)
    bands = spark.read.parquet(str(tmp_path / "out" / "quantile_bands")).count()
    expected["quantile_bands"] = (bands, *expected["quantile_bands"][1:])
    assert got == expected
    assert spark.read.parquet(str(tmp_path / "out" / "panel")).count() == 8 + (cells is not None and cells["iso_code"] == "EEE")


def days(spark, rows):
    return spark.createDataFrame([(c, k, dt.date(2021, 1, d), *v) for c, k, d, *v in rows],
                                 "iso_code string, continent string, date date, new_cases double, new_deaths double, population double, total_cases double, total_deaths double")


def test_incidence_counts_calendar_days(spark):
    panel = days(spark, [("A", "N", 1, 10.0, None, 1e6, None, None), ("A", "N", 3, -4.0, 1.0, 0.0, None, None), ("A", "N", 8, 5.0, None, 5e5, None, None),
                         ("A", "N", 30, None, None, 1e6, None, None), (None, "N", 2, 7.0, None, None, None, None), (None, "N", 8, 1.0, None, 1e6, None, None)])
    got = {(r["iso_code"], r["date"].day): tuple(r)[2:] for r in incidence(panel).collect()}
    assert got == {("A", 1): (10.0, None, 10.0, None), ("A", 3): (6.0, 1.0, None, None), ("A", 8): (1.0, 1.0, 2.0, 2.0),
                   ("A", 30): (None, None, None, None), (None, 2): (7.0, None, None, None), (None, 8): (8.0, None, 8.0, None)}


def test_continent_totals_carry_values_forward(spark):
    panel = days(spark, [("A", "N", 1, None, None, None, 10.0, None), ("A", None, 8, None, None, None, 8.0, 1.0), ("B", "S", 2, None, None, None, None, 3.0),
                         ("B", "N", 3, None, None, None, 5.0, None), ("W", None, 9, None, None, None, 99.0, 99.0)])
    got = {(r["continent"], r["date"].day): tuple(r)[2:] for r in continent_totals(panel).collect()}
    assert got == {("N", 1): (10.0, None, 1), ("N", 2): (10.0, 3.0, 1), ("N", 3): (15.0, 3.0, 2), ("N", 8): (13.0, 4.0, 2), ("N", 9): (13.0, 4.0, 2)}
    assert continent_totals(panel.where("iso_code = 'W'")).count() == 0


def test_cohesion_of_odd_runs(spark):
    nodes = spark.createDataFrame([("a", 0.9), ("b", 0.9), ("c", 0.5), ("d", 0.51)], "location string, human_development_index double")
    rows = [(1, n, c) for n, c in (("a", 0), ("b", 0), ("c", 1), ("d", 1), ("d", 3), ("gone", 2))] + [(2, n, 0) for n in "abcd"]
    rows += [(3, "a", 0), (3, "c", -1), (4, "gone", 0), (1, "a", 0)]
    got = {r["run_id"]: tuple(r)[1:] for r in run_cohesion(nodes, spark.createDataFrame(rows, "run_id long, location string, cluster int")).collect()}
    assert got[1] == (4, 9, 9, pytest.approx(1 - (5 / 9) ** 2 - (4 / 9) ** 2))
    assert got[2] == (4, 9, 9, 0.0) and got[3] == (2, 0, 0, None) and got[4] == (0, 0, 0, None)
