"""Weekly figures of units whose series barely move."""

import datetime as dt

import pytest

from panelkit.operators.rolling import death_lag


def test_death_lag_without_correlation_for_constant_deaths(spark):
    sundays = [dt.date(2021, 1, 3) + dt.timedelta(7 * w) for w in range(4)]
    rows = [("FLAT", day, 10.0 * w, 0.0) for w, day in enumerate(sundays)]
    rows += [("RISE", day, 10.0 * w, 2.0 * w) for w, day in enumerate(sundays)]
    panel = spark.createDataFrame(rows, "iso_code string, date date, new_cases double, new_deaths double")
    found = {(r["iso_code"], r["lag"]): r for r in death_lag(panel, 1).collect()}
    assert [found["FLAT", lag]["weeks"] for lag in (0, 1)] == [4, 3]
    assert [found["FLAT", lag]["correlation"] for lag in (0, 1)] == [None, None]
    assert not found["FLAT", 0]["is_best"] and found["RISE", 0]["is_best"]
    assert found["RISE", 0]["correlation"] == pytest.approx(1.0)
