"""Figures that compare daily and weekly reporters: sums over a week and totals carried forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.scaling import per_million_plain
from panelkit.session import materialize

TOTALS = ("total_cases", "total_deaths")


def incidence(panel: DataFrame, days: int = 7) -> DataFrame:
    """New cases and deaths of each row's code over the ``days`` up to the row's date.

    ``panel`` has one row per code and date.  The window counts calendar days, so
    a missing day adds nothing; negative revisions count.  A sum is null if the
    window holds no value, and so is a rate without a population above zero.
    Columns: iso_code, date, new_cases_{days}d, new_deaths_{days}d,
    cases_per_million, deaths_per_million.
    """
    window = (Window.partitionBy("iso_code").orderBy(F.unix_date("date")).rangeBetween(1 - days, Window.currentRow))
    cases, deaths = f"new_cases_{days}d", f"new_deaths_{days}d"
    return (panel.select("iso_code", "date", "population", F.sum("new_cases").over(window).alias(cases),
                         F.sum("new_deaths").over(window).alias(deaths))
            .select("iso_code", "date", cases, deaths,
                    per_million_plain(F.col(cases), F.col("population")).alias("cases_per_million"),
                    per_million_plain(F.col(deaths), F.col("population")).alias("deaths_per_million")))


def continent_totals(panel: DataFrame) -> DataFrame:
    """Cumulative cases and deaths per continent on every date of the panel, last values carried forward.

    ``panel`` has one row per code and date.  A code belongs to the continent of
    its latest row that names one; codes without any are roll-ups and left out.
    A reported value enters as its difference to the code's previous one, so
    the running sum of a continent's differences is the sum of its codes' latest
    values, and no table of codes times days arises.  Columns: continent, date,
    total_cases, total_deaths, units (codes with a value of total_cases so far).
    """
    history = Window.partitionBy("iso_code").orderBy("date")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = {m: F.last(m, ignorenulls=True).over(earlier) for m in TOTALS}
    steps = panel.select("date", F.last("continent", ignorenulls=True).over(whole).alias("continent"), *[
        c for m in TOTALS for c in ((F.col(m) - F.coalesce(before[m], F.lit(0.0))).alias(m),
                                    (F.col(m).isNotNull() & before[m].isNull()).cast("int").alias(f"_new_{m}"))])
    changes = materialize(steps.where("continent is not null").groupBy("continent", "date").agg(
        *[F.sum(c).alias(c) for m in TOTALS for c in (m, f"_new_{m}")]))
    # Continents and dates are few, however many codes there are.
    continents = [r["continent"] for r in changes.select("continent").distinct().collect()]
    grid = panel.select("date").distinct().select("date", F.explode(F.array(*map(F.lit, continents)).cast("array<string>")).alias("continent"))
    so_far = Window.partitionBy("continent").orderBy("date")
    reached = grid.join(changes, ["continent", "date"], "left").select(
        "continent", "date", *[F.sum(c).over(so_far).alias(c) for m in TOTALS for c in (m, f"_new_{m}")])
    return reached.where(" or ".join(f"_new_{m} > 0" for m in TOTALS)).select(
        "continent", "date", *[F.when(F.col(f"_new_{m}") > 0, F.col(m)).alias(m) for m in TOTALS],
        F.col("_new_total_cases").cast("bigint").alias("units"))


def death_lag(panel: DataFrame, max_lag: int = 8) -> DataFrame:
    """How closely weekly deaths follow the cases of some weeks before, for every code and lag.

    ``panel`` has one row per code and date.  Weeks begin on Mondays, and a week
    without a value is missing.  Columns: iso_code, lag (0 to ``max_lag`` weeks), weeks
    (that have cases, and deaths that much later), correlation (null below two
    weeks or if one side is constant) and is_best: true for the smallest lag
    within 1e-9 of the code's highest correlation.
    """
    week = F.datediff(F.trunc("date", "week"), F.lit("1970-01-05").cast("date")) / 7
    weekly = materialize(panel.groupBy("iso_code", week.cast("int").alias("week")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    # Deaths move back by the lag, so both sides meet in one aggregation and a null code needs no join.
    moved = (weekly.select("iso_code", lags, "week", "cases", F.lit(None).cast("double").alias("deaths"))
             .unionByName(weekly.select("iso_code", lags, "week", F.lit(None).cast("double").alias("cases"), "deaths")
                          .withColumn("week", F.col("week") - F.col("lag"))))
    pairs = moved.groupBy("iso_code", "lag", "week").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    both = F.col("cases").isNotNull() & F.col("deaths").isNotNull()
    c, d = (F.when(both, F.col(side)) for side in ("cases", "deaths"))
    # Aggregates are computed before any condition on them, and corr fails on a constant side.
    r = F.try_divide(F.covar_pop(c, d), F.stddev_pop(c) * F.stddev_pop(d))
    found = pairs.groupBy("iso_code", "lag").agg(
        F.count(c).alias("weeks"), F.when((F.min(c) < F.max(c)) & (F.min(d) < F.max(d)), r).alias("correlation"))
    code = Window.partitionBy("iso_code")
    near = F.col("correlation") >= F.max("correlation").over(code) - 1e-9
    best = F.min(F.when(near, F.col("lag"))).over(code)
    return found.select("iso_code", "lag", "weeks", "correlation", F.coalesce(F.col("lag") == best, F.lit(False)).alias("is_best"))
