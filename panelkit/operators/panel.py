"""Panel queries: directories, dates, one unit over time, all units on one day,
per-capita values, snapshots and consistency checks of cumulative series.

All of them are plain aggregations or projections of the typed panel.  Where a
query needs "the value of the latest row", it takes the maximum of a struct
whose first field is the ordering key; that is an associative aggregate, so it
is combined map-side and a unit with many rows never needs its rows in one
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.scaling import (RATE_METRICS, per_million_guarded,
                                        per_million_plain)
from panelkit.functions.stats import sort_small
from panelkit.session import bounded_broadcast, materialize, task_count
from panelkit.sources.panel import PANEL_COLUMNS

SNAPSHOT_COLUMNS = [
    "total_cases_per_million", "total_deaths_per_million", "gdp_per_capita",
    "human_development_index", "aged_65_older", "population_density",
    "people_fully_vaccinated_per_hundred", "new_cases_per_million",
    "new_deaths_per_million", "population",
]


def entity_directory(panel: DataFrame) -> DataFrame:
    """Each code with the name on its latest dated row (greatest name on ties)."""
    latest = F.max(F.struct(F.col("date"), F.col("location"))).alias("_latest")
    return (panel.where(F.col("date").isNotNull())
            .groupBy("iso_code").agg(latest)
            .select("iso_code", F.col("_latest.location").alias("location")))


def distinct_dates(panel: DataFrame) -> DataFrame:
    return sort_small(panel.select("date").where(F.col("date").isNotNull()).distinct(), "date")


def active_dates(panel: DataFrame, metric: str = "new_cases") -> DataFrame:
    """Dates whose non-null values of ``metric`` exist and sum to a non-zero total."""
    return (panel.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.sum(metric).alias("new_cases_sum"), F.count(metric).alias("_n"))
            .where((F.col("_n") > 0) & (F.col("new_cases_sum") != 0))
            .select("date", "new_cases_sum").transform(lambda d: sort_small(d, "date")))


def ordered_panel(panel: DataFrame) -> DataFrame:
    """Every row in (code, date nulls last) order with its 1-based rank; ties share a rank.

    A global window would pull all rows into one task.  Instead the rows are
    range-partitioned and sorted once.  Within a partition a row's position is
    read from ``monotonically_increasing_id`` (its lower 33 bits count rows
    within the partition), and the first position of each key comes from a
    window over (code, date), which the range partitioning already satisfies.
    After a durable checkpoint, each partition's starting offset is the sum of
    the row counts of the partitions before it: a table of one row per
    partition.  Partitions are read back in order, so the output stays sorted.
    """
    order = [F.col("iso_code").asc(), F.col("date").asc_nulls_last()]
    positioned = (panel.repartitionByRange(task_count(panel), *order).sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    tagged = materialize(
        positioned.withColumn("_first", F.min("_pos").over(Window.partitionBy("iso_code", "date")))
        .sortWithinPartitions("_pos"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part").select(
        *PANEL_COLUMNS, (F.col("_offset") + F.col("_first") + 1).cast("long").alias("row_rank"))
    return ranked.sortWithinPartitions("row_rank")


def nth_entity(directory: DataFrame, positions: Sequence[int] = (0, 10)) -> DataFrame:
    """Directory rows at 0-based positions of the code-ordered directory."""
    wanted = sorted({int(p) for p in positions if int(p) >= 0})
    if not wanted:
        return directory.select(F.lit(0).cast("int").alias("position"), "iso_code",
                                "location").where(F.lit(False))
    head = directory.orderBy("iso_code").limit(wanted[-1] + 1)
    numbered = head.withColumn(
        "position", (F.row_number().over(Window.orderBy("iso_code")) - 1).cast("int"))
    return (numbered.where(F.col("position").isin(wanted))
            .select("position", "iso_code", "location"))


def entity_series(rows: DataFrame, per_million: bool = True) -> DataFrame:
    """Cumulative cases and deaths of one unit's rows, nulls as 0, ordered by date."""
    cases = F.coalesce(F.col("total_cases"), F.lit(0.0))
    deaths = F.coalesce(F.col("total_deaths"), F.lit(0.0))
    if per_million:
        cases = per_million_guarded(cases, F.col("population"))
        deaths = per_million_guarded(deaths, F.col("population"))
    return (rows.select("date", cases.alias("total_cases"), deaths.alias("total_deaths"))
            .orderBy(F.col("date").asc_nulls_last()))


def _log1p_or_null(x):
    return F.when(x > -1.0, F.log1p(x))


def geo_snapshot(rows: DataFrame, per_million: bool = True) -> DataFrame:
    """log(1 + x) of cumulative cases and deaths for every row of one date."""
    cases = F.coalesce(F.col("total_cases"), F.lit(0.0))
    deaths = F.coalesce(F.col("total_deaths"), F.lit(0.0))
    if per_million:
        cases = per_million_guarded(cases, F.col("population"))
        deaths = per_million_guarded(deaths, F.col("population"))
    return rows.select("iso_code", "location",
                       _log1p_or_null(cases).alias("log_total_cases"),
                       _log1p_or_null(deaths).alias("log_total_deaths"))


def scaled_metric(metric: str, mode: str = "guarded",
                  rate_metrics: Iterable[str] = RATE_METRICS):
    """The expression for ``metric`` per million people, rates left as they are."""
    x = F.col(metric)
    if metric in set(rate_metrics):
        return x
    if mode == "guarded":
        return per_million_guarded(x, F.col("population"))
    if mode == "plain":
        return per_million_plain(x, F.col("population"))
    raise ValueError(f"mode must be 'guarded' or 'plain', not {mode!r}")


def per_million_values(panel: DataFrame, metric: str = "total_cases",
                       mode: str = "guarded") -> DataFrame:
    return panel.select("iso_code", "date", scaled_metric(metric, mode).alias("value"))


def latest_values(panel: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per group, each column's value on its latest date with a non-null value.

    Among rows of that date the greatest value wins.  Each column is reduced
    independently, so one output row may combine values of several dates.
    The dates are found first, which takes no sorting; only rows of a group's
    latest dates are then compared by value.
    """
    dated = panel.where(F.col("date").isNotNull())
    # The last date of all keeps groups that never have a value.
    latest = dated.groupBy(F.col(group).alias("_group")).agg(F.array(F.max("date"), *[
        F.max(F.when(F.col(c).isNotNull(), F.col("date"))) for c in columns]).alias("_dates"))
    recent = dated.join(bounded_broadcast(latest, 2_000_000), F.col(group).eqNullSafe(F.col("_group"))
                        & F.array_contains("_dates", F.col("date")), "left_semi")
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("date"), F.col(c)))).alias(c)
            for c in columns]
    return (recent.groupBy(group).agg(*aggs)
            .select(group, *[F.col(f"{c}.{c}").alias(c) for c in columns]))


def latest_snapshot(panel: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """One row per unit name holding each indicator's most recent non-null value."""
    return latest_values(panel, "location", ["iso_code", "continent", *columns])


def first_attribute(panel: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """Each non-aggregate unit name's attribute on its earliest dated row (smallest on ties)."""
    rows = panel.where(F.col("continent").isNotNull() & F.col(attribute).isNotNull()
                       & F.col("date").isNotNull())
    return (rows.groupBy("location")
            .agg(F.min(F.struct(F.col("date"), F.col(attribute))).alias("_first"))
            .select("location", F.col(f"_first.{attribute}").alias(attribute)))


def cumulative_decrease_check(panel: DataFrame,
                              metrics: Sequence[str] = ("total_cases", "total_deaths")) -> DataFrame:
    """Dates where a cumulative series falls below the unit's previous reported value.

    Repeated rows of a (code, date) are reduced to their largest value first,
    so the window over each code's dates sees one row per date.
    """
    stacked = panel.where(F.col("date").isNotNull()).select(
        "iso_code", "date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                            for m in metrics])).alias("_m"))
    reduced = (stacked.select("iso_code", "date", "_m.metric", "_m.value")
               .where(F.col("value").isNotNull())
               .groupBy("iso_code", "metric", "date").agg(F.max("value").alias("value")))
    w = Window.partitionBy("iso_code", "metric").orderBy("date")
    with_prev = reduced.select(
        "iso_code", "metric", "date", "value",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("value").over(w).alias("previous_value"))
    return (with_prev.where(F.col("value") < F.col("previous_value"))
            .withColumn("drop", F.col("previous_value") - F.col("value")))


def reporting_cadence(panel: DataFrame) -> DataFrame:
    """How often each unit reports and whether it stopped early.

    Per code over its distinct dated rows: first and last date, number of
    reporting dates, the median gap in days between consecutive dates, a
    cadence ('daily' for a median gap of 1, 'weekly' for 7, 'single' for one
    date, else 'irregular') and the days between its last report and the
    panel's last date.  Repeated rows of a date are collapsed first, so the
    per-code window sees one row per date.
    """
    days = panel.where(F.col("date").isNotNull()).select("iso_code", "date").distinct()
    gaps = days.withColumn(
        "_gap", F.datediff("date", F.lag("date").over(Window.partitionBy("iso_code").orderBy("date"))))
    per_code = gaps.groupBy("iso_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("report_dates"), F.median("_gap").alias("median_gap_days"))
    last = panel.agg(F.max("date").alias("d")).first()["d"]
    cadence = (F.when(F.col("report_dates") == 1, F.lit("single"))
               .when(F.col("median_gap_days") == 1, F.lit("daily"))
               .when(F.col("median_gap_days") == 7, F.lit("weekly"))
               .otherwise(F.lit("irregular")))
    return per_code.select("iso_code", "first_date", "last_date", "report_dates", "median_gap_days",
                           cadence.alias("cadence"),
                           F.datediff(F.lit(last), F.col("last_date")).alias("days_since_last"))


def location_conflicts(panel: DataFrame) -> DataFrame:
    """Pairs of a code and a name of which one also occurs with another.

    Results keyed by name split such a code into several units, or merge several
    codes into one.  Codes and names are compared exactly; rows that lack either
    are left out.  Columns: iso_code, location, rows (repeated and undated ones
    included), first_date, last_date (null without a date), code_locations
    (names of the code) and location_codes (codes of the name).
    """
    pairs = (panel.where("iso_code is not null and location is not null").groupBy("iso_code", "location")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    names = pairs.groupBy("iso_code").agg(F.count(F.lit(1)).alias("code_locations"))
    codes = pairs.groupBy("location").agg(F.count(F.lit(1)).alias("location_codes"))
    return (pairs.join(names, "iso_code").join(codes, "location").where("code_locations > 1 or location_codes > 1")
            .select("iso_code", "location", "rows", "first_date", "last_date", "code_locations", "location_codes"))
