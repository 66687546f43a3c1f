"""From a merged panel to the one that analyses read, and what each delivery of corrections did to it."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.upsert import latest_versions
from panelkit.sources.panel import PANEL_COLUMNS

#: Attributes of a unit that every row repeats.
ATTRIBUTES = ("population", "population_density", "gdp_per_capita", "aged_65_older", "human_development_index")


def publish(merged: DataFrame, known_codes: DataFrame) -> DataFrame:
    """The merged panel with one name and continent per code and its attributes filled.

    ``merged`` has one row per code and date; rows whose code is null or not among
    ``known_codes`` are dropped.  All rows of a code get its latest name and its
    latest continent.  A name that several codes end up with is followed by the
    code in brackets.  A missing attribute takes the value of the nearest earlier
    row that has one, else of the nearest later row.
    """
    rows = merged.join(known_codes.select("iso_code").distinct(), "iso_code", "left_semi")
    history = Window.partitionBy("iso_code").orderBy("date")
    before = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Read backwards, later rows are a growing frame as well; a shrinking one is read anew for every row.
    after = Window.partitionBy("iso_code").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(before), F.last(c, ignorenulls=True).over(after)) for c in ATTRIBUTES}
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("date", c)))[c].alias(f"_{c}")
    units = rows.groupBy("iso_code").agg(latest("location"), latest("continent"))
    shared = units.where("_location is not null").groupBy("_location").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    name = F.when(F.col("_shared"), F.concat("_location", F.lit(" ("), "iso_code", F.lit(")"))).otherwise(F.col("_location"))
    units = units.join(shared, "_location", "left").select("iso_code", "_continent", name.alias("_name"))
    own = {"location": F.col("_name"), "continent": F.col("_continent")}
    return rows.select(*[filled.get(c, F.col(c)).alias(c) for c in PANEL_COLUMNS]).join(units, "iso_code").select(
        *[own.get(c, F.col(c)).alias(c) for c in PANEL_COLUMNS])


def set_aside(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """Rows of both tables that ``publish`` cannot use, with their ``source`` and the first ``reason`` that applies."""
    known = panel.where("iso_code is not null").select(F.col("iso_code").alias("_known")).distinct()
    rows = panel.select(F.lit("panel").alias("source"), *PANEL_COLUMNS).unionByName(
        corrections.select(F.lit("correction").alias("source"), *PANEL_COLUMNS))
    reason = (F.when(F.col("date").isNull(), "no date").when(F.col("iso_code").isNull(), "no code")
              .when(F.col("_known").isNull(), "unknown code"))
    return (rows.join(known, F.col("iso_code") == F.col("_known"), "left").withColumn("reason", reason)
            .where("reason is not null").drop("_known"))


def delivery_report(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """What each delivery changed in the panel as the deliveries before it left it.

    Deliveries apply in order of time, then id.  Of several rows that one has for
    a key (code and date) the one that merging prefers counts.  Columns:
    delivery_id, delivered_at, keys, added (not held before), changed, unchanged
    (all values equal), changed_cells, new_cases_change (nulls and missing rows
    count as 0), replaced_later (keys that a later delivery brings again) and
    undated_rows, which count nowhere else.
    """
    delivery, key = ["delivery_id", "delivered_at"], ["iso_code", "date"]
    cells = [c for c in PANEL_COLUMNS if c not in key]
    brought = (corrections.where("date is not null").groupBy(*delivery, *key).agg(F.max(F.struct(*cells)).alias("row"))
               .withColumn("turn", F.struct(F.lit(1).alias("later"), "delivered_at", "delivery_id")))
    first = latest_versions(panel.select("*", F.lit("panel").alias("source"), F.lit(None).cast("bigint").alias("delivery_id"),
                                         F.lit(None).cast("timestamp_ntz").alias("delivered_at")))
    held = first.join(brought.select(*key).distinct().select(*[F.col(c).alias(f"_{c}") for c in key]),
                      reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left_semi").select(
        *delivery, *key, F.struct(*cells).alias("row"), F.struct(F.lit(0).alias("later"), "delivered_at", "delivery_id").alias("turn"))
    # A key has one row for each delivery that brings it.
    turns = Window.partitionBy(*key).orderBy("turn")
    steps = (brought.unionByName(held).withColumn("before", F.lag("row").over(turns))
             .withColumn("again", F.lead(F.lit(1)).over(turns).isNotNull()).where("turn.later = 1"))
    cell_changes = reduce(add, [(~F.col(f"row.{c}").eqNullSafe(F.col(f"before.{c}"))).cast("bigint") for c in cells])
    known = F.col("before").isNotNull()
    cases = lambda side: F.coalesce(F.col(f"{side}.new_cases"), F.lit(0.0))
    counted = steps.withColumn("_cells", F.when(known, cell_changes)).groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(~known).alias("added"), F.count_if(F.col("_cells") > 0).alias("changed"),
        F.count_if(F.col("_cells") == 0).alias("unchanged"), F.coalesce(F.sum("_cells"), F.lit(0)).alias("changed_cells"),
        F.sum(cases("row") - cases("before")).alias("new_cases_change"), F.count_if(F.col("again")).alias("replaced_later"))
    undated = corrections.groupBy(*delivery).agg(F.count_if(F.col("date").isNull()).alias("undated_rows"))
    whole = ("keys", "added", "changed", "unchanged", "changed_cells", "new_cases_change", "replaced_later")
    return undated.join(counted, delivery, "left").select(
        *delivery, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in whole], "undated_rows")
