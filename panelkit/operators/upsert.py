"""Merging late corrections into the panel: one row per (code, date), its latest version.

The winner of a key is the maximum of a ranking struct: corrections before
panel rows, then delivery time, delivery id, and finally the 31 typed values
in table order (nulls lowest).  Because the ranking is a total order and the
winning row is kept whole, the merge is a single associative aggregation:
insensitive to arrival order, and idempotent, so applying the same corrections
again changes nothing.  Rows are dealt to tasks by key first: choosing among wide
rows sorts them, which would otherwise happen twice, and once over whole files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import task_count
from panelkit.sources.panel import PANEL_COLUMNS

UPSERT_COLUMNS = PANEL_COLUMNS + ["source", "delivery_id", "delivered_at"]


def as_versions(panel: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Both inputs as candidate versions with their source and delivery columns."""
    base = panel.select(*PANEL_COLUMNS,
                        F.col("source") if "source" in panel.columns else F.lit("panel").alias("source"),
                        (F.col("delivery_id") if "delivery_id" in panel.columns
                         else F.lit(None).cast("long")).alias("delivery_id"),
                        (F.col("delivered_at") if "delivered_at" in panel.columns
                         else F.lit(None).cast("timestamp_ntz")).alias("delivered_at"))
    if corrections is None:
        return base
    fixes = corrections.select(*PANEL_COLUMNS, F.lit("correction").alias("source"),
                               "delivery_id", "delivered_at")
    return base.unionByName(fixes)


def _rank() -> Column:
    """What the versions of a key are ranked by; it holds the whole row."""
    return F.struct(
        (F.col("source") == "correction").alias("_is_correction"),
        F.col("delivered_at").alias("_at"), F.col("delivery_id").alias("_id"),
        *[F.col(c).alias(f"_v_{c}") for c in PANEL_COLUMNS if c not in ("iso_code", "date")],
        F.col("source").alias("_source"))


def _row(winner: str) -> list[Column]:
    """The columns of the row that a ranking struct holds."""
    cols = [F.col(c) if c in ("iso_code", "date") else F.col(f"{winner}._v_{c}").alias(c) for c in PANEL_COLUMNS]
    return [*cols, F.col(f"{winner}._source").alias("source"), F.col(f"{winner}._id").alias("delivery_id"),
            F.col(f"{winner}._at").alias("delivered_at")]


def latest_versions(versions: DataFrame, deal_by: Sequence[str] = ("iso_code", "date")) -> DataFrame:
    """Reduce candidate versions to the winning row of each (code, date).

    ``deal_by`` names those of the two columns that decide which task gets a row.
    """
    winner = (versions.where(F.col("date").isNotNull())
              .repartition(task_count(versions), *deal_by)
              .groupBy("iso_code", "date").agg(F.max(_rank()).alias("_w")))
    return winner.select(*_row("_w"))


def panel_upsert(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    return latest_versions(as_versions(panel, corrections))


def upsert_with_previous(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """The merged panel, and beside each row what the panel held before, from one aggregation.

    Two columns follow those of ``panel_upsert``: ``added`` is true for keys that
    the panel did not have, and ``previous`` holds the row that a correction
    replaced, null if none did.  ``before_corrections`` reads the earlier panel from them.
    """
    held = as_versions(panel).withColumn("_held", F.lit(True))
    versions = held.unionByName(as_versions(corrections.withColumn("source", F.lit("correction"))).withColumn("_held", F.lit(False)))
    winners = (versions.where(F.col("date").isNotNull())
               .repartition(task_count(versions), "iso_code", "date")
               .groupBy("iso_code", "date").agg(F.max(_rank()).alias("_w"), F.max(F.when(F.col("_held"), _rank())).alias("_b")))
    previous = F.when(F.col("_b").isNotNull() & ~F.col("_b").eqNullSafe(F.col("_w")), F.struct(*_row("_b")))
    return winners.select(*_row("_w"), F.col("_b").isNull().alias("added"), previous.alias("previous"))


def before_corrections(merged: DataFrame) -> DataFrame:
    """The panel as it was before the corrections that ``upsert_with_previous`` merged."""
    replaced = F.col("previous").isNotNull()
    return merged.where(~F.col("added")).select(*[
        F.when(replaced, F.col(f"previous.{c}")).otherwise(F.col(c)).alias(c) if c not in ("iso_code", "date") else F.col(c)
        for c in UPSERT_COLUMNS])
