"""Validation of the raw export: cell-level quality counts and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.cleaning import MISSING_TOKENS, finite, lenient_date, parse_number
from panelkit.sources.panel import PANEL_COLUMNS, TEXT_COLUMNS, spread_scan


def panel_quality_report(raw: DataFrame) -> DataFrame:
    """Per column: null, missing-token, unparseable and valid cell counts.

    Each cell is classified once (0 null, 1 token, 2 unparseable, 3 valid) in a
    projection; the 31 class codes of a row are unpivoted and counted by
    (column, class) with a map-side-combined aggregation, then pivoted into one
    row per column.
    """
    codes = []
    for c in PANEL_COLUMNS:
        x = F.col(c)
        if c in TEXT_COLUMNS:
            ok = F.lit(True)
        elif c == "date":
            ok = lenient_date(c).isNotNull()
        else:
            ok = finite(parse_number(c)).isNotNull()
        code = (F.when(x.isNull(), 0).when(x.isin(MISSING_TOKENS), 1)
                .when(~ok, 2).otherwise(3))
        codes.append(F.struct(F.lit(c).alias("column_name"), code.alias("cls")))
    cells = spread_scan(raw).select(F.explode(F.array(*codes)).alias("cell"))
    counts = cells.groupBy("cell.column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("cell.cls") == 0).alias("null_cells"),
        F.count_if(F.col("cell.cls") == 1).alias("token_cells"),
        F.count_if(F.col("cell.cls") == 2).alias("invalid_cells"),
        F.count_if(F.col("cell.cls") == 3).alias("valid_cells"))
    return counts.select("column_name", "total_rows", "null_cells", "token_cells", "invalid_cells",
                         "valid_cells")


def duplicate_report(panel: DataFrame) -> DataFrame:
    """Keys (code, date) held by two or more rows, with their row and version counts.

    Identical rows are first collapsed with a map-side-combined count, so a
    unit that re-sent its history many times costs one row per version.
    """
    dated = panel.where(F.col("date").isNotNull())
    versions = dated.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("iso_code", "date")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("versions") > 1))
