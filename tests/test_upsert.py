from pyspark.sql import functions as F

from panelkit.operators.upsert import (UPSERT_COLUMNS, as_versions, before_corrections, latest_versions, panel_upsert,
                                       upsert_with_previous)
from panelkit.sources.panel import read_panel
from panelkit.sources.tables import read_corrections
from tests.compare import assert_same


def test_upsert_is_idempotent_and_keeps_one_row_per_key(spark, odd):
    panel = read_panel(spark, odd)
    fixes = read_corrections(spark, odd)
    once = panel_upsert(panel, fixes).select(*UPSERT_COLUMNS).cache()
    twice = panel_upsert(once, fixes).select(*UPSERT_COLUMNS)
    assert_same(twice, once.toPandas())
    assert once.groupBy("iso_code", "date").count().where("count > 1").count() == 0
    keys = (panel.select("iso_code", "date").union(fixes.select("iso_code", "date"))
            .where(F.col("date").isNotNull()).distinct().count())
    assert once.count() == keys


def test_corrections_win_and_late_deliveries_lose(spark):
    from tests.panel_fixture import typed_panel
    panel = typed_panel(spark, """iso_code,continent,location,date,total_cases
K,C,k,2021-01-03,10
K,C,k,2021-01-03,12""")
    from panelkit.sources.panel import PANEL_COLUMNS
    deliveries = [(2, "2024-02-01 00:00:00", "20"), (1, "2024-03-01 00:00:00", "30"),
                  (3, "2024-02-01 00:00:00", "25")]
    raw = spark.createDataFrame(
        [(i, at, "K", "C", "k", "2021-01-03", cases) for i, at, cases in deliveries],
        "delivery_id long, at string, iso_code string, continent string, location string, "
        "date string, total_cases string")
    raw = raw.select("delivery_id", F.to_timestamp_ntz("at").alias("delivered_at"),
                     *[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
                       for c in PANEL_COLUMNS])
    from panelkit.sources.panel import type_panel
    fixes = type_panel(raw, keep=("delivery_id", "delivered_at"))
    row = panel_upsert(panel, fixes).first()
    assert row["total_cases"] == 30.0 and row["source"] == "correction" and row["delivery_id"] == 1
    only_panel = panel_upsert(panel, fixes.where(F.lit(False))).first()
    assert only_panel["total_cases"] == 12.0 and only_panel["source"] == "panel"


def test_one_merge_yields_the_panel_before_and_after(spark, odd, tmp_path):
    panel, fixes = read_panel(spark, odd), read_corrections(spark, odd)
    upsert_with_previous(panel, fixes).write.parquet(str(tmp_path / "merged"))
    merged = spark.read.parquet(str(tmp_path / "merged"))
    assert_same(merged.select(*UPSERT_COLUMNS), panel_upsert(panel, fixes).toPandas())
    assert_same(before_corrections(merged), latest_versions(as_versions(panel)).toPandas())
    # Merged again, the corrections replace nothing and add nothing.
    assert upsert_with_previous(merged.select(*UPSERT_COLUMNS), fixes).where("added or previous is not null").count() == 0
