"""Plans of panel queries: no task sorts a whole file, and dense results come from many tasks."""

import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators import graph, panel as ops
from panelkit.operators.publish import publish
from panelkit.operators.upsert import as_versions, latest_versions
from panelkit.sources.panel import panel_path, read_panel
from tests.panel_fixture import raw_panel, typed_panel


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_does_not_sort_the_export(spark, tmp_path):
    days = ["2021-01-03", "2021-01-02", "2021-01-01"]
    row = raw_panel(spark).limit(1).drop("date")
    for _ in range(spark.sparkContext.defaultParallelism):
        rows = row.withColumn("date", F.explode(F.array(*map(F.lit, days)))).coalesce(1)
        rows.write.mode("append").parquet(panel_path(str(tmp_path)))
    found = [str(r["date"]) for r in read_panel(spark, str(tmp_path)).select("date").collect()]
    assert found == days * spark.sparkContext.defaultParallelism


def test_merge_sorts_rows_only_after_dealing_them_by_key(spark):
    merged = latest_versions(as_versions(typed_panel(spark)))
    assert "Sort" not in plan(merged).split("Exchange")[-1]


def test_latest_values_compare_only_rows_of_the_latest_dates(spark):
    day = lambda d: dt.date(2021, 1, d)
    rows = [("A", day(1), 1.0, None), ("A", day(2), None, None), ("A", day(1), 5.0, None), (None, day(3), 2.0, None), ("B", day(1), None, None)]
    panel = spark.createDataFrame(rows, "location string, date date, x double, y double")
    found = ops.latest_values(panel, "location", ["x", "y"])
    assert "LeftSemi" in plan(found)
    assert {tuple(r) for r in found.collect()} == {("A", 5.0, None), (None, 2.0, None), ("B", None, None)}


def test_ordered_panel_deals_rows_to_more_tasks_as_they_grow(spark):
    big = typed_panel(spark).crossJoin(spark.range(8_000)).drop("id")
    ordered = ops.ordered_panel(big)
    assert ordered.rdd.getNumPartitions() > 1
    assert ordered.agg(F.max("row_rank")).first()[0] <= big.count()


def test_similarity_pairs_come_from_several_tasks(spark):
    nodes = spark.range(5_000).select(F.concat(F.lit("unit "), "id").alias("location"),
                                      (F.col("id") % 500 / 500.0).alias("human_development_index"))
    assert graph.similarity_scores(nodes).rdd.getNumPartitions() > 1


def test_publish_reads_no_shrinking_frames(spark):
    panel = typed_panel(spark).where("date is not null")
    assert "unboundedfollowing" not in plan(publish(panel, panel)).lower()
