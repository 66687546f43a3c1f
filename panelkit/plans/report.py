"""Composite jobs: one clustering run with everything derived from it, and the
fixed static report of the dashboard."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import clustering as cl
from panelkit.operators import distribution as dist
from panelkit.operators import features as feat
from panelkit.operators import graph
from panelkit.operators import panel as ops
from panelkit.operators import profiles as prof
from panelkit.operators import weekly
from panelkit.plans.cluster_jobs import graph_nodes, prepare_features_job
from panelkit.session import materialize, new_table_path, write_table
from panelkit.sources.tables import read_catalog

METHODS = ("kmeans_auto", "kmeans_fixed", "gmm", "dbscan")
REPORT_K = 4


def assignment_for(features: DataFrame, method: str, k: int = REPORT_K) -> DataFrame:
    """(location, iso_code, cluster) from one clustering method."""
    run = {"kmeans_auto": lambda: cl.kmeans_auto(features), "kmeans_fixed": lambda: cl.kmeans_fixed(features, k),
           "gmm": lambda: cl.gaussian_mixture(features, k), "dbscan": lambda: cl.density_clusters(features)}
    if method not in run:
        raise ValueError(f"unknown method {method!r}; expected one of {', '.join(METHODS)}")
    return run[method]().select("location", "iso_code", "cluster")


def run_tables(features: DataFrame, assignments: DataFrame, nodes: DataFrame, catalog: DataFrame | None) -> dict[str, DataFrame]:
    """What follows from cluster assignments, for all methods of ``assignments`` together.

    Assignment, profiles, PCA projection, map table and graph overlay each have
    a ``method`` column; the overlay gives -1 to units that a method did not place.
    """
    by_name = assignments.select(F.col("location").alias("_name"), "method", "cluster")
    placed = lambda df: df.join(by_name, F.col("location").eqNullSafe(F.col("_name"))).drop("_name")
    # Profiles tell runs apart by a number, here the method's position.
    position = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method"))
    named = lambda df: df.withColumn("method", F.element_at(F.array(*map(F.lit, METHODS)), F.col("run_id").cast("int"))).drop("run_id")
    assigned = placed(features).withColumn("run_id", position)
    methods = [r["method"] for r in assignments.select("method").distinct().collect()]
    overlays = [graph.graph_cluster_overlay(nodes, assignments.where(F.col("method") == m)).withColumn("method", F.lit(m)) for m in methods]
    return {
        "features": features,
        "assignment": assignments,
        "profiles": named(prof.cluster_profiles(assigned.drop("method"), catalog)),
        "pca": placed(feat.pca_projection(features)),
        "map": named(prof.cluster_map(assigned.drop("method"))),
        "graph_overlay": reduce(DataFrame.unionByName, overlays) if overlays else None,
    }


def clustering_run(panel: DataFrame, method: str = "kmeans_auto", k: int = REPORT_K,
                   catalog: DataFrame | None = None,
                   date: dt.date | None = None) -> dict[str, DataFrame]:
    """Features, assignment, profiles, PCA projection, map table and graph overlay."""
    features = feat.prepare_features(panel, date=date)
    assignment = materialize(assignment_for(features, method, k).withColumn("method", F.lit(method)))
    tables = run_tables(features, assignment, ops.first_attribute(panel), catalog)
    return {name: df.drop("method") for name, df in tables.items() if df is not None}


def clustering_report(features: DataFrame, nodes: DataFrame, catalog: DataFrame | None = None) -> dict[str, DataFrame]:
    """Four clusterings of one feature table with all that follows from them.

    One sweep of k-means fits serves the choice of k, both k-means results, the
    starts of the mixtures and the elbow curve.  Besides the tables of
    ``run_tables`` there are ``comparison``, ``elbow_curve`` and ``clusters``
    (each unit's cluster under every method, side by side).
    """
    found = cl.sweep(features, also=[REPORT_K])
    auto, density = materialize(cl.auto_clusters(features, found)), materialize(cl.density_clusters(features))
    mixed = materialize(cl.mixtures(features, found, [found.k, REPORT_K]))
    results = {"kmeans_auto": auto, "kmeans_fixed": cl.fixed_clusters(features, found, REPORT_K),
               "gmm": mixed.where(F.col("k") == REPORT_K), "dbscan": density}
    assignments = materialize(reduce(DataFrame.unionByName, [
        df.select("location", "iso_code", "cluster", F.lit(m).alias("method")) for m, df in results.items()]))
    order = ("kmeans_fixed", "kmeans_auto", "gmm", "dbscan")
    return run_tables(features, assignments, nodes, catalog) | {
        "comparison": cl.comparison(auto, mixed.where(F.col("k") == found.k), density),
        "elbow_curve": features.sparkSession.createDataFrame(cl.curve_of(found), cl.CURVE),
        "clusters": assignments.groupBy("location", "iso_code").agg(
            *[F.max(F.when(F.col("method") == m, F.col("cluster"))).alias(m) for m in order]),
    }


def clustering_report_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the report's clustering tables and return each unit's clusters side by side.

    Tables lie in folders of their names under ``output``; those that hold
    several methods have one subfolder for each.
    """
    tables = clustering_report(prepare_features_job(spark, source_dir), graph_nodes(spark, source_dir), read_catalog(spark, source_dir))
    folder = output or new_table_path(spark, "clustering-report")
    for name, df in tables.items():
        if df is not None:
            write_table(df, spark, name, f"{folder}/{name}", ["method"] if "method" in df.columns and name != "comparison" else None)
    return spark.read.schema(tables["clusters"].schema).parquet(f"{folder}/clusters")


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], prefix: str) -> DataFrame:
    rows = []
    for name, df in tables.items():
        path = new_table_path(spark, f"{prefix}-{name.replace(' ', '_')}")
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "analysis string, row_count bigint, path string")


def clustering_run_job(spark: SparkSession, source_dir: str, method: str = "kmeans_auto",
                       k: int = 4) -> DataFrame:
    """Run one method and write its named result tables; returns (table, row count, path)."""
    from panelkit.sources.panel import read_panel
    tables = clustering_run(read_panel(spark, source_dir), method, k, read_catalog(spark, source_dir))
    out = _write_all(spark, tables, f"clustering-{method}")
    return out.withColumnRenamed("analysis", "table")


def static_report(spark: SparkSession, panel: DataFrame) -> dict[str, DataFrame]:
    """The report's fixed analyses over one typed panel."""
    day = dt.date.fromisoformat
    out: dict[str, DataFrame] = {}
    codes = [r["iso_code"] for r in ops.nth_entity(ops.entity_directory(panel), (0, 10))
             .orderBy("position").collect()]
    for position, code in zip((0, 10), codes):
        out[f"entity_series {position}"] = ops.entity_series(
            panel.where(F.col("iso_code") == code), True)
    snapshot_dates = ["2020-05-31", "2021-03-07", "2021-12-05"]
    for d in snapshot_dates:
        out[f"geo_snapshot {d}"] = ops.geo_snapshot(panel.where(F.col("date") == day(d)), True)
    for metric, d in zip(("total_cases", "total_deaths", "new_deaths"), snapshot_dates):
        values = dist.histogram_values(panel.where(F.col("date") == day(d)), metric)
        out[f"distribution_histogram {metric} {d}"] = dist.distribution_histogram(values, 50)
    for d in ("2020-05-31", "2021-06-06"):
        out[f"weekly_total_comparison {d}"] = weekly.weekly_comparison(
            panel, "total_cases", day(d), 1, True, False)
    for d in ("2020-05-31", "2021-09-05"):
        out[f"weekly_new_comparison {d}"] = weekly.weekly_comparison(
            panel, "new_cases", day(d), 1, True, False)
    for metric, d in (("total_deaths", "2020-09-06"), ("new_deaths", "2021-06-06"),
                      ("reproduction_rate", "2022-03-06"), ("icu_patients", "2022-12-25")):
        out[f"weekly_metric_comparison {metric} {d}"] = weekly.weekly_comparison(
            panel, metric, day(d), 1, False, True)
    values = dist.band_values(panel, True)
    for q in ("0.9", "0.4"):
        out[f"quantile_bands {q}"] = dist.quantile_bands(values, float(q))
    nodes = ops.first_attribute(panel)
    edges = graph.similarity_edges(nodes)
    out["similarity_edges"] = edges
    out["similarity_nodes"] = graph.similarity_nodes(nodes)
    return out


def static_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the panel once, write one table per report analysis, return their row counts."""
    from panelkit.plans.panel_jobs import panel_load_job
    typed = panel_load_job(spark, source_dir)
    return _write_all(spark, static_report(spark, typed), "report").select("analysis", "row_count")
