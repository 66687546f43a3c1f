"""Jobs for the feature table, the similarity graph and saved cluster runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import features as feat
from panelkit.operators import graph
from panelkit.operators import profiles as prof
from panelkit.operators import silhouette as sil
from panelkit.operators.panel import first_attribute, latest_snapshot
from panelkit.session import write_table
from panelkit.sources.panel import as_date, read_panel
from panelkit.sources.tables import first_run_id, read_assignments, read_catalog


# ---------------------------------------------------------------- features

_FEATURE_TABLES: dict[tuple, DataFrame] = {}


def prepare_features_job(spark: SparkSession, source_dir: str,
                         features: Sequence[str] | None = None,
                         date: str | dt.date | None = None, missing: str = "drop") -> DataFrame:
    """The persisted clustering feature table, built once per session and source version.

    Every clustering job of a session reads the same checkpointed table, so
    z-scores are identical across jobs and the snapshot is computed once.
    """
    from panelkit.sources.panel import _source_signature, panel_path

    d = None if date is None else as_date(date)
    path = panel_path(source_dir)
    key = (id(spark.sparkContext), path, _source_signature(spark, path),
           None if features is None else tuple(features), d, missing)
    if key not in _FEATURE_TABLES:
        panel = read_panel(spark, source_dir, dates=None if d is None else [d])
        _FEATURE_TABLES[key] = feat.prepare_features(panel, features, d, missing)
    return _FEATURE_TABLES[key]


def median_impute_job(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot = latest_snapshot(read_panel(spark, source_dir))
    return feat.median_impute(snapshot.select("location", *feat.DEFAULT_FEATURES),
                              feat.DEFAULT_FEATURES)


def standardize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot = latest_snapshot(read_panel(spark, source_dir))
    return feat.standardize(snapshot, feat.DEFAULT_FEATURES)


def pca_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.pca_projection(prepare_features_job(spark, source_dir))


def pca_variance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.pca_variance(prepare_features_job(spark, source_dir))


# ------------------------------------------------------------------ graph

def graph_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_attribute(read_panel(spark, source_dir))


def similarity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.similarity_scores(graph_nodes(spark, source_dir))


def similarity_edges_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    return write_table(graph.similarity_edges(graph_nodes(spark, source_dir)), spark,
                       "similarity_edges", output)


def similarity_nodes_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    nodes = graph_nodes(spark, source_dir)
    table = graph.similarity_nodes(nodes)
    return write_table(table, spark, "similarity_nodes", output)


def score_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.score_counts(graph_nodes(spark, source_dir))


def _run(spark: SparkSession, source_dir: str, run_id: int | None) -> DataFrame:
    runs = read_assignments(spark, source_dir)
    r = run_id if run_id is not None else first_run_id(runs)
    return runs.where(F.col("run_id") == F.lit(r))


def graph_cluster_overlay_job(spark: SparkSession, source_dir: str,
                              run_id: int | None = None) -> DataFrame:
    return graph.graph_cluster_overlay(graph_nodes(spark, source_dir),
                                       _run(spark, source_dir, run_id))


def run_graph_cohesion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every saved run, how far its clusters follow the similarity graph."""
    return graph.run_cohesion(graph_nodes(spark, source_dir), read_assignments(spark, source_dir))


# ------------------------------------------------------------ saved runs

def cluster_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    runs = read_assignments(spark, source_dir)
    return (runs.groupBy("run_id")
            .agg(F.first("method").alias("method"),
                 F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters"),
                 F.count_distinct("iso_code").alias("members"),
                 F.count_distinct(F.when(F.col("cluster") == -1, F.col("iso_code"))).alias("noise_members")))


def run_agreement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far any two saved runs group the same units together."""
    return prof.run_agreement(read_assignments(spark, source_dir))


def assigned_rows(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  all_runs: bool = False) -> DataFrame:
    features = prepare_features_job(spark, source_dir)
    runs = read_assignments(spark, source_dir) if all_runs else _run(spark, source_dir, run_id)
    return prof.assign(features, runs)


def cluster_centroids_job(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    return (prof.cluster_centroids(assigned_rows(spark, source_dir, run_id))
            .select(F.col("cluster").cast("int"), "feature", "mean_z"))


def distinctive_features_job(spark: SparkSession, source_dir: str,
                             run_id: int | None = None) -> DataFrame:
    return (prof.distinctive_features(assigned_rows(spark, source_dir, run_id))
            .select(F.col("cluster").cast("int"), "side", "rank", "feature", "ratio"))


def cluster_key_stats_job(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    return (prof.cluster_key_stats(assigned_rows(spark, source_dir, run_id))
            .select(F.col("cluster").cast("int"), "feature", "cluster_mean", "global_mean", "ratio"))


def cluster_representatives_job(spark: SparkSession, source_dir: str,
                                run_id: int | None = None) -> DataFrame:
    return (prof.cluster_representatives(assigned_rows(spark, source_dir, run_id))
            .select(F.col("cluster").cast("int"), "rank", "location"))


def cluster_labels_job(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    return (prof.cluster_labels(assigned_rows(spark, source_dir, run_id),
                                read_catalog(spark, source_dir))
            .select(F.col("cluster").cast("int"), "label"))


def cluster_map_job(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    return (prof.cluster_map(assigned_rows(spark, source_dir, run_id))
            .select("iso_code", "location", F.col("cluster").cast("int")))


def cluster_profiles_job(spark: SparkSession, source_dir: str, run_id: int | None = None,
                         output: str | None = None) -> DataFrame:
    profiles = prof.cluster_profiles(assigned_rows(spark, source_dir, run_id),
                                     read_catalog(spark, source_dir)).drop("run_id")
    return write_table(profiles, spark, "cluster_profiles", output).orderBy("cluster")


def saved_run_profiles_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    profiles = prof.cluster_profiles(assigned_rows(spark, source_dir, all_runs=True),
                                     read_catalog(spark, source_dir))
    return write_table(profiles, spark, "saved_run_profiles", output).orderBy("run_id", "cluster")


def _run_silhouettes(assigned: DataFrame) -> DataFrame:
    points = assigned.select(F.col("run_id").alias("_group"), "location",
                             *[feat.z_name(f) for f in feat.DEFAULT_FEATURES],
                             F.col("cluster").alias("saved"))
    return sil.silhouette_values(points, [feat.z_name(f) for f in feat.DEFAULT_FEATURES], ["saved"])


def silhouette_score_job(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    values = _run_silhouettes(assigned_rows(spark, source_dir, run_id))
    summary = sil.silhouette_summary(values)
    one = spark.range(1).select(F.lit("saved").alias("labeling"))
    return (one.join(summary, "labeling", "left")
            .select(F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
                    "silhouette"))


def silhouette_samples_job(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    values = _run_silhouettes(assigned_rows(spark, source_dir, run_id))
    clusters = values.agg(F.count_distinct("cluster")).first()[0]
    ranked = sil.ranked_samples(values)
    if clusters < 2:
        ranked = ranked.where(F.lit(False))
    return ranked.select("location", "cluster", "silhouette", "rank")


def silhouette_estimate_job(spark: SparkSession, source_dir: str, per_cluster: int = 500) -> DataFrame:
    """Every saved run's mean silhouette from a sample of each cluster, with its standard error.

    For panels with too many units for ``saved_run_quality``, which measures every pair."""
    vector = [feat.z_name(f) for f in feat.DEFAULT_FEATURES]
    points = assigned_rows(spark, source_dir, all_runs=True).select("run_id", "location", *vector, "cluster")
    return sil.silhouette_estimate(points, vector, "cluster", per_cluster, group="run_id")


def saved_run_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    runs = read_assignments(spark, source_dir)
    features = prepare_features_job(spark, source_dir)
    assigned = prof.assign(features, runs)
    summary = (sil.silhouette_summary(_run_silhouettes(assigned))
               .select(F.col("_group").alias("run_id"), "points", "clusters", "silhouette"))
    matched = features.select("location").distinct()
    unmatched = (runs.select("run_id", "location").distinct()
                 .join(matched, "location", "left_anti")
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("unmatched")))
    methods = runs.groupBy("run_id").agg(F.first("method").alias("method"))
    return (methods.join(summary, "run_id", "left").join(unmatched, "run_id", "left")
            .select("run_id", "method",
                    F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
                    "silhouette",
                    F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched")))


# ------------------------------------------------------------- clustering

def _features(spark, source_dir):
    return prepare_features_job(spark, source_dir)


def kmeans_fixed_job(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    from panelkit.operators.clustering import kmeans_fixed
    if not 2 <= int(k) <= 10:
        raise ValueError("k must lie between 2 and 10")
    return kmeans_fixed(_features(spark, source_dir), int(k))


def kmeans_auto_job(spark: SparkSession, source_dir: str, max_k: int = 8) -> DataFrame:
    from panelkit.operators.clustering import kmeans_auto
    return kmeans_auto(_features(spark, source_dir), max_k)


def silhouette_sweep_job(spark: SparkSession, source_dir: str, max_k: int = 8) -> DataFrame:
    from panelkit.operators.clustering import silhouette_sweep
    return silhouette_sweep(_features(spark, source_dir), max_k)


def inertia_curve_job(spark: SparkSession, source_dir: str, max_k: int = 8) -> DataFrame:
    from panelkit.operators.clustering import inertia_curve
    return inertia_curve(_features(spark, source_dir), max_k)


def elbow_k_job(spark: SparkSession, source_dir: str, max_k: int = 8) -> DataFrame:
    from panelkit.operators.clustering import elbow_k
    curve = inertia_curve_job(spark, source_dir, max_k)
    k = elbow_k([(r["k"], r["inertia"]) for r in curve.collect()])
    return spark.range(1).select(F.lit(k).cast("int").alias("k"))


def gaussian_mixture_job(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    from panelkit.operators.clustering import gaussian_mixture
    return gaussian_mixture(_features(spark, source_dir), k)


def dbscan_job(spark: SparkSession, source_dir: str, eps: float = 0.5,
               min_samples: int = 3) -> DataFrame:
    from panelkit.operators.clustering import density_clusters
    return density_clusters(_features(spark, source_dir), eps, min_samples)


# The seventeen fixed report dates offered by the dashboard's date pickers.
REPORT_DATES = [
    "2020-05-31", "2020-09-06", "2020-12-06", "2021-03-07", "2021-06-06", "2021-09-05",
    "2021-12-05", "2022-03-06", "2022-06-05", "2022-09-04", "2022-12-25", "2023-03-05",
    "2023-06-04", "2023-09-03", "2023-12-03", "2024-03-03", "2024-06-02",
]


def kmeans_by_date_job(spark: SparkSession, source_dir: str, k: int = 4,
                       dates: Sequence[str] = REPORT_DATES) -> DataFrame:
    """k-means of the units as they stood on each report date, all dates in the same passes."""
    from panelkit.operators.clustering import kmeans_by_group
    days = [as_date(d) for d in dates]
    panel = read_panel(spark, source_dir, dates=days)
    feats = feat.present_features(panel.columns, None)
    rows = panel.select(*feat.ID_COLUMNS, "date", *feats).dropna(subset=feats)
    table = feat.standardize_within(rows, "date", feats)
    result = kmeans_by_group(table, "date", k)
    grid = spark.createDataFrame([(d,) for d in days], "date date")
    return (grid.join(result, "date", "left")
            .select("date", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    "inertia", "silhouette").orderBy("date"))


def compare_methods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from panelkit.operators.clustering import compare_methods
    return compare_methods(_features(spark, source_dir))
