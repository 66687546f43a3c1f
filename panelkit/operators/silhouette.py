"""Exact Euclidean silhouettes without listing point pairs.

The silhouette of a point needs its mean distance to every cluster, which is
inherently an all-pairs computation.  Points are hashed into blocks; every
(left block, right block) pair meets in one cogrouped task, where NumPy
computes the block's distance matrix and immediately reduces it to distance
sums per (point, cluster).  Only those sums leave the task, so the emitted
rows grow with points x clusters, never with pairs.  Several labelings of the
same points (the candidates of a k sweep) share one distance pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize, ship_package

BLOCK_POINTS = 2048
#: Blocks that one block is measured against at once: each costs a row per point and cluster.
BLOCKS_AT_ONCE = 8
#: Distances that a task holds at a time, few enough for the processor's cache.
DISTANCES_HELD = 1 << 17


def _block_count(points: DataFrame, group: str, size: int) -> int:
    biggest = points.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    return max(1, math.ceil(biggest / size))


def distance_sums(points: DataFrame, vector: Sequence[str], labels: Sequence[str],
                  group: str = "_group", point_id: str = "location", scored: DataFrame | None = None) -> DataFrame:
    """Per (group, labeling, point, cluster): sum of distances and number of points.

    ``points`` holds a group column (points of different groups never meet),
    the point id, the vector columns and one integer column per labeling.
    Distances to the point itself are included (they are 0) and so is the
    point in the count of its own cluster.  ``scored`` restricts the points
    that get sums, not those they are measured against.
    """
    ship_package(points.sparkSession)
    scored = points if scored is None else scored
    rows, columns = _block_count(scored, group, BLOCK_POINTS), _block_count(points, group, BLOCK_POINTS * BLOCKS_AT_ONCE)
    cols = [group, point_id, *vector, *labels]
    # Both sides name blocks by bigint: equal numbers of other types hash apart.
    # Fresh aliases on both sides keep the two views of one table distinct.
    own = lambda n: F.pmod(F.xxhash64(point_id), F.lit(n)).cast("bigint")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = scored.select(*[F.col(c).alias(c) for c in cols], own(rows).alias("_bi"), every(columns).alias("_bj"))
    right = points.select(*[F.col(c).alias(c) for c in cols], every(rows).alias("_bi"), own(columns).alias("_bj"))
    vector, labels = list(vector), list(labels)

    def sums(lhs: pd.DataFrame, rhs: pd.DataFrame) -> pd.DataFrame:
        a, b = lhs[vector].to_numpy(dtype=np.float64), np.ascontiguousarray(rhs[vector].to_numpy(dtype=np.float64).T)
        found = [np.unique(rhs[lab].to_numpy(), return_inverse=True) for lab in labels]
        # One column for each cluster of each labeling.
        member = np.hstack([np.eye(len(clusters))[inverse] for clusters, inverse in found])
        total = np.empty((len(a), member.shape[1]))
        step = max(1, DISTANCES_HELD // max(1, b.shape[1]))
        for start in range(0, len(a), step):
            part = a[start:start + step]
            dist = np.zeros((len(part), b.shape[1]))
            for mine, theirs in zip(part.T, b):
                away = mine[:, None] - theirs
                away *= away
                dist += away
            total[start:start + step] = np.sqrt(dist, out=dist) @ member
        width = member.shape[1]
        return pd.DataFrame({
            group: np.repeat(lhs[group].to_numpy(), width),
            "at": np.tile(np.repeat(np.arange(len(labels)), [len(clusters) for clusters, _ in found]), len(a)),
            point_id: np.repeat(lhs[point_id].to_numpy(), width),
            "cluster": np.tile(np.concatenate([clusters for clusters, _ in found]).astype(np.int64), len(a)),
            "dist_sum": total.reshape(-1),
            "members": np.tile(member.sum(0).astype(np.int64), len(a))})

    gtype = dict(points.dtypes)[group]
    ptype = dict(points.dtypes)[point_id]
    schema = (f"{group} {gtype}, at bigint, {point_id} {ptype}, cluster bigint, "
              f"dist_sum double, members bigint")
    keys = [group, "_bi", "_bj"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(sums, schema)
    return (partial.groupBy(group, "at", point_id, "cluster")
            .agg(F.sum("dist_sum").alias("dist_sum"), F.sum("members").alias("members"))
            .select(group, F.get(F.array(*map(F.lit, labels)), F.col("at")).alias("labeling"), point_id, "cluster", "dist_sum", "members"))


def silhouette_values(points: DataFrame, vector: Sequence[str], labels: Sequence[str],
                      group: str = "_group", point_id: str = "location", scored: DataFrame | None = None) -> DataFrame:
    """Per (group, labeling, point): its cluster and silhouette s = (b - a) / max(a, b).

    With ``scored``, a part of ``points``, only those points are scored, still
    against all others."""
    scored = points if scored is None else scored
    sums = distance_sums(points, vector, labels, group, point_id, scored)
    stacked = scored.select(group, point_id, F.explode(F.array(*[
        F.struct(F.lit(lab).alias("labeling"), F.col(lab).cast("long").alias("own"))
        for lab in labels])).alias("_l")).select(group, point_id, "_l.labeling", "_l.own")
    joined = sums.join(stacked, [group, "labeling", point_id])
    is_own = F.col("cluster") == F.col("own")
    per_point = joined.groupBy(group, "labeling", point_id, "own").agg(
        F.max(F.when(is_own, F.col("members"))).alias("_n_own"),
        F.max(F.when(is_own, F.col("dist_sum"))).alias("_own_sum"),
        F.min(F.when(~is_own, F.col("dist_sum") / F.col("members"))).alias("b"))
    a = F.col("_own_sum") / (F.col("_n_own") - 1)
    s = (F.when(F.col("_n_own") <= 1, F.lit(0.0))
         .when(F.col("b").isNull(), F.lit(0.0))
         .when((a == 0) & (F.col("b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - a) / F.greatest(a, F.col("b"))))
    return per_point.select(group, "labeling", point_id, F.col("own").cast("int").alias("cluster"),
                            s.alias("silhouette"))


def silhouette_summary(values: DataFrame, group: str = "_group") -> DataFrame:
    """Per (group, labeling): points, clusters and mean silhouette (null below two clusters)."""
    return (values.groupBy(group, "labeling")
            .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("cluster").alias("clusters"),
                 F.avg("silhouette").alias("_mean"))
            .withColumn("silhouette", F.when(F.col("clusters") >= 2, F.col("_mean")))
            .drop("_mean"))


def silhouette_estimate(points: DataFrame, vector: Sequence[str], label: str, per_cluster: int = 500,
                        group: str = "_group", point_id: str = "location") -> DataFrame:
    """Mean silhouettes from a sample: the work grows with the points, not with their square.

    Of every cluster, the ``per_cluster`` points with the smallest hashed ids are
    scored exactly, and the cluster means are weighted by cluster size.  Returns
    per group: points, clusters, scored (the number of sampled points),
    silhouette (null below two clusters) and standard_error, which is 0 when
    every point was scored.
    """
    sizes = points.groupBy(group, label).agg(F.count(F.lit(1)).alias("_size"))
    # A value range that holds the sample is found by counts, so no cluster is sorted in one task.
    share = F.col("_size") / (2.0 * per_cluster)
    luck = F.xxhash64(F.lit("sample"), F.col(point_id).cast("string"))
    hopeful = (points.join(F.broadcast(sizes), [group, label]).withColumn("_luck", luck)
               .where((share <= 1) | (F.pmod(F.col("_luck"), F.lit(1 << 40)) * share < float(1 << 40))))
    order = Window.partitionBy(group, label).orderBy(F.pmod(F.col("_luck"), F.lit(1 << 40)), point_id)
    chosen = materialize(hopeful.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= per_cluster).select(*points.columns))
    values = silhouette_values(points, vector, [label], group, point_id, chosen)
    strata = (values.groupBy(group, F.col("cluster").alias(label))
              .agg(F.count(F.lit(1)).alias("_m"), F.avg("silhouette").alias("_mean"), F.var_samp("silhouette").alias("_var"))
              .join(sizes, [group, label]))
    spread = F.when(F.col("_m") < F.col("_size"),
                    F.pow("_size", F.lit(2)) * (1 - F.col("_m") / F.col("_size")) * F.col("_var") / F.col("_m")).otherwise(0.0)
    total = F.sum("_size")
    several = F.count(F.lit(1)) >= 2
    return strata.groupBy(group).agg(
        total.alias("points"), F.count(F.lit(1)).alias("clusters"), F.sum("_m").alias("scored"),
        F.when(several, F.sum(F.col("_mean") * F.col("_size")) / total).alias("silhouette"),
        F.when(several, F.sqrt(F.sum(spread)) / total).alias("standard_error"))


def ranked_samples(values: DataFrame, group: str = "_group", point_id: str = "location") -> DataFrame:
    """Silhouettes ranked within each cluster: descending, ties by point id."""
    w = Window.partitionBy(group, "labeling", "cluster").orderBy(F.col("silhouette").desc(),
                                                                 F.col(point_id).asc())
    return values.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
