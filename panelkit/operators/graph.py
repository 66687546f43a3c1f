"""Similarity graph between units over one numeric attribute (the development index).

Two indices h1, h2 score 5 - g for g = round-half-even(|h1 - h2| * 100) <= 4,
else 0, in IEEE double arithmetic.  A non-zero score needs a gap of at most
0.045, so only values in the same or an adjacent 0.05-wide bucket can pair.

The graph is dense by nature, so the work is arranged around distinct values:
scores are computed once per pair of distinct values (a band join written as
an equi-join on buckets), and units are joined back to those value pairs.  No
Cartesian product is planned, and score counts over all n x n cells come from
per-value multiplicities without listing any pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import bounded_broadcast, materialize

BUCKET = 0.05
#: Cells of the n x n matrix that one task looks after, and the most tasks.
CELLS_PER_TASK = 10_000_000
MOST_TASKS = 2_000


def _score(a: F.Column, b: F.Column) -> F.Column:
    g = F.rint(F.abs(a - b) * 100.0)
    return F.when(g <= 4, (F.lit(5) - g).cast("int")).otherwise(F.lit(0))


def value_pairs(nodes: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """Ordered pairs of distinct attribute values (v1, v2) with a score above 0."""
    values = (nodes.select(F.col(attribute).alias("v")).where(F.col("v").isNotNull()).distinct()
              .withColumn("b", F.floor(F.col("v") / BUCKET).cast("long")))
    probes = values.select(F.col("v").alias("v2"),
                           F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("b"))
    pairs = values.select(F.col("v").alias("v1"), "b").join(probes, "b")
    return (pairs.select("v1", "v2", _score(F.col("v1"), F.col("v2")).alias("score"))
            .where(F.col("score") > 0))


def _node_pairs(nodes: DataFrame, pairs: DataFrame, attribute: str) -> DataFrame:
    """Nodes (src, dst) of each pair of values, dealt to more tasks the more pairs there are."""
    held = materialize(nodes.select(F.col("location").alias("src"), F.col(attribute).alias("v1")))
    n = held.count()
    spread = held.repartition(min(MOST_TASKS, n * n // CELLS_PER_TASK + 1), "src")
    others = bounded_broadcast(held.select(F.col("src").alias("dst"), F.col("v1").alias("v2")), 2_000_000, materialized=True)
    return spread.join(F.broadcast(pairs), "v1").join(others, "v2")


def similarity_scores(nodes: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """Every ordered pair of nodes (diagonal included) with a positive score."""
    return _node_pairs(nodes, value_pairs(nodes, attribute), attribute).select("src", "dst", "score")


def similarity_edges(nodes: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """One weighted edge per unordered pair of distinct nodes, src < dst."""
    # Each pair of different values is met once, in one direction.
    pairs = value_pairs(nodes, attribute).where("v1 <= v2")
    return (_node_pairs(nodes, pairs, attribute).where("v1 < v2 or src < dst")
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), F.col("score").alias("weight")))


def similarity_nodes(nodes: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """Nodes with degree and weighted degree; isolated nodes keep 0.

    Degrees follow from how many nodes share each attribute value, so no edge
    is listed.  A node's cell with itself, of the highest score, is taken off.
    """
    counts = nodes.groupBy(F.col(attribute).alias("v2")).agg(F.count(F.lit(1)).alias("c"))
    degrees = (value_pairs(nodes, attribute).join(counts, "v2").groupBy(F.col("v1").alias(attribute))
               .agg((F.sum("c") - 1).alias("degree"), (F.sum(F.col("c") * F.col("score")) - 5).alias("weighted_degree")))
    return (nodes.join(degrees, attribute, "left")
            .select("location", attribute,
                    F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"),
                    F.coalesce(F.col("weighted_degree"), F.lit(0)).cast("long").alias("weighted_degree")))


def score_counts(nodes: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """How many of the n x n ordered cells hold each score, zeros and diagonal included."""
    counts = nodes.groupBy(attribute).agg(F.count(F.lit(1)).alias("c"))
    pairs = value_pairs(nodes, attribute)
    c1 = counts.select(F.col(attribute).alias("v1"), F.col("c").alias("c1"))
    c2 = counts.select(F.col(attribute).alias("v2"), F.col("c").alias("c2"))
    positive = (pairs.join(c1, "v1").join(c2, "v2")
                .groupBy("score").agg(F.sum(F.col("c1") * F.col("c2")).alias("cells")))
    n = nodes.count()
    zero = positive.agg(
        (F.lit(n * n) - F.coalesce(F.sum("cells"), F.lit(0))).alias("cells")
    ).select(F.lit(0).alias("score"), "cells")
    return (positive.unionByName(zero).where(F.col("cells") > 0)
            .select(F.col("score").cast("int"), F.col("cells").cast("long")).orderBy("score"))


def graph_cluster_overlay(nodes: DataFrame, assignment: DataFrame,
                          attribute: str = "human_development_index") -> DataFrame:
    """Each node with its cluster in one run; -1 when the run did not assign it."""
    lookup = assignment.groupBy("location").agg(F.min("cluster").alias("_cluster"))
    return (nodes.join(lookup, "location", "left")
            .select("location", attribute,
                    F.coalesce(F.col("_cluster"), F.lit(-1)).cast("int").alias("cluster"),
                    F.col("_cluster").isNotNull().alias("is_assigned")))


def run_cohesion(nodes: DataFrame, assignments: DataFrame, attribute: str = "human_development_index") -> DataFrame:
    """How far each run's clusters follow the similarity graph: weights inside clusters, and modularity.

    Only the graph among a run's own nodes counts.  A location with several
    clusters takes the smallest, and -1 is a cluster like any other.  All
    weights follow from how many nodes of a run and cluster share each attribute
    value, so no edge is listed.  Columns: run_id, nodes, total_weight,
    inside_weight and modularity (null without edges).  A run without nodes stays.
    """
    members = (assignments.groupBy("run_id", "location").agg(F.min("cluster").alias("cluster"))
               .join(nodes.select("location", F.col(attribute).alias("v")), "location"))
    counts = materialize(members.groupBy("run_id", "cluster", "v").agg(F.count(F.lit(1)).alias("n")))
    pairs = value_pairs(nodes, attribute)
    around = lambda df, keys: (df.withColumnRenamed("v", "v2").join(pairs, "v2").groupBy(*keys, F.col("v1").alias("v"))
                               .agg(F.sum(F.col("n") * F.col("score")).alias("weight")))
    # A node meets itself with the highest score, which is no edge.
    near = around(counts.groupBy("run_id", "v").agg(F.sum("n").alias("n")), ["run_id"]).withColumnRenamed("weight", "all_weight")
    own = around(counts, ["run_id", "cluster"]).withColumnRenamed("weight", "own_weight")
    clusters = (counts.join(near, ["run_id", "v"]).join(own, ["run_id", "cluster", "v"]).groupBy("run_id", "cluster")
                .agg(F.sum("n").alias("nodes"), F.sum(F.col("n") * (F.col("all_weight") - 5)).alias("ends"),
                     F.sum(F.col("n") * (F.col("own_weight") - 5)).alias("inner_ends")))
    sums = clusters.groupBy("run_id").agg(
        F.sum("nodes").alias("nodes"), F.sum("ends").alias("ends"), F.sum("inner_ends").alias("inner_ends"),
        F.sum(F.pow(F.col("ends").cast("double"), F.lit(2))).alias("squares"))
    known = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    ends = F.when(F.col("ends") > 0, F.col("ends"))
    return assignments.select("run_id").distinct().join(sums, "run_id", "left").select(
        "run_id", known(F.col("nodes")).alias("nodes"), known(F.col("ends") / 2).alias("total_weight"),
        known(F.col("inner_ends") / 2).alias("inside_weight"),
        (F.col("inner_ends") / ends - F.col("squares") / ends / ends).alias("modularity"))
