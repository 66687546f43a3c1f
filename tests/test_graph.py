import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import graph
from panelkit.operators.panel import first_attribute
from tests.panel_fixture import typed_panel


def brute_scores(values):
    out = {}
    for a, ha in values.items():
        for b, hb in values.items():
            g = np.rint(abs(ha - hb) * 100.0)
            out[(a, b)] = int(5 - g) if g <= 4 else 0
    return out


def test_fixture_graph(spark):
    nodes = first_attribute(typed_panel(spark))
    assert sorted(r["location"] for r in nodes.collect()) == ["Alda", "Brin", "Cora", "Dune"]
    edges = {(r["src"], r["dst"]): r["weight"] for r in graph.similarity_edges(nodes).collect()}
    assert edges == {("Alda", "Brin"): 5, ("Alda", "Cora"): 3, ("Brin", "Cora"): 3, ("Cora", "Dune"): 1}
    counts = {r["score"]: r["cells"] for r in graph.score_counts(nodes).collect()}
    assert counts == {0: 4, 1: 2, 3: 4, 5: 6}
    degrees = {r["location"]: (r["degree"], r["weighted_degree"])
               for r in graph.similarity_nodes(nodes).collect()}
    assert degrees["Dune"] == (1, 1) and degrees["Cora"] == (3, 7)


def test_boundary_gaps_follow_double_arithmetic(spark):
    nodes = spark.createDataFrame([("a", 0.500), ("b", 0.455), ("c", 0.545), ("d", 0.900), ("e", 0.895)],
                                  "location string, human_development_index double")
    scores = {(r["src"], r["dst"]): r["score"] for r in graph.similarity_scores(nodes).collect()}
    assert scores.get(("a", "b")) == 1
    assert ("a", "c") not in scores
    assert scores.get(("d", "e")) == 4


def test_scores_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    values = {f"u{i:03d}": float(np.round(rng.uniform(0.3, 0.95), 3)) for i in range(120)}
    values["dup"] = values["u000"]  # a repeated index value
    nodes = spark.createDataFrame(list(values.items()), "location string, human_development_index double")
    expected = {k: v for k, v in brute_scores(values).items() if v > 0}
    got = {(r["src"], r["dst"]): r["score"] for r in graph.similarity_scores(nodes).collect()}
    assert got == expected
    counts = {r["score"]: r["cells"] for r in graph.score_counts(nodes).collect()}
    brute = {}
    for v in brute_scores(values).values():
        brute[v] = brute.get(v, 0) + 1
    assert counts == brute and sum(counts.values()) == len(values) ** 2


def test_no_cartesian_product(spark):
    nodes = spark.createDataFrame([("a", 0.5), ("b", 0.51)], "location string, human_development_index double")
    plan = graph.similarity_edges(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_overlay_marks_unassigned(spark):
    nodes = spark.createDataFrame([("a", 0.5), ("b", 0.6), ("c", 0.7)],
                                  "location string, human_development_index double")
    runs = spark.createDataFrame([("a", 2), ("a", 1), ("b", -1)], "location string, cluster int")
    got = {r["location"]: (r["cluster"], r["is_assigned"])
           for r in graph.graph_cluster_overlay(nodes, runs).collect()}
    assert got == {"a": (1, True), "b": (-1, True), "c": (-1, False)}
