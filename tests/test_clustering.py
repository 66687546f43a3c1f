import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelkit.operators import features as feat
from panelkit.operators import profiles as prof
from panelkit.operators import silhouette as sil

F4 = [(0, 0.0, 0.0, 0), (1, 0.0, 1.0, 0), (2, 1.0, 0.0, 0), (3, 5.0, 5.0, 1), (4, 5.0, 6.0, 1),
      (5, 6.0, 5.0, 1), (6, 20.0, 0.0, 2)]


def f4_frame(spark):
    rows = [(f"p{i}", "X", None, x, y, x, y, c) for i, x, y, c in F4]
    return spark.createDataFrame(
        rows, "location string, iso_code string, continent string, x double, y double, "
              "z_x double, z_y double, cluster int")


def brute_silhouette(points, labels):
    pts = np.array(points)
    lab = np.array(labels)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(2))
    out = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return np.array(out)


def test_silhouette_matches_fixture(spark):
    df = f4_frame(spark).withColumn("_group", F.lit(0))
    values = sil.silhouette_values(df, ["z_x", "z_y"], ["cluster"])
    got = {r["location"]: r["silhouette"] for r in values.collect()}
    expected = [0.867792, 0.824933, 0.824933, 0.849074, 0.836083, 0.836083, 0.0]
    for i, e in enumerate(expected):
        assert got[f"p{i}"] == pytest.approx(e, abs=1e-6)
    mean = sil.silhouette_summary(values).first()["silhouette"]
    assert mean == pytest.approx(0.719843, abs=1e-6)


def test_silhouette_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sil, "BLOCK_POINTS", 16)
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3))
    labels = rng.integers(0, 4, size=60)
    rows = [(0, f"q{i:02d}", *map(float, p), int(l)) for i, (p, l) in enumerate(zip(pts, labels))]
    df = spark.createDataFrame(rows, "_group int, location string, a double, b double, c double, lab int")
    got = {r["location"]: r["silhouette"] for r in sil.silhouette_values(df, ["a", "b", "c"], ["lab"]).collect()}
    brute = brute_silhouette(pts, labels)
    for i in range(60):
        assert got[f"q{i:02d}"] == pytest.approx(brute[i], abs=1e-9)


def test_standardize_population_std(spark):
    df = f4_frame(spark)
    m = feat.moments(df, ["x", "y"])
    assert m["x"][0] == pytest.approx(5.285714, rel=1e-6)
    assert m["x"][1] == pytest.approx(6.452337, rel=1e-6)
    assert m["y"][1] == pytest.approx(2.555506, rel=1e-6)
    z = feat.standardize(df, ["x", "y"]).agg(F.avg("z_x"), F.stddev_pop("z_x")).first()
    assert z[0] == pytest.approx(0, abs=1e-12) and z[1] == pytest.approx(1)


def test_constant_column_gives_zero(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", None)], "location string, x double")
    got = {r["location"]: r["z_x"] for r in feat.standardize(df, ["x"]).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": None}


def test_median_impute_uses_exact_median(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 4.0), ("d", 10.0), ("e", None)],
                               "location string, x double")
    got = {r["location"]: r["x"] for r in feat.median_impute(df, ["x"]).collect()}
    assert got["e"] == 3.0 and got["a"] == 1.0


def brute_dbscan(points, names, eps, min_samples):
    pts = np.array(points)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(2))
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(len(pts), dtype=int)
    c = 0
    for i in range(len(pts)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.flatnonzero(near[j] & core):
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    firsts = {}
    for i in range(len(pts)):
        if core[i]:
            firsts[comp[i]] = min(firsts.get(comp[i], names[i]), names[i])
    order = {cc: n for n, cc in enumerate(sorted(firsts, key=firsts.get))}
    labels = {}
    for i in range(len(pts)):
        if core[i]:
            labels[names[i]] = order[comp[i]]
        else:
            linked = [order[comp[k]] for k in np.flatnonzero(near[i] & core)]
            labels[names[i]] = min(linked) if linked else -1
    return labels, {names[i]: bool(core[i]) for i in range(len(pts))}


def test_pca_explained_variance(spark):
    df = feat.standardize(f4_frame(spark), ["x", "y"], keep=("location", "iso_code"), raw=True)
    ratios = [r["explained_variance_ratio"] for r in feat.pca_variance(df).orderBy("component").collect()]
    assert ratios == pytest.approx([0.521041, 0.478959], abs=1e-6)
    proj = feat.pca_projection(df).agg(F.avg("pc1"), F.avg("pc2")).first()
    assert proj[0] == pytest.approx(0, abs=1e-12) and proj[1] == pytest.approx(0, abs=1e-12)


def test_distinctive_feature_ratios(spark):
    df = f4_frame(spark).withColumn("run_id", F.lit(1).cast("long"))
    ratios = {(r["cluster"], r["feature"]): r["ratio"]
              for r in prof.feature_ratios(df, ["x", "y"]).collect()}
    assert ratios[(0, "x")] == pytest.approx(0.063063, abs=1e-6)
    assert ratios[(1, "y")] == pytest.approx(2.196078, abs=1e-6)
    assert ratios[(2, "y")] == pytest.approx(0.0)
    sides = {(r["cluster"], r["side"], r["feature"]) for r in prof.distinctive_features(df, ["x", "y"]).collect()}
    assert sides == {(0, "low", "x"), (0, "low", "y"), (1, "high", "y"), (2, "high", "x"), (2, "low", "y")}


LABEL_CASES = [
    (["gdp_per_capita", "total_deaths_per_million", "aged_65_older"], [],
     "developed, heavy health impact, ageing population (3 units)"),
    ([], ["human_development_index", "total_deaths_per_million"], "developing, light health impact (3 units)"),
    (["gdp_per_capita"], ["human_development_index"], "high gdp_per_capita, low human_development_index (3 units)"),
    ([], ["total_cases_per_million"], "low total_cases_per_million (3 units)"),
    ([], [], "average cluster (3 units)"),
]


@pytest.mark.parametrize("high,low,label", LABEL_CASES)
def test_label_rules(spark, monkeypatch, high, low, label):
    ranked = [(0, "high", i + 1, f, 2.0) for i, f in enumerate(high)] + \
             [(0, "low", i + 1, f, 0.1) for i, f in enumerate(low)]
    fake = spark.createDataFrame(ranked, "cluster int, side string, rank int, feature string, ratio double") \
        .withColumn("run_id", F.lit(1).cast("long"))
    monkeypatch.setattr(prof, "distinctive_features", lambda *a, **k: fake)
    members = spark.createDataFrame([(1, 0, "a"), (1, 0, "b"), (1, 0, "c")],
                                    "run_id long, cluster int, location string")
    got = prof.cluster_labels(members).first()["label"]
    assert got == label


def blobs(spark, seed=11, size=25):
    """Four groups of points around the corners of a square."""
    rng = np.random.default_rng(seed)
    pts = np.vstack([c + rng.normal(scale=0.8, size=(size, 2)) for c in np.array([[0, 0], [6, 0], [0, 6], [6, 6]])])
    rows = [(f"b{i:03d}", "X", None, float(x), float(y), float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return pts, spark.createDataFrame(rows, "location string, iso_code string, continent string, x double, y double, z_x double, z_y double")


def test_sampled_silhouettes_lie_near_the_exact_ones(spark):
    pts, df = blobs(spark, size=400)
    near = lambda *c: F.pow(F.col("x") - c[0], 2) + F.pow(F.col("y") - c[1], 2)
    points = df.withColumn("_group", F.lit(0)).withColumn("c", F.when(near(0, 0) < 9, 0).when(near(6, 0) < 9, 1).otherwise(2))
    exact = sil.silhouette_summary(sil.silhouette_values(points, ["x", "y"], ["c"])).first()["silhouette"]
    got = sil.silhouette_estimate(points, ["x", "y"], "c", 100).first()
    assert (got["points"], got["clusters"], got["scored"]) == (1600, 3, 300)
    assert 0 < got["standard_error"] < 0.03 and abs(got["silhouette"] - exact) < 4 * got["standard_error"]
    whole = sil.silhouette_estimate(points, ["x", "y"], "c", 5000).first()
    assert whole["silhouette"] == pytest.approx(exact) and (whole["scored"], whole["standard_error"]) == (1600, 0)


def test_components_of_long_chains_and_stars(spark):
    from panelkit.operators.components import connected_components
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}


def test_report_shows_the_same_clusters_everywhere(spark, odd, tmp_path):
    from panelkit.plans.report import METHODS, clustering_report_job
    got = clustering_report_job(spark, odd, str(tmp_path / "report")).collect()
    table = lambda name: spark.read.parquet(str(tmp_path / "report" / name))
    assert len(got) == table("features").count()
    assert all(r[m] is not None for r in got for m in METHODS)
    count = lambda m: len({r[m] for r in got} - {-1})
    compared = {r["method"]: r["n_clusters"] for r in table("comparison").collect()}
    assert compared["kmeans"] == count("kmeans_auto") and compared["dbscan"] == count("dbscan")
    saved = {(r["method"], r["location"]): r["cluster"] for r in table("map").collect()}
    assert saved == {(m, r["location"]): r[m] for m in METHODS for r in got}
    sizes = {(r["method"], r["cluster"]): r["size"] for r in table("profiles").collect()}
    assert all(sizes[m, c] == sum(r[m] == c for r in got) for m, c in sizes)
    curve = [r["inertia"] for r in table("elbow_curve").orderBy("k").collect()]
    assert curve == sorted(curve, reverse=True)


def test_silhouettes_of_many_blocks_equal_brute_force(spark, monkeypatch):
    from panelkit.operators import silhouette

    monkeypatch.setattr(silhouette, "BLOCK_POINTS", 40)
    rng = np.random.default_rng(8)
    points, labels = rng.normal(size=(300, 2)), rng.integers(0, 3, 300)
    rows = [(0, f"p{i}", float(x), float(y), int(c)) for i, ((x, y), c) in enumerate(zip(points, labels))]
    df = spark.createDataFrame(rows, "_group int, location string, x double, y double, c int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r["location"]: r["silhouette"] for r in silhouette.silhouette_values(df, ["x", "y"], ["c"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert np.allclose([got[f"p{i}"] for i in range(300)], brute_silhouette(points, labels))
