"""Properties on the test tables: plan shapes, approximate answers within their bounds,
k-means laws and PCA against a dense eigen-decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import distribution as dist
from panelkit.operators import features as feat
from panelkit.plans import cluster_jobs as cj
from panelkit.plans import panel_jobs as pj
from panelkit.plans import stats_jobs as sj
from panelkit.sources.panel import read_panel


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_and_stats_plans_stay_in_the_jvm(spark, sf001):
    for df in (sj.quantile_bands_job(spark, sf001), sj.weekly_total_comparison_job(spark, sf001),
               pj.latest_snapshot_job(spark, sf001), pj.entity_directory_job(spark, sf001)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_date_filters_reach_the_scan(spark, sf001):
    df = read_panel(spark, sf001, dates=["2021-03-07"]).select("iso_code", "total_cases")
    text = plan_text(df)
    assert "PushedFilters: [In(date" in text or "PushedFilters: [IsNotNull(date), EqualTo(date" in text
    assert "ReadSchema: struct<iso_code:string,date:date,total_cases:double>" in text


def test_approximate_bands_within_rank_tolerance(spark, sf001):
    panel = read_panel(spark, sf001)
    values = dist.band_values(panel)
    approx = {r["date"]: r for r in dist.quantile_bands(values, 0.9, approx=True).collect()}
    exact = {r["date"]: r for r in dist.quantile_bands(values, 0.9).collect()}
    per_date = {}
    for r in values.collect():
        per_date.setdefault(r["date"], []).append(r["value"])
    assert approx.keys() == exact.keys()
    for d, xs in per_date.items():
        xs = sorted(xs)
        n = len(xs)
        assert approx[d]["mean"] == pytest.approx(exact[d]["mean"])
        for name, p in (("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("pq", 0.9)):
            target = 1 + (n - 1) * p
            ok = [i + 1 for i, x in enumerate(xs) if x == approx[d][name]]
            # a fractional target rank can be farther than 0.01 n from every
            # whole rank on small dates, so one rank step is always allowed
            assert ok and min(abs(i - target) for i in ok) <= max(0.01 * n, 1.0) + 1e-9, (d, name)


def test_reporters_exact_for_small_dates(spark, sf001):
    got = {r["date"]: r["reporters"] for r in sj.distinct_reporters_approx_job(spark, sf001).collect()}
    rows = (read_panel(spark, sf001).where(F.col("continent").isNotNull() & (F.col("new_cases") > 0)
                                           & F.col("date").isNotNull())
            .groupBy("date").agg(F.count_distinct("iso_code").alias("n")).collect())
    for r in rows:
        if r["n"] <= 100:
            assert got[r["date"]] == r["n"]
        else:
            assert abs(got[r["date"]] - r["n"]) <= 0.05 * r["n"]


def test_kmeans_laws_on_the_panel(spark, sf001):
    features = cj.prepare_features_job(spark, sf001)
    zs = [feat.z_name(f) for f in feat.feature_names(features)]
    pts = {r["location"]: np.array([r[z] for z in zs]) for r in features.collect()}
    labels = {r["location"]: r["cluster"] for r in cj.kmeans_fixed_job(spark, sf001, k=4).collect()}
    names = sorted(pts)
    x = np.array([pts[n] for n in names])
    lab = np.array([labels[n] for n in names])
    distinct = len({tuple(v) for v in x})
    assert len(set(lab)) == min(4, distinct)
    means = np.array([x[lab == c].mean(0) for c in sorted(set(lab))])
    d = ((x[:, None, :] - means[None]) ** 2).sum(2)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(1) + 1e-9)


def test_pca_matches_dense_eigenvectors(spark, sf001):
    features = cj.prepare_features_job(spark, sf001)
    zs = [feat.z_name(f) for f in feat.feature_names(features)]
    x = np.array([[r[z] for z in zs] for r in features.collect()])
    values, _ = np.linalg.eigh(np.cov(x, rowvar=False))
    expected = sorted(values / values.sum(), reverse=True)
    got = [r["explained_variance_ratio"] for r in feat.pca_variance(features).orderBy("component").collect()]
    assert got == pytest.approx(expected, abs=1e-9)
    assert all(a >= b - 1e-12 for a, b in zip(got, got[1:]))


def test_gaussian_mixture_probabilities(spark, sf001):
    rows = cj.gaussian_mixture_job(spark, sf001, k=3).collect()
    for r in rows:
        assert len(r["probability"]) == 3
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-6)
        assert all(0 <= p <= 1 for p in r["probability"])
        assert r["probability"][r["cluster"]] == max(r["probability"])
    firsts = {}
    for r in rows:
        firsts[r["cluster"]] = min(firsts.get(r["cluster"], r["location"]), r["location"])
    assert [firsts[c] for c in sorted(firsts)] == sorted(firsts.values())
