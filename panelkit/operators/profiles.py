"""Interpretation of a cluster assignment: centroids, distinctive features,
headline statistics, representatives, rule-based labels and full profiles.

Every operator takes an *assigned* table: feature rows (raw and z columns)
with a ``run_id`` and an integer ``cluster``, so one job can profile many
saved runs at once.  Aggregates group by (run_id, cluster); overall means
group by run_id only and are joined back as a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.features import DEFAULT_FEATURES, z_name
from panelkit.session import bounded_broadcast, materialize

HEADLINE_FEATURES = ["total_cases_per_million", "total_deaths_per_million", "gdp_per_capita",
                     "human_development_index"]
HIGH_RATIO = 1.3
LOW_RATIO = 0.7


def assign(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Feature rows joined on exact location to each run's rows; smallest cluster wins."""
    per_location = (assignments.groupBy("run_id", "location")
                    .agg(F.min("cluster").alias("cluster")))
    return features.join(per_location, "location")


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("run_id", "cluster").agg(F.count(F.lit(1)).alias("size"))


def _long(assigned: DataFrame, columns: Sequence[str], value_of) -> DataFrame:
    return assigned.select("run_id", "cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), value_of(c).alias("value"))
        for i, c in enumerate(columns)])).alias("_f")).select(
        "run_id", "cluster", "_f.feature", "_f.position", "_f.value")


def cluster_centroids(assigned: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Mean z-score of each feature in each cluster."""
    long = _long(assigned, features, lambda c: F.col(z_name(c)))
    return (long.groupBy("run_id", "cluster", "feature", "position")
            .agg(F.avg("value").alias("mean_z")))


def feature_ratios(assigned: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Cluster mean, overall mean and their ratio for each raw feature."""
    long = _long(assigned, features, lambda c: F.col(c))
    cluster_means = (long.groupBy("run_id", "cluster", "feature", "position")
                     .agg(F.avg("value").alias("cluster_mean")))
    global_means = bounded_broadcast(long.groupBy("run_id", "feature")
                                     .agg(F.avg("value").alias("global_mean")))
    ratio = F.when(F.col("global_mean") != 0, F.col("cluster_mean") / F.col("global_mean"))
    return (cluster_means.join(global_means, ["run_id", "feature"])
            .withColumn("ratio", ratio))


def distinctive_features(assigned: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                         top: int | None = 3, ratios: DataFrame | None = None) -> DataFrame:
    """High (ratio > 1.3) and low (< 0.7) features per cluster, ranked by |ratio - 1|.

    ``ratios`` may pass an already computed ``feature_ratios`` table."""
    if ratios is None:
        ratios = feature_ratios(assigned, features)
    ratios = ratios.where(F.col("feature").isin(list(features)))
    side = (F.when(F.col("ratio") > HIGH_RATIO, F.lit("high"))
            .when(F.col("ratio") < LOW_RATIO, F.lit("low")))
    sided = ratios.withColumn("side", side).where(F.col("side").isNotNull())
    w = Window.partitionBy("run_id", "cluster", "side").orderBy(
        F.abs(F.col("ratio") - 1).desc(), F.col("position").asc())
    ranked = sided.withColumn("rank", F.row_number().over(w).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("run_id", "cluster", "side", "rank", "feature", "ratio")


def cluster_key_stats(assigned: DataFrame, features: Sequence[str] = HEADLINE_FEATURES,
                      ratios: DataFrame | None = None) -> DataFrame:
    present = [f for f in features if f in assigned.columns]
    if ratios is None:
        ratios = feature_ratios(assigned, present)
    return ratios.where(F.col("feature").isin(present)).select(
        "run_id", "cluster", "feature", "cluster_mean", "global_mean", "ratio")


def cluster_representatives(assigned: DataFrame, top: int = 5) -> DataFrame:
    """The first members of each cluster by location (code-point order)."""
    w = Window.partitionBy("run_id", "cluster").orderBy(F.col("location").asc())
    return (assigned.select("run_id", "cluster", "location")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("run_id", "cluster", "rank", "location"))


def cluster_map(assigned: DataFrame) -> DataFrame:
    return assigned.select("run_id", "iso_code", "location", "cluster")


def display_names(catalog: DataFrame | None) -> dict[str, str]:
    """Indicator display names from the catalog (a small fixed metadata table)."""
    if catalog is None:
        return {}
    return {r["indicator"]: r["display_name"]
            for r in catalog.select("indicator", "display_name").distinct().collect()}


def _ranked_list(side: str) -> F.Column:
    """Features of one side in rank order (at most one per feature, so bounded)."""
    pick = F.when(F.col("side") == side, F.struct(F.col("rank"), F.col("feature")))
    return F.transform(F.array_sort(F.collect_list(pick)), lambda s: s["feature"])


def cluster_labels(assigned: DataFrame, catalog: DataFrame | None = None,
                   features: Sequence[str] = DEFAULT_FEATURES,
                   ratios: DataFrame | None = None) -> DataFrame:
    """A readable description of each cluster from its high and low features and size.

    Rules, applied in this order to the full ranked lists:
    'developed' / 'developing' (GDP, HDI), 'heavy' / 'light health impact'
    (deaths per million), 'high spread' (cases per million), 'ageing population',
    'dense', 'good' / 'poor coverage' (fully vaccinated per hundred).  When no
    rule fires, the first two high and two low features are named instead.
    """
    lists = (distinctive_features(assigned, features, top=None, ratios=ratios)
             .groupBy("run_id", "cluster")
             .agg(_ranked_list("high").alias("high"), _ranked_list("low").alias("low")))
    sizes = cluster_sizes(assigned)
    labelled = sizes.join(lists, ["run_id", "cluster"], "left").select(
        "run_id", "cluster", "size",
        F.coalesce(F.col("high"), F.array().cast("array<string>")).alias("high"),
        F.coalesce(F.col("low"), F.array().cast("array<string>")).alias("low"))

    def has(side, *names):
        return F.arrays_overlap(F.col(side), F.array(*[F.lit(n) for n in names]))

    wealth = ("gdp_per_capita", "human_development_index")
    deaths = ("total_deaths_per_million", "new_deaths_per_million")
    cases = ("total_cases_per_million", "new_cases_per_million")
    coverage = ("people_fully_vaccinated_per_hundred",)
    phrases = F.array(
        F.when(has("high", *wealth) & ~has("low", *wealth), F.lit("developed"))
         .when(has("low", *wealth) & ~has("high", *wealth), F.lit("developing")),
        F.when(has("high", *deaths), F.lit("heavy health impact"))
         .when(has("low", *deaths), F.lit("light health impact")),
        F.when(has("high", *cases), F.lit("high spread")),
        F.when(has("high", "aged_65_older"), F.lit("ageing population")),
        F.when(has("high", "population_density"), F.lit("dense")),
        F.when(has("high", *coverage), F.lit("good coverage"))
         .when(has("low", *coverage), F.lit("poor coverage")))
    fired = F.filter(phrases, lambda p: p.isNotNull())
    names = display_names(catalog)
    name_map = (F.create_map(*[F.lit(v) for kv in sorted(names.items()) for v in kv])
                if names else F.lit(None).cast("map<string,string>"))

    def display(x):
        return F.coalesce(F.try_element_at(name_map, x), x)

    fallback = F.concat(
        F.transform(F.slice(F.col("high"), 1, 2), lambda x: F.concat(F.lit("high "), display(x))),
        F.transform(F.slice(F.col("low"), 1, 2), lambda x: F.concat(F.lit("low "), display(x))))
    size_text = F.format_string(" (%d units)", F.col("size"))
    label = (F.when(F.size(fired) > 0, F.concat(F.array_join(fired, ", "), size_text))
             .when(F.size(fallback) > 0, F.concat(F.array_join(fallback, ", "), size_text))
             .otherwise(F.concat(F.lit("average cluster"), size_text)))
    return labelled.select("run_id", "cluster", label.alias("label"))


def cluster_profiles(assigned: DataFrame, catalog: DataFrame | None = None,
                     features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """One record per (run, cluster): size, label, members, distinctive features,
    headline statistics and centroid.  Every collected list has a fixed bound
    (five members, three features per side, one entry per feature)."""
    keys = ["run_id", "cluster"]
    assigned = materialize(assigned)
    wanted = list(dict.fromkeys([*features, *[f for f in HEADLINE_FEATURES if f in assigned.columns]]))
    ratios = materialize(feature_ratios(assigned, wanted))
    sizes = cluster_sizes(assigned)
    labels = cluster_labels(assigned, catalog, features, ratios=ratios)
    members = (cluster_representatives(assigned).groupBy(*keys)
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "location"))),
                                lambda s: s["location"]).alias("members")))
    top = distinctive_features(assigned, features, ratios=ratios)
    sides = top.groupBy(*keys).agg(_ranked_list("high").alias("distinctive_high"),
                                   _ranked_list("low").alias("distinctive_low"))
    stats = (cluster_key_stats(assigned, ratios=ratios).groupBy(*keys)
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "feature", F.struct("cluster_mean", "global_mean", "ratio")))).alias("key_stats")))
    centroid = (cluster_centroids(assigned, features).groupBy(*keys)
                .agg(F.map_from_entries(F.collect_list(F.struct("feature", "mean_z"))).alias("centroid")))
    empty = F.array().cast("array<string>")
    return (sizes.join(labels, keys).join(members, keys, "left").join(sides, keys, "left")
            .join(stats, keys, "left").join(centroid, keys, "left")
            .select("run_id", F.col("cluster").cast("int"), F.col("size").cast("long"), "label",
                    F.coalesce("members", empty).alias("members"),
                    F.coalesce("distinctive_high", empty).alias("distinctive_high"),
                    F.coalesce("distinctive_low", empty).alias("distinctive_low"),
                    "key_stats", "centroid")
            .orderBy("run_id", "cluster"))


def run_agreement(assignments: DataFrame) -> DataFrame:
    """How far any two runs group the same units together: the adjusted Rand index of their shared units.

    A unit with several clusters in a run takes the smallest, and -1 is a cluster
    like any other.  Pairs of units follow from cluster sizes, so none is listed.
    Columns: run_a, run_b (the greater), units, together_a, together_b,
    together_both (pairs of units that share a cluster) and agreement.  Runs that
    share fewer than two units are left out.
    """
    members = materialize(assignments.groupBy("run_id", "iso_code").agg(F.min("cluster").alias("cluster")))
    side = lambda name: members.select(F.col("run_id").alias(f"run_{name}"), "iso_code", F.col("cluster").alias(name))
    cells = side("a").join(side("b"), "iso_code").where("run_a < run_b").groupBy("run_a", "run_b", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    cells = materialize(cells)
    pairs = lambda: F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("bigint")
    runs = ["run_a", "run_b"]
    within = lambda name: (cells.groupBy(*runs, name).agg(F.sum("n").alias("n")).groupBy(*runs).agg(pairs().alias(f"together_{name}")))
    table = (cells.groupBy(*runs).agg(F.sum("n").alias("units"), pairs().alias("together_both"))
             .join(within("a"), runs).join(within("b"), runs).where("units > 1"))
    a, b = F.col("together_a").cast("double"), F.col("together_b").cast("double")
    expected = a * b / (F.col("units") * (F.col("units") - 1) / 2)
    spread = (a + b) / 2 - expected
    return table.select(*runs, "units", "together_a", "together_b", "together_both",
                        F.when(spread == 0, F.lit(1.0)).otherwise((F.col("together_both") - expected) / F.nullif(spread, F.lit(0.0))).alias("agreement"))
