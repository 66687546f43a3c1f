"""Feature preparation for clustering: snapshots, imputation, z-scores and PCA.

Column statistics (means, standard deviations, medians, the covariance matrix)
are computed by one distributed aggregation each and come back to the driver
as a handful of scalars; applying them is then a projection with literals, so
the feature table is never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.panel import latest_values
from panelkit.functions.stats import exact_quantiles
from panelkit.session import bounded_broadcast, materialize

# The six default clustering features, in their canonical order.
DEFAULT_FEATURES = [
    "total_cases_per_million", "total_deaths_per_million", "gdp_per_capita",
    "human_development_index", "aged_65_older", "population_density",
]
ID_COLUMNS = ["location", "iso_code", "continent"]


def z_name(feature: str) -> str:
    return f"z_{feature}"


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count)."""
    if not columns:
        return {}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("cell"))
    medians = exact_quantiles(cells.select("cell.*"), ["column"], "value", [("median", 0.5)]).collect()
    return dict.fromkeys(columns) | {row["column"]: row["median"] for row in medians}


def median_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    medians = column_medians(df, columns)
    return df.select(*[F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c)
                       if c in medians else F.col(c) for c in df.columns])


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-null values."""
    if not columns:
        return {}
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def z_expression(c: str, mean: float | None, std: float | None):
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c) - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("location",),
                raw: bool = False) -> DataFrame:
    """z-scores with the population standard deviation; constant columns give 0."""
    m = moments(df, columns)
    zs = [z_expression(c, *m[c]).alias(z_name(c)) for c in columns]
    return df.select(*keep, *([F.col(c) for c in columns] if raw else []), *zs)


def standardize_within(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with z-scores by the mean and population standard deviation of each row's group."""
    aggs = [f(c).alias(f"_{name}_{c}") for c in columns for name, f in (("m", F.avg), ("s", F.stddev_pop))]
    stats = bounded_broadcast(df.groupBy(group).agg(*aggs))
    z = lambda c: F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
    return df.join(stats, group).select(*df.columns, *[z(c).alias(z_name(c)) for c in columns])


def present_features(columns: Sequence[str], features: Sequence[str] | None) -> list[str]:
    wanted = list(DEFAULT_FEATURES if features is None else features)
    return [f for f in wanted if f in columns]


def feature_rows(panel: DataFrame, features: Sequence[str], date: dt.date | None = None) -> DataFrame:
    """Latest snapshot per unit name, or every row of one date."""
    if date is None:
        return latest_values(panel, "location", ["iso_code", "continent", *features])
    return panel.where(F.col("date") == F.lit(date)).select(*ID_COLUMNS, *features)


def prepare_features(panel: DataFrame, features: Sequence[str] | None = None,
                     date: dt.date | None = None, missing: str = "drop",
                     persist: bool = True) -> DataFrame:
    """The clustering feature table: identity columns, raw features and their z-scores."""
    if missing not in ("drop", "median"):
        raise ValueError("missing must be 'drop' or 'median'")
    feats = present_features(panel.columns, features)
    rows = feature_rows(panel, feats, date)
    if missing == "drop":
        rows = rows.dropna(subset=feats) if feats else rows
    else:
        rows = median_impute(rows, feats)
    if persist:
        rows = materialize(rows)
    out = standardize(rows, feats, keep=ID_COLUMNS, raw=True)
    return materialize(out) if persist else out


def feature_names(features_df: DataFrame) -> list[str]:
    return [c[2:] for c in features_df.columns if c.startswith("z_")]


def principal_components(features_df: DataFrame, features: Sequence[str] | None = None):
    """Eigenvalues (descending) and unit eigenvectors of the z columns' covariance.

    The p x p covariance comes from one aggregation; each component's sign is
    chosen so that its largest-magnitude loading is positive.
    """
    feats = list(features or feature_names(features_df))
    p = len(feats)
    zs = [z_name(f) for f in feats]
    aggs = [F.covar_samp(zs[i], zs[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    row = features_df.agg(*aggs).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(p):
        col = vectors[:, k]
        if col[np.argmax(np.abs(col))] < 0:
            vectors[:, k] = -col
    return feats, np.clip(values, 0.0, None), vectors


def pca_projection(features_df: DataFrame, components: int = 2) -> DataFrame:
    feats, _, vectors = principal_components(features_df)
    cols = []
    for k in range(components):
        expr = F.lit(0.0)
        if k < len(feats):
            for i, f in enumerate(feats):
                expr = expr + F.col(z_name(f)) * F.lit(float(vectors[i, k]))
        cols.append(expr.alias(f"pc{k + 1}"))
    return features_df.select("location", "iso_code", *cols)


def pca_variance(features_df: DataFrame) -> DataFrame:
    feats, values, vectors = principal_components(features_df)
    total = float(values.sum())
    rows = [(k + 1, float(values[k] / total) if total > 0 else None,
             {f: float(vectors[i, k]) for i, f in enumerate(feats)}) for k in range(len(feats))]
    schema = T.StructType([T.StructField("component", T.IntegerType()),
                           T.StructField("explained_variance_ratio", T.DoubleType()),
                           T.StructField("loadings", T.MapType(T.StringType(), T.DoubleType()))])
    return features_df.sparkSession.createDataFrame(rows, schema)
