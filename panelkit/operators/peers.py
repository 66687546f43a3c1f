"""Each unit beside the units most like it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.features import standardize, z_name
from panelkit.session import materialize, ship_package

LIKENESS = ("gdp_per_capita", "human_development_index", "aged_65_older", "population_density")
OUTCOMES = ("total_cases_per_million", "total_deaths_per_million")
BLOCK_UNITS = 4096


def nearest_units(points: DataFrame, vector: Sequence[str], count: int, id_col: str) -> DataFrame:
    """The ``count`` other points nearest to each point: ``id``, ``peer`` and ``rank`` from 1; ties by peer.

    Points are dealt into blocks, and every two blocks meet in one task, which
    keeps only the nearest.  Ids are unique.
    """
    ship_package(points.sparkSession)
    vector = list(vector)
    blocks = -(-points.count() // BLOCK_UNITS) or 1
    own = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("bigint")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    side = lambda i, j: points.select(F.col(id_col).alias("id"), *[F.col(c).alias(c) for c in vector], i.alias("_i"), j.alias("_j"))

    def search(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        a, b = one[vector].to_numpy(), other[vector].to_numpy()
        ids, peers = one["id"].to_numpy(dtype=object), other["id"].to_numpy(dtype=object)
        found = []
        for k in range(len(a)):
            # Equal distances may come out apart in their last digits.
            distance = np.round(np.sqrt(((b - a[k]) ** 2).sum(axis=1)), 9)
            distance[peers == ids[k]] = np.inf
            limit = np.partition(distance, count - 1)[count - 1] if len(b) > count else np.inf
            near = np.flatnonzero((distance <= limit) & np.isfinite(distance))
            # Ties at the limit are settled when all blocks are in.
            found.append(pd.DataFrame({"id": ids[k], "peer": peers[near], "distance": distance[near]}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"id": [], "peer": [], "distance": []})

    keys = ["_i", "_j"]
    near = side(own, every).groupBy(*keys).cogroup(side(every, own).groupBy(*keys)).applyInPandas(search, "id string, peer string, distance double")
    order = Window.partitionBy("id").orderBy("distance", "peer")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("id", "peer", "rank")


def peer_comparison(snapshot: DataFrame, peers: int = 5) -> DataFrame:
    """Each unit's cases and deaths beside the mean of the units most like it in wealth, development, age and density.

    ``snapshot`` has one row per unit; units without a continent or one of these
    attributes are left out.  Likeness is the distance between z-scores.  Columns:
    iso_code, location, peers (codes, nearest first), and for cases and deaths per
    million the unit's own value and the mean of its peers' known values.
    """
    units = materialize(snapshot.where("continent is not null").dropna(subset=list(LIKENESS)))
    points = materialize(standardize(units, LIKENESS, keep=("iso_code",)))
    near = nearest_units(points, [z_name(c) for c in LIKENESS], peers, "iso_code")
    values = units.select(F.col("iso_code").alias("peer"), *OUTCOMES)
    # A unit has few peers, so its list is short.
    means = near.join(values, "peer").groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "peer"))), lambda x: x["peer"]).alias("peers"),
        *[F.avg(c).alias(c.replace("total", "peer", 1)) for c in OUTCOMES])
    columns = [x for c in OUTCOMES for x in (F.col(c), F.col(c.replace("total", "peer", 1)))]
    return units.join(means, F.col("iso_code") == F.col("id"), "left").select(
        "iso_code", "location", F.coalesce("peers", F.array().cast("array<string>")).alias("peers"), *columns)
