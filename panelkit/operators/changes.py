"""What changed between two versions of a table with a key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def differs(a: Column, b: Column, numeric: bool, tolerance: float = TOLERANCE) -> Column:
    """Whether two values differ: null equals null only, and numbers may differ by a relative rounding error."""
    if not numeric:
        return ~a.eqNullSafe(b)
    near = F.abs(a - b) <= tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return ~F.coalesce(near | (a == b), a.isNull() & b.isNull())


def keyed_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE) -> DataFrame:
    """Each key of either version with a ``change``: 'added', 'removed', 'changed' or 'same'.

    Both versions have the same columns.  Null is a key like any other.  Rows
    that repeat change nothing; of different rows with one key the greatest
    counts.  Versions are matched by one aggregation, so a key needs no join.
    """
    others = [c for c in before.columns if c not in keys]
    row = F.struct(F.lit(1).alias("_"), *others)
    stacked = before.select(*keys, row.alias("_old"), F.lit(None).alias("_new")).unionByName(
        after.select(*keys, F.lit(None).alias("_old"), row.alias("_new")))
    pairs = stacked.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    types = dict(before.dtypes)
    numeric = lambda c: types[c] in ("double", "float") or types[c].startswith("decimal")
    changed = reduce(or_, [differs(F.col(f"_old.`{c}`"), F.col(f"_new.`{c}`"), numeric(c), tolerance) for c in others], F.lit(False))
    return pairs.select(*keys, F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
                        .when(changed, "changed").otherwise("same").alias("change"))


def change_counts(changes: DataFrame) -> DataFrame:
    """One row: row_count (keys of the new version), added, removed and changed."""
    return changes.agg(F.count_if(F.col("change") != "removed").alias("row_count"),
                       *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed", "changed")])
