"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has bigint columns ``a`` and ``b``.  Every pass hangs each node's
    larger neighbours, then its smaller ones, under the smallest of them, until
    only stars are left.  The number of passes grows with the logarithm of the
    longest chain.  A pass joins links with one stored minimum per node, so no
    node's neighbours are gathered in one place and Spark can split the join at
    a node with very many of them.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top")))
        hung = materialize(both.where("b > a").join(smallest, "a").where("b <> top")
                .select(F.col("b").alias("a"), F.col("top").alias("b")).distinct())
        smallest = materialize(hung.groupBy("a").agg(F.min("b").alias("top")))
        links = materialize(hung.join(smallest, "a").where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
                            .union(smallest.select("a", F.col("top").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
