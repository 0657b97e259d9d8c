"""Connected components as iterated DataFrame aggregations.

The edge list is rewritten until every component is a star around its smallest
node. One step links each node's larger neighbours to the smallest node it
knows, the next links its smaller neighbours to it. The number of steps grows
with the logarithm of the longest chain, and the loop ends only when the edges
no longer change, so no component is ever left unfinished. Smallest neighbours
are pre-aggregated per partition, which keeps hub nodes cheap; each step is
written to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.sources.tables import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list.

    The component is its smallest node. Edges with a null end are ignored; a
    node linked only to itself is a component of its own.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    alone = ends.where("a = b").select(F.col("a").alias("u"), F.col("a").alias("v"))
    stars = ends.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = staged(stars.unionByName(alone).distinct())
    alone = stars.where("u = v")
    stars = stars.where("u <> v")
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = staged(large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(smallest.withColumnRenamed("m", "v")).distinct())
    centres = stars.select(F.col("v").alias("u"), "v").unionByName(alone).distinct()
    return (stars.unionByName(centres).groupBy("u").agg(F.min("v").alias("component"))
            .withColumnRenamed("u", "node"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component.

    ``edges`` links left nodes (e.g. staff numbers) to right nodes (e.g.
    plates). Returns ``(left, component)``; edges with a null end are ignored.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna().distinct()
    hubs = e.groupBy("r").agg(F.min("l").alias("first"))
    found = connected_components(e.join(hubs, "r"), "l", "first")
    return found.select(F.col("node").alias(left), "component")
