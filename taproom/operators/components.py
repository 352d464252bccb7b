"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taproom.workdirs import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reachable.

    Each round hangs the larger neighbours of a node, then the node and its smaller
    neighbours, on the smallest neighbour. The number of rounds grows with the
    logarithm of the longest chain, not with its length, so there is no cap. A node
    with many links is reduced by partial minima before the shuffle. Links with a
    null end are ignored; a link from an id to itself makes it a component.
    """
    links = links.select("a", "b").dropna()
    alone = links.where("a = b").select(F.col("a").alias("id"))
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.distinct())
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(down.union(least).distinct())
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("id")).union(alone).distinct().join(members.select("id"), "id", "left_anti")
    return members.union(roots.select("id", F.col("id").alias("component")))
