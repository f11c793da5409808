"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.session import stored


def components(links: DataFrame) -> DataFrame:
    """``a, b`` links (undirected, any order) -> ``node, component``, its smallest node.

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest
    node it knows, until nothing changes. Passes grow with the logarithm of a chain's length,
    and no node's links meet in one task: minima are partly aggregated, and the joins behind
    them can be split. Every pass is written out, so that plans stay short.
    """
    edges, before = links.where("a <> b").select("a", "b").distinct(), None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        joined = outer.join(least, "u")
        edges = stored(joined.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .union(least.select("u", "m")).distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state


def connected_ids(links: DataFrame) -> DataFrame:
    """``links(name, team_id)`` -> ``team_id, group_id, group_size``.

    Ids that share a name belong together; ``group_id`` is the smallest id (string order) of
    the component. Each id is linked to its name's smallest id, not to every other one.
    """
    edges = links.where(F.col("name").isNotNull() & F.col("team_id").isNotNull()) \
        .select("name", "team_id").distinct()
    hubs = edges.groupBy("name").agg(F.min("team_id").alias("b"))
    found = components(edges.join(hubs, "name").select(F.col("team_id").alias("a"), "b"))
    labels = edges.select("team_id").distinct().join(
        found.withColumnRenamed("node", "team_id"), "team_id", "left").select(
        "team_id", F.coalesce("component", "team_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("team_id", "group_id", "group_size")
