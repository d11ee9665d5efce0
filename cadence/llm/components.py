"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.llm.storage import saved


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the least node it is connected to.

    Alternates two steps until nothing changes: every node passes its least
    neighbour to its larger neighbours, then to its smaller ones. This turns
    each component into a star in about log(nodes) rounds, and only minima
    are gathered per node, so a hub with very many neighbours is no hot spot.
    Self-loops and nulls are ignored.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = _least_neighbours(both).select("high", F.least("high", "least").alias("least"))
        wide = (
            both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        wide = wide.where("high <> low").distinct()
        small = wide.join(_least_neighbours(wide), "high")
        edges = saved(
            small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(small.select("high", F.col("least").alias("low")))
            .where("high <> low")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
        mark = now
