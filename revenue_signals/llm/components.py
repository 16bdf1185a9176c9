"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    In each round every node moves to the first of its neighbours and
    itself in a random order, and on to where that one moves; links are then
    drawn between the places reached, and those within one place go. A
    component shrinks by a constant factor in each round, a star to a single
    place in the first, so later rounds are small. Links that hold a null, or
    a node with itself, join nothing.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    places, turn = None, 0
    while not edges.isEmpty():
        turn += 1

        def ranked(name: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(name, F.lit(turn)).alias("o"), F.col(name).alias("id"))

        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        first = stored(ends.groupBy("node").agg(F.min(ranked("other")).alias("near")).select("node", F.least(ranked("node"), "near")["id"].alias("via")))
        moved = stored(first.join(first.select(F.col("node").alias("via"), F.col("via").alias("place")), "via").select("node", "place"))
        if places is None:
            places = moved
        else:
            onward = moved.select(F.col("node").alias("place"), F.col("place").alias("next"))
            places = stored(places.join(onward, "place", "left").select("node", F.coalesce("next", "place").alias("place")))
        a, b = (moved.select(F.col("node").alias(x), F.col("place").alias(f"to_{x}")) for x in "ab")
        drawn = edges.join(a, "a").join(b, "b").where("to_a <> to_b")
        edges = stored(drawn.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if places is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
