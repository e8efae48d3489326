"""Connected components of ids linked in pairs or through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import cut_lineage


def component_roots(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``: the smallest id
    that it is linked to, directly or through others.

    Every id points to a smaller one of its component. Each round hooks ids,
    and what they point to, to the smallest pointer seen across an edge, then
    skips a step on the way (the FastSV scheme). Paths shrink by half at least,
    so the rounds grow with the logarithm of the longest chain, and the loop
    ends by itself when nothing moves. All steps are joins with one row per id
    and minima, which combine before the shuffle, so an id with very many links
    is no obstacle.
    """
    pairs = edges.select("a", "b").filter("a is not null and b is not null")
    both = cut_lineage(pairs.union(pairs.select("b", "a")).distinct())
    state = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")).select(F.col("a").alias("id"), "up", F.col("up").alias("top")))
    while True:
        here = state.select(F.col("id").alias("a"), F.col("up").alias("a_up"))
        there = state.select(F.col("id").alias("b"), F.col("top").alias("b_top"))
        across = both.join(there, "b").groupBy("a").agg(F.min("b_top").alias("seen")).join(here, "a")
        moves = (
            state.select("id", F.least("up", "top").alias("up"))
            .union(across.select("a", "seen"))
            .union(across.select("a_up", "seen"))
            .groupBy("id")
            .agg(F.min("up").alias("up"))
        )
        moves = cut_lineage(moves)
        above = moves.select(F.col("id").alias("up"), F.col("up").alias("top"))
        old = state.select("id", F.col("up").alias("old_up"), F.col("top").alias("old_top"))
        after = cut_lineage(moves.join(above, "up").join(old, "id"))
        state = after.select("id", "up", "top")
        if after.filter("up != old_up or top != old_top").isEmpty():
            return state.select("id", F.col("top").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id of ``links(id, key)`` with the smallest id reachable
    through shared keys. Returns ``(id, component)``.

    Each id is linked to the smallest id of each of its keys, so a key that
    very many ids share adds one edge per id, not one per pair.
    """
    edges = links.select("id", "key").distinct()
    smallest = edges.groupBy("key").agg(F.min("id").alias("b"))
    return component_roots(edges.join(smallest, "key").select(F.col("id").alias("a"), "b"))
