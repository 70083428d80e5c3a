"""Connected components of an undirected graph, by contracting its edges."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node that the edges (a, b) lead to, for every node that has an edge. Nodes are longs.

    In each round every node moves to the first of itself and its neighbours,
    and edges follow their ends until none is left. Every other round goes by
    another order of the nodes, so that a chain shrinks by a share of its
    length whatever its numbering. Then the moves are followed from the last
    round back to the first.

    Nodes take many times less room in files than in memory. Spark sees the
    files only and would gather millions of nodes in its driver to broadcast
    them, so joins are told to merge; those with the result should be told too.
    """
    pairs = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a <> b")
    left = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    orders, moves = random.Random(1), []
    while not moves or not left.isEmpty():
        order = F.lit(orders.getrandbits(63) if len(moves) % 2 else 0)
        first = F.least(F.col("a").bitwiseXOR(order), F.min(F.col("b").bitwiseXOR(order)))
        move = stored(left.groupBy("a").agg(first.bitwiseXOR(order).alias("to")))
        moves.append(move)
        half = left.join(move.hint("merge"), "a").select(F.col("to").alias("b"), F.col("b").alias("a"))
        left = stored(half.join(move.hint("merge"), "a").select(F.col("to").alias("a"), "b").where("a <> b").distinct())
    ends = moves.pop()
    while moves:
        later = ends.select(F.col("a").alias("to"), F.col("to").alias("end"))
        ends = stored(moves.pop().join(later.hint("merge"), "to", "left").select("a", F.coalesce("end", "to").alias("to")))
    least = ends.groupBy("to").agg(F.min("a").alias("component"))
    return stored(ends.join(least.hint("merge"), "to").select(F.col("a").alias("node"), "component"))
