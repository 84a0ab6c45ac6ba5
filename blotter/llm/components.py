"""Connected components of a link table, without gathering links or components in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in the columns ``a`` and ``b`` of ``links``.

    In each round every node moves to the one among itself and its neighbours that comes
    first in a random order, and links follow their ends. Links shrink by a constant
    factor a round on average, also along chains and around hubs. Each round is saved,
    so a lost executor costs no more than the current one.
    """
    edges = checkpointed(links.select("a", "b").where("a <> b").distinct())
    places = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))
        moves = both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a")))["node"].alias("to"))
        moves = checkpointed(moves.select(F.col("a").alias("from"), "to"))
        places = places.join(moves, F.col("at") == F.col("from"), "left")
        places = checkpointed(places.select("id", F.coalesce("to", "at").alias("at")))
        moved = edges.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = moved.join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        moved = moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = checkpointed(moved.where("a <> b").distinct())
        turn += 1
    smallest = places.groupBy("at").agg(F.min("id").alias("component"))
    return places.join(smallest, "at").select("id", "component")
