"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_path


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """(node, component): the smallest node id reachable from each linked node.

    The graph is contracted until no link is left.  In each round every node
    moves to the one of its neighbours, or itself, that comes first in a random
    order drawn for the round, and links are rewritten between the nodes moved
    to.  A random order shortens chains as well as stars, so the number of
    rounds grows with the logarithm of the graph's size and needs no limit.
    Each round is written to tables in the shared work folder: the lineage stays
    short, and a lost executor cannot bring back a different contraction.  A
    checkpoint would do that too, but it keeps the planner's size estimate, which
    every join multiplies: after some fifteen rounds it has millions of digits.

    Links with a NULL end, links of a node with itself and repeated links
    change nothing; a node is returned only if some link names it with another.
    """
    folder = work_path(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        rows.write.parquet(path)
        return links.sparkSession.read.schema(rows.schema).parquet(path)

    left = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-0")
    place = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.xxhash64("b", F.lit(turn))
        moves = stored(ends.groupBy("a").agg(F.min_by("b", order).alias("near"), F.min(order).alias("first"))
                       .select("a", F.when(F.col("first") < F.xxhash64("a", F.lit(turn)), F.col("near"))
                               .otherwise(F.col("a")).alias("to")), f"moves-{turn}")
        if place is None:
            place = moves.select(F.col("a").alias("node"), F.col("to").alias("at"))
        else:
            place = stored(place.join(moves, F.col("at") == F.col("a"), "left")
                           .select("node", F.coalesce("to", "at").alias("at")), f"place-{turn}")
        left = stored(left.join(moves.withColumnRenamed("to", "to_a"), "a")
                      .join(moves.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
                      .where(F.col("to_a") != F.col("to_b"))
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct(), f"links-{turn}")
    if place is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = place.groupBy("at").agg(F.min("node").alias("component"))
    return place.join(smallest, "at").select("node", "component")
