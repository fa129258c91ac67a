"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.llm.frames import stored

def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (two columns of one type): nodes have
    the same component, one of their number, exactly if links join them.

    In each round every node moves to the first of itself and its neighbours in a random order that
    changes by round, and links move along.  That leaves a fraction of the nodes, so the rounds grow
    with the logarithm of the longest path.  Rounds are stored in the shared folder.
    """
    links = stored(links.toDF("a", "b").where("a != b").distinct(), "links")
    found, turn = None, 0
    while found is None or not links.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(turn)), F.col("b").alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order).alias("first"))
        own = F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("node"))
        moves = stored(first.select(F.col("a").alias("node"), F.least("first", own)["node"].alias("next")), "moves")
        if found is None:
            found = moves.withColumnRenamed("next", "component")
        else:
            found = found.join(moves.withColumnsRenamed({"node": "component", "next": "moved"}), "component", "left")
            found = found.select("node", F.coalesce("moved", "component").alias("component"))
        for end in ("a", "b"):
            links = (links.join(moves.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("next", end))
        links = stored(links.select("a", "b").where("a != b").distinct(), "links")
        turn += 1
    return stored(found, "components")
