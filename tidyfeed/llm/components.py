"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (a, b).

    Each round every node joins its smallest neighbour and the links are redrawn between the
    merged nodes, until none is left. With ids that are hashes the graph shrinks by a constant
    factor a round. No links give no rows.
    """
    links = staged(links.select("a", "b").where("a != b").distinct(), "links")
    result = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "links")
        if result is None:
            result = step.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = result.join(step, result.component == step.a, "left")
            result = moved.select("node", F.coalesce("to", "component").alias("component"))
        result = staged(result, "links")
        ends = [step.select(F.col("a").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b")]
        redrawn = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = staged(redrawn.where("a != b").distinct(), "links")
    return result if result is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
