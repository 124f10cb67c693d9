"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long) that isn't a root.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones.  The graph
    turns into stars around each component's least node in a number of passes
    that grows with the logarithm of its size.  Each pass is a join and two
    aggregates on node ids, and is stored, so a lost executor repeats one pass
    at most.
    """
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("node"),
                                          F.least("a", "b").alias("root")).distinct()
    stars, state = stored(stars, "links"), None
    while True:
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        larger = (both.join(least, "node").filter("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                             F.struct(F.col("root").alias("node"),
                                                      F.col("least").alias("root")))).alias("e"))
                   .select("e.*").filter("node != root").distinct())
        stars = stored(smaller, "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return stars
        state = now
