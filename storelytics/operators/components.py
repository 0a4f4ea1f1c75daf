"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.runtime import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component) for every
    node that an edge joins to another one.

    Each round rewires edges towards smaller nodes twice: every larger
    neighbour of a node is attached to the smallest node seen from there, then
    every node keeps only its smallest neighbour and hands the others to it.
    Paths shrink geometrically, so the rounds grow with the logarithm of the
    longest path. The edges of each round are written to the shared folder.
    Self-loops and edges with a NULL end join nothing and are ignored. Raises
    ``RuntimeError`` if the edges still change after ``max_rounds`` rounds."""
    a, b = F.col(src), F.col(dst)
    pairs = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(), "components")
    seen = _fingerprint(pairs)
    for _ in range(max_rounds):
        if seen[0] == 0:
            break
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        wide = (both.join(low, "u").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        handed = (wide.join(low, "u").where(F.col("v") != F.col("m"))
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = materialize(
            handed.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(pairs: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free hash of them."""
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return row[0], int(row[1] or 0)
