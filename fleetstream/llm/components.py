"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node the lowest of itself and its neighbours, and the edges with it."""
    low = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return edges.join(low, "node")


def components(edges: DataFrame) -> DataFrame:
    """Lowest node of the component of every node but that one: columns ``node`` and ``root``.

    ``edges`` has two columns of the same type in any order. Each round hangs the higher
    neighbours of every node on its lowest one, then the lower neighbours, until only stars are
    left; the number of rounds grows with the logarithm of the graph. No node's neighbours are
    ever gathered in one place. Edges with a null end or from a node to itself count for nothing.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = cut_lineage(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(a != b).distinct(),
                        "edges")
    state = None
    while True:
        print_of = stars.select(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if print_of == state or not print_of[0]:
            return stars.withColumnRenamed("other", "root")
        state = print_of
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        higher = _lowest(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other"))
        hung = _lowest(higher.distinct())
        pairs = F.explode(F.array(F.struct(F.col("other").alias("node"), F.col("low").alias("other")),
                                  F.struct("node", F.col("low").alias("other"))))
        stars = cut_lineage(hung.select(pairs.alias("e")).select("e.*").where(F.col("node") != F.col("other")).distinct(), "edges")
