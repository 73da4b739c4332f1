"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongbox.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with an edge.

    ``edges`` has two columns of one comparable type, in any direction; NULLs,
    loops and repeats are ignored. Alternating star contractions: every node
    hands its larger neighbours, then its smaller ones, to its smallest
    neighbour, until each component is a star around its smallest node. Rounds
    grow with the logarithm of the number of nodes, not with the length of
    chains. A node's neighbours are never gathered: the smallest is an
    aggregate that is joined back, and a hub's rows can be split by the join.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = written(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("least"))
        lowest = lowest.select(F.col("node").alias("hub"), F.least("node", "least").alias("least"))
        outward = both.join(lowest, F.col("node") == F.col("hub")).where(F.col("low") > F.col("node"))
        large = outward.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        large = written(large, "large-star")
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        inward = large.join(least.withColumnRenamed("node", "hub"), F.col("node") == F.col("hub"))
        small = inward.where(F.col("low") != F.col("least")).select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = written(least.select("node", F.col("least").alias("low")).unionAll(small).distinct(), "small-star")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select("node", F.col("low").alias("component")).unionAll(roots)


def _state(links: DataFrame) -> tuple:
    """Equal for two rounds only if they hold the same links."""
    digest = F.xxhash64("node", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(digest), F.sum(F.shiftright(digest, 20))).first())
