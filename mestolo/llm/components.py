"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mestolo.llm.common import stored


def _toward_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Tie each node of ``links`` (node, other) to the smallest member of its neighbourhood."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Links have no direction; null ends, self-links and repeats are ignored.
    Each round moves all links of a neighbourhood to its smallest node, first
    those to larger and then those to smaller nodes. The number of links never
    grows, and the rounds grow with the logarithm of the longest path. Every
    round is written to the shared folder.
    """
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_toward_smallest(both, both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        tied = _toward_smallest(large, large)
        small = (tied.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                 .where("node != other").distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("component"))
        before = now
