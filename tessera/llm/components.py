"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) that is not the smallest of its component: (node, smallest).

    Alternates two steps until the links no longer change: every node links its
    larger neighbours to its smallest one, then its smaller neighbours. Each
    step needs a minimum per node, which Spark forms in part before the shuffle,
    and a join, so a node with very many links is never gathered in one place.
    Each round is written to the shared directory.
    """
    links = stored(links.where("a <> b").select("a", "b"), "component-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.toDF("a", "b")).distinct(), "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
