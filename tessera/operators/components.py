"""Connected components: which values belong together through any chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.settings import fresh_work_dir
from tessera.sources.store import discard, new_version


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a value to the least value around it, itself included."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    # Here "high" is any value and "low" any neighbour.
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _to_least_below(links: DataFrame) -> DataFrame:
    """Link a value and all smaller neighbours to the least of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low")))


def least_connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per linked value that is not the least of its component: ``high``, and the least value as ``low``.

    Links are turned towards ever smaller values until every value links to the least one.
    That takes few passes also for long chains, and no component has to fit in one task. Each pass is written to the
    shared folder, so the plan stays short and a lost executor costs one pass. NULLs link nothing.
    """
    spark, folder = links.sparkSession, fresh_work_dir(links.sparkSession, "components")
    turned = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    seen, last = None, None
    while True:
        path = f"{folder}/{new_version()}"
        turned.distinct().write.parquet(path)
        if last:
            discard(spark, last)
        stored, last = spark.read.parquet(path), path
        # The same links have the same sum of hashes; two sums of different seeds make a chance match all but impossible.
        digest = [F.sum(F.xxhash64(F.lit(seed), "high", "low").cast("decimal(38,0)")) for seed in (1, 2)]
        state = tuple(stored.agg(F.count(F.lit(1)), *digest).first())
        if state == seen:
            return stored
        seen, turned = state, _to_least_below(_to_least_neighbour(stored).distinct())
