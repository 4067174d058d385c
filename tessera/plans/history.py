"""Version history of products, for reports on slowly changing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import map_codes, product_category_id, product_short_key
from tessera.operators.ordered import rank_within, with_next_in_group
from tessera.schemas import PRODUCT_LINE_CODES
from tessera.sources.tables import read_bronze

# What distinguishes versions of a key, in the order that numbers them.
VERSION_ORDER = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line"]


def version_history(products: DataFrame) -> DataFrame:
    """One row per version of each delivered product key, numbered from 1, with its validity interval.

    Rows that differ in the delivered end date only are one version. A version
    ends on the day before the next one starts. The last version is current.
    """
    versions = products.where(F.col("prd_key").isNotNull()).select("prd_key", *VERSION_ORDER).distinct()
    numbered = rank_within(versions, ["prd_key"], VERSION_ORDER, "version_no")
    # A struct, so that a next version without a start differs from no next version.
    numbered = numbered.withColumn("start", F.struct("prd_start_dt"))
    followed = with_next_in_group(numbered, ["prd_key"], VERSION_ORDER, "start", "following")
    return followed.select(
        F.col("prd_key").alias("source_key"), "version_no",
        product_category_id("prd_key").alias("category_id"), product_short_key("prd_key").alias("product_key"),
        F.col("prd_id").alias("product_id"), F.col("prd_nm").alias("product_name"),
        F.coalesce("prd_cost", F.lit(0)).alias("cost"), map_codes("prd_line", PRODUCT_LINE_CODES).alias("product_line"),
        F.col("prd_start_dt").cast("date").alias("valid_from"),
        F.date_sub(F.col("following.prd_start_dt").cast("date"), 1).alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )


def product_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product key in the landing folder ``root``."""
    return version_history(read_bronze(spark, root, "crm_prd_info"))
