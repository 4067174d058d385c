"""Product analytics on order lines: point-in-time costing, margins and products bought together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.intervals import as_of_lookup
from tessera.plans.silver import read_silver, with_silver_sql
from tessera.settings import DEFAULT_AS_OF


def sales_with_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every silver order line with the product version valid on its order date.

    A version matches when its short key equals the line's product key and its
    validity interval contains the order date; among several matches the
    latest start wins, then the highest version id.
    """
    versions = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).withColumn(
        "__matched", F.lit(True)
    )
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales")
    out = as_of_lookup(
        lines, versions,
        fact_key="sls_prd_key", fact_date="sls_order_dt",
        version_key="prd_key", start="prd_start_dt", end="prd_end_dt",
        winner_order=["prd_start_dt", "prd_id"],
        payload=["prd_id", "cat_id", "prd_cost", "__matched"],
    )
    return out


def margins(costed: DataFrame) -> DataFrame:
    """Revenue, cost at the valid version, margin and margin share per (category, product)."""
    counted = costed.where(
        F.col("__matched").isNotNull() & F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    )
    agg = counted.groupBy("cat_id", "sls_prd_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sls_sales").cast("long")).alias("revenue"),
        F.sum(F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long")).alias("cost"),
    )
    margin = F.col("revenue") - F.col("cost")
    return agg.select(
        "cat_id", "sls_prd_key", "lines", "revenue", "cost", margin.alias("margin"),
        F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double")).alias("margin_pct"),
    )


# Orders with more frequent products than this may be set aside when pairs are formed.
LARGE_ORDER = 100


def product_pairs(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` distinct orders, with lift.

    A pair can reach the threshold only if each of its products does, so
    orders are first cut down to their frequent products (exact pruning).

    Pairs are formed within each order, which takes the square of its size. So
    the largest orders are set aside, fewer than ``min_orders`` of them. A pair that
    qualifies is then also in another order at least, and only the pairs found
    there are counted in those set aside.
    """
    basket = (
        sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select(F.col("sls_ord_num").alias("ord"), F.col("sls_prd_key").alias("prd"))
        .distinct()
    )
    support = basket.groupBy("prd").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_orders)
    pruned = basket.join(frequent.select("prd"), "prd", "left_semi").select("ord", "prd")
    sizes = pruned.groupBy("ord").count().where(F.col("count") > LARGE_ORDER)
    large = [row.ord for row in sizes.orderBy(F.desc("count"), "ord").limit(max(min_orders - 1, 0)).collect()]
    others = pruned.where(~F.col("ord").isin(large)) if large else pruned

    def paired(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = a.toDF("ord", "product_a"), b.toDF("ord", "product_b")
        return a.join(b, "ord").where(F.col("product_a") < F.col("product_b"))

    together = paired(others, others).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    if large:
        together = together.where(F.col("orders_together") >= min_orders - len(large))
        aside = pruned.where(F.col("ord").isin(large)).groupBy("prd").agg(F.collect_set("ord").alias("large"))
        a, b = aside.toDF("product_a", "large_a"), aside.toDF("product_b", "large_b")
        in_both = F.col("large_a").isNotNull() & F.col("large_b").isNotNull()
        both = F.when(in_both, F.size(F.array_intersect("large_a", "large_b"))).otherwise(0)
        together = together.join(a, "product_a", "left").join(b, "product_b", "left").select(
            "product_a", "product_b", (F.col("orders_together") + both).alias("orders_together")
        )
    together = together.where(F.col("orders_together") >= min_orders)
    sa = frequent.select(F.col("prd").alias("product_a"), F.col("n").alias("orders_a"))
    sb = frequent.select(F.col("prd").alias("product_b"), F.col("n").alias("orders_b"))
    total_orders = sales.where(F.col("sls_ord_num").isNotNull()).select(F.count_distinct("sls_ord_num")).scalar()
    out = together.join(sa, "product_a").join(sb, "product_b")
    lift = (F.col("orders_together") * total_orders).cast("double") / (
        F.col("orders_a") * F.col("orders_b")
    ).cast("double")
    return out.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def sales_at_product_version(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order lines with the product version, category and cost valid on the order date."""
    out = sales_with_versions(
        read_silver(spark, root, "crm_sales_details", as_of), read_silver(spark, root, "crm_prd_info", as_of)
    )
    return out.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id", "cat_id", "prd_cost"
    )


def product_margins(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gross margin per product and category at point-in-time cost."""
    return margins(
        sales_with_versions(
            read_silver(spark, root, "crm_sales_details", as_of), read_silver(spark, root, "crm_prd_info", as_of)
        )
    )


def frequently_bought_together(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, min_orders: int = 20
) -> DataFrame:
    """Product pairs often bought in the same order."""
    return product_pairs(read_silver(spark, root, "crm_sales_details", as_of), min_orders)


# Reference SQL (DuckDB dialect).
_VERSIONED_BODY = """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales,
       w.prd_id, w.cat_id, w.prd_cost, w.matched
FROM s_crm_sales_details s
LEFT JOIN (
  SELECT k, d, prd_id, cat_id, prd_cost, true AS matched FROM (
    SELECT q.k, q.d, p.prd_id, p.cat_id, p.prd_cost,
           row_number() OVER (PARTITION BY q.k, q.d ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT sls_prd_key AS k, sls_order_dt AS d FROM s_crm_sales_details) q
    JOIN s_crm_prd_info p ON p.prd_key = q.k AND p.prd_start_dt <= q.d AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= q.d)
  ) WHERE rn = 1
) w ON s.sls_prd_key = w.k AND s.sls_order_dt = w.d
"""

SALES_AT_PRODUCT_VERSION_SQL = with_silver_sql(
    "SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, cat_id, prd_cost FROM v",
    [("v", _VERSIONED_BODY)],
)

PRODUCT_MARGINS_SQL = with_silver_sql(
    """SELECT cat_id, sls_prd_key, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS revenue,
              CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS cost,
              CAST(sum(sls_sales) - sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS margin,
              CASE WHEN sum(sls_sales) <> 0
                   THEN CAST(sum(sls_sales) - sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS DOUBLE) / sum(sls_sales)
              END AS margin_pct
       FROM v WHERE matched AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
       GROUP BY cat_id, sls_prd_key""",
    [("v", _VERSIONED_BODY)],
)

FREQUENTLY_BOUGHT_TOGETHER_SQL = with_silver_sql(
    """SELECT a.prd AS product_a, b.prd AS product_b, count(*) AS orders_together,
              min(na.n) AS orders_a, min(nb.n) AS orders_b,
              CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT sls_ord_num) FROM s_crm_sales_details)
                / (CAST(min(na.n) AS DOUBLE) * min(nb.n)) AS lift
       FROM basket a JOIN basket b ON a.ord = b.ord AND a.prd < b.prd
       JOIN support na ON na.prd = a.prd JOIN support nb ON nb.prd = b.prd
       GROUP BY a.prd, b.prd HAVING count(*) >= 20""",
    [
        ("basket", """SELECT DISTINCT sls_ord_num AS ord, sls_prd_key AS prd FROM s_crm_sales_details
                      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL"""),
        ("support", "SELECT prd, count(*) AS n FROM basket GROUP BY prd"),
    ],
)

PRODUCT_ANALYTICS_SQL = {
    "sales_at_product_version": SALES_AT_PRODUCT_VERSION_SQL,
    "product_margins": PRODUCT_MARGINS_SQL,
    "frequently_bought_together": FREQUENTLY_BOUGHT_TOGETHER_SQL,
}
