"""How the customer base and the sales of categories develop: active customers by day, and what drives yearly change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.gold import Gold, of_known_customers, with_gold_sql

# Lengths, in days, of the windows in which a customer with an order is active.
ACTIVE_DAYS = (30, 90, 365)


def rolling_active_report(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per day with orders: its buyers, and the distinct buyers of the last 30, 90 and 365 days.

    A customer becomes active on the day of an order, and stops being counted for it when the window has
    passed or the next order takes over. So each order adds one and takes one away, and
    the sums over the days up to any day count every active customer once.

    ``customers`` holds the known ones when ``fact`` has customer ids as delivered.
    """
    ordered = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = of_known_customers(ordered.select("customer_id", F.col("order_date").alias("day")).distinct(), customers)
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    names = [f"active_{n}" for n in ACTIVE_DAYS]

    def step(day, buyers: int, changes: list[int]):
        return F.struct(day.alias("day"), F.lit(buyers).alias("buyers"), *[F.lit(c).alias(n) for c, n in zip(changes, names)])

    ends = [step(F.least("following", F.date_add("day", n)), 0, [-(n == other) for other in ACTIVE_DAYS]) for n in ACTIVE_DAYS]
    steps = days.withColumn("following", following).select(F.inline(F.array(step(F.col("day"), 1, [1] * len(names)), *ends)))
    per_day = steps.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["buyers", *names]])
    # One row per calendar day is left here, however many orders there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "buyers", *[F.sum(n).over(so_far).alias(n) for n in names]).where("buyers > 0")


def sales_change_drivers_report(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category and year: the change in sales from the year before, divided by what caused it.

    For a product sold in both years, the change in quantity at last year's price is its
    volume effect and the rest its price effect. Sales of other products are new or lost.
    Years without sales in the category in the year before are left out.
    """
    counted = fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    sums = {"q": F.sum("quantity"), "s": F.sum("sales_amount")}
    yearly = counted.groupBy("product_key", F.year("order_date").alias("year")).agg(
        *[F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()])
    # Each year's figures are also those of the year before the next one.
    zero = F.lit(0).cast("long")
    this_year = F.struct(F.col("year").alias("order_year"), F.col("q"), F.col("s"), zero.alias("q0"), zero.alias("s0"), F.lit(True).alias("now"))
    next_year = F.struct((F.col("year") + 1).alias("order_year"), zero.alias("q"), zero.alias("s"), F.col("q").alias("q0"), F.col("s").alias("s0"), F.lit(False).alias("now"))
    compared = yearly.select("product_key", F.inline(F.array(this_year, next_year))).groupBy("product_key", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("q", "s", "q0", "s0")], F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    both = (F.col("q") > 0) & (F.col("q0") > 0)
    q, s, q0, s0 = (F.col(c).cast("double") for c in ("q", "s", "q0", "s0"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    named = compared.join(dim_products.select("product_key", "category"), "product_key", "left")
    return named.groupBy("category", "order_year").agg(
        F.sum(F.col("s") - F.col("s0")).alias("change"),
        total(F.when(both, (q - q0) * s0 / q0), "volume_effect"), total(F.when(both, (s * q0 - q * s0) / q0), "price_effect"),
        total(F.when(~both, F.col("s")), "new_sales"), total(F.when(~both, -F.col("s0")), "lost_sales"),
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
    ).where("now AND before").drop("now", "before")


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active customers by day, from the landing folder ``root``."""
    gold = Gold(spark, root)
    return rolling_active_report(gold.sales_as_delivered, gold.customer_keys)


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What drove the yearly change in sales of each category, from the landing folder ``root``."""
    gold = Gold(spark, root)
    return sales_change_drivers_report(gold.fact_sales, gold.dim_products)


# Reference SQL (DuckDB dialect): counts the buyers of each window anew.
ROLLING_ACTIVE_CUSTOMERS_SQL = with_gold_sql("""
SELECT d.day, count(DISTINCT b.customer_id) FILTER (WHERE b.day = d.day) AS buyers,
       count(DISTINCT b.customer_id) FILTER (WHERE b.day > d.day - 30) AS active_30,
       count(DISTINCT b.customer_id) FILTER (WHERE b.day > d.day - 90) AS active_90,
       count(DISTINCT b.customer_id) AS active_365
FROM (SELECT DISTINCT order_date AS day FROM g_fact_sales WHERE order_date IS NOT NULL AND customer_id IS NOT NULL) d
JOIN (SELECT DISTINCT order_date AS day, customer_id FROM g_fact_sales WHERE order_date IS NOT NULL AND customer_id IS NOT NULL) b
  ON b.day <= d.day AND b.day > d.day - 365
GROUP BY d.day
""")
