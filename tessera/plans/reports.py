"""Reports on the gold star schema: customers, products, sales over time, shipping.

Each report is a pure function of gold (and sometimes silver) DataFrames,
plus a ``(spark, root)`` job that builds its inputs from a landing folder.
Aggregations are partial before they shuffle, so a customer or product that
holds a large share of the lines is pre-reduced on every map task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.operators.ordered import rank_within, with_running_sums
from tessera.plans.gold import Gold, of_known_customers, with_gold_sql
from tessera.settings import DEFAULT_AS_OF, as_of_date

# Age bands, by inclusive lower age, for the age report.
AGE_BANDS = [(65, "65 and over"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34"), (0, "under 25")]


def _sum0(c: str) -> Column:
    """Sum ignoring NULLs, 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def full_years(birth: Column, on: _dt.date) -> Column:
    """Completed years of age on date ``on``."""
    day = F.lit(on)
    not_yet = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return F.year(day) - F.year(birth) - F.when(not_yet, 1).otherwise(0)


# ---------------------------------------------------------------- customers

def customer_behavior_report(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer with fact lines: orders, sales, quantity, first and last order, order value."""
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    names = dim_customers.select("customer_id", "first_name", "last_name", "country")
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "country", "orders", "total_sales", "total_quantity",
        "first_order_date", "last_order_date",
        _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
    )


def customer_360_report(dim_customers: DataFrame, behavior: DataFrame) -> DataFrame:
    """Every dimension customer with its buying behavior; non-buyers get 0 orders and sales."""
    b = behavior.select(
        "customer_id", "orders", "total_sales", "first_order_date", "last_order_date", "avg_order_value",
        F.lit(True).alias("__bought"),
    )
    out = dim_customers.join(b, "customer_id", "left")
    bought = F.col("__bought").isNotNull()
    return out.select(
        *dim_customers.columns,
        F.when(bought, F.col("orders")).otherwise(F.lit(0)).cast("long").alias("orders"),
        F.when(bought, F.col("total_sales")).otherwise(F.lit(0)).cast("long").alias("total_sales"),
        "first_order_date", "last_order_date", "avg_order_value",
    )


def customer_rfm_report(fact: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, monetary value and tenure per customer as of the run date."""
    run_date = F.lit(as_of_date(as_of))
    counted = fact.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= run_date)
    )
    agg = counted.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("__first"),
        F.count_distinct("order_number").alias("frequency"),
        _sum0("sales_amount").alias("monetary"),
    )
    return agg.select(
        "customer_id", "last_order_date",
        F.datediff(run_date, F.col("last_order_date")).alias("recency_days"),
        "frequency", "monetary",
        F.datediff(run_date, F.col("__first")).alias("tenure_days"),
    )


def top_customers_report(behavior: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked by total sales (NULL last), ranks up to ``k`` with all ties at the cut.

    The rank filter becomes a per-task partial limit, so only about ``k``
    rows per task travel to the final ranking.
    """
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    ranked = behavior.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= k)
    return ranked.select(
        "customer_id", "first_name", "last_name", "country", "total_sales", "orders",
        F.col("sales_rank").cast("int"),
    )


def customer_age_bands_report(fact: DataFrame, dim_customers: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers, buyers, sales and orders per age band at the run date."""
    age = full_years(F.col("birthdate"), as_of_date(as_of))
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for lower, label in AGE_BANDS:
        band = band.when(age >= lower, label)
    band = band.otherwise("under 25")
    banded = dim_customers.select("customer_id", band.alias("age_band"))
    per_order = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_number").agg(
        F.sum("sales_amount").alias("__sales")
    )
    buyers = per_order.select("customer_id").distinct().withColumn("__buyer", F.lit(1))
    people = banded.join(buyers, "customer_id", "left").groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"), F.count("__buyer").alias("buyers")
    )
    money = lookup_join(per_order, banded, "customer_id", "customer_id", how="inner").groupBy("age_band").agg(
        _sum0("__sales").alias("total_sales"), F.count_distinct("order_number").alias("orders")
    )
    out = people.join(money, "age_band", "left")
    return out.select(
        "age_band", "customers", "buyers",
        F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
    )


def inactive_customers_report(
    dim_customers: DataFrame, fact: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Customers with no order in the ``days`` before the run date, including those who never ordered."""
    run_date = F.lit(as_of_date(as_of))
    window_start = F.date_sub(run_date, days)
    d = F.col("order_date")
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(d <= run_date, d)).alias("last_order_date"),
        F.max(F.when((d > window_start) & (d <= run_date), 1)).alias("__recent"),
        F.sum("sales_amount").alias("__sales"),
    )
    out = dim_customers.select("customer_id").join(per_customer, "customer_id", "left")
    return out.where(F.col("__recent").isNull()).select(
        "customer_id", "last_order_date",
        F.datediff(run_date, F.col("last_order_date")).alias("days_inactive"),
        F.coalesce(F.col("__sales"), F.lit(0)).cast("long").alias("lifetime_sales"),
    )


def demographic_sales_mix_report(dim_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers, buyers and sales per (gender, marital status), with each pair's share of sales."""
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("sales_amount").alias("__sales")
    ).withColumn("__buyer", F.lit(1))
    grouped = dim_customers.select("customer_id", "gender", "marital_status").join(
        per_customer, "customer_id", "left"
    ).groupBy("gender", "marital_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("__buyer").alias("buyers"),
        _sum0("__sales").alias("total_sales"),
    )
    all_sales = fact.where(F.col("customer_id").isNotNull()).select(F.sum("sales_amount")).scalar()
    return grouped.select(
        "gender", "marital_status", "customers", "buyers", "total_sales",
        _ratio(F.col("total_sales"), all_sales).alias("share_of_sales"),
    )


def new_vs_returning_report(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Each month's buyers and sales split into first-time and returning customers.

    ``customers`` holds the known ones when ``fact`` has customer ids as delivered.
    """
    counted = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = counted.groupBy("customer_id", _month("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("__sales")
    )
    monthly = of_known_customers(monthly, customers)
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("__first"))
    tagged = monthly.join(first, "customer_id").withColumn("__new", F.col("month") == F.col("__first"))
    return tagged.groupBy("month").agg(
        F.count(F.when(F.col("__new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("__new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("__new"), F.col("__sales"))), F.lit(0)).cast("long").alias("new_sales"),
        F.coalesce(F.sum(F.when(~F.col("__new"), F.col("__sales"))), F.lit(0)).cast("long").alias("returning_sales"),
    )


def cohort_retention_report(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Share of each first-order-month cohort that orders again N calendar months later.

    ``customers`` holds the known ones when ``fact`` has customer ids as delivered.
    """
    counted = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = of_known_customers(counted.select("customer_id", _month("order_date").alias("month")).distinct(), customers)
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    grid = active.join(first, "customer_id").groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = grid.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", F.col("months_since").cast("int"), "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


# ---------------------------------------------------------------- products

def product_performance_report(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product: sales, quantity, distinct buyers and sales rank within its category."""
    per_product = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    named = per_product.join(dim_products.select("product_key", "product_name", "category"), "product_key", "left")
    return rank_within(named, ["category"], ["-total_sales"], "sales_rank").select(
        "product_key", "product_name", "category", "total_sales", "total_quantity", "buyers", "sales_rank"
    )


def top_products_report(performance: DataFrame, k: int = 5) -> DataFrame:
    """Products whose sales rank within their category is at most ``k`` (ties kept)."""
    return performance.where(F.col("sales_rank") <= k).select(
        "category", "product_key", "product_name", "total_sales", "sales_rank"
    )


def product_abc_report(performance: DataFrame) -> DataFrame:
    """Pareto classes: A up to 80% of cumulative sales, B up to 95%, C beyond."""
    base = performance.select("product_key", F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"))
    totals = {"__cum": F.col("total_sales"), "position": F.lit(1)}
    cum = with_running_sums(base, ["-total_sales", "product_key"], totals)
    grand = base.select(F.sum("total_sales")).scalar()
    share = _ratio(F.col("__cum"), grand)
    abc = F.when(share <= 0.8, "A").when(share <= 0.95, "B").otherwise("C")
    return cum.select(
        "product_key", "total_sales", F.col("position").cast("long"), share.alias("cum_share"),
        abc.alias("abc_class"),
    )


# ---------------------------------------------------------------- sales over time

def sales_trends_report(fact: DataFrame) -> DataFrame:
    """Monthly sales and orders with a running total and the change from the previous month.

    The window runs over one row per month, so its single partition stays small.
    """
    monthly = fact.where(F.col("order_date").isNotNull()).groupBy(_month("order_date").alias("month")).agg(
        _sum0("sales_amount").alias("total_sales"), F.count_distinct("order_number").alias("orders")
    )
    w = Window.orderBy("month")
    return monthly.select(
        "month", "total_sales", "orders",
        F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_total"),
        (F.col("total_sales") - F.lag("total_sales").over(w)).cast("long").alias("change"),
    )


def sales_by_country_year_report(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales, quantity, orders and buying customers per customer country and order year."""
    dated = fact.where(F.col("order_date").isNotNull())
    countries = dim_customers.select("customer_id", "country")
    lines = lookup_join(dated, countries, "customer_id", "customer_id", key_as="__known")
    return lines.groupBy("country", F.year("order_date").alias("order_year")).agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("__known").alias("customers"),
    )


def sales_by_category_month_report(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly sales, quantity and orders per product category and subcategory."""
    dated = fact.where(F.col("order_date").isNotNull())
    cats = dim_products.select("product_key", "category", "subcategory")
    lines = lookup_join(dated, cats, "product_key", "product_key")
    return lines.groupBy("category", "subcategory", _month("order_date").alias("month")).agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
    )


def sales_kpis_by_year_report(fact: DataFrame) -> DataFrame:
    """Headline figures per order year.

    Lines are first reduced per (year, order, customer, product), so the
    three exact distinct counts run over far fewer rows.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    unmatched = F.col("customer_id").isNull() | F.col("product_key").isNull()
    partial = dated.groupBy(
        F.year("order_date").alias("order_year"), "order_number", "customer_id", "product_key"
    ).agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum("sales_amount").alias("__sales"),
        F.sum("quantity").alias("__qty"),
        F.count(F.when(unmatched, 1)).alias("__unmatched"),
    )
    agg = partial.groupBy("order_year").agg(
        F.sum("__lines").cast("long").alias("lines"),
        _sum0("__sales").alias("total_sales"),
        _sum0("__qty").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_key").alias("products"),
        F.sum("__unmatched").cast("long").alias("unmatched_lines"),
    )
    return agg.select(
        "order_year", "lines", "total_sales", "quantity", "orders", "customers", "products",
        _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"), "unmatched_lines",
    )


def category_year_over_year_report(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's yearly sales against the same category's previous calendar year."""
    dated = fact.where(F.col("order_date").isNotNull())
    lines = lookup_join(dated, dim_products.select("product_key", "category"), "product_key", "product_key")
    yearly = lines.groupBy("category", F.year("order_date").alias("order_year")).agg(
        _sum0("sales_amount").alias("total_sales")
    )
    prev = yearly.select(
        F.col("category").alias("__c"), (F.col("order_year") + 1).alias("__y"), F.col("total_sales").alias("prev_year_sales")
    )
    joined = yearly.join(
        prev, yearly["category"].eqNullSafe(prev["__c"]) & (yearly["order_year"] == prev["__y"]), "left"
    )
    growth = _ratio(F.col("total_sales") - F.col("prev_year_sales"), F.col("prev_year_sales"))
    return joined.select("category", "order_year", "total_sales", "prev_year_sales", growth.alias("growth"))


def order_headers_report(fact: DataFrame) -> DataFrame:
    """One header per order: customer, dates, line count and totals.

    Lines are brought together by order once. Every later step finds them in place: they are
    reduced per (order, customer, product), and the first row of each customer and of each
    product of an order counts it.
    """
    partial = fact.repartition("order_number").groupBy("order_number", "customer_id", "product_key").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.min("order_date").alias("__order"),
        F.max("shipping_date").alias("__ship"),
        F.min("due_date").alias("__due"),
        F.sum("sales_amount").alias("__sales"),
        F.sum("quantity").alias("__qty"),
    )

    def first_of(key: str, other: str) -> Column:
        place = F.row_number().over(Window.partitionBy("order_number", key).orderBy(other))
        return F.when(F.col(key).isNotNull() & (place == 1), 1)

    counted = partial.withColumn("__customer", first_of("customer_id", "product_key")).withColumn(
        "__product", first_of("product_key", "customer_id"))
    return counted.groupBy("order_number").agg(
        F.min("customer_id").alias("customer_id"),
        F.count("__customer").alias("customers"),
        F.sum("__lines").cast("long").alias("lines"),
        F.min("__order").alias("order_date"),
        F.max("__ship").alias("last_ship_date"),
        F.min("__due").alias("due_date"),
        F.sum("__sales").cast("long").alias("total_sales"),
        F.sum("__qty").cast("long").alias("total_quantity"),
        F.count("__product").alias("products"),
    )


# ---------------------------------------------------------------- shipping (silver sales)

def shipping_lead_times_report(sales: DataFrame) -> DataFrame:
    """Monthly shipping performance: days from order to shipment and late lines."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    ship_days = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_ship_dt") > F.col("sls_due_dt")
    return dated.groupBy(_month("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(ship_days).alias("avg_ship_days"),
        F.max(ship_days).alias("max_ship_days"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.count(F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), 1)).alias("negative_lines"),
    )


def late_shipments_report(sales: DataFrame) -> DataFrame:
    """Orders with at least one line shipped after its due date, with the worst delay."""
    late = F.col("sls_ship_dt") > F.col("sls_due_dt")
    per_order = sales.groupBy("sls_ord_num").agg(
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, F.datediff("sls_ship_dt", "sls_due_dt"))).alias("max_days_late"),
        F.min("sls_cust_id").alias("customer_id"),
    )
    return per_order.where(F.col("late_lines") > 0)


# ---------------------------------------------------------------- jobs over a landing folder

def customer_behavior(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Buying behavior per customer."""
    g = Gold(spark, root, as_of)
    return of_known_customers(customer_behavior_report(g.sales_as_delivered, g.dim_customers), g.customer_keys)


def customer_360(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One wide record per customer: profile, demographics and buying behavior."""
    g = Gold(spark, root, as_of)
    return customer_360_report(g.dim_customers, customer_behavior_report(g.sales_as_delivered, g.dim_customers))


def customer_rfm(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    g = Gold(spark, root, as_of)
    return of_known_customers(customer_rfm_report(g.sales_as_delivered, as_of), g.customer_keys)


def top_customers(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The customers with the highest total sales."""
    g = Gold(spark, root, as_of)
    behavior = of_known_customers(customer_behavior_report(g.sales_as_delivered, g.dim_customers), g.customer_keys)
    return top_customers_report(behavior, k)


def customer_age_bands(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales by age band."""
    g = Gold(spark, root, as_of)
    return customer_age_bands_report(g.sales_as_delivered, g.dim_customers, as_of)


def inactive_customers(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Customers without an order in the last ``days`` days."""
    g = Gold(spark, root, as_of)
    return inactive_customers_report(g.dim_customers, g.sales_as_delivered, as_of, days)


def demographic_sales_mix(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales by gender and marital status."""
    g = Gold(spark, root, as_of)
    return demographic_sales_mix_report(g.dim_customers, g.fact_sales)


def new_vs_returning_customers(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First-time against returning buyers per month."""
    g = Gold(spark, root, as_of)
    return new_vs_returning_report(g.sales_as_delivered, g.customer_keys)


def cohort_retention(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly retention of first-order cohorts."""
    g = Gold(spark, root, as_of)
    return cohort_retention_report(g.sales_as_delivered, g.customer_keys)


def product_performance(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales, buyers and in-category rank per product."""
    g = Gold(spark, root, as_of)
    return product_performance_report(g.fact_sales, g.dim_products)


def top_products_per_category(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, k: int = 5
) -> DataFrame:
    """The best-selling products of each category."""
    return top_products_report(product_performance(spark, root, as_of), k)


def product_abc_classes(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pareto A/B/C classes of products by sales."""
    return product_abc_report(product_performance(spark, root, as_of))


def sales_trends(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales trend with running total."""
    return sales_trends_report(Gold(spark, root, as_of).fact_sales)


def sales_by_country_year(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales by customer country and year."""
    g = Gold(spark, root, as_of)
    return sales_by_country_year_report(g.sales_as_delivered, g.dim_customers)


def sales_by_category_month(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales by product category, subcategory and month."""
    g = Gold(spark, root, as_of)
    return sales_by_category_month_report(g.fact_sales, g.dim_products)


def sales_kpis_by_year(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headline sales figures per year."""
    return sales_kpis_by_year_report(Gold(spark, root, as_of).fact_sales)


def category_year_over_year(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Category sales against the previous year."""
    g = Gold(spark, root, as_of)
    return category_year_over_year_report(g.fact_sales, g.dim_products)


def order_headers(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One header row per order."""
    return order_headers_report(Gold(spark, root, as_of).fact_sales)


def shipping_lead_times(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly shipping lead times."""
    return shipping_lead_times_report(Gold(spark, root, as_of).silver("crm_sales_details"))


def late_shipments(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders shipped after their due date."""
    return late_shipments_report(Gold(spark, root, as_of).silver("crm_sales_details"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each constant states one report over the bronze tables for the default run date.


_RUN = "DATE '2026-01-01'"

BEHAVIOR_BODY = """
SELECT b.customer_id, d.first_name, d.last_name, d.country, b.orders, b.total_sales, b.total_quantity,
       b.first_order_date, b.last_order_date,
       CASE WHEN b.orders <> 0 THEN CAST(b.total_sales AS DOUBLE) / b.orders END AS avg_order_value
FROM (SELECT customer_id, count(DISTINCT order_number) AS orders,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM g_fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) b
LEFT JOIN g_dim_customers d ON b.customer_id = d.customer_id
"""

PERFORMANCE_BODY = """
SELECT pp.product_key, d.product_name, d.category, pp.total_sales, pp.total_quantity, pp.buyers,
       CAST(rank() OVER (PARTITION BY d.category ORDER BY pp.total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_id) AS buyers
      FROM g_fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) pp
LEFT JOIN g_dim_products d ON pp.product_key = d.product_key
"""

CUSTOMER_BEHAVIOR_SQL = with_gold_sql(BEHAVIOR_BODY)

CUSTOMER_360_SQL = with_gold_sql(
    """SELECT d.*, CASE WHEN b.customer_id IS NULL THEN 0 ELSE b.orders END AS orders,
              CAST(CASE WHEN b.customer_id IS NULL THEN 0 ELSE b.total_sales END AS BIGINT) AS total_sales,
              b.first_order_date, b.last_order_date, b.avg_order_value
       FROM g_dim_customers d LEFT JOIN behavior b ON d.customer_id = b.customer_id""",
    [("behavior", BEHAVIOR_BODY)],
)

CUSTOMER_RFM_SQL = with_gold_sql(
    f"""SELECT customer_id, max(order_date) AS last_order_date,
              CAST({_RUN} - max(order_date) AS INTEGER) AS recency_days,
              count(DISTINCT order_number) AS frequency,
              CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary,
              CAST({_RUN} - min(order_date) AS INTEGER) AS tenure_days
       FROM g_fact_sales
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= {_RUN}
       GROUP BY customer_id"""
)

TOP_CUSTOMERS_SQL = with_gold_sql(
    """SELECT customer_id, first_name, last_name, country, total_sales, orders, CAST(r AS INTEGER) AS sales_rank
       FROM (SELECT *, rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS r FROM behavior) WHERE r <= 100""",
    [("behavior", BEHAVIOR_BODY)],
)

CUSTOMER_AGE_BANDS_SQL = with_gold_sql(
    """SELECT p.age_band, p.customers, p.buyers, CAST(coalesce(m.total_sales, 0) AS BIGINT) AS total_sales,
              coalesce(m.orders, 0) AS orders
       FROM people p LEFT JOIN money m ON p.age_band = m.age_band""",
    [
        ("aged", """SELECT customer_id, birthdate,
                           2026 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate)
                                                         THEN 1 ELSE 0 END AS age
                    FROM g_dim_customers"""),
        ("banded", """SELECT customer_id, CASE WHEN birthdate IS NULL THEN 'unknown'
                             WHEN age >= 65 THEN '65 and over' WHEN age >= 55 THEN '55-64'
                             WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
                             WHEN age >= 25 THEN '25-34' ELSE 'under 25' END AS age_band FROM aged"""),
        ("people", """SELECT age_band, count(*) AS customers, count(f.customer_id) AS buyers
                      FROM banded b LEFT JOIN (SELECT DISTINCT customer_id FROM g_fact_sales
                                               WHERE customer_id IS NOT NULL) f
                      ON b.customer_id = f.customer_id GROUP BY age_band"""),
        ("money", """SELECT age_band, sum(sales_amount) AS total_sales, count(DISTINCT order_number) AS orders
                     FROM g_fact_sales f JOIN banded b ON f.customer_id = b.customer_id GROUP BY age_band"""),
    ],
)

INACTIVE_CUSTOMERS_SQL = with_gold_sql(
    f"""SELECT d.customer_id, f.last_order_date, CAST({_RUN} - f.last_order_date AS INTEGER) AS days_inactive,
              CAST(coalesce(f.s, 0) AS BIGINT) AS lifetime_sales
       FROM g_dim_customers d LEFT JOIN (
         SELECT customer_id, max(CASE WHEN order_date <= {_RUN} THEN order_date END) AS last_order_date,
                max(CASE WHEN order_date > {_RUN} - 365 AND order_date <= {_RUN} THEN 1 END) AS recent,
                sum(sales_amount) AS s
         FROM g_fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) f
       ON d.customer_id = f.customer_id WHERE f.recent IS NULL"""
)

DEMOGRAPHIC_SALES_MIX_SQL = with_gold_sql(
    """SELECT gender, marital_status, count(*) AS customers, count(f.customer_id) AS buyers,
              CAST(coalesce(sum(f.s), 0) AS BIGINT) AS total_sales,
              CASE WHEN (SELECT sum(sales_amount) FROM g_fact_sales WHERE customer_id IS NOT NULL) <> 0
                   THEN CAST(coalesce(sum(f.s), 0) AS DOUBLE)
                        / (SELECT sum(sales_amount) FROM g_fact_sales WHERE customer_id IS NOT NULL) END
                AS share_of_sales
       FROM g_dim_customers d LEFT JOIN (SELECT customer_id, sum(sales_amount) AS s FROM g_fact_sales
                                         WHERE customer_id IS NOT NULL GROUP BY customer_id) f
       ON d.customer_id = f.customer_id GROUP BY gender, marital_status"""
)

NEW_VS_RETURNING_SQL = with_gold_sql(
    """SELECT month, count(*) FILTER (WHERE month = fmonth) AS new_customers,
              count(*) FILTER (WHERE month <> fmonth) AS returning_customers,
              CAST(coalesce(sum(s) FILTER (WHERE month = fmonth), 0) AS BIGINT) AS new_sales,
              CAST(coalesce(sum(s) FILTER (WHERE month <> fmonth), 0) AS BIGINT) AS returning_sales
       FROM cm JOIN fm ON cm.customer_id = fm.customer_id GROUP BY month""",
    [
        ("cm", """SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
                         sum(sales_amount) AS s
                  FROM g_fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""),
        ("fm", "SELECT customer_id, min(month) AS fmonth FROM cm GROUP BY 1"),
    ],
)

COHORT_RETENTION_SQL = with_gold_sql(
    """SELECT f.cohort_month,
              CAST((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month))
                   AS INTEGER) AS months_since,
              count(*) AS active_customers, z.cohort_size, CAST(count(*) AS DOUBLE) / z.cohort_size AS retention
       FROM a JOIN f ON a.customer_id = f.customer_id JOIN z ON f.cohort_month = z.cohort_month
       GROUP BY 1, 2, z.cohort_size""",
    [
        ("a", """SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
                 FROM g_fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""),
        ("f", "SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1"),
        ("z", "SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1"),
    ],
)

PRODUCT_PERFORMANCE_SQL = with_gold_sql(PERFORMANCE_BODY)

TOP_PRODUCTS_SQL = with_gold_sql(
    "SELECT category, product_key, product_name, total_sales, sales_rank FROM perf WHERE sales_rank <= 5",
    [("perf", PERFORMANCE_BODY)],
)

PRODUCT_ABC_SQL = with_gold_sql(
    """SELECT product_key, total_sales, position,
              CASE WHEN tot <> 0 THEN CAST(cum AS DOUBLE) / tot END AS cum_share,
              CASE WHEN tot <> 0 AND CAST(cum AS DOUBLE) / tot <= 0.8 THEN 'A'
                   WHEN tot <> 0 AND CAST(cum AS DOUBLE) / tot <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
       FROM (SELECT product_key, total_sales,
                    row_number() OVER (ORDER BY total_sales DESC, product_key ASC) AS position,
                    sum(total_sales) OVER (ORDER BY total_sales DESC, product_key ASC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                    sum(total_sales) OVER () AS tot
             FROM (SELECT product_key, CAST(coalesce(total_sales, 0) AS BIGINT) AS total_sales FROM perf))""",
    [("perf", PERFORMANCE_BODY)],
)

SALES_TRENDS_SQL = with_gold_sql(
    """SELECT month, total_sales, orders,
              CAST(sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS BIGINT) AS running_total,
              total_sales - lag(total_sales) OVER (ORDER BY month) AS change
       FROM m""",
    [("m", """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
                     CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
                     count(DISTINCT order_number) AS orders
              FROM g_fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")],
)

SALES_BY_COUNTRY_YEAR_SQL = with_gold_sql(
    """SELECT d.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
              CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
              CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
              count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_id) AS customers
       FROM g_fact_sales f LEFT JOIN g_dim_customers d ON f.customer_id = d.customer_id
       WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""
)

SALES_BY_CATEGORY_MONTH_SQL = with_gold_sql(
    """SELECT d.category, d.subcategory, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
              CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
              CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
              count(DISTINCT f.order_number) AS orders
       FROM g_fact_sales f LEFT JOIN g_dim_products d ON f.product_key = d.product_key
       WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3"""
)

SALES_KPIS_BY_YEAR_SQL = with_gold_sql(
    """SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
              CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
              CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
              count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers,
              count(DISTINCT product_key) AS products,
              CASE WHEN count(DISTINCT order_number) <> 0
                   THEN CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) / count(DISTINCT order_number) END
                AS avg_order_value,
              count(*) FILTER (WHERE customer_id IS NULL OR product_key IS NULL) AS unmatched_lines
       FROM g_fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""
)

CATEGORY_YEAR_OVER_YEAR_SQL = with_gold_sql(
    """SELECT y.category, y.order_year, y.total_sales, p.total_sales AS prev_year_sales,
              CASE WHEN p.total_sales <> 0 THEN CAST(y.total_sales - p.total_sales AS DOUBLE) / p.total_sales END
                AS growth
       FROM y LEFT JOIN y p ON y.category IS NOT DISTINCT FROM p.category AND p.order_year = y.order_year - 1""",
    [("y", """SELECT d.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
                     CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
              FROM g_fact_sales f LEFT JOIN g_dim_products d ON f.product_key = d.product_key
              WHERE f.order_date IS NOT NULL GROUP BY 1, 2""")],
)

ORDER_HEADERS_SQL = with_gold_sql(
    """SELECT order_number, min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customers,
              count(*) AS lines, min(order_date) AS order_date, max(shipping_date) AS last_ship_date,
              min(due_date) AS due_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
              CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS products
       FROM g_fact_sales GROUP BY order_number"""
)

SHIPPING_LEAD_TIMES_SQL = with_gold_sql(
    """SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
              count(sls_ship_dt) AS shipped_lines, avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
              CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
              count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
              count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS negative_lines
       FROM s_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1"""
)

LATE_SHIPMENTS_SQL = with_gold_sql(
    """SELECT sls_ord_num, count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
              CAST(max(CASE WHEN sls_ship_dt > sls_due_dt THEN sls_ship_dt - sls_due_dt END) AS INTEGER)
                AS max_days_late,
              min(sls_cust_id) AS customer_id
       FROM s_crm_sales_details GROUP BY sls_ord_num
       HAVING count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) > 0"""
)

REPORT_SQL = {
    "customer_behavior": CUSTOMER_BEHAVIOR_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_age_bands": CUSTOMER_AGE_BANDS_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "demographic_sales_mix": DEMOGRAPHIC_SALES_MIX_SQL,
    "new_vs_returning_customers": NEW_VS_RETURNING_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "top_products_per_category": TOP_PRODUCTS_SQL,
    "product_abc_classes": PRODUCT_ABC_SQL,
    "sales_trends": SALES_TRENDS_SQL,
    "sales_by_country_year": SALES_BY_COUNTRY_YEAR_SQL,
    "sales_by_category_month": SALES_BY_CATEGORY_MONTH_SQL,
    "sales_kpis_by_year": SALES_KPIS_BY_YEAR_SQL,
    "category_year_over_year": CATEGORY_YEAR_OVER_YEAR_SQL,
    "order_headers": ORDER_HEADERS_SQL,
    "shipping_lead_times": SHIPPING_LEAD_TIMES_SQL,
    "late_shipments": LATE_SHIPMENTS_SQL,
}
