"""Estimates and models: approximate distinct buyers and order-value quantiles,
customer segments by clustering, and a monthly sales forecast per category.

The approximate reports use Spark's sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which merge partial sketches instead of
shuffling the raw values. Segmentation runs Spark ML's distributed k-means;
the forecast fits each category's trend and seasonality with aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.plans.gold import Gold, of_known_customers
from tessera.plans.reports import customer_rfm_report, order_headers_report
from tessera.settings import DEFAULT_AS_OF, fresh_work_dir
from tessera.sources.store import stored_table

# Relative standard deviation of the distinct-count sketch; 5% error is five deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/QUANTILE_ACCURACY of the orders.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct buyers per order month, each month sketched on its own."""
    counted = fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return counted.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"),
    )


def order_value_quantiles(headers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Order count and approximate median and 90th percentile order total per order year."""
    counted = headers.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    q = F.percentile_approx("total_sales", [0.5, 0.9], accuracy)
    agg = counted.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("__q")
    )
    return agg.select(
        "order_year", "orders", F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90")
    )


# ---------------------------------------------------------------- customer segments

SEGMENT_COUNT = 4
SEGMENT_SEED = 42


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Standardized log-scaled recency, frequency and monetary value as an ML feature vector.

    The three means and deviations come from one aggregate over all
    customers (a single six-number row), so scaling stays a narrow projection.
    """
    from pyspark.ml.feature import VectorAssembler

    logs = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("__r"),
        F.log1p(F.col("frequency")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0))).alias("__m"),
    )
    features = ("__r", "__f", "__m")
    stats = logs.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in features], *[F.stddev_pop(c).alias(f"{c}_std") for c in features]
    ).first()
    scaled = logs
    for c in features:
        mean, std = stats[f"{c}_mean"] or 0.0, stats[f"{c}_std"] or 0.0
        scaled = scaled.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(scaled)


def segment_customers(rfm: DataFrame, k: int = SEGMENT_COUNT, seed: int = SEGMENT_SEED) -> DataFrame:
    """Customers clustered by k-means on their scaled RFM values.

    Clusters are numbered by the mean monetary value of their members, highest
    first, so segment 0 is always the most valuable group.
    """
    from pyspark.ml.clustering import KMeans

    features = rfm_features(rfm)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="__cluster").fit(features)
    assigned = model.transform(features)
    value = assigned.groupBy("__cluster").agg(F.avg("monetary").alias("__value"))
    numbered = value.select(
        "__cluster", (F.row_number().over(Window.orderBy(F.col("__value").desc(), "__cluster")) - 1).alias("segment")
    )
    return assigned.join(F.broadcast(numbered), "__cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


# ---------------------------------------------------------------- forecast

FORECAST_MONTHS = 12


def monthly_category_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales per (category, month) of dated lines; unmatched products form the NULL category."""
    lines = lookup_join(
        fact.where(F.col("order_date").isNotNull()), dim_products.select("product_key", "category"),
        "product_key", "product_key",
    )
    return lines.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("sales")
    )


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def forecast_sales(history: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Sales per category in the ``horizon`` months after the last month of the whole history.

    The forecast is a linear trend plus calendar-month seasonality. Months
    without sales count as 0, from a category's first month to the last of the
    whole history, so one that has ended is forecast for the same months. With at least
    13 months of history the trend is the mean change over twelve months
    divided by twelve, and each calendar month's level is the mean of its
    de-trended values, which reproduces any series made of a linear trend
    and a fixed yearly pattern. Shorter histories get a least-squares line.
    All steps are aggregates over (category) or (category, month), so the
    fit is distributed like any other grouping.
    """
    last_month = history.agg(F.max("month")).scalar()
    span = history.groupBy("category").agg(F.min("month").alias("__first")).withColumn("__last", last_month)
    grid = span.select(
        "category", F.explode(F.sequence("__first", "__last", F.expr("interval 1 month"))).alias("month")
    )
    keyed = history.select(F.col("category").alias("__c"), F.col("month").alias("__mo"), "sales")
    filled = grid.join(
        keyed, grid["category"].eqNullSafe(keyed["__c"]) & (grid["month"] == keyed["__mo"]), "left"
    ).select("category", "month", F.coalesce("sales", F.lit(0.0)).alias("y"))
    filled = filled.withColumn("t", _month_index(F.col("month")).cast("double"))

    ols = filled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    ols = ols.select(
        F.col("category").alias("__c"), "last_month",
        F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
        .otherwise(0.0).alias("__ols"),
    )
    prev = filled.select(F.col("category").alias("__pc"), (F.col("t") + 12).alias("__pt"), F.col("y").alias("__py"))
    yoy = filled.join(prev, filled["category"].eqNullSafe(prev["__pc"]) & (filled["t"] == prev["__pt"])).groupBy(
        F.col("category").alias("__yc")
    ).agg((F.avg(F.col("y") - F.col("__py")) / 12.0).alias("__yoy"))
    coef = ols.join(yoy, ols["__c"].eqNullSafe(yoy["__yc"]), "left").select(
        "__c", "last_month", F.col("__yoy").isNotNull().alias("seasonal"),
        F.coalesce("__yoy", "__ols").alias("slope"),
    )
    detrended = filled.join(coef, filled["category"].eqNullSafe(coef["__c"])).withColumn(
        "__level", F.col("y") - F.col("slope") * F.col("t")
    )
    overall = detrended.groupBy(F.col("__c").alias("__oc")).agg(F.avg("__level").alias("__overall"))
    by_month = detrended.where("seasonal").groupBy(
        F.col("__c").alias("__mc"), F.month("month").alias("__moy")
    ).agg(F.avg("__level").alias("__season"))

    future = coef.select(
        "__c", "slope", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"), "last_month"
    ).withColumn("month", F.add_months("last_month", F.col("ahead")))
    future = future.withColumn("t", _month_index(F.col("month")).cast("double"))
    out = future.join(overall, future["__c"].eqNullSafe(overall["__oc"])).join(
        by_month, future["__c"].eqNullSafe(by_month["__mc"]) & (F.month(future["month"]) == by_month["__moy"]), "left"
    )
    level = F.coalesce(F.col("__season"), F.col("__overall"))
    trend = F.col("__overall") + F.col("slope") * F.col("t")
    return out.select(
        F.col("__c").alias("category"), "month",
        F.greatest(level + F.col("slope") * F.col("t"), F.lit(0.0)).alias("forecast_sales"),
        trend.alias("trend_sales"),
    )


# ---------------------------------------------------------------- jobs over a landing folder

def approx_monthly_buyers(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct buyers per month."""
    return approx_buyers_by_month(Gold(spark, root, as_of).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated median and 90th percentile order value per year."""
    return order_value_quantiles(order_headers_report(Gold(spark, root, as_of).fact_sales))


def customer_segments(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Behavioral customer segments from recency, frequency and monetary value."""
    g = Gold(spark, root, as_of)
    rfm = of_known_customers(customer_rfm_report(g.sales_as_delivered, as_of), g.customer_keys)
    # Clustering reads the figures many times, so they are stored, one row per customer.
    return segment_customers(stored_table(rfm, f"{fresh_work_dir(spark, 'customer_segments')}/rfm"))


def monthly_sales_forecast(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month sales forecast per product category."""
    g = Gold(spark, root, as_of)
    return forecast_sales(monthly_category_sales(g.fact_sales, g.dim_products))
