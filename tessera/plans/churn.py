"""How likely each customer is to stop ordering, learned from the customers' own past."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.gold import Gold
from tessera.settings import as_of_date, fresh_work_dir
from tessera.sources.store import stored_table

FEATURES = ["order_rate", "recency", "recent_orders"]


def buying_habits(lines: DataFrame, day: _dt.date, days: int) -> DataFrame:
    """Per customer with a line before ``day``: the last order date and the features of FEATURES.

    Rates are taken over the whole history up to ``day``, so that those of
    different days compare.
    """
    before = lines.where(F.col("order_date") < F.lit(day))
    first_day = before.agg(F.min("order_date")).first()[0] or day
    history = max((day - first_day).days, 1)
    recent = F.when(F.col("order_date") >= F.date_sub(F.lit(day), 2 * days), F.col("order_number"))
    habits = before.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_number").alias("orders"),
        F.count_distinct(recent).alias("recent"),
    ).select(
        "customer_id", "last_order_date", F.log1p(F.col("orders") * 1000 / history).alias("order_rate"),
        F.log1p(F.datediff(F.lit(day), "last_order_date")).alias("recency"),
        F.log1p("recent").alias("recent_orders"),
    )
    # Written once: the model is fitted and applied in several passes.
    return stored_table(habits, fresh_work_dir(lines.sparkSession, "buying-habits"))


def churn_risk(fact: DataFrame, as_of: _dt.datetime | _dt.date, days: int = 180) -> DataFrame:
    """Per customer the probability of no order in the ``days`` days from the date of ``as_of``.

    A logistic regression learns from the same customers ``days`` days earlier,
    whose outcome is known by then; later lines have no influence. With too short a
    history to learn from, every risk is 0.5.
    """
    day = as_of_date(as_of)
    lines = fact.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(day)))
    lines = lines.select("customer_id", "order_date", "order_number")
    earlier = day - _dt.timedelta(days=days)
    ordered = lines.where(F.col("order_date") >= F.lit(earlier)).select("customer_id").distinct().withColumn("label", F.lit(0.0))
    known = buying_habits(lines, earlier, days).join(ordered, "customer_id", "left").fillna(1.0, ["label"])
    now = buying_habits(lines, day, days)
    if known.isEmpty():
        return now.select("customer_id", "last_order_date", F.lit(0.5).alias("churn_risk"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    model = LogisticRegression(maxIter=50).fit(vectors)
    score = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients):
        score = score + F.col(feature) * float(weight)
    return now.select("customer_id", "last_order_date", (1 / (1 + F.exp(-score))).alias("churn_risk"))


def customer_churn_risk(
    spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2025, 7, 1), days: int = 180
) -> DataFrame:
    """Churn risk of the customers in the landing folder ``root``; the default day leaves the outcome known."""
    return churn_risk(Gold(spark, root).fact_sales, as_of, days)
