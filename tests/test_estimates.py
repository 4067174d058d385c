"""Approximate reports against exact counts; clustering and forecasting against known answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tessera.plans import estimates
from tessera.plans.gold import Gold
from tessera.plans.reports import order_headers_report


def test_approx_buyers_within_five_percent(spark, sf_mid):
    fact = Gold(spark, sf_mid).fact_sales
    got = {r.month: r for r in estimates.approx_buyers_by_month(fact).collect()}
    exact = fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("buyers")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.month].lines == r.lines
        assert abs(got[r.month].approx_buyers - r.buyers) <= 0.05 * r.buyers


def test_quantiles_are_real_order_totals_within_rank_error(spark, sf_mid):
    headers = order_headers_report(Gold(spark, sf_mid).fact_sales)
    got = {r.order_year: r for r in estimates.order_value_quantiles(headers).collect()}
    totals = headers.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull()).select(
        F.year("order_date").alias("y"), "total_sales").collect()
    by_year: dict[int, list[int]] = {}
    for r in totals:
        by_year.setdefault(r.y, []).append(r.total_sales)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].orders == n
        for q, v in ((0.5, got[year].p50), (0.9, got[year].p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_segments_recover_separated_groups(spark):
    # Customer figures made up for this test.
    rows = []
    for i in range(60):
        rows.append((i, 5 + i % 3, 40 + i % 5, 90000 + i))       # recent, frequent, big spenders
        rows.append((1000 + i, 700 + i % 7, 1, 20 + i % 4))      # lapsed one-time buyers
    rfm = spark.createDataFrame(rows, "customer_id long, recency_days int, frequency long, monetary long")
    out = {r.customer_id: r.segment for r in estimates.segment_customers(rfm, k=2).collect()}
    assert {out[i] for i in range(60)} == {0}
    assert {out[1000 + i] for i in range(60)} == {1}


def test_forecast_reproduces_exact_trend_and_season(spark):
    # A sales history made up for this test: linear trend plus a December peak.
    rows = []
    start = dt.date(2020, 1, 1)
    for m in range(36):
        month = dt.date(start.year + (m // 12), m % 12 + 1, 1)
        rows.append(("Bikes", month, 1000.0 + 10.0 * m + (50.0 if month.month == 12 else -50.0 / 11)))
    history = spark.createDataFrame(rows, "category string, month date, sales double")
    got = {r.month: r.forecast_sales for r in estimates.forecast_sales(history, 12).collect()}
    assert len(got) == 12
    for m in range(36, 48):
        month = dt.date(start.year + (m // 12), m % 12 + 1, 1)
        want = 1000.0 + 10.0 * m + (50.0 if month.month == 12 else -50.0 / 11)
        assert math.isclose(got[month], want, rel_tol=1e-6, abs_tol=1e-6)


def test_every_category_is_forecast_for_the_same_months(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(36)]
    history = [("runs", m, 100.0) for m in months] + [("ended", m, 100.0) for m in months[:18]] + [(None, months[-1], 5.0)]
    rows = estimates.forecast_sales(spark.createDataFrame(history, "category string, month date, sales double")).collect()
    ahead = {dt.date(2023, m, 1) for m in range(1, 13)}
    for category in ("runs", "ended", None):
        assert {r.month for r in rows if r.category == category} == ahead
    assert all(abs(r.forecast_sales - 100) < 1e-6 for r in rows if r.category == "runs")
    assert sum(r.forecast_sales for r in rows if r.category == "ended") < 600
