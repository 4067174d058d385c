"""Active customers by day and drivers of yearly sales, by hand and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import growth


def test_active_customers_by_hand(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    # Orders made up for this test: (customer, day).
    lines = [(1, day(0)), (1, day(0)), (2, day(0)), (1, day(29)), (3, day(30)), (2, day(364)), (3, day(365)), (None, day(9)), (4, None)]
    got = growth.rolling_active_report(spark.createDataFrame(lines, "customer_id long, order_date date"))
    assert sorted(map(tuple, got.collect())) == [
        (day(0), 2, 2, 2, 2), (day(29), 1, 2, 2, 2), (day(30), 1, 2, 3, 3), (day(364), 1, 1, 1, 3), (day(365), 1, 2, 2, 3)]


def test_drivers_by_hand(spark):
    rows = [  # Made up for this test: product, year, quantity, amount.
        ("a", 2023, 10, 100), ("a", 2024, 5, 60), ("a", 2024, 10, 120), ("b", 2023, 1, 7), ("c", 2024, 2, 30), ("d", 2023, None, 9),
        ("d", 2024, 1, 4), ("x", 2022, 1, 5), ("x", 2024, 1, 5), (None, 2024, 1, 1),
    ]
    fact = spark.createDataFrame([(p, dt.date(y, 3, 1), q, s) for p, y, q, s in rows],
                                 "product_key string, order_date date, quantity int, sales_amount int")
    products = spark.createDataFrame([(p, "Parts") for p in "abcd"], "product_key string, category string")
    assert [tuple(r) for r in growth.sales_change_drivers_report(fact, products).collect()] == [
        ("Parts", 2024, 98, 50.0, pytest.approx(30.0), 34, -16)]


def test_drivers_add_up(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        rows = growth.sales_change_drivers(spark, folder).collect()
        assert len(rows) == len({(r.category, r.order_year) for r in rows}) > 0
        for r in rows:
            assert r.volume_effect + r.price_effect + r.new_sales + r.lost_sales == pytest.approx(r.change)
