"""Point-in-time costing, margins and product pairs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import product_analytics as pa


def test_version_lookup_against_brute_force(spark):
    d = dt.date
    # Product versions and order lines made up for this test.
    products = spark.createDataFrame(
        [
            (1, "A_B", "X", 10, d(2020, 1, 1), d(2020, 6, 30)),
            (2, "A_B", "X", 20, d(2020, 7, 1), None),
            (3, "C_D", "X", 30, d(2020, 3, 1), None),   # same short key under another category
            (4, "A_B", "Y", 40, d(2021, 1, 1), None),
        ],
        "prd_id long, cat_id string, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date",
    )
    sales = spark.createDataFrame(
        [("SO1", "X", d(2019, 12, 31), 1, 5), ("SO2", "X", d(2020, 2, 1), 1, 5), ("SO3", "X", d(2020, 4, 1), 2, 5),
         ("SO3", "X", d(2020, 4, 1), 2, 5), ("SO4", "X", d(2020, 8, 1), 1, 5), ("SO5", "Y", None, 1, 5),
         ("SO6", None, d(2021, 2, 1), 1, 5), ("SO7", "Y", d(2021, 2, 1), 1, None)],
        "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_quantity int, sls_sales int",
    )
    got = sorted((r.sls_ord_num, r.prd_id) for r in pa.sales_with_versions(sales, products).collect())
    prods = products.collect()

    def brute(key, day):
        if key is None or day is None:
            return None
        hits = [p for p in prods if p.prd_key == key and p.prd_start_dt <= day
                and (p.prd_end_dt is None or p.prd_end_dt >= day)]
        return max(hits, key=lambda p: (p.prd_start_dt, p.prd_id)).prd_id if hits else None

    want = sorted((s.sls_ord_num, brute(s.sls_prd_key, s.sls_order_dt)) for s in sales.collect())
    assert got == want
    assert dict(got)["SO3"] == 3


def _lines_and_products(spark, products: int, dates: int):
    """Made-up order lines, one per product and date, and one open version of each product."""
    day = F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % dates).cast("int"))
    key = F.concat(F.lit("P"), F.floor(F.col("id") / dates).cast("string"))
    lines = spark.range(products * dates).select(
        F.lit("SO1").alias("sls_ord_num"), key.alias("sls_prd_key"), day.alias("sls_order_dt"),
        F.lit(2).alias("sls_quantity"), F.lit(9).alias("sls_sales"),
    )
    versions = spark.range(products).select(
        F.col("id").alias("prd_id"), F.lit("A_B").alias("cat_id"), F.concat(F.lit("P"), F.col("id").cast("string")).alias("prd_key"),
        F.lit(3).alias("prd_cost"), F.lit(dt.date(2020, 1, 2)).alias("prd_start_dt"), F.lit(None).cast("date").alias("prd_end_dt"),
    )
    return lines, versions


def test_many_dates_do_not_enlarge_the_version_lookup(spark):
    costed = pa.sales_with_versions(*_lines_and_products(spark, 300, 400))
    plan = costed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert costed.count() == 120_000 and costed.where("prd_id IS NOT NULL").count() == 300 * 399


def test_margins_of_many_products_do_not_sort_the_lines(spark):
    margins = pa.margins(pa.sales_with_versions(*_lines_and_products(spark, 100_001, 2)))
    plan = margins._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    totals = margins.selectExpr("count(*)", "sum(lines)", "sum(revenue)", "sum(cost)").first()
    assert tuple(totals) == (100_001, 100_001, 900_009, 600_006)


def test_product_pairs_against_brute_force_with_a_huge_order(spark):
    import itertools
    import random

    rng = random.Random(11)
    # Order lines made up for this test.
    lines = []
    for o in range(300):
        for _ in range(rng.randint(1, 4)):
            lines.append((f"SO{o}", f"P{rng.randint(0, 12)}"))
    lines += [("SOBIG", f"P{p}") for p in range(13)] * 40      # one order with a third of the lines
    lines += [(None, "P1"), ("SO1", None)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    got = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, round(r.lift, 9))
           for r in pa.product_pairs(sales, min_orders=5).collect()}

    baskets: dict[str, set] = {}
    for o, p in lines:
        if o is not None and p is not None:
            baskets.setdefault(o, set()).add(p)
    total = len({o for o, _ in lines if o is not None})
    support: dict[str, int] = {}
    for items in baskets.values():
        for p in items:
            support[p] = support.get(p, 0) + 1
    together: dict[tuple, int] = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            together[(a, b)] = together.get((a, b), 0) + 1
    want = {k: (n, support[k[0]], support[k[1]], round(n * total / (support[k[0]] * support[k[1]]), 9))
            for k, n in together.items() if n >= 5}
    assert got == want and len(want) > 0
