"""Product versions, churn risk and deliveries, against hand-worked rows and known outcomes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans.churn import churn_risk
from tessera.plans.delivery import apply_delivery, changes, new_rows
from tessera.plans.gold import Gold
from tessera.plans.history import product_version_history, version_history
from tessera.sources.tables import read_bronze


def test_versions_by_hand(spark):
    t, d = dt.datetime, dt.date
    # Product versions made up for this test.
    rows = [
        (2, "AB-CD-X1", "New", 5, " m", t(2020, 3, 1, 9), None), (1, "AB-CD-X1", "Old", None, "R", None, t(2020, 1, 1)),
        (2, "AB-CD-X1", "New", 5, " m", t(2020, 3, 1, 9), t(2021, 1, 1)), (3, "AB-CD-X1", "Newer", 7, None, t(2020, 3, 1, 10), None),
        (4, "ab-CD-X1", "Other case", 1, "S", t(2020, 1, 1), None), (5, None, "No key", 1, "S", t(2020, 1, 1), None),
    ]
    bronze = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                         "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    got = sorted(tuple(r) for r in version_history(bronze).collect())
    assert got == [
        ("AB-CD-X1", 1, "AB_CD", "X1", 1, "Old", 0, "Road", None, d(2020, 2, 29), False),
        ("AB-CD-X1", 2, "AB_CD", "X1", 2, "New", 5, "Mountain", d(2020, 3, 1), d(2020, 2, 29), False),
        ("AB-CD-X1", 3, "AB_CD", "X1", 3, "Newer", 7, "n/a", d(2020, 3, 1), None, True),
        ("ab-CD-X1", 1, "ab_CD", "X1", 4, "Other case", 1, "Other Sales", d(2020, 1, 1), None, True),
    ]


def test_versions_of_odd_products(spark, odd_dir):
    bronze = read_bronze(spark, odd_dir, "crm_prd_info").where("prd_key IS NOT NULL")
    history = product_version_history(spark, odd_dir).collect()
    assert len(history) == bronze.drop("prd_end_dt").distinct().count()
    numbers = {}
    for row in history:
        numbers.setdefault(row.source_key, []).append(row.version_no)
    assert all(sorted(own) == list(range(1, len(own) + 1)) for own in numbers.values())
    assert sum(r.is_current for r in history) == len(numbers)


def test_churn_risk_against_what_happened(spark, sf_mid):
    fact = Gold(spark, sf_mid).fact_sales.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    day = dt.date(2025, 7, 1)
    risk = {r.customer_id: r.churn_risk for r in churn_risk(fact, day).collect()}
    orders = dict(fact.where(F.col("order_date") < day).groupBy("customer_id").agg(F.count_distinct("order_number")).collect())
    came = {r[0] for r in fact.where(F.col("order_date").between(day, day + dt.timedelta(days=179))).select("customer_id").distinct().collect()}
    assert risk.keys() == orders.keys()

    def ranked_right(score):
        stayed, returned = Counter(score[c] for c in score if c not in came), Counter(score[c] for c in score if c in came)
        right = sum(n * m * (1 if a > b else 0.5 if a == b else 0) for a, n in stayed.items() for b, m in returned.items())
        return right / (stayed.total() * returned.total())

    assert ranked_right({c: round(r, 3) for c, r in risk.items()}) >= ranked_right({c: -n for c, n in orders.items()}) - 0.03
    assert abs(sum(risk.values()) / len(risk) - sum(c not in came for c in risk) / len(risk)) < 0.05
    # Later lines have no influence.
    cut = {r.customer_id: r.churn_risk for r in churn_risk(fact.where(F.col("order_date") < day), day).collect()}
    assert all(abs(cut[c] - risk[c]) < 1e-6 for c in risk)


def test_changes_count_repeats(spark):
    schema = "a int, b string"
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], schema)
    after = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (2, "x"), (4, "z")], schema)
    assert tuple(changes(before, after).first()) == (4, 5, 3, 2)
    assert sorted(map(tuple, new_rows(after, before).collect())) == [(4, "z")]


def test_delivery_and_its_repeat(spark, sf_small, scratch_dir):
    report = {(r.layer, r.table_name): r for r in apply_delivery(spark, sf_small, warehouse=scratch_dir).collect()}
    assert len(report) == 15
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in report.values())
    assert all(r.removed == 0 for (layer, _), r in report.items() if layer == "bronze")
    assert report["bronze", "crm_sales_details"].added > 0 and report["gold", "fact_sales"].added > 0
    again = apply_delivery(spark, sf_small, warehouse=scratch_dir).collect()
    assert [(r.added, r.removed) for r in again] == [(0, 0)] * 15
    assert {(r.layer, r.table_name): r.rows_before for r in again} == {key: r.rows_after for key, r in report.items()}
