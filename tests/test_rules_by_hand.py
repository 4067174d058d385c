"""Checks, dimensions and reports on a few rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tessera.plans import gold, quality, reports
from tessera.schemas import SILVER

D = dt.date
LOADED = dt.datetime(2026, 1, 1)


def silver(spark, table, rows):
    return spark.createDataFrame([(*row, LOADED) for row in rows], SILVER[table])


def values(df):
    return [tuple(row) for row in df.collect()]


def unordered(df):
    return sorted(values(df), key=repr)


def sales_lines(spark, rows):
    """Silver sales from (order, order date, ship date, due date, amount, quantity, price)."""
    return silver(spark, "crm_sales_details", [(r[0], "P", 7, *r[1:]) for r in rows])


def test_measures(spark):
    day = D(2025, 1, 1)
    measures = [
        (10, 2, 5), (10, 3, 3), (10, 3, 3), (None, 1, 1), (None, 1, 1), (5, None, 5), (0, 0, 5), (-4, 2, -2),
        (2**31 - 1, 65536, 65536),
    ]
    found = quality.check_sales_consistency_rows(sales_lines(spark, [("a", day, day, day, *m) for m in measures]))
    assert values(found) == [
        (None, 1, 1), (-4, 2, -2), (0, 0, 5), (5, None, 5), (10, 3, 3), (2**31 - 1, 65536, 65536),
    ]


def test_chronology(spark):
    early, late = D(2025, 1, 1), D(2025, 1, 2)
    lines = [
        ("fine", early, early, early), ("shipped late", early, late, early), ("shipped before", late, early, None),
        ("due before", late, None, early), ("due before", late, None, early), ("no order date", None, early, early),
    ]
    found = quality.check_sales_chronology_rows(sales_lines(spark, [(*line, 1, 1, 1) for line in lines]))
    assert sorted(r.sls_ord_num for r in found.collect()) == ["due before", "due before", "shipped before"]


def test_keys_padding_and_dates(spark):
    customers = silver(spark, "crm_cust_info", [
        (1, "A", None, None, "Single", "n/a", None), (1, "A ", None, None, "Single", "n/a", None),
        (None, " B", None, None, None, "n/a", None), (2, None, None, None, "Married", "n/a", None),
    ])
    assert unordered(quality.check_customer_key_rows(customers)) == [(1, 2), (None, 1)]
    assert unordered(quality.check_customer_key_spaces_rows(customers)) == [(" B",), ("A ",)]
    assert unordered(quality.review_marital_status_rows(customers)) == [("Married",), ("Single",), (None,)]
    births = silver(spark, "erp_cust_az12", [
        ("a", D(1916, 2, 9), None), ("b", D(1916, 2, 9), None), ("c", D(1916, 2, 10), None),
        ("d", D(2026, 1, 1), None), ("e", D(2026, 1, 2), None), ("f", None, None),
    ])
    assert unordered(quality.check_birth_dates_rows(births)) == [(D(1916, 2, 9),), (D(2026, 1, 2),)]


def test_customer_dimension(spark):
    customers = silver(spark, "crm_cust_info", [
        (1, "A", "Ann", "Lee", "Single", "Female", D(2025, 1, 1)), (2, "B", "Bo", None, "n/a", "n/a", None),
        (3, "A ", None, None, "n/a", "n/a", None), (4, None, None, None, "n/a", "n/a", None),
    ])
    demographics = silver(spark, "erp_cust_az12", [
        ("A", None, "Male"), ("A", D(1980, 1, 1), "Male"), ("A", D(1990, 1, 1), "n/a"), ("B", None, None),
        ("B", D(1970, 5, 5), "Male"), ("B", D(1970, 5, 5), "Female"), (None, D(1999, 9, 9), "Male"),
    ])
    locations = silver(spark, "erp_loc_a101", [("A", None), ("A", "Germany"), ("A", "France"), (None, "Spain")])
    assert unordered(gold.build_dim_customers(customers, demographics, locations)) == [
        (1, "A", "Ann", "Lee", "France", "Single", "Female", D(1990, 1, 1), D(2025, 1, 1)),
        (2, "B", "Bo", None, None, "n/a", "Female", D(1970, 5, 5), None),
        (3, "A ", None, None, None, "n/a", "n/a", None, None),
        (4, None, None, None, None, "n/a", "n/a", None, None),
    ]


def test_product_dimension(spark):
    products = silver(spark, "crm_prd_info", [
        (1, "C1", "X", "closed", 1, "Road", D(2025, 1, 1), D(2025, 2, 1)), (2, "C1", "X", "open", 2, "Road", D(2024, 1, 1), None),
        (3, "C2", "X", "same day", 3, "Road", D(2024, 1, 1), None), (9, "C1", "X", "no start", 4, "Road", None, None),
        (5, "C1", None, "no key", 5, "Road", D(2025, 1, 1), None), (6, "C3", "Y", "no category", 6, "n/a", None, None),
    ])
    categories = silver(spark, "erp_px_cat_g1v2", [
        ("C2", "Bikes", None, "No"), ("C2", "Bikes", "Road", "Yes"), ("C2", None, "A", "A"), ("C3 ", "Padded", "B", "B"),
    ])
    assert unordered(gold.build_dim_products(products, categories)) == [
        ("X", 3, "same day", "C2", "Bikes", "Road", "Yes", 3, "Road", D(2024, 1, 1)),
        ("Y", 6, "no category", "C3", None, None, None, 6, "n/a", None),
    ]


def fact_lines(spark):
    return spark.createDataFrame([
        ("o1", "p", 1, D(2025, 1, 5), None, None, 10, 1, 10), ("o1", "p", 1, D(2025, 1, 5), None, None, 10, 1, 10),
        ("o2", "q", 1, D(2025, 3, 1), None, None, None, 2, None), ("o3", "p", 2, D(2025, 1, 31), None, None, 7, None, 7),
        ("o4", None, 3, D(2025, 3, 9), None, None, 5, 1, 5), ("o4", "q", None, D(2025, 3, 9), None, None, 80, 1, 80),
        ("o5", "q", 4, None, None, None, None, None, None),
    ], "order_number string, product_key string, customer_id bigint, order_date date, shipping_date date, due_date date, "
       "sales_amount int, quantity int, price int")


def test_customer_reports(spark):
    fact = fact_lines(spark)
    people = spark.createDataFrame(
        [(1, "Ann", "Lee", "France"), (2, "Bo", None, None), (3, "Cy", None, None), (4, "Di", None, None), (5, "Ed", None, None)],
        "customer_id bigint, first_name string, last_name string, country string",
    )
    behavior = reports.customer_behavior_report(fact, people)
    assert unordered(behavior) == [
        (1, "Ann", "Lee", "France", 2, 20, 4, D(2025, 1, 5), D(2025, 3, 1), 10.0),
        (2, "Bo", None, None, 1, 7, None, D(2025, 1, 31), D(2025, 1, 31), 7.0),
        (3, "Cy", None, None, 1, 5, 1, D(2025, 3, 9), D(2025, 3, 9), 5.0),
        (4, "Di", None, None, 1, None, None, None, None, None),
    ]
    tied = behavior.selectExpr("customer_id", "first_name", "last_name", "country", "orders",
                               "if(customer_id = 3, 7, total_sales) AS total_sales")
    assert sorted((r.customer_id, r.sales_rank) for r in reports.top_customers_report(tied, 2).collect()) == [(1, 1), (2, 2), (3, 2)]
    assert len(reports.top_customers_report(tied, 4).collect()) == 4


def test_monthly_reports(spark):
    fact = fact_lines(spark)
    assert unordered(reports.new_vs_returning_report(fact)) == [
        (D(2025, 1, 1), 2, 0, 27, 0), (D(2025, 3, 1), 1, 1, 5, 0),
    ]
    assert unordered(reports.cohort_retention_report(fact)) == [
        (D(2025, 1, 1), 0, 2, 2, 1.0), (D(2025, 1, 1), 2, 1, 2, 0.5), (D(2025, 3, 1), 0, 1, 1, 1.0),
    ]


def test_order_headers(spark):
    headers = {r.order_number: tuple(r)[1:] for r in reports.order_headers_report(fact_lines(spark)).collect()}
    assert headers == {
        "o1": (1, 1, 2, D(2025, 1, 5), None, None, 20, 2, 1), "o2": (1, 1, 1, D(2025, 3, 1), None, None, None, 2, 1),
        "o3": (2, 1, 1, D(2025, 1, 31), None, None, 7, None, 1), "o4": (3, 1, 2, D(2025, 3, 9), None, None, 85, 2, 1),
        "o5": (4, 1, 1, None, None, None, None, None, 1),
    }


def test_order_headers_do_not_copy_lines(spark):
    plan = reports.order_headers_report(fact_lines(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
