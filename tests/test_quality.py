"""Quality checks on rows worked out by hand, and their summary."""

from __future__ import annotations

import datetime as dt

from tessera.plans import quality
from tessera.schemas import SILVER

LOADED = dt.datetime(2026, 1, 1)


def test_every_check_by_hand(spark):
    # All rows are made up for this test.
    day, next_day = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    silver = {
        "crm_cust_info": [(1, "A", "x", "y", "Single", "n/a", day), (1, " A", "x", "y", None, "n/a", day)],
        "crm_prd_info": [
            (7, "C", "K", "Cap ", 5, "Road", day, None), (8, "C", "K", "Cup", -1, "Road", next_day, day),
            (None, "C", "L", "Can", None, "n/a", day, day), (7, "C", "L", None, 0, "n/a", None, day),
        ],
        "crm_sales_details": [
            ("S1", "K", 1, day, next_day, next_day, 6, 2, 3), ("S2", "K", 1, next_day, day, None, 7, 2, 3),
            ("S3", "K", 1, day, day, day, None, None, 3), ("S4", "K", 1, next_day, None, day, 7, 2, 3),
            ("S5", "K", 1, None, day, day, -2, 1, -2),
        ],
        "erp_cust_az12": [("a", dt.date(1900, 1, 1), "Male"), ("b", day, None), ("c", dt.date(2026, 1, 2), "Male")],
        "erp_loc_a101": [("a", "Peru"), ("b", None), ("c", "Chad"), ("d", "Peru")],
        "erp_px_cat_g1v2": [("X", "Bikes", " Road", "Yes"), ("Y", "Bikes", "Road", "Yes\r"), ("Z", None, None, "No ")],
    }
    frames = {t: spark.createDataFrame([(*row, LOADED) for row in rows], SILVER[t]) for t, rows in silver.items()}
    raw_dates = [(0,), (20250501,), (2025051,), (-20250501,), (20500102,), (18991231,), (None,)]
    raw = spark.createDataFrame(raw_dates, "sls_due_dt int")
    frame_of = lambda layer, table: raw if layer == "bronze" else frames[table]
    ids = {"check_product_dates": "prd_id", "check_sales_chronology": "sls_ord_num", "check_category_spaces": "id"}
    found = {}
    for name in quality.CHECKS:
        rows = quality.apply_check(name, frame_of)
        found[name] = [tuple(row) for row in (rows.select(ids[name]) if name in ids else rows).collect()]
    # These two are sorted, with NULLs first.
    assert found.pop("check_sales_consistency") == [(None, None, 3), (-2, 1, -2), (7, 2, 3)]
    assert found.pop("review_country") == [(None,), ("Chad",), ("Peru",)]
    assert {name: sorted(rows, key=repr) for name, rows in found.items()} == {
        "check_customer_key": [(1, 2)], "check_customer_key_spaces": [(" A",)], "review_marital_status": [("Single",), (None,)],
        "check_product_key": [(7, 2), (None, 1)], "check_product_name_spaces": [("Cap ",)], "check_product_cost": [(-1,), (None,)],
        "review_product_line": [("Road",), ("n/a",)], "check_product_dates": [(8,)],
        "check_raw_due_date": [(-20250501,), (18991231,), (2025051,), (20500102,), (None,)],
        "check_sales_chronology": [("S2",), ("S4",)], "check_birth_dates": [(dt.date(1900, 1, 1),), (dt.date(2026, 1, 2),)],
        "review_gender": [("Male",), (None,)], "check_category_spaces": [("X",), ("Z",)],
        "review_maintenance": [("No ",), ("Yes",), ("Yes\r",)],
    }


def test_summary_counts_what_the_checks_return(spark, odd_dir):
    rows = {r.check_name: r for r in quality.run_quality_checks(spark, odd_dir).collect()}
    assert list(rows) == list(quality.CHECKS)
    for name, row in rows.items():
        count = quality.run_check(spark, odd_dir, name).count()
        assert (row.result_rows, row.passed) == (count, count == 0 if row.kind == "violation" else None)


def test_checks_catch_bronze_duplicates(spark, sf_mid):
    """Key checks run on bronze customers must find repeats; an empty result proves nothing."""
    from tessera.sources.tables import read_bronze

    out = quality.check_customer_key_rows(read_bronze(spark, sf_mid, "crm_cust_info"))
    assert out.count() > 0


def test_a_check_that_errors_leaves_the_others(spark, sf_small):
    whole = {r.check_name: tuple(r) for r in quality.run_quality_checks(spark, sf_small).collect()}
    frames = quality.landing_frames(spark, sf_small)

    def broken(layer, table):
        if table == "erp_loc_a101":
            raise OSError("made up for this test")
        return frames(layer, table)

    got = {r.check_name: tuple(r) for r in quality.run_checks(spark, broken).collect()}
    assert got == whole | {"review_country": ("review_country", "review", None, None)}
