"""End-to-end loads: feeds to bronze to silver to gold, reruns and failures."""

from __future__ import annotations

import datetime as dt

from tessera.plans import bronze as bronze_plan
from tessera.plans import warehouse as wh
from tessera.sources.store import read_table
from tessera.sources.tables import read_landing


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_bronze_load_and_rerun(spark, sf_small, scratch_dir):
    lines = read_landing(spark, sf_small, "feed_lines")
    first = wh.run_bronze_load(spark, lines, scratch_dir)
    assert [r[5] for r in first] == ["ok"] * 6
    table = wh.table_path(scratch_dir, "bronze", "crm_cust_info")
    before = _rows(read_table(spark, table), ['*'])
    expected = _rows(bronze_plan.bronze_crm_cust_info(spark, sf_small), ['*'])
    assert before == expected and first[0][2] == len(expected)
    again = wh.run_bronze_load(spark, lines, scratch_dir)
    assert [(r[1], r[2], r[3]) for r in again] == [(r[1], r[2], r[3]) for r in first]
    assert _rows(read_table(spark, table), ['*']) == before
    quarantined = read_table(spark, wh.table_path(scratch_dir, "quarantine", "rejected_feed_lines")).count()
    assert quarantined == sum(r[3] for r in first)


def test_bronze_failure_skips_later_feeds(spark, sf_small, scratch_dir):
    lines = read_landing(spark, sf_small, "feed_lines")
    report = wh.run_bronze_load(spark, lines, scratch_dir, max_errors=-1)
    assert report[0][5] == "failed"
    assert [r[5] for r in report[1:]] == ["skipped"] * 5
    assert all(r[2] == 0 for r in report)


def test_refresh_end_to_end_and_restart(spark, sf_small, scratch_dir):
    lines = read_landing(spark, sf_small, "feed_lines")
    first = wh.refresh(spark, lines, scratch_dir)
    assert [r[3] for r in first] == ["ok"] * 15
    fact = read_table(spark, wh.table_path(scratch_dir, "gold", "fact_sales"))
    silver_sales = read_table(spark, wh.table_path(scratch_dir, "silver", "crm_sales_details"))
    assert fact.count() == silver_sales.count()
    summary = read_table(spark, wh.table_path(scratch_dir, "checks", "quality_summary"))
    assert summary.count() == 16
    again = wh.refresh(spark, lines, scratch_dir)
    assert again == first
    assert _rows(read_table(spark, wh.table_path(scratch_dir, "gold", "fact_sales")), fact.columns) == _rows(
        fact, fact.columns)


def test_reports_over_stored_gold(spark, sf_small, scratch_dir):
    from tessera.plans import reports
    from tessera.plans.gold import Gold, StoredGold
    from tests.oracle import normalized

    wh.refresh(spark, read_landing(spark, sf_small, "feed_lines"), scratch_dir)
    stored = StoredGold(spark, scratch_dir)
    live = Gold(spark, scratch_dir, bronze=lambda t: read_table(spark, wh.table_path(scratch_dir, "bronze", t)))
    for build in (
        lambda g: reports.customer_behavior_report(g.fact_sales, g.dim_customers),
        lambda g: reports.sales_trends_report(g.fact_sales),
        lambda g: reports.product_performance_report(g.fact_sales, g.dim_products),
    ):
        a = normalized([tuple(r) for r in build(stored).collect()])
        b = normalized([tuple(r) for r in build(live).collect()])
        assert a == b and len(a) > 0


def test_refresh_skips_gold_after_a_failed_feed(spark, sf_small, scratch_dir):
    lines = read_landing(spark, sf_small, "feed_lines")
    report = wh.refresh(spark, lines, scratch_dir, max_errors=-1)
    # A warehouse that holds tables of an earlier run gives the same report.
    wh.run_bronze_load(spark, lines, f"{scratch_dir}/used")
    assert wh.refresh(spark, lines, f"{scratch_dir}/used", max_errors=-1) == report
    by_layer = {}
    for layer, table, rows, status in report:
        by_layer.setdefault(layer, []).append((table, rows, status))
    assert by_layer["bronze"][0][2] == "failed"
    assert all(status == "skipped" for _, _, status in by_layer["bronze"][1:])
    assert all(status == "skipped" for _, _, status in by_layer["silver"])
    assert by_layer["gold"] == [(t, 0, "skipped") for t in wh.GOLD_TABLES]
