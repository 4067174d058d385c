"""Loading feed lines in one pass, and what repeated loads leave in storage."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import warehouse as wh
from tessera.plans.bronze import load_feed
from tessera.plans.quality import run_quality_checks
from tessera.schemas import TABLE_ORDER
from tessera.sources.loads import REJECTED, sort_lines
from tessera.sources.store import (
    add_rows, current_version, live_parts, purge, read_table, readable_versions, replace_table,
)
from tessera.sources.tables import read_bronze, read_landing


def counting(lines, seen):
    """``lines``, adding each row that is computed to the accumulator ``seen``."""

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return lines.mapInPandas(count, lines.schema)


def test_each_line_is_read_once(spark, sf_small, scratch_dir):
    lines = read_landing(spark, sf_small, "feed_lines")
    seen = spark.sparkContext.accumulator(0)
    report = wh.run_bronze_load(spark, counting(lines, seen), scratch_dir)
    assert [r[5] for r in report] == ["ok"] * 6
    assert seen.value == lines.count()
    seen = spark.sparkContext.accumulator(0)
    rows = load_feed(counting(lines, seen), "crm_sales_details", f"{scratch_dir}/one")
    assert rows.count() == report[2][2]
    assert seen.value <= lines.count()


def test_counts_equal_the_parts(spark, odd_dir, scratch_dir):
    loaded = sort_lines(read_landing(spark, odd_dir, "feed_lines"), scratch_dir)
    assert {t: loaded.read(t).count() for t in TABLE_ORDER} == loaded.good
    bad = loaded.read(REJECTED)
    assert bad.count() == loaded.rejected
    assert bad.where("reason <> 'unknown_feed'").count() == sum(loaded.bad.values())


def test_failed_feed_leaves_its_table_and_no_rows(spark, scratch_dir):
    # Lines made up for this test: one good and one bad line for each of two feeds.
    lines = [("source_erp/cust_az12_0.csv", 2, "A,1970-01-01,F"), ("source_erp/cust_az12_0.csv", 3, "A,1970-01-01"),
             ("source_erp/loc_a101_0.csv", 2, "A,DE")]
    lines = spark.createDataFrame(lines, "file string, line_no int, line string")
    assert [r[5] for r in wh.run_bronze_load(spark, lines, scratch_dir)] == ["ok"] * 6
    before = current_version(spark, wh.table_path(scratch_dir, "bronze", "erp_cust_az12"))
    report = wh.run_bronze_load(spark, lines, scratch_dir, max_errors=0)
    assert [(r[2], r[3], r[5]) for r in report] == [(0, 0, "ok")] * 3 + [(0, 1, "failed"), (0, 0, "skipped"), (0, 0, "skipped")]
    assert current_version(spark, wh.table_path(scratch_dir, "bronze", "erp_cust_az12")) == before
    parts = [d for _, folders, _ in os.walk(f"{scratch_dir}/loads") for d in folders if d == "part=erp_cust_az12"]
    assert len(parts) == 1


def test_twenty_loads_leave_three_versions(spark, scratch_dir):
    table = f"{scratch_dir}/silver/numbers"
    for n in range(20):
        replace_table(spark.range(n), table)
    assert readable_versions(spark, table) == 3 and read_table(spark, table).count() == 19
    # Versions of other runs are not this run's to remove.
    os.rename(f"{table}/{os.path.basename(current_version(spark, table))}", f"{table}/v-other")
    replace_table(spark.range(5), table)
    assert purge(spark, table) == 2 and purge(spark, table) == 0
    assert os.path.isdir(f"{table}/v-other") and read_table(spark, table).count() == 5


def test_a_broken_load_leaves_nothing(spark, scratch_dir):
    with pytest.raises(Exception):
        replace_table(spark.range(100).select(F.raise_error(F.lit("made up for this test"))), f"{scratch_dir}/silver/broken")
    assert [name for name in os.listdir(f"{scratch_dir}/silver/broken") if name.startswith("v-")] == []


def test_added_rows_leave_the_others_alone(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/silver/numbers"
    replace_table(spark.range(3), table)
    first = live_parts(spark, table)[0]
    assert add_rows(spark.range(3, 5), table, ["x"]) == 2
    assert live_parts(spark, table)[0] == first and live_parts(spark, table)[1].sources == ("x",)
    assert add_rows(spark.range(0), table) == 0 and len(live_parts(spark, table)) == 2
    assert purge(spark, table) == 1 and sorted(r.id for r in read_table(spark, table).collect()) == [0, 1, 2, 3, 4]
    monkeypatch.setattr("tessera.sources.store.MAX_PARTS", 2)
    assert add_rows(spark.range(5, 6), table, ["y"]) == 1
    assert [part.sources for part in live_parts(spark, table)] == [("y",)]
    assert purge(spark, table) == 1 and readable_versions(spark, table) == 1
    assert sorted(r.id for r in read_table(spark, table).collect()) == [0, 1, 2, 3, 4, 5]


def test_checks_counted_while_writing(spark, odd_dir, scratch_dir):
    bronze = lambda t: read_bronze(spark, odd_dir, t)
    counted: dict[str, int] = {}
    assert [r[4] for r in wh.run_silver_load(spark, bronze, scratch_dir, violations=counted)] == ["ok"] * 6
    assert len(counted) == 6
    whole = {r.check_name: r.result_rows for r in run_quality_checks(spark, odd_dir).collect()}
    assert counted == {name: whole[name] for name in counted}
