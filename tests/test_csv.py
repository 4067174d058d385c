"""CSV feed files: strict reads, error budgets, and a round trip through Spark's CSV writer."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.sources.csv import TooManyBadLines, read_feed_csv
from tessera.sources.feeds import parse_feed
from tessera.sources.tables import read_landing
from tests.oracle import normalized


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_strict_read_keeps_quotes_spaces_and_nulls(spark, scratch_dir):
    # Rows made up for this test.
    _write(f"{scratch_dir}/source_erp/loc_a101.csv",
           'cid,cntry\r\nAW-1, usa \r\nAW-2,\r\n"AW-3",DE\r\n')
    rows = [tuple(r) for r in read_feed_csv(spark, scratch_dir, "erp_loc_a101").collect()]
    assert rows == [("AW-1", " usa "), ("AW-2", None), ('"AW-3"', "DE")]


def test_header_only_file(spark, scratch_dir):
    _write(f"{scratch_dir}/source_erp/cust_az12.csv", "cid,bdate,gen\n")
    assert read_feed_csv(spark, scratch_dir, "erp_cust_az12").count() == 0


@pytest.mark.parametrize("bad", ["AW1,1970-01-01", "AW1,1970-01-01,F,X", "AW1,notadate,F", "X" * 51 + ",1970-01-01,F"])
def test_bad_line_fails_by_default(spark, scratch_dir, bad):
    _write(f"{scratch_dir}/source_erp/cust_az12.csv", f"cid,bdate,gen\nAW0,1970-01-02,M\n{bad}\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, scratch_dir, "erp_cust_az12").collect()


def test_error_budget(spark, scratch_dir):
    _write(f"{scratch_dir}/source_erp/cust_az12.csv",
           "cid,bdate,gen\nAW0,1970-01-02,M\nAW1,1970-01-01\n" + "X" * 51 + ",1970-01-01,F\n")
    with pytest.raises(TooManyBadLines):
        read_feed_csv(spark, scratch_dir, "erp_cust_az12", max_errors=1)
    rows = [tuple(r) for r in read_feed_csv(spark, scratch_dir, "erp_cust_az12", max_errors=2).collect()]
    assert rows == [("AW0", dt.date(1970, 1, 2), "M")]


def test_round_trip_of_good_feed_lines(spark, sf_small, scratch_dir):
    lines = read_landing(spark, sf_small, "feed_lines")
    good = parse_feed(lines, "crm_prd_info")
    # An unquoted CSV cannot carry carriage returns or empty strings, so compare rows without them.
    clean = good.where(~F.exists(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("x")) for c in good.columns]),
                                 lambda v: (v == "") | v.contains("\r") | v.contains(",")))
    out = f"{scratch_dir}/source_crm/prd_info.csv"
    (clean.coalesce(1).write.option("header", True).option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out))
    back = read_feed_csv(spark, scratch_dir, "crm_prd_info")
    assert normalized([tuple(r) for r in back.collect()]) == normalized([tuple(r) for r in clean.collect()])


def test_bronze_load_from_csv_folder(spark, sf_small, scratch_dir):
    from tessera.plans import warehouse as wh
    from tessera.schemas import BRONZE, TABLE_FEED
    from tessera.sources.store import read_table

    src = f"{scratch_dir}/src"
    for table, schema in BRONZE.items():
        header = ",".join(schema.fieldNames())
        _write(f"{src}/{TABLE_FEED[table]}.csv", header + "\n")
    # Rows made up for this test; the demographics feed gets one short line.
    _write(f"{src}/source_crm/cust_info.csv",
           "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
           "1,AW1, Ann ,Lee,M,F,2020-01-01\n2,AW2,Bo,Ray,S,,\n")
    _write(f"{src}/source_erp/cust_az12.csv", "cid,bdate,gen\nNASAW1,1970-01-01,F\nAW2,1970-01-01\n")
    strict = wh.run_bronze_load_csv(spark, src, f"{scratch_dir}/wh1")
    assert [r[5] for r in strict] == ["ok", "ok", "ok", "failed", "skipped", "skipped"]
    assert strict[0][2] == 2
    lenient = wh.run_bronze_load_csv(spark, src, f"{scratch_dir}/wh2", max_errors=1)
    assert [r[5] for r in lenient] == ["ok"] * 6
    assert (lenient[3][2], lenient[3][3]) == (1, 1)
    customers = read_table(spark, wh.table_path(f"{scratch_dir}/wh2", "bronze", "crm_cust_info"))
    assert sorted(r.cst_firstname for r in customers.collect()) == [" Ann ", "Bo"]


def test_lines_are_read_alike_at_any_budget(spark, scratch_dir):
    # Rows made up for this test: a header that names other columns, and a number with a plus sign.
    _write(f"{scratch_dir}/source_erp/loc_a101.csv", "CID,Land\nAW-1,DE\n")
    _write(f"{scratch_dir}/source_crm/prd_info.csv", "x\n1,K,N,+5,M,,\n2,K,N,5,M,,\n")
    for budget in (0, 5):
        assert [tuple(r) for r in read_feed_csv(spark, scratch_dir, "erp_loc_a101", budget).collect()] == [("AW-1", "DE")]
    assert [r.prd_id for r in read_feed_csv(spark, scratch_dir, "crm_prd_info", 1).collect()] == [2]
    with pytest.raises(TooManyBadLines):
        read_feed_csv(spark, scratch_dir, "crm_prd_info")


def test_missing_file_fails_its_table_at_any_budget(spark, scratch_dir):
    from tessera.plans.warehouse import run_bronze_load_csv

    for budget in (0, 5):
        report = run_bronze_load_csv(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/wh", budget)
        assert [r[5] for r in report] == ["failed"] + ["skipped"] * 5
