"""Updates of a warehouse that write only what changed, erased customers, and linked customer records."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.operators.components import least_connected
from tessera.plans.delivery import ALL_TABLES, deliver, load_from_landing
from tessera.plans.erasure import erase, unlinked_lines
from tessera.plans.gold import Gold
from tessera.plans.identities import resolve_customer_identities, resolve_identities
from tessera.schemas import BRONZE, TABLE_ORDER
from tessera.sources.store import live_parts, read_table, readable_versions, replace_table, table_path
from tessera.sources.tables import read_bronze

DAY = dt.date(2020, 1, 1)
# A small warehouse made up for these tests: customers 1 (gone), 2 (active), 3 (new) and a record without a number.
PEOPLE = [
    (1, " AW1", "Ann", "A", "M", "F", DAY), (1, "AW1b", "Ann", "A", "M", "F", None), (2, "AW2", "Bo", "B", "S", "M", DAY),
    (3, "AW3", "Cy", "C", None, None, dt.date(2025, 12, 1)), (None, "AW1", "Ann", None, None, None, None), (None, None, "?", None, None, None, None),
]
ROWS = {
    "crm_cust_info": PEOPLE,
    "crm_prd_info": [(1, "AB-CD-P1", "Pump", 5, "M", dt.datetime(2020, 1, 1), None)],
    "crm_sales_details": [
        ("S1", "P1", 1, 20200105, 20200106, 20200107, 10, 1, 10), ("S2", "P1", 2, 20251205, 20251206, 20251207, 20, 2, 10),
        ("S3", "P9", 4, 20251205, 20251206, 20251207, 30, 3, 10), ("S4", "P1", None, 20200105, None, None, 10, 1, 10),
    ],
    "erp_cust_az12": [("NASAW1", DAY, "F"), ("AW2", DAY, "M"), ("", DAY, "M"), (None, None, None), ("AW9", DAY, "M")],
    "erp_loc_a101": [("AW-1", "DE"), ("AW-1b", "DE"), ("AW-2", "US")],
    "erp_px_cat_g1v2": [("AB_CD", "Parts", "Pumps", "Yes")],
}


def made_up_warehouse(spark, folder):
    for table in TABLE_ORDER:
        replace_table(spark.createDataFrame(ROWS[table], BRONZE[table]), table_path(folder, "bronze", table))
    load_from_landing(spark, "", folder)


def stored(spark, folder, layer, table):
    rows = read_table(spark, table_path(folder, layer, table))
    return Counter(tuple(r) for r in rows.select([c for c in rows.columns if c != "dwh_create_date"]).collect())


def assert_whole(spark, folder):
    """Silver and gold are what a build from the stored bronze tables gives."""
    fresh = Gold(spark, "", bronze=lambda t: read_table(spark, table_path(folder, "bronze", t)))
    for layer, table in ALL_TABLES[6:]:
        rows = fresh.silver(table) if layer == "silver" else getattr(fresh, table)
        want = Counter(tuple(r) for r in rows.select([c for c in rows.columns if c != "dwh_create_date"]).collect())
        assert stored(spark, folder, layer, table) == want, (layer, table)


def test_a_delivery_writes_only_what_it_changes(spark, scratch_dir):
    made_up_warehouse(spark, scratch_dir)
    parts = lambda: {key: live_parts(spark, table_path(scratch_dir, *key)) for key in ALL_TABLES}
    lines = lambda *rows: spark.createDataFrame([(f, n + 2, line) for n, (f, line) in enumerate(rows)], "file string, line_no int, line string")
    before = parts()
    line = ("source_crm/sales_details_0.csv", "S5,P1,2,20251206,20251207,20251208,10,1,10")
    report = {(r.layer, r.table_name): tuple(r)[2:] for r in deliver(spark, lines(line, line), scratch_dir).collect()}
    changed = [("bronze", "crm_sales_details"), ("silver", "crm_sales_details"), ("gold", "fact_sales")]
    assert {key for key in ALL_TABLES if parts()[key] != before[key]} == set(changed)
    assert all(parts()[key][:-1] == before[key] and report[key] == (4, 6, 2, 0) for key in changed)
    assert_whole(spark, scratch_dir)
    # Customer 4, whom an older order line names, becomes known.
    before = parts()
    customer = ("source_crm/cust_info_0.csv", "4,AW4,Di,D,S,F,2025-01-01")
    report = {(r.layer, r.table_name): tuple(r)[2:] for r in deliver(spark, lines(customer), scratch_dir).collect()}
    assert report["gold", "dim_customers"] == (3, 4, 1, 0) and report["gold", "fact_sales"] == (6, 6, 1, 1)
    assert parts()["silver", "crm_sales_details"] == before["silver", "crm_sales_details"]
    assert_whole(spark, scratch_dir)
    before = parts()
    assert all(r.added == r.removed == 0 for r in deliver(spark, lines(line, customer), scratch_dir).collect())
    assert parts() == before


def test_erased_customers_leave_no_trace_but_their_sales(spark, scratch_dir):
    made_up_warehouse(spark, scratch_dir)
    report = {row[:2]: row[2:] for row in erase(spark, scratch_dir)}
    assert report["bronze", "crm_cust_info"] == (6, 3, 0) and report["gold", "dim_customers"] == (3, 2, 0)
    assert report["bronze", "erp_cust_az12"] == (5, 4, 0) and report["silver", "erp_loc_a101"] == (3, 1, 0)
    assert report["bronze", "crm_sales_details"] == report["gold", "fact_sales"] == (4, 4, 1)
    assert_whole(spark, scratch_dir)
    sales = read_table(spark, table_path(scratch_dir, "gold", "fact_sales"))
    assert sum(r.sales_amount for r in sales.collect()) == 70
    assert all(readable_versions(spark, table_path(scratch_dir, *key)) == 1 for key in ALL_TABLES)
    assert [row[2:] for row in erase(spark, scratch_dir)] == [(after, after, 0) for _, after, _ in report.values()]


def test_long_chains_are_one_component(spark):
    links = [(n, n + 1) for n in range(200)] + [(1000, 1002), (1001, 1002), (7, 7), (None, 3)]
    got = dict(map(tuple, least_connected(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert got == {n: 0 for n in range(1, 201)} | {1001: 1000, 1002: 1000}


def people_by_hand(customers, demographics, locations):
    """The same as ``resolve_identities``, by searching from record to record."""
    records = [(r.cst_id, (r.cst_key or "").strip(" "), 0) for r in customers]
    records += [((r.cid or "").removeprefix("NAS").strip(" "), 1) for r in demographics]
    records += [((r.cid or "").replace("-", "").strip(" "), 2) for r in locations]
    records = [r if len(r) == 3 else (None, *r) for r in records]
    holders = defaultdict(list)
    values = [[v for v in (r[0], r[1] or None) if v is not None] for r in records]
    for at, own in enumerate(values):
        for value in own:
            holders[value].append(at)
    seen, people = set(), []
    for start, own in enumerate(values):
        if not own or start in seen:
            continue
        person, open_records = [], [start]
        seen.add(start)
        while open_records:
            at = open_records.pop()
            person.append(records[at])
            for value in values[at]:
                new = [other for other in holders.pop(value, []) if other not in seen]
                seen.update(new)
                open_records += new
        ids, codes = {r[0] for r in person} - {None}, {r[1] for r in person} - {""}
        tables = Counter(r[2] for r in person)
        people.append((min(ids, default=None), min(codes, default=None), len(ids), len(codes), *[tables[n] for n in range(3)]))
    return Counter(people)


def test_people_against_a_search(spark, odd_dir, sf_small):
    tables = ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"]
    for folder in (odd_dir, sf_small):
        want = people_by_hand(*[read_bronze(spark, folder, t).collect() for t in tables])
        assert Counter(map(tuple, resolve_customer_identities(spark, folder).collect())) == want
    frames = [spark.createDataFrame(ROWS[t], BRONZE[t]) for t in tables]
    assert (1, "AW1", 1, 2, 3, 1, 2) in [tuple(r) for r in resolve_identities(*frames).collect()]


def test_lines_of_few_erased_customers_are_not_moved(spark):
    lines = spark.range(1000).select((F.col("id") % 50).alias("sls_cust_id"), "id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = unlinked_lines(lines, spark.range(5).toDF("erased_id"))
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.columns == lines.columns and left.count() == 1000 and left.where("sls_cust_id IS NULL").count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
