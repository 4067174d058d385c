"""Loading the warehouse layer by layer, with a load report per table.

Layout under a warehouse folder: ``bronze/<table>``, ``silver/<table>``,
``gold/<table>``, ``quarantine/rejected_feed_lines`` and
``checks/quality_summary``. Every table is replaced atomically (see
``tessera.sources.store``), so a reader never sees a half-written table and a
run that is killed part-way can simply be run again: the rerun rewrites each
table with the same rows and produces the same report.

Tables load one after another in a fixed order. The first failure marks its
table 'failed' (the table keeps its earlier contents) and every later table of
that layer 'skipped'.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.gold import build_dim_customers, build_dim_products, build_fact_from_stored
from tessera.plans.quality import row_conditions, run_checks
from tessera.plans.silver import silver_from_bronze
from tessera.schemas import TABLE_ORDER
from tessera.settings import DEFAULT_AS_OF, fresh_work_dir
from tessera.sources.csv import feed_csv_path, sort_csv
from tessera.sources.loads import REJECTED, sort_lines
from tessera.sources.store import (
    KEPT_VERSIONS, purge, read_table, readable_versions, replace_and_count, replace_table, table_exists, table_path,
)
from tessera.sources.tables import read_bronze, read_landing

log = logging.getLogger(__name__)

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]

BRONZE_REPORT = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("status", T.StringType()),
])
SILVER_REPORT = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
GOLD_REPORT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
PURGE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("versions", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
])
REFRESH_REPORT = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("status", T.StringType()),
])


def run_bronze_load(
    spark: SparkSession, lines: DataFrame, warehouse: str, max_errors: int | None = None
) -> list[tuple]:
    """Parse the six feeds into bronze tables and quarantine bad lines; one report row per table.

    One pass over the lines writes all tables, so each reports the seconds of the whole pass.
    """
    start = time.perf_counter()
    try:
        loaded = sort_lines(lines, warehouse)
    except Exception as exc:
        log.error("bronze load failed: %s", exc)
        return [("bronze", t, 0, 0, 0.0, "skipped" if i else "failed") for i, t in enumerate(TABLE_ORDER)]
    loaded.publish(REJECTED, "quarantine", "rejected_feed_lines")
    seconds, report, failed = time.perf_counter() - start, [], False
    for table in TABLE_ORDER:
        status = "skipped" if failed else "ok"
        if not failed and max_errors is not None and loaded.bad[table] > max_errors:
            failed, status = True, "failed"
        if failed:
            loaded.discard(table)
        rows = 0 if failed else loaded.publish(table, "bronze", table)
        report.append(("bronze", table, rows, loaded.bad[table], 0.0 if status == "skipped" else seconds, status))
    return report


def run_bronze_load_csv(spark: SparkSession, src: str, warehouse: str, max_errors: int = 0) -> list[tuple]:
    """Load the six CSV feed files under ``src`` into bronze tables; one report row per table.

    A feed with a malformed line fails (and later feeds are skipped) unless
    ``max_errors`` allows it; allowed bad lines are counted and go to the table's quarantine.
    """
    report, failed = [], False
    for table in TABLE_ORDER:
        if failed:
            report.append(("bronze", table, 0, 0, 0.0, "skipped"))
            continue
        start, path = time.perf_counter(), feed_csv_path(src, table)
        try:
            loaded = sort_csv(spark, path, table, warehouse, max_errors)
            loaded.publish(REJECTED, "quarantine", f"rejected_{table}")
            rows = loaded.publish(table, "bronze", table)
            report.append(("bronze", table, rows, loaded.rejected, time.perf_counter() - start, "ok"))
        except Exception as exc:
            log.error("bronze load of %s from %s failed: %s", table, path, exc)
            failed = True
            report.append(("bronze", table, 0, getattr(exc, "bad", 0), time.perf_counter() - start, "failed"))
    return report


def run_silver_load(
    spark: SparkSession,
    bronze_of: Callable[[str], DataFrame],
    warehouse: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    loaded: Collection[str] = TABLE_ORDER,
    keep: int = KEPT_VERSIONS,
    violations: dict[str, int] | None = None,
) -> list[tuple]:
    """Cleanse each bronze table into its silver table; one report row per table.

    Each table keeps the last ``keep`` versions of this run. ``violations`` takes the rows
    returned by the quality checks that look at one row at a time, counted while the tables are written.
    A table that is not among those ``loaded`` to bronze is skipped and keeps its contents.
    """
    report, failed = [], False
    for table in TABLE_ORDER:
        if failed or table not in loaded:
            report.append(("silver", table, 0, 0.0, "skipped"))
            continue
        start = time.perf_counter()
        try:
            df = silver_from_bronze(bronze_of(table), table, as_of)
            seen = replace_and_count(df, table_path(warehouse, "silver", table), row_conditions(table), keep)
            rows = seen.pop("rows")
            if violations is not None:
                violations.update(seen)
            report.append(("silver", table, rows, time.perf_counter() - start, "ok"))
        except Exception as exc:
            log.error("silver load of %s failed: %s", table, exc)
            failed = True
            report.append(("silver", table, 0, time.perf_counter() - start, "failed"))
    return report


def run_gold_build(spark: SparkSession, silver_of: Callable[[str], DataFrame], warehouse: str) -> list[tuple]:
    """Write the two dimensions, then the fact from the stored dimensions; rows per table."""
    cust = build_dim_customers(silver_of("crm_cust_info"), silver_of("erp_cust_az12"), silver_of("erp_loc_a101"))
    prod = build_dim_products(silver_of("crm_prd_info"), silver_of("erp_px_cat_g1v2"))
    paths = {t: table_path(warehouse, "gold", t) for t in GOLD_TABLES}
    rows = {
        "dim_customers": replace_table(cust, paths["dim_customers"]),
        "dim_products": replace_table(prod, paths["dim_products"]),
    }
    fact = build_fact_from_stored(
        silver_of("crm_sales_details"), read_table(spark, paths["dim_customers"]),
        read_table(spark, paths["dim_products"]),
    )
    rows["fact_sales"] = replace_table(fact, paths["fact_sales"])
    return [(t, rows[t]) for t in GOLD_TABLES]


def write_check_summary(
    spark: SparkSession, warehouse: str, as_of: _dt.datetime = DEFAULT_AS_OF, counted: Mapping[str, int] | None = None
) -> int:
    """Store the summary of the quality checks; those not ``counted`` during the load read the stored tables."""

    def stored(layer: str, table: str) -> DataFrame:
        return read_table(spark, table_path(warehouse, "bronze" if layer == "bronze" else "silver", table))

    return replace_table(run_checks(spark, stored, as_of, counted), table_path(warehouse, "checks", "quality_summary"))


def refresh(
    spark: SparkSession,
    lines: DataFrame,
    warehouse: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    max_errors: int | None = None,
) -> list[tuple]:
    """Feeds to bronze, bronze to silver, silver to gold, then the checks; one report row per table."""
    bronze = run_bronze_load(spark, lines, warehouse, max_errors)

    def stored_bronze(table: str) -> DataFrame:
        return read_table(spark, table_path(warehouse, "bronze", table))

    violations: dict[str, int] = {}
    loaded = [r[1] for r in bronze if r[5] == "ok"]
    silver = run_silver_load(spark, stored_bronze, warehouse, as_of, loaded, violations=violations)
    report = [(r[0], r[1], r[2], r[5]) for r in bronze] + [(r[0], r[1], r[2], r[4]) for r in silver]
    if all(r[3] == "ok" for r in report):

        def stored_silver(table: str) -> DataFrame:
            return read_table(spark, table_path(warehouse, "silver", table))

        gold = run_gold_build(spark, stored_silver, warehouse)
        report += [("gold", t, n, "ok") for t, n in gold]
        write_check_summary(spark, warehouse, as_of, violations)
    else:
        report += [("gold", t, 0, "skipped") for t in GOLD_TABLES]
    return report


# ---------------------------------------------------------------- jobs over a landing folder

def load_bronze(spark: SparkSession, root: str, max_errors: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Load the feed lines of landing folder ``root`` into bronze tables; returns the load report."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    rows = run_bronze_load(spark, read_landing(spark, root, "feed_lines"), warehouse, max_errors)
    return spark.createDataFrame(rows, BRONZE_REPORT)


def load_bronze_csv(spark: SparkSession, src: str, warehouse: str, max_errors: int = 0) -> DataFrame:
    """Load the CSV feed files under ``src`` into the bronze tables of ``warehouse``; returns the report."""
    return spark.createDataFrame(run_bronze_load_csv(spark, src, warehouse, max_errors), BRONZE_REPORT)


def load_silver(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Cleanse the bronze tables of landing folder ``root`` into silver tables; returns the load report."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    rows = run_silver_load(spark, lambda t: read_bronze(spark, root, t), warehouse, as_of)
    return spark.createDataFrame(rows, SILVER_REPORT)


def purge_table_versions(
    spark: SparkSession, root: str, loads: int = 3, keep: int = 1, warehouse: str | None = None
) -> DataFrame:
    """Load the silver tables ``loads`` times, a day apart, and remove all but the newest ``keep`` versions of each.

    Returns for each table how many versions can still be read, the rows of the newest,
    and the run time it was loaded with. Only what this run wrote is removed.
    """
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    newest: dict[str, tuple[int, _dt.datetime]] = {}
    for n in range(loads):
        as_of = DEFAULT_AS_OF + _dt.timedelta(days=n)
        done = run_silver_load(spark, lambda t: read_bronze(spark, root, t), warehouse, as_of, keep=max(keep, 1))
        for _, table, rows, _, status in done:
            if status == "ok":
                newest[table] = (rows, as_of)
    report = []
    for table in TABLE_ORDER:
        path = table_path(warehouse, "silver", table)
        purge(spark, path, keep)
        report.append((table, readable_versions(spark, path), *newest.get(table, (0, None))))
    return spark.createDataFrame(report, PURGE_REPORT)


def build_gold(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Write the gold star schema from the bronze tables of ``root``; returns rows per gold table."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    silver_rows = run_silver_load(spark, lambda t: read_bronze(spark, root, t), warehouse, as_of)
    if any(r[4] != "ok" for r in silver_rows):
        raise RuntimeError("silver load failed; gold not built")
    rows = run_gold_build(spark, lambda t: read_table(spark, table_path(warehouse, "silver", t)), warehouse)
    return spark.createDataFrame(rows, GOLD_REPORT)


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    max_errors: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """The whole warehouse from the feed lines of ``root``; returns the combined load report."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    rows = refresh(spark, read_landing(spark, root, "feed_lines"), warehouse, as_of, max_errors)
    return spark.createDataFrame(rows, REFRESH_REPORT)


__all__ = [
    "build_gold", "load_bronze", "load_bronze_csv", "load_silver", "purge_table_versions", "run_bronze_load_csv", "refresh", "refresh_warehouse", "run_bronze_load",
    "run_gold_build", "run_silver_load", "table_exists", "table_path", "write_check_summary",
]
