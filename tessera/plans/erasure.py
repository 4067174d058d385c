"""Erasing the personal data of customers who left long ago, while their sales stay in the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import blank_keys
from tessera.plans.delivery import ALL_TABLES, bring_up_to_date, load_from_landing
from tessera.plans.identities import record_code
from tessera.plans.reports import inactive_customers_report
from tessera.settings import DEFAULT_AS_OF, as_of_date, fresh_work_dir
from tessera.sources.store import discard, new_version, purge, read_table, replace_table, table_path

# The customer number in the tables of order lines.
LINE_CUSTOMER = {("bronze", "crm_sales_details"): "sls_cust_id", ("silver", "crm_sales_details"): "sls_cust_id",
                 ("gold", "fact_sales"): "customer_id"}
ERASURE_REPORT = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("unlinked", T.LongType()),
])


def long_gone(dim_customers: DataFrame, fact: DataFrame, as_of: _dt.datetime, days: int) -> DataFrame:
    """Ids of customers without an order in the last ``days`` days whose record is not younger than that."""
    inactive = inactive_customers_report(dim_customers, fact, as_of, days).select("customer_id")
    age = F.datediff(F.lit(as_of_date(as_of)), "create_date")
    old = dim_customers.where(F.col("create_date").isNull() | (age >= days)).select("customer_id")
    return old.join(inactive, "customer_id", "left_semi")


def without_customers(table: str, rows: DataFrame, ids: DataFrame, codes: DataFrame) -> DataFrame:
    """A bronze table of people without the records of erased customers.

    ``ids`` has the column ``erased_id`` and ``codes`` the column ``erased_code``. A CRM record with
    a number of its own is judged by that alone.
    """
    if table != "crm_cust_info":
        return rows.join(codes, record_code(table) == F.col("erased_code"), "left_anti")
    rest = rows.join(ids, F.col("cst_id") == F.col("erased_id"), "left_anti")
    return rest.join(codes, F.col("cst_id").isNull() & (record_code(table) == F.col("erased_code")), "left_anti")


def unlinked_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Bronze order lines, with the customer number blanked where it is among ``ids``."""
    return blank_keys(lines, "sls_cust_id", ids)


def _sizes(spark: SparkSession, warehouse: str) -> dict[tuple[str, str], tuple[int, int]]:
    """Per table its rows, and those of them with a customer number if it holds order lines."""
    sizes = {}
    for key in ALL_TABLES:
        number = F.count(LINE_CUSTOMER[key]) if key in LINE_CUSTOMER else F.lit(0)
        sizes[key] = tuple(read_table(spark, table_path(warehouse, *key)).agg(F.count(F.lit(1)), number).first())
    return sizes


def erase(spark: SparkSession, warehouse: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 730) -> list[tuple]:
    """Erase customers gone for ``days`` days from all tables of ``warehouse``; one report row per table.

    Their order lines stay without a customer number. The CRM records, from which the others
    are found, go last, so a run that was stopped can be started again. Earlier versions of
    the tables are removed if this run wrote them; those of other runs are left to whoever manages their storage.
    """
    bring_up_to_date(spark, warehouse, as_of)
    before, path = _sizes(spark, warehouse), lambda *key: table_path(warehouse, *key)
    # Kept in files while the tables are written, as these replace what it was found from.
    found = f"{warehouse}/erasing/{new_version()}"
    gone = long_gone(read_table(spark, path("gold", "dim_customers")), read_table(spark, path("gold", "fact_sales")), as_of, days)
    people = read_table(spark, path("bronze", "crm_cust_info")).withColumn("erased_code", record_code("crm_cust_info"))
    named = people.join(gone, F.col("cst_id") == F.col("customer_id"), "left_semi")
    try:
        named.select(F.col("cst_id").alias("erased_id"), "erased_code").distinct().write.parquet(found)
        erased = spark.read.parquet(found)
        if not erased.isEmpty():
            ids = erased.select("erased_id").distinct()
            codes = erased.select("erased_code").where(F.col("erased_code").isNotNull()).distinct()
            lines = path("bronze", "crm_sales_details")
            replace_table(unlinked_lines(read_table(spark, lines), ids), lines)
            for table in ("erp_cust_az12", "erp_loc_a101", "crm_cust_info"):
                rows = read_table(spark, path("bronze", table))
                replace_table(without_customers(table, rows, ids, codes), path("bronze", table))
    finally:
        discard(spark, found)
    bring_up_to_date(spark, warehouse, as_of)
    after = _sizes(spark, warehouse)
    for key in ALL_TABLES:
        purge(spark, path(*key))
    return [(*key, before[key][0], after[key][0], before[key][1] - after[key][1]) for key in ALL_TABLES]


def erase_inactive_customers(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 730, warehouse: str | None = None
) -> DataFrame:
    """Erase long gone customers from ``warehouse``, which is loaded from ``root`` where it has no tables."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    load_from_landing(spark, root, warehouse, as_of)
    return spark.createDataFrame(erase(spark, warehouse, as_of, days), ERASURE_REPORT)
