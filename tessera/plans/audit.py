"""Audits and reconciliations: what cleansing changed or dropped, orphans, ERP ids, profiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.measures import derive_price, price_was_derived, reconcile_amount
from tessera.functions.text import strip_chars, untrimmed
from tessera.operators.dedup import latest_per_key
from tessera.operators.joins import lookup_join
from tessera.plans.silver import customer_survivor_order, read_silver, with_silver_sql
from tessera.schemas import BRONZE, TABLE_ORDER, UNKNOWN_LABEL
from tessera.settings import DEFAULT_AS_OF
from tessera.sources.tables import read_bronze

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _checked_int(c, name: str):
    return F.when(
        (c < _INT_MIN) | (c > _INT_MAX), F.raise_error(F.lit(f"{name}: value outside the 32-bit integer range"))
    ).otherwise(c).cast("int")


def sales_repair_changes(bronze_sales: DataFrame) -> DataFrame:
    """Bronze order lines whose price or amount cleansing changes, raw beside repaired."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    out = bronze_sales.select(
        "sls_ord_num", "sls_prd_key",
        F.col(s).alias("raw_sales"), F.col(q).alias("raw_quantity"), F.col(p).alias("raw_price"),
        _checked_int(reconcile_amount(s, q, p), "sls_sales").alias("sales"),
        _checked_int(derive_price(s, q, p), "sls_price").alias("price"),
        price_was_derived(p).alias("price_derived"),
    )
    changed = ~F.col("sales").eqNullSafe(F.col("raw_sales")) | ~F.col("price").eqNullSafe(F.col("raw_price"))
    return out.where(changed)


def dropped_customers(bronze_customers: DataFrame) -> DataFrame:
    """Bronze customer records that silver does not keep, with the reason.

    The survivors are the top record per id; subtracting them as a multiset
    (``exceptAll``) leaves every other record, including all but one copy of
    a repeated survivor. ``exceptAll`` counts copies per distinct row with a
    partial aggregate, so many copies of one row never gather in one task.
    """
    cols = BRONZE["crm_cust_info"].fieldNames()
    keyed = bronze_customers.where(F.col("cst_id").isNotNull()).select(*cols)
    survivors = latest_per_key(keyed, ["cst_id"], customer_survivor_order()).select(*cols)
    superseded = keyed.exceptAll(survivors).withColumn("reason", F.lit("superseded"))
    no_id = bronze_customers.where(F.col("cst_id").isNull()).select(*cols).withColumn("reason", F.lit("null_id"))
    return no_id.unionByName(superseded)


def orphan_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver order lines whose customer or product is unknown to silver."""
    known_customers = customers.select(F.col("cst_id").alias("__c")).where(F.col("__c").isNotNull()).distinct()
    known_products = products.select(F.col("prd_key").alias("__p")).where(F.col("__p").isNotNull()).distinct()
    with_customer = lookup_join(sales, known_customers, "sls_cust_id", "__c", key_as="__c")
    flagged = (
        lookup_join(with_customer, known_products, "sls_prd_key", "__p", key_as="__p")
        .select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
            F.col("__c").isNull().alias("missing_customer"),
            F.col("__p").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def erp_id_problems(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP ids that repeat or match no CRM customer key, per ERP table."""
    crm_keys = customers.select(F.col("cst_key").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    parts = []
    for source, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        counted = df.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count"))
        flagged = counted.join(crm_keys, counted["cid"] == F.col("__k"), "left").select(
            F.lit(source).alias("source"), "cid", "row_count", F.col("__k").isNotNull().alias("in_crm")
        )
        parts.append(flagged.where((F.col("row_count") > 1) | ~F.col("in_crm")))
    return parts[0].unionByName(parts[1])


def customer_reconciliation(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per CRM customer: presence in each ERP table and gender disagreement with the ERP."""
    known_gen = F.when(F.col("gen") != UNKNOWN_LABEL, F.col("gen"))
    demo = demographics.where(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.count_distinct("gen").alias("erp_genders"),
        F.count_distinct(known_gen).alias("__known"),
        F.min(known_gen).alias("__g"),
    )
    loc = locations.where(F.col("cid").isNotNull()).select(F.col("cid").alias("__lc")).distinct()
    c = customers.select("cst_id", "cst_key", "cst_gndr")
    joined = c.join(demo, c["cst_key"] == demo["cid"], "left").join(loc, c["cst_key"] == F.col("__lc"), "left")
    crm_known = F.col("cst_gndr") != UNKNOWN_LABEL
    conflict = crm_known & (
        (F.coalesce(F.col("__known"), F.lit(0)) >= 2)
        | ((F.col("__known") == 1) & (F.col("__g") != F.col("cst_gndr")))
    )
    return joined.select(
        "cst_id",
        F.col("cid").isNotNull().alias("in_demographics"),
        F.col("__lc").isNotNull().alias("in_locations"),
        F.coalesce(F.col("erp_genders"), F.lit(0)).cast("long").alias("erp_genders"),
        F.coalesce(conflict, F.lit(False)).alias("gender_conflict"),
    )


PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("nulls", T.LongType()),
    T.StructField("distinct_values", T.LongType()),
    T.StructField("padded", T.LongType()),
    T.StructField("blank", T.LongType()),
])


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, padded and blank strings.

    One scan counts how often each column has each value. All figures follow from these
    counts, so a group holds one value and its count, whatever the width of the table.
    """
    names = df.columns
    texts = F.col("column_name").isin([f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    values = df.select(*[F.col(c).cast("string").alias(c) for c in names]).unpivot([], names, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Each column also when the table has no rows.
    listed = df.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("long").alias("n"),
    )
    value, rows_where = F.col("value"), lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return counted.unionByName(listed).groupBy("column_name").agg(
        F.sum("n").alias("rows"), rows_where(value.isNull()).alias("nulls"), F.count(value).alias("distinct_values"),
        rows_where(untrimmed(value)).alias("padded"), rows_where(strip_chars(value, " \r") == "").alias("blank"),
    ).select(
        F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values",
        F.when(texts, F.col("padded")).alias("padded"), F.when(texts, F.col("blank")).alias("blank"),
    )


# ---------------------------------------------------------------- jobs over a landing folder

def sales_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose price or amount cleansing changed."""
    return sales_repair_changes(read_bronze(spark, root, "crm_sales_details"))


def dropped_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Customer records that silver drops, and why."""
    return dropped_customers(read_bronze(spark, root, "crm_cust_info"))


def orphan_sales_lines(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed order lines with an unknown customer or product."""
    return orphan_lines(
        read_silver(spark, root, "crm_sales_details", as_of),
        read_silver(spark, root, "crm_cust_info", as_of),
        read_silver(spark, root, "crm_prd_info", as_of),
    )


def erp_id_issues(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP ids that repeat or are unknown to the CRM."""
    return erp_id_problems(
        read_silver(spark, root, "crm_cust_info", as_of),
        read_silver(spark, root, "erp_cust_az12", as_of),
        read_silver(spark, root, "erp_loc_a101", as_of),
    )


def crm_erp_customer_reconciliation(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """CRM customers reconciled against the two ERP customer tables."""
    return customer_reconciliation(
        read_silver(spark, root, "crm_cust_info", as_of),
        read_silver(spark, root, "erp_cust_az12", as_of),
        read_silver(spark, root, "erp_loc_a101", as_of),
    )


def bronze_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every bronze column."""
    parts = [profile_table(read_bronze(spark, root, t), t) for t in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SALES_REPAIR_AUDIT_SQL = """
SELECT * FROM (
  SELECT sls_ord_num, sls_prd_key, sls_sales AS raw_sales, sls_quantity AS raw_quantity, sls_price AS raw_price,
         CAST(CASE WHEN sls_price > 0 THEN
                     CASE WHEN sls_quantity IS NULL AND sls_sales > 0 THEN sls_sales
                          ELSE CAST(sls_quantity AS BIGINT) * sls_price END
                   ELSE CASE WHEN sls_sales > 0 OR (sls_sales IS NOT NULL AND sls_quantity <> 0) THEN sls_sales END
              END AS INTEGER) AS sales,
         CAST(CASE WHEN sls_price > 0 THEN sls_price
                   ELSE CAST(sls_sales AS BIGINT) // nullif(sls_quantity, 0) END AS INTEGER) AS price,
         (sls_price IS NULL OR sls_price <= 0) AS price_derived
  FROM crm_sales_details)
WHERE sales IS DISTINCT FROM raw_sales OR price IS DISTINCT FROM raw_price
"""

DROPPED_CUSTOMER_RECORDS_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       CASE WHEN cst_id IS NULL THEN 'null_id' ELSE 'superseded' END AS reason
FROM (SELECT *, CASE WHEN cst_id IS NULL THEN 0 ELSE row_number() OVER (
        PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS LAST,
        cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
        cst_gndr ASC NULLS LAST) END AS rn
      FROM crm_cust_info)
WHERE rn <> 1
"""

ORPHAN_SALES_LINES_SQL = with_silver_sql("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, missing_customer, missing_product FROM (
  SELECT s.*, (c.cst_id IS NULL) AS missing_customer, (p.prd_key IS NULL) AS missing_product
  FROM s_crm_sales_details s
  LEFT JOIN (SELECT DISTINCT cst_id FROM s_crm_cust_info) c ON s.sls_cust_id = c.cst_id
  LEFT JOIN (SELECT DISTINCT prd_key FROM s_crm_prd_info WHERE prd_key IS NOT NULL) p ON s.sls_prd_key = p.prd_key)
WHERE missing_customer OR missing_product
""")

ERP_ID_ISSUES_SQL = with_silver_sql("""
SELECT * FROM (
  SELECT 'erp_cust_az12' AS source, e.cid, e.row_count, (k.cst_key IS NOT NULL) AS in_crm
  FROM (SELECT cid, count(*) AS row_count FROM s_erp_cust_az12 GROUP BY cid) e
  LEFT JOIN (SELECT DISTINCT cst_key FROM s_crm_cust_info) k ON e.cid = k.cst_key
  UNION ALL
  SELECT 'erp_loc_a101' AS source, e.cid, e.row_count, (k.cst_key IS NOT NULL) AS in_crm
  FROM (SELECT cid, count(*) AS row_count FROM s_erp_loc_a101 GROUP BY cid) e
  LEFT JOIN (SELECT DISTINCT cst_key FROM s_crm_cust_info) k ON e.cid = k.cst_key)
WHERE row_count > 1 OR NOT in_crm
""")

CRM_ERP_CUSTOMER_RECONCILIATION_SQL = with_silver_sql("""
SELECT c.cst_id,
       EXISTS (SELECT 1 FROM s_erp_cust_az12 d WHERE d.cid = c.cst_key) AS in_demographics,
       EXISTS (SELECT 1 FROM s_erp_loc_a101 l WHERE l.cid = c.cst_key) AS in_locations,
       (SELECT count(DISTINCT d.gen) FROM s_erp_cust_az12 d WHERE d.cid = c.cst_key) AS erp_genders,
       (c.cst_gndr <> 'n/a' AND EXISTS (SELECT 1 FROM s_erp_cust_az12 d WHERE d.cid = c.cst_key
                                        AND d.gen <> 'n/a' AND d.gen <> c.cst_gndr)) AS gender_conflict
FROM s_crm_cust_info c
""")


def _profile_sql() -> str:
    parts = []
    for table in TABLE_ORDER:
        for field in BRONZE[table].fields:
            c = field.name
            if isinstance(field.dataType, T.StringType):
                padded = f"count(*) FILTER (WHERE {c} <> trim({c}, ' '))"
                blank = f"count(*) FILTER (WHERE replace(replace({c}, ' ', ''), chr(13), '') = '')"
            else:
                padded = blank = "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                f"{padded} AS padded, {blank} AS blank FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


BRONZE_COLUMN_PROFILE_SQL = _profile_sql()

AUDIT_SQL = {
    "sales_repair_audit": SALES_REPAIR_AUDIT_SQL,
    "dropped_customer_records": DROPPED_CUSTOMER_RECORDS_SQL,
    "orphan_sales_lines": ORPHAN_SALES_LINES_SQL,
    "erp_id_issues": ERP_ID_ISSUES_SQL,
    "crm_erp_customer_reconciliation": CRM_ERP_CUSTOMER_RECONCILIATION_SQL,
    "bronze_column_profile": BRONZE_COLUMN_PROFILE_SQL,
}

