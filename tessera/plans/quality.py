"""The sixteen data-quality checks run after a silver load, and their summary.

Eleven checks return violations (empty means pass) and five list a column's
values for a person to review. All read silver except the raw due-date check,
which reads bronze sales.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Collection, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.checks import (
    any_after,
    any_untrimmed,
    date_outliers,
    distinct_values,
    invalid_int_dates,
    key_violations,
    measure_violations,
    order_violations,
    out_of_range,
    outside,
    untrimmed_rows,
)
from tessera.plans.silver import product_attributes, read_silver
from tessera.settings import DEFAULT_AS_OF, as_of_date
from tessera.sources.tables import read_bronze

log = logging.getLogger(__name__)

# Oldest plausible birth date, and the accepted range of raw yyyyMMdd due dates.
OLDEST_BIRTH_DATE = _dt.date(1916, 2, 10)
RAW_DATE_RANGE = (19000101, 20500101)

# Dates of which the first may not be after the second, and the texts of a category.
PRODUCT_DATES = [("prd_start_dt", "prd_end_dt")]
SALES_DATES = [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]
CATEGORY_TEXTS = ["cat", "subcat", "maintenance"]


def check_customer_key_rows(customers: DataFrame) -> DataFrame:
    return key_violations(customers, ["cst_id"])


def check_customer_key_spaces_rows(customers: DataFrame) -> DataFrame:
    return untrimmed_rows(customers, ["cst_key"]).select("cst_key")


def review_marital_status_rows(customers: DataFrame) -> DataFrame:
    return distinct_values(customers, "cst_marital_status")


def check_product_key_rows(products: DataFrame) -> DataFrame:
    return key_violations(products, ["prd_id"])


def check_product_name_spaces_rows(products: DataFrame) -> DataFrame:
    return untrimmed_rows(products, ["prd_nm"]).select("prd_nm")


def check_product_cost_rows(products: DataFrame) -> DataFrame:
    return out_of_range(products, "prd_cost", lo=0, allow_null=False).select("prd_cost")


def review_product_line_rows(products: DataFrame) -> DataFrame:
    return distinct_values(products, "prd_line")


def check_product_dates_rows(products: DataFrame) -> DataFrame:
    return order_violations(products, PRODUCT_DATES)


def check_raw_due_date_rows(bronze_sales: DataFrame) -> DataFrame:
    lo, hi = RAW_DATE_RANGE
    return invalid_int_dates(bronze_sales, "sls_due_dt", lo, hi, "sls_due_date")


def check_sales_chronology_rows(sales: DataFrame) -> DataFrame:
    return order_violations(sales, SALES_DATES)


def check_sales_consistency_rows(sales: DataFrame) -> DataFrame:
    return measure_violations(sales, "sls_sales", "sls_quantity", "sls_price")


def check_birth_dates_rows(demographics: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return date_outliers(demographics, "bdate", OLDEST_BIRTH_DATE, as_of_date(as_of))


def review_gender_rows(demographics: DataFrame) -> DataFrame:
    return distinct_values(demographics, "gen")


def review_country_rows(locations: DataFrame) -> DataFrame:
    return distinct_values(locations, "cntry", sort=True)


def check_category_spaces_rows(categories: DataFrame) -> DataFrame:
    return untrimmed_rows(categories, CATEGORY_TEXTS)


def review_maintenance_rows(categories: DataFrame) -> DataFrame:
    return distinct_values(categories, "maintenance")


# name -> (kind, input table, its layer, check). Layer 'attributes' is silver without the products' end dates.
CHECKS: dict[str, tuple[str, str, str, Callable[..., DataFrame]]] = {
    "check_customer_key": ("violation", "crm_cust_info", "silver", check_customer_key_rows),
    "check_customer_key_spaces": ("violation", "crm_cust_info", "silver", check_customer_key_spaces_rows),
    "review_marital_status": ("review", "crm_cust_info", "silver", review_marital_status_rows),
    "check_product_key": ("violation", "crm_prd_info", "attributes", check_product_key_rows),
    "check_product_name_spaces": ("violation", "crm_prd_info", "attributes", check_product_name_spaces_rows),
    "check_product_cost": ("violation", "crm_prd_info", "attributes", check_product_cost_rows),
    "review_product_line": ("review", "crm_prd_info", "attributes", review_product_line_rows),
    "check_product_dates": ("violation", "crm_prd_info", "silver", check_product_dates_rows),
    "check_raw_due_date": ("violation", "crm_sales_details", "bronze", check_raw_due_date_rows),
    "check_sales_chronology": ("violation", "crm_sales_details", "silver", check_sales_chronology_rows),
    "check_sales_consistency": ("violation", "crm_sales_details", "silver", check_sales_consistency_rows),
    "check_birth_dates": ("violation", "erp_cust_az12", "silver", check_birth_dates_rows),
    "review_gender": ("review", "erp_cust_az12", "silver", review_gender_rows),
    "review_country": ("review", "erp_loc_a101", "silver", review_country_rows),
    "check_category_spaces": ("violation", "erp_px_cat_g1v2", "silver", check_category_spaces_rows),
    "review_maintenance": ("review", "erp_px_cat_g1v2", "silver", review_maintenance_rows),
}


def row_conditions(table: str) -> dict[str, Column]:
    """The checks of silver ``table`` that look at one row at a time: the condition of the rows that each returns.

    A load can count these while it writes the table.
    """
    conditions = {
        "check_customer_key_spaces": lambda: any_untrimmed(["cst_key"]),
        "check_product_name_spaces": lambda: any_untrimmed(["prd_nm"]),
        "check_product_cost": lambda: outside("prd_cost", lo=0, allow_null=False),
        "check_product_dates": lambda: any_after(PRODUCT_DATES),
        "check_sales_chronology": lambda: any_after(SALES_DATES),
        "check_category_spaces": lambda: any_untrimmed(CATEGORY_TEXTS),
    }
    return {name: condition() for name, condition in conditions.items() if CHECKS[name][1] == table}


def apply_check(
    name: str, frame_of: Callable[[str, str], DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run check ``name`` on the table that ``frame_of`` gives for its layer and name."""
    _, table, layer, fn = CHECKS[name]
    df = frame_of(layer, table)
    return fn(df, as_of) if name == "check_birth_dates" else fn(df)


def landing_frames(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> Callable[[str, str], DataFrame]:
    """A function of (layer, table) that cleanses the tables of landing folder ``root`` as needed, each once."""

    @cache
    def frame_of(layer: str, table: str) -> DataFrame:
        if layer == "silver":
            return read_silver(spark, root, table, as_of)
        bronze = read_bronze(spark, root, table)
        return product_attributes(bronze, as_of) if layer == "attributes" else bronze

    return frame_of


def run_check(spark: SparkSession, root: str, name: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Check ``name`` over the tables of landing folder ``root``, cleansed to silver as needed."""
    return apply_check(name, landing_frames(spark, root, as_of), as_of)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("result_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def summarize_checks(
    frame_of: Callable[[str, str], DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF, names: Collection[str] = CHECKS
) -> DataFrame:
    """One row per check with the number of rows it returns and whether it passed.

    The counts form one plan: each check ends in a partially aggregated
    count, so only one-row results are unioned.
    """
    parts = []
    for name in names:
        counted = apply_check(name, frame_of, as_of).agg(F.count(F.lit(1)).alias("result_rows"))
        parts.append(counted.select(F.lit(name).alias("check_name"), F.lit(CHECKS[name][0]).alias("kind"), "result_rows"))
    passed = F.when(F.col("kind") == "violation", F.col("result_rows") == 0)
    return reduce(DataFrame.unionByName, parts).select(
        "check_name", "kind", F.col("result_rows").cast("long"), passed.alias("passed")
    )


def run_checks(
    spark: SparkSession, frame_of: Callable[[str, str], DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF,
    counted: Mapping[str, int] | None = None,
) -> DataFrame:
    """The summary of all checks. A check that ends in an error has NULL result_rows and has not passed.

    Checks whose rows were ``counted`` when their table was written don't read it again.
    """
    counted = counted or {}
    open_checks = [name for name in CHECKS if name not in counted]
    found = {name: (name, CHECKS[name][0], n, n == 0 if CHECKS[name][0] == "violation" else None) for name, n in counted.items()}
    try:
        found |= {row[0]: tuple(row) for row in summarize_checks(frame_of, as_of, open_checks).collect()}
    except Exception:
        for name in open_checks:
            kind = CHECKS[name][0]
            try:
                found[name] = tuple(summarize_checks(frame_of, as_of, [name]).first())
            except Exception as error:
                log.error("%s failed: %s", name, error)
                found[name] = (name, kind, None, False if kind == "violation" else None)
    return spark.createDataFrame([found[name] for name in CHECKS], SUMMARY_SCHEMA)


def run_quality_checks(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Summary of all sixteen checks over the landing folder ``root``."""
    return run_checks(spark, landing_frames(spark, root, as_of), as_of)


def _job(name: str):
    def job(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        return run_check(spark, root, name, as_of)

    job.__name__ = name
    job.__doc__ = f"Quality check {name} over the landing folder ``root``."
    return job


check_customer_key = _job("check_customer_key")
check_customer_key_spaces = _job("check_customer_key_spaces")
review_marital_status = _job("review_marital_status")
check_product_key = _job("check_product_key")
check_product_name_spaces = _job("check_product_name_spaces")
check_product_cost = _job("check_product_cost")
review_product_line = _job("review_product_line")
check_product_dates = _job("check_product_dates")
check_raw_due_date = _job("check_raw_due_date")
check_sales_chronology = _job("check_sales_chronology")
check_sales_consistency = _job("check_sales_consistency")
check_birth_dates = _job("check_birth_dates")
review_gender = _job("review_gender")
review_country = _job("review_country")
check_category_spaces = _job("check_category_spaces")
review_maintenance = _job("review_maintenance")
