"""Linking the customer records of the CRM and the ERP that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_chars, strip_prefix, trim_spaces
from tessera.operators.components import least_connected
from tessera.sources.tables import read_bronze

# The tables that hold records of people, and the count of each in the result.
PEOPLE = {"crm_cust_info": "crm_records", "erp_cust_az12": "demographic_records", "erp_loc_a101": "location_records"}


def record_code(table: str) -> Column:
    """The customer code of a bronze record in the form that all systems share; NULL if it has none."""
    code = {"crm_cust_info": F.col("cst_key"), "erp_cust_az12": strip_prefix("cid", "NAS"), "erp_loc_a101": strip_chars("cid", "-")}
    return F.nullif(trim_spaces(code[table]), F.lit(""))


def resolve_identities(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per person: the smallest id and code, how many of each, and the records in each table.

    Records belong to one person if they share an id or a code, directly or through
    other records. Those with neither are left out.
    """
    records = None
    for (table, count), rows in zip(PEOPLE.items(), (customers, demographics, locations)):
        number = F.col("cst_id") if table == "crm_cust_info" else F.lit(None).cast("long")
        counts = [F.when(F.lit(name == count), F.count(F.lit(1))).otherwise(0).alias(name) for name in PEOPLE.values()]
        found = rows.select(number.alias("id"), record_code(table).alias("code")).groupBy("id", "code").agg(*counts)
        records = found if records is None else records.unionByName(found)
    # Ids and codes are values of one kind when they are linked.
    id_value, code_value = F.concat(F.lit("id "), F.col("id").cast("string")), F.concat(F.lit("code "), F.col("code"))
    records = records.where("id IS NOT NULL OR code IS NOT NULL").withColumns(
        {"id_value": id_value, "code_value": code_value, "value": F.coalesce(id_value, code_value)})
    least = least_connected(records, "id_value", "code_value")
    person = F.coalesce("low", "value").alias("person")
    return records.join(least, F.col("value") == F.col("high"), "left").groupBy(person).agg(
        F.min("id").alias("customer_id"), F.min("code").alias("customer_code"),
        F.count_distinct("id").alias("customer_ids"), F.count_distinct("code").alias("codes"),
        *[F.sum(name).cast("long").alias(name) for name in PEOPLE.values()],
    ).drop("person")


def resolve_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The people behind the customer records in the landing folder ``root``."""
    return resolve_identities(*[read_bronze(spark, root, table) for table in PEOPLE])
