"""Bringing a loaded warehouse up to date with what changed, and applying later deliveries of feed lines.

Every silver and gold table remembers the parts of the tables that it was made from. An
update compares these with the parts stored now: a table whose sources are the same stays
as it is, one whose rows each come from one source row takes only the new rows, and
the others, which hold one row per customer or product, are written again. This also
completes an update that was stopped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import few_keys
from tessera.plans.gold import build_dim_customers, build_dim_products, build_fact_from_stored
from tessera.plans.silver import silver_from_bronze
from tessera.plans.warehouse import GOLD_TABLES
from tessera.schemas import AUDIT_COLUMN, TABLE_ORDER
from tessera.settings import DEFAULT_AS_OF, as_of_date, fresh_work_dir
from tessera.sources.loads import REJECTED, sort_lines
from tessera.sources.store import Part, add_rows, live_parts, read_parts, read_table, replace_table, table_exists, table_path
from tessera.sources.tables import read_bronze, read_landing

ALL_TABLES = [("bronze", t) for t in TABLE_ORDER] + [("silver", t) for t in TABLE_ORDER] + [("gold", t) for t in GOLD_TABLES]


# Silver tables in which each row comes from one bronze row.
ROW_BY_ROW = ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]


def new_rows(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered rows, repeats included, that equal no stored row; NULL equals NULL.

    The stored rows are first reduced to those that were delivered again. Where these are few,
    only a hash of each stored row is moved to find them.
    """

    def same(columns: list[str]):
        equal = F.lit(True)
        for c in columns:
            equal = equal & F.col(c).eqNullSafe(F.col(f"known_{c}"))
        return equal

    row_hash, arrived = F.xxhash64(*delivered.columns).alias("row_hash"), delivered.distinct()
    hashes = arrived.select(row_hash).distinct().hint("shuffle_hash")
    again = few_keys(stored.select(row_hash).join(hashes, "row_hash", "left_semi").distinct())
    if again is not None:
        stored = stored.join(again, F.xxhash64(*delivered.columns) == F.col("row_hash"), "left_semi")
    renamed = stored.toDF(*(f"known_{c}" for c in stored.columns))
    known = renamed.join(arrived.hint("shuffle_hash"), same(delivered.columns), "left_semi").distinct()
    return delivered.join(known, same(delivered.columns), "left_anti")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, and the rows added and removed, counting repeats."""
    columns = [c for c in after.columns if c != AUDIT_COLUMN]
    both = before.select(*columns, F.lit(1).alias("__before"), F.lit(0).alias("__after")).unionByName(
        after.select(*columns, F.lit(0).alias("__before"), F.lit(1).alias("__after"))
    )
    counted = both.groupBy(*columns).agg(F.sum("__before").alias("__b"), F.sum("__after").alias("__a"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)
    more, none = F.col("__a") - F.col("__b"), F.lit(0)
    return counted.agg(
        total(F.col("__b"), "rows_before"), total(F.col("__a"), "rows_after"),
        total(F.greatest(more, none), "added"), total(F.greatest(-more, none), "removed"),
    )


def _added_parts(parts: list[Part], newest: str) -> list[Part] | None:
    """The parts that follow the one named ``newest``, or None if it is not among them."""
    names = [part.folder for part in parts]
    return parts[names.index(newest) + 1:] if newest in names else None


def _update_silver(spark: SparkSession, warehouse: str, table: str, as_of: _dt.datetime) -> None:
    bronze, silver = table_path(warehouse, "bronze", table), table_path(warehouse, "silver", table)
    parts, made = live_parts(spark, bronze), live_parts(spark, silver)
    # Birth dates after the run date are blanked, so demographics of another day differ.
    sources = (parts[-1].folder, str(as_of_date(as_of)) if table == "erp_cust_az12" else "any-day")
    before = made[-1].sources if made else ()
    if before == sources:
        return
    added = _added_parts(parts, before[0]) if table in ROW_BY_ROW and before[1:] == sources[1:] else None
    if added:
        add_rows(silver_from_bronze(read_parts(spark, bronze, added), table, as_of), silver, sources)
    else:
        replace_table(silver_from_bronze(read_table(spark, bronze), table, as_of), silver, sources=sources)


def _update_dimension(spark: SparkSession, warehouse: str, name: str, tables: list[str], build) -> None:
    path = table_path(warehouse, "gold", name)
    silver = [table_path(warehouse, "silver", table) for table in tables]
    sources, made = tuple(live_parts(spark, table)[-1].folder for table in silver), live_parts(spark, path)
    if not made or made[-1].sources != sources:
        replace_table(build(*[read_table(spark, table) for table in silver]), path, sources=sources)


def _changed_keys(before: DataFrame, now: DataFrame) -> DataFrame:
    """Keys that only one of two versions of a dimension has; each version holds a key once."""
    return before.unionByName(now).groupBy(*now.columns).count().where("count = 1").drop("count")


def _changes_old_lines(spark: SparkSession, path: str, key: str, before: str, lines: DataFrame, line_key: str) -> bool:
    """Whether ``lines`` name a key that only one of the version ``before`` and the live version of a dimension has."""
    now = live_parts(spark, path)[-1].folder
    if now == before:
        return False
    keys = lambda folder: spark.read.parquet(f"{path}/{folder}").select(key)
    try:
        changed = _changed_keys(keys(before), keys(now))
    except Exception:
        # The earlier version has been removed.
        return True
    return not lines.select(line_key).distinct().join(changed, F.col(line_key) == F.col(key), "left_semi").isEmpty()


def _update_fact(spark: SparkSession, warehouse: str) -> None:
    """Add the new order lines, unless older lines name a customer or product that has become known."""
    silver, path = table_path(warehouse, "silver", "crm_sales_details"), table_path(warehouse, "gold", "fact_sales")
    customers, products = table_path(warehouse, "gold", "dim_customers"), table_path(warehouse, "gold", "dim_products")
    parts, made = live_parts(spark, silver), live_parts(spark, path)
    sources = tuple(live_parts(spark, table)[-1].folder for table in (silver, customers, products))
    before = made[-1].sources if made else ()
    if before == sources:
        return
    fact_of = lambda lines: build_fact_from_stored(lines, read_table(spark, customers), read_table(spark, products))
    added = _added_parts(parts, before[0]) if before else None
    if added is not None:
        old = read_parts(spark, silver, parts[:len(parts) - len(added)])
        if not (
            _changes_old_lines(spark, customers, "customer_id", before[1], old, "sls_cust_id")
            or _changes_old_lines(spark, products, "product_key", before[2], old, "sls_prd_key")
        ):
            if added:
                add_rows(fact_of(read_parts(spark, silver, added)), path, sources)
            return
    replace_table(fact_of(read_table(spark, silver)), path, sources=sources)


def bring_up_to_date(spark: SparkSession, warehouse: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> None:
    """Make silver and gold what the stored bronze tables define, writing only what changed."""
    for table in TABLE_ORDER:
        _update_silver(spark, warehouse, table, as_of)
    _update_dimension(
        spark, warehouse, "dim_customers", ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"], build_dim_customers)
    _update_dimension(spark, warehouse, "dim_products", ["crm_prd_info", "erp_px_cat_g1v2"], build_dim_products)
    _update_fact(spark, warehouse)


def _changes_of_parts(spark: SparkSession, path: str, before: list[Part]) -> DataFrame:
    """As ``changes``, between some earlier parts of a table and those it has now; parts in both are only counted."""
    now = live_parts(spark, path)
    if now[:len(before)] != before:
        return changes(read_parts(spark, path, before), read_table(spark, path))
    old = read_parts(spark, path, before).count()
    new = read_parts(spark, path, now[len(before):]).count() if len(now) > len(before) else 0
    columns = {"rows_before": old, "rows_after": old + new, "added": new, "removed": 0}
    return spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in columns.items()])


def _changes_of_fact(spark: SparkSession, warehouse: str, before: dict[tuple[str, str], list[Part]]) -> DataFrame:
    """As ``_changes_of_parts`` for the sales fact, from the order lines whose fact row can differ.

    These are the new lines and the older ones that name a customer or product which one version
    of its dimension has and the other lacks. All other rows are the same before and after.
    """
    fact, lines = ("gold", "fact_sales"), ("silver", "crm_sales_details")
    path = {key: table_path(warehouse, *key) for key in ALL_TABLES}
    dimensions = {("gold", "dim_customers"): ("customer_id", "sls_cust_id"), ("gold", "dim_products"): ("product_key", "sls_prd_key")}
    made, parts, old_parts = before[fact], live_parts(spark, path[lines]), before[lines]
    sources = tuple(before[key][-1].folder for key in (lines, *dimensions) if before[key])
    rewritten = live_parts(spark, path[fact])[:len(made)] != made
    if not rewritten or not made or made[-1].sources != sources or parts[:len(old_parts)] != old_parts:
        return _changes_of_parts(spark, path[fact], made)
    old = read_parts(spark, path[lines], old_parts)
    was = [read_parts(spark, path[key], before[key]) for key in dimensions]
    now = [read_table(spark, path[key]) for key in dimensions]
    touched, differs = old, F.lit(False)
    for (key, line_key), earlier, later in zip(dimensions.values(), was, now):
        changed = _changed_keys(earlier.select(key), later.select(key))
        named = old.select(line_key).distinct().join(changed, F.col(line_key) == F.col(key), "left_semi").toDF(f"changed_{key}")
        few = few_keys(named)
        touched = touched.join(named if few is None else few, F.col(line_key) == F.col(f"changed_{key}"), "left")
        differs = differs | F.col(f"changed_{key}").isNotNull()
    touched = touched.where(differs).select(*old.columns)
    new = read_parts(spark, path[lines], parts[len(old_parts):]) if len(parts) > len(old_parts) else old.limit(0)
    counted = changes(build_fact_from_stored(touched, *was), build_fact_from_stored(touched.unionByName(new), *now))
    total = lambda rows, name: F.lit(rows.count()).cast("long").alias(name)
    return counted.select(
        total(read_parts(spark, path[fact], made), "rows_before"), total(read_table(spark, path[fact]), "rows_after"),
        "added", "removed",
    )


def deliver(spark: SparkSession, lines: DataFrame, warehouse: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add the good lines of a delivery to the bronze tables of ``warehouse`` and update all that follows from them.

    A line equal to a row stored before is not added again, so a repeated delivery
    changes nothing. Every table changes in one step; a run that was stopped
    can be started again and ends with the same tables. Returns one row per table.
    """
    before = {key: live_parts(spark, table_path(warehouse, *key)) for key in ALL_TABLES}
    delivered = sort_lines(lines, warehouse)
    delivered.publish(REJECTED, "quarantine", "rejected_feed_lines")
    for table in TABLE_ORDER:
        path = table_path(warehouse, "bronze", table)
        add_rows(new_rows(delivered.read(table), read_table(spark, path)), path)
        delivered.discard(table)
    bring_up_to_date(spark, warehouse, as_of)
    report = None
    for layer, table in ALL_TABLES:
        if table == "fact_sales":
            row = _changes_of_fact(spark, warehouse, before)
        else:
            row = _changes_of_parts(spark, table_path(warehouse, layer, table), before[layer, table])
        row = row.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def load_from_landing(spark: SparkSession, root: str, warehouse: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> None:
    """Fill a warehouse without tables from the bronze tables in the landing folder ``root``; complete any other."""
    for table in TABLE_ORDER:
        path = table_path(warehouse, "bronze", table)
        if not table_exists(spark, path):
            replace_table(read_bronze(spark, root, table), path)
    bring_up_to_date(spark, warehouse, as_of)


def apply_delivery(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Apply the feed lines in the landing folder ``root`` to ``warehouse``; returns what changed per table.

    Tables that the warehouse lacks are first loaded from the bronze tables in ``root``.
    """
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    load_from_landing(spark, root, warehouse, as_of)
    return deliver(spark, read_landing(spark, root, "feed_lines"), warehouse, as_of)
