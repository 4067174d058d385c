"""Keeping the current customer table up to date, from a stream or from deliveries.

The table's state is the surviving raw record of each customer id. Merging
new records keeps, per id, the record that wins under the silver rule
(newest create date, NULL dates losing, then the raw tie-break columns), so
the result does not depend on arrival order, and merging the same records
twice changes nothing. The silver table is derived from the stored records.
Both are divided by a hash bucket of the id. A merge writes new files for the
buckets its records fall into, and then switches to them in one step, so a
merge that is stopped at any point leaves the tables as they were.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.silver import decode_customers, latest_customer_records
from tessera.schemas import BRONZE
from tessera.settings import DEFAULT_AS_OF, fresh_work_dir
from tessera.sources.store import discard, new_version, read_pointer, write_pointer
from tessera.sources.tables import read_bronze
from tessera.streaming.sales import _await
from tessera.streaming.sources import stream_landing

RAW_COLUMNS = BRONZE["crm_cust_info"].fieldNames()


def merge_customer_records(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Surviving raw record per id after adding ``incoming`` to ``current``.

    Only ids present in ``incoming`` are re-decided; the rest of the current
    records pass through unchanged.
    """
    incoming = incoming.select(*RAW_COLUMNS)
    if current is None:
        return latest_customer_records(incoming)
    touched = incoming.select("cst_id").where(F.col("cst_id").isNotNull()).distinct()
    untouched = current.join(touched, "cst_id", "left_anti").select(*RAW_COLUMNS)
    contenders = current.join(touched, "cst_id", "left_semi").select(*RAW_COLUMNS).unionByName(incoming)
    return untouched.unionByName(latest_customer_records(contenders))


# Hash buckets of the customer id; a merge rewrites only the buckets it touches.
CUSTOMER_BUCKETS = 64


def _bucket(c: str):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(CUSTOMER_BUCKETS)).cast("int")


def live_buckets(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each bucket of the customer tables under ``folder`` the version folder that holds it."""
    return json.loads(read_pointer(spark, folder) or "{}")


def _read_buckets(spark: SparkSession, folder: str, table: str, live: dict[str, str]) -> DataFrame:
    return spark.read.parquet(*(f"{folder}/{version}/{table}/bucket={bucket}" for bucket, version in live.items()))


def merge_into(spark: SparkSession, folder: str, incoming: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> int:
    """Merge ``incoming`` raw records into the customer tables under ``folder``; returns rows rewritten.

    Only the buckets that hold an incoming id are read, decided again and
    written, to a new version folder. One pointer file names the folder of every
    bucket of both tables; replacing it makes the merge visible. The merge is
    idempotent, so replaying a delivery or a micro-batch changes nothing.
    """
    version = new_version()
    # The records are needed several times, but are computed once.
    arrived = f"{folder}/{version}/arrived"
    incoming = incoming.select(*RAW_COLUMNS)
    incoming.write.parquet(arrived)
    try:
        return _merge_version(spark, folder, version, spark.read.schema(incoming.schema).parquet(arrived), as_of)
    finally:
        discard(spark, arrived)


def _merge_version(spark: SparkSession, folder: str, version: str, incoming: DataFrame, as_of: _dt.datetime) -> int:
    """Write the buckets that ``incoming`` falls into to the folder ``version``, and switch to them."""
    touched = [
        str(r[0]) for r in incoming.where(F.col("cst_id").isNotNull()).select(_bucket("cst_id")).distinct().collect()
    ]
    if not touched:
        return 0
    live = live_buckets(spark, folder)
    stored = {bucket: live[bucket] for bucket in touched if bucket in live}
    current = _read_buckets(spark, folder, "customer_records", stored) if stored else None
    records = f"{folder}/{version}/customer_records"
    merged = merge_customer_records(current, incoming).withColumn("bucket", _bucket("cst_id"))
    merged.write.partitionBy("bucket").parquet(records)
    merged = spark.read.parquet(records).select(*RAW_COLUMNS)
    decoded = decode_customers(merged, as_of).withColumn("bucket", _bucket("cst_id"))
    decoded.write.partitionBy("bucket").parquet(f"{folder}/{version}/crm_cust_info")
    write_pointer(spark, folder, json.dumps(live | dict.fromkeys(touched, version)))
    return merged.count()


def read_current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The current silver customer table kept under ``folder``."""
    return _read_buckets(spark, folder, "crm_cust_info", live_buckets(spark, folder))


def start_customer_latest(
    spark: SparkSession, bronze_stream: DataFrame, folder: str, checkpoint: str,
    as_of: _dt.datetime = DEFAULT_AS_OF, available_now: bool = True,
):
    """Merge every micro-batch of customer records into the current-customer tables."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, folder, batch, as_of)

    w = bronze_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return w.trigger(availableNow=True).start() if available_now else w.start()


# Delivery boundaries for incremental customer loads: before 2024 (and undated), 2024, 2025, 2026 on.
DELIVERY_STARTS = [_dt.date(2024, 1, 1), _dt.date(2025, 1, 1), _dt.date(2026, 1, 1)]


def deliveries(bronze: DataFrame) -> list[DataFrame]:
    """The initial delivery and the yearly increments of a customer extract, in load order."""
    d = F.col("cst_create_date")
    first = bronze.where(d.isNull() | (d < F.lit(DELIVERY_STARTS[0])))
    parts = [first]
    bounds = DELIVERY_STARTS + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = d >= F.lit(lo)
        if hi is not None:
            cond = cond & (d < F.lit(hi))
        parts.append(bronze.where(cond))
    return parts


def stream_customer_latest(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current customers maintained from a stream of the customer records of ``root``."""
    work = fresh_work_dir(spark, "stream_customer_latest")
    _await(start_customer_latest(spark, stream_landing(spark, root, "crm_cust_info"), f"{work}/tables",
                                 f"{work}/ckpt", as_of))
    return read_current_customers(spark, f"{work}/tables")


def upsert_customers(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers of ``root`` loaded as an initial delivery plus yearly increments merged in place."""
    work = fresh_work_dir(spark, "upsert_customers")
    for delivery in deliveries(read_bronze(spark, root, "crm_cust_info")):
        merge_into(spark, work, delivery, as_of)
    return read_current_customers(spark, work)
