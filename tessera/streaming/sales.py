"""Order lines as a stream: cleansing to silver, monthly totals and a quality monitor.

Every query runs with a checkpoint, so it can be stopped and restarted at
any point: the file sink and the state stores commit with each micro-batch.
Each table of totals is kept by one query and replaced in one step per batch, so
all its figures are always of the same lines. It names the last batch in it, and
a batch that runs again after a stop is not added twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import parse_int_date
from tessera.functions.measures import price_was_derived, reconcile_amount
from tessera.plans.silver import cleanse_sales
from tessera.settings import DEFAULT_AS_OF, fresh_work_dir
from tessera.sources.store import read_table, replace_table, table_exists
from tessera.streaming.sources import stream_landing

# The orders or lines seen so far are kept on disk, as they outgrow memory. A checkpoint stays with the store it began with.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _keep_totals(
    changes: DataFrame, keys: list[str], table: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Add up the columns of ``changes`` per ``keys``, over all batches, in the stored ``table``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        added = batch
        # The first batch of a checkpoint starts anew.
        if batch_id and table_exists(batch.sparkSession, table):
            before = read_table(batch.sparkSession, table)
            if not before.where(F.col("batch") >= batch_id).isEmpty():
                # The state stores still need the batch to be run.
                batch.write.format("noop").mode("overwrite").save()
                return
            added = batch.unionByName(before.drop("batch"))
        sums = [F.sum(c).cast("long").alias(c) for c in batch.columns if c not in keys]
        replace_table(added.groupBy(*keys).agg(*sums).withColumn("batch", F.lit(batch_id).cast("long")), table)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    # The query takes over the session's settings when it starts.
    settings, before = changes.sparkSession.conf, changes.sparkSession.conf.get(STATE_STORE)
    settings.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.trigger(availableNow=True).start() if available_now else writer.start()
    finally:
        settings.set(STATE_STORE, before)


def start_silver_sales(
    bronze_stream: DataFrame, sink: str, checkpoint: str, as_of: _dt.datetime = DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Cleanse each arriving line and append it to the silver sales files at ``sink`` (exactly once)."""
    writer = (
        cleanse_sales(bronze_stream, as_of).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def _cleansed_with_month(bronze_stream: DataFrame) -> DataFrame:
    order_date = parse_int_date("sls_order_dt")
    amount = reconcile_amount("sls_sales", "sls_quantity", "sls_price")
    return bronze_stream.select(
        "sls_ord_num", F.trunc(order_date, "month").alias("month"), amount.alias("sales")
    ).where(F.col("month").isNotNull())


def start_monthly_sales(
    bronze_stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep monthly lines, sales and distinct orders; late lines update their month.

    A state store keeps each (month, order) pair once, spread over the cluster, so
    that an order counts when its first line arrives. No line is dropped as late.
    """
    lines = _cleansed_with_month(bronze_stream)
    sold = lines.select(
        "month", F.lit(1).alias("lines"), F.coalesce("sales", F.lit(0)).alias("total_sales"), F.lit(0).alias("orders")
    )
    new_orders = (
        lines.where(F.col("sls_ord_num").isNotNull()).select("month", "sls_ord_num").dropDuplicates()
        .select("month", F.lit(0).alias("lines"), F.lit(0).alias("total_sales"), F.lit(1).alias("orders"))
    )
    return _keep_totals(sold.unionByName(new_orders), ["month"], f"{folder}/months", checkpoint, available_now)


def monthly_sales_result(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly table maintained by ``start_monthly_sales``."""
    return read_table(spark, f"{folder}/months").select("month", "lines", "total_sales", "orders")


QUALITY_ISSUES = [
    "lines", "order_date_missing", "shipped_before_order", "price_derived", "amount_changed", "repeated_line",
]


def start_quality_monitor(
    bronze_stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count quality issues of arriving lines; a state store of all distinct lines finds the repeats."""
    order_date = parse_int_date("sls_order_dt")
    ship_date = parse_int_date("sls_ship_dt")
    amount = reconcile_amount("sls_sales", "sls_quantity", "sls_price")
    found = {
        "lines": F.lit(True),
        "order_date_missing": order_date.isNull(),
        "shipped_before_order": ship_date < order_date,
        "price_derived": price_was_derived("sls_price"),
        "amount_changed": ~amount.eqNullSafe(F.col("sls_sales").cast("long")),
        # Every line counts as a repeat until the distinct ones are taken off.
        "repeated_line": F.lit(True),
    }
    issues = bronze_stream.select(*[F.when(found[issue], 1).otherwise(0).alias(issue) for issue in QUALITY_ISSUES])
    first_seen = bronze_stream.dropDuplicates().select(
        *[F.lit(-1 if issue == "repeated_line" else 0).alias(issue) for issue in QUALITY_ISSUES]
    )
    return _keep_totals(issues.unionByName(first_seen), [], f"{folder}/issues", checkpoint, available_now)


def quality_monitor_result(spark: SparkSession, folder: str) -> DataFrame:
    """One row per issue with its line count, from the table kept by ``start_quality_monitor``."""
    counts = read_table(spark, f"{folder}/issues")
    pairs = ", ".join(f"'{name}', coalesce({name}, 0L)" for name in QUALITY_ISSUES)
    return counts.selectExpr(f"stack({len(QUALITY_ISSUES)}, {pairs}) AS (issue, lines)")


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_silver_sales(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleanse the order lines of landing folder ``root`` as a stream; returns the silver files."""
    work = fresh_work_dir(spark, "stream_silver_sales")
    _await(start_silver_sales(stream_landing(spark, root, "crm_sales_details"), f"{work}/sink", f"{work}/ckpt", as_of))
    return spark.read.parquet(f"{work}/sink")


def stream_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals maintained from a stream of the order lines of ``root``."""
    work = fresh_work_dir(spark, "stream_monthly_sales")
    _await(start_monthly_sales(stream_landing(spark, root, "crm_sales_details"), f"{work}/tables", f"{work}/ckpt"))
    return monthly_sales_result(spark, f"{work}/tables")


def stream_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts maintained from a stream of the order lines of ``root``."""
    work = fresh_work_dir(spark, "stream_quality_monitor")
    _await(start_quality_monitor(stream_landing(spark, root, "crm_sales_details"), f"{work}/tables", f"{work}/ckpt"))
    return quality_monitor_result(spark, f"{work}/tables")
