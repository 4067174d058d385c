"""Reading the six feeds from delivered CSV files.

The first line of each file is its header, whatever it says. All other lines
follow the rules of delivered feed lines: fields are separated by commas and
unquoted, quotes are data, an empty field is NULL, surrounding spaces are
kept, and fields bind by position to the declared bronze schema. A feed may
have up to ``max_errors`` malformed lines, which are left out; with more, the
read fails. The number allowed never changes how a line is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import TABLE_FEED
from tessera.settings import fresh_work_dir
from tessera.sources.loads import SortedLines, sort_lines


class TooManyBadLines(ValueError):
    """A feed holds more malformed lines than it is allowed; ``bad`` is their number."""

    def __init__(self, bad: int, message: str):
        super().__init__(message)
        self.bad = bad


def csv_ingest(spark: SparkSession, path: str, table: str, max_errors: int = 0) -> DataFrame:
    """Typed rows of the CSV file(s) at ``path``, which deliver the feed of bronze ``table``."""
    loaded = sort_csv(spark, path, table, fresh_work_dir(spark, "csv"), max_errors)
    return loaded.read(table)


def sort_csv(spark: SparkSession, path: str, table: str, warehouse: str, max_errors: int = 0) -> SortedLines:
    """Write the good and the malformed lines of CSV files apart, under ``warehouse``; fails beyond ``max_errors``."""
    loaded = sort_lines(csv_lines(spark, path, table), warehouse, [table])
    if loaded.rejected > max_errors:
        loaded.discard(table)
        raise TooManyBadLines(loaded.rejected, f"{path}: {loaded.rejected} malformed lines, at most {max_errors} allowed")
    return loaded


def csv_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The lines of CSV feed files as feed lines (file, line_no, line) of ``table``'s feed.

    Lines are read in order within a part of a file, so the first line of a
    file has the lowest row id among those of the part that starts at byte 0.
    It gets number 1 and every other line number 2.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    # One row per file.
    headers = text.where("part = 0").groupBy("path").agg(F.min("row").alias("header")).select("header")
    return text.join(F.broadcast(headers), F.col("row") == F.col("header"), "left").select(
        F.lit(f"{TABLE_FEED[table]}_csv").alias("file"),
        F.when(F.col("header").isNotNull(), 1).otherwise(2).alias("line_no"),
        F.col("value").alias("line"),
    )


def feed_csv_path(src: str, table: str) -> str:
    """Path of the CSV feed of bronze ``table`` under source folder ``src``."""
    return f"{src.rstrip('/')}/{TABLE_FEED[table]}.csv"


def read_feed_csv(spark: SparkSession, src: str, table: str, max_errors: int = 0) -> DataFrame:
    """Bronze ``table`` read from its CSV feed under ``src`` (e.g. ``source_crm/cust_info.csv``)."""
    return csv_ingest(spark, feed_csv_path(src, table), table, max_errors)


def bronze_crm_cust_info_csv(spark: SparkSession, src: str, max_errors: int = 0) -> DataFrame:
    return read_feed_csv(spark, src, "crm_cust_info", max_errors)


def bronze_crm_prd_info_csv(spark: SparkSession, src: str, max_errors: int = 0) -> DataFrame:
    return read_feed_csv(spark, src, "crm_prd_info", max_errors)


def bronze_crm_sales_details_csv(spark: SparkSession, src: str, max_errors: int = 0) -> DataFrame:
    return read_feed_csv(spark, src, "crm_sales_details", max_errors)


def bronze_erp_cust_az12_csv(spark: SparkSession, src: str, max_errors: int = 0) -> DataFrame:
    return read_feed_csv(spark, src, "erp_cust_az12", max_errors)


def bronze_erp_loc_a101_csv(spark: SparkSession, src: str, max_errors: int = 0) -> DataFrame:
    return read_feed_csv(spark, src, "erp_loc_a101", max_errors)


def bronze_erp_px_cat_g1v2_csv(spark: SparkSession, src: str, max_errors: int = 0) -> DataFrame:
    return read_feed_csv(spark, src, "erp_px_cat_g1v2", max_errors)
