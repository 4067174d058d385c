"""Landing zone to bronze: typed tables from delivered feed lines, quarantine and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.schemas import BRONZE, FEEDS
from tessera.settings import MAX_STRING_LENGTH, fresh_work_dir
from tessera.sources.feeds import line_counts, lines_for, rejected_lines
from tessera.sources.loads import REJECTED, sort_lines
from tessera.sources.store import read_table, stored_table, table_path
from tessera.sources.tables import read_landing


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered feed lines of landing folder ``root``."""
    return read_landing(spark, root, "feed_lines")


def load_feed(lines: DataFrame, table: str, warehouse: str) -> DataFrame:
    """Replace bronze ``table`` with the good lines of its feed, and its quarantine with the bad ones."""
    loaded = sort_lines(lines_for(lines, table), warehouse, [table])
    loaded.publish(REJECTED, "quarantine", f"rejected_{table}")
    loaded.publish(table, "bronze", table)
    return read_table(lines.sparkSession, table_path(warehouse, "bronze", table))


def _bronze_job(table: str):
    def job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
        return load_feed(feed_lines(spark, root), table, warehouse or fresh_work_dir(spark, "warehouse"))

    job.__name__ = f"bronze_{table}"
    job.__doc__ = (
        f"Load bronze table {table} from its feed in landing folder ``root``; returns the stored rows.\n\n"
        "Bad lines go to the table's quarantine. Without ``warehouse`` the tables are written to a new folder."
    )
    return job


bronze_crm_cust_info = _bronze_job("crm_cust_info")
bronze_crm_prd_info = _bronze_job("crm_prd_info")
bronze_crm_sales_details = _bronze_job("crm_sales_details")
bronze_erp_cust_az12 = _bronze_job("erp_cust_az12")
bronze_erp_loc_a101 = _bronze_job("erp_loc_a101")
bronze_erp_px_cat_g1v2 = _bronze_job("erp_px_cat_g1v2")


def rejected_feed_lines(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the quarantine table: every delivered line that cannot be loaded, with the reason."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    return stored_table(
        rejected_lines(feed_lines(spark, root)), table_path(warehouse, "quarantine", "rejected_feed_lines")
    )


def feed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-file reconciliation of delivered, empty, loaded and rejected lines."""
    return line_counts(feed_lines(spark, root))


# Reference SQL (DuckDB dialect), generated from the declared schemas.
_INT_SQL = "regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS {t}) IS NOT NULL"
_DATE_SQL = "regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL"
_TS_SQL = (
    "regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "AND try_strptime(substr({x}, 1, 10), '%Y-%m-%d') IS NOT NULL"
)

_PREPARED_SQL = """
SELECT file, line_no, line, regexp_extract(file, '^(.*)_[^_]*$', 1) AS feed,
       CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
FROM feed_lines
"""
_CONTENT_SQL = "SELECT *, string_split(body, ',') AS f FROM prepared WHERE line_no <> 1 AND body <> ''"


def _field_sql(i: int) -> str:
    return f"nullif(f[{i + 1}], '')"


def _checks_sql(schema: T.StructType) -> tuple[list[str], str, str]:
    values, long_terms, bad_terms = [], [], []
    for i, field in enumerate(schema.fields):
        x = _field_sql(i)
        dt = field.dataType
        if isinstance(dt, T.StringType):
            long_terms.append(f"coalesce(length({x}) > {MAX_STRING_LENGTH}, false)")
            values.append(f"{x} AS {field.name}")
        elif isinstance(dt, (T.LongType, T.IntegerType)):
            t = "BIGINT" if isinstance(dt, T.LongType) else "INTEGER"
            bad_terms.append(f"({x} IS NOT NULL AND NOT ({_INT_SQL.format(x=x, t=t)}))")
            values.append(f"TRY_CAST({x} AS {t}) AS {field.name}")
        elif isinstance(dt, T.DateType):
            bad_terms.append(f"({x} IS NOT NULL AND NOT ({_DATE_SQL.format(x=x)}))")
            values.append(f"CAST({x} AS DATE) AS {field.name}")
        else:
            bad_terms.append(f"({x} IS NOT NULL AND NOT ({_TS_SQL.format(x=x)}))")
            values.append(f"CAST({x} AS TIMESTAMP) AS {field.name}")
    too_long = " OR ".join(long_terms) or "false"
    bad = " OR ".join(bad_terms) or "false"
    return values, too_long, bad


def _reason_sql() -> str:
    branches = []
    for feed, table in FEEDS.items():
        schema = BRONZE[table]
        _, too_long, bad = _checks_sql(schema)
        branches.append(
            f"WHEN feed = '{feed}' THEN CASE WHEN len(f) <> {len(schema.fields)} THEN 'field_count' "
            f"WHEN {too_long} THEN 'too_long' WHEN {bad} THEN 'bad_value' END"
        )
    return "CASE " + " ".join(branches) + " ELSE 'unknown_feed' END"


def _parse_sql(table: str) -> str:
    feed = next(f for f, t in FEEDS.items() if t == table)
    schema = BRONZE[table]
    values, too_long, bad = _checks_sql(schema)
    return (
        f"WITH prepared AS ({_PREPARED_SQL}), content AS ({_CONTENT_SQL})\n"
        f"SELECT {', '.join(values)} FROM content WHERE feed = '{feed}' "
        f"AND len(f) = {len(schema.fields)} AND NOT ({too_long}) AND NOT ({bad})"
    )


BRONZE_FEED_SQL = {table: _parse_sql(table) for table in BRONZE}

REJECTED_FEED_LINES_SQL = (
    f"WITH prepared AS ({_PREPARED_SQL}), content AS ({_CONTENT_SQL}), "
    f"line_checks AS (SELECT file, line_no, line, {_reason_sql()} AS reason FROM content)\n"
    "SELECT file, line_no, line, reason FROM line_checks WHERE reason IS NOT NULL"
)

FEED_LINE_COUNTS_SQL = (
    f"WITH prepared AS ({_PREPARED_SQL}), "
    "line_checks AS (SELECT *, CASE WHEN line_no <> 1 AND body <> '' THEN "
    f"(SELECT 1) END AS is_content, string_split(body, ',') AS f FROM prepared), "
    f"reasoned AS (SELECT *, CASE WHEN is_content = 1 THEN {_reason_sql()} END AS reason FROM line_checks)\n"
    "SELECT file, min(feed) AS feed, count(*) AS total_lines, "
    "count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND body = '') AS empty_lines, "
    "count(*) FILTER (WHERE is_content = 1 AND reason IS NULL) AS loaded, "
    "count(*) FILTER (WHERE is_content = 1 AND reason IS NOT NULL) AS rejected "
    "FROM reasoned GROUP BY file"
)
