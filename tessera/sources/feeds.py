"""Parsing delivered CSV feed lines into typed bronze rows.

The landing zone holds the feeds as rows of (file, line_no, line). A file's
feed is its name before the last '_'. Line 1 of a file is its header; one
trailing carriage return is dropped; a line that is then empty is skipped.
Fields are split at every comma and quotes are data. A line is good when it
has exactly the feed's field count and every field converts to its column's
type; anything else is quarantined with a reason. Everything is an
expression over the line, so parsing is one narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import BRONZE, TABLE_FEED, TABLE_ORDER
from tessera.settings import MAX_STRING_LENGTH

# \z is the very end of the text; $ would also match before a line break at the end.
_INT_RE = r"\A-?[0-9]+\z"
_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def feed_of(file: Column) -> Column:
    """The feed a file belongs to: its name before the last '_'."""
    return F.regexp_extract(file, r"^(.*)_[^_]*$", 1)


def body_of(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def prepared(lines: DataFrame) -> DataFrame:
    """Feed lines with their feed, header flag, body, fields and field count.

    The split line comes out of a generator with one row per line. The
    optimizer cannot merge what stands above a generator into it, so the line
    is split once, and each field is then read from the result.
    """
    split = lines.select("file", "line_no", "line", body_of(F.col("line")).alias("body")).select(
        "*", F.explode(F.array(F.split("body", ",", -1))).alias("fields")
    )
    return split.select(
        "file", "line_no", "line", feed_of(F.col("file")).alias("feed"), (F.col("line_no") == 1).alias("is_header"),
        "body", (F.col("body") == "").alias("is_empty"), F.size("fields").alias("n_fields"), "fields",
    )


def _field(i: int) -> Column:
    """Field ``i`` of the line, NULL when empty or absent."""
    return F.nullif(F.get("fields", F.lit(i)), F.lit(""))


def _converted(text: Column, dtype: T.DataType) -> Column:
    """The field converted to ``dtype``; NULL when the text is not a valid value of that type."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # An optional minus sign and digits only; try_cast then rejects values out of range.
        return F.when(text.rlike(_INT_RE), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampNTZType):
        date_ok = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
        return F.when(text.rlike(_TIME_RE) & date_ok, text.cast("timestamp_ntz"))
    raise TypeError(f"no feed parser for {dtype}")


def _values(tables: Collection[str]) -> list[Column]:
    """The columns of the tables, each converted from the field of the line's own feed. Tables may share a column."""
    values: dict[str, Column] = {}
    for table in tables:
        for i, field in enumerate(BRONZE[table].fields):
            text = _field(i)
            value = text if isinstance(field.dataType, T.StringType) else _converted(text, field.dataType).cast(field.dataType)
            before = values.get(field.name, F)
            values[field.name] = before.when(F.col("feed") == TABLE_FEED[table], value)
    return [value.alias(name) for name, value in values.items()]


def _reason(tables: Collection[str]) -> Column:
    """Why a line can't be loaded, seen from its fields and their converted values; NULL for a good line."""
    reason = F
    for table in tables:
        too_long, bad = F.lit(False), F.lit(False)
        for i, field in enumerate(BRONZE[table].fields):
            value = F.col(f"values.{field.name}")
            if isinstance(field.dataType, T.StringType):
                too_long = too_long | F.coalesce(F.length(value) > MAX_STRING_LENGTH, F.lit(False))
            else:
                bad = bad | (_field(i).isNotNull() & value.isNull())
        wrong = F.when(F.col("n_fields") != len(BRONZE[table].fields), "field_count")
        reason = reason.when(F.col("feed") == TABLE_FEED[table], wrong.when(too_long, "too_long").when(bad, "bad_value"))
    return reason.otherwise(F.lit("unknown_feed"))


def typed(lines: DataFrame, tables: Collection[str] = TABLE_ORDER) -> DataFrame:
    """Prepared lines with ``values``, a struct of the columns of all ``tables``, and the ``reason`` of bad ones.

    Each field is converted once: the values come out of a generator with one row per line.
    Lines of other feeds have the reason ``unknown_feed``.
    """
    converted = lines.select("*", F.explode(F.array(F.struct(*_values(tables)))).alias("values"))
    return converted.withColumn("reason", _reason(tables))


def content_lines(lines: DataFrame) -> DataFrame:
    """Prepared lines that carry data: not a header and not empty."""
    return prepared(lines).where(~F.col("is_header") & ~F.col("is_empty"))


def lines_for(lines: DataFrame, table: str) -> DataFrame:
    """The lines of files whose names begin like those of the feed of bronze ``table``."""
    return lines.where(F.col("file").startswith(f"{TABLE_FEED[table]}_"))


def parse_feed(lines: DataFrame, table: str) -> DataFrame:
    """The good lines of the feed that loads bronze ``table``, as typed rows in file order of columns."""
    good = typed(content_lines(lines_for(lines, table)), [table]).where(F.col("reason").isNull())
    return good.select(*[f"values.{name}" for name in BRONZE[table].names])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every content line that cannot be loaded, with file, line number, the line and the reason."""
    return typed(content_lines(lines)).where(F.col("reason").isNotNull()).select(
        "file", F.col("line_no").cast("int"), "line", "reason"
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, headers, CRLF and empty lines, loaded and rejected lines."""
    content = ~F.col("is_header") & ~F.col("is_empty")
    p = typed(prepared(lines))
    return p.groupBy("file").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("crlf_lines"),
        F.count(F.when(~F.col("is_header") & F.col("is_empty"), 1)).alias("empty_lines"),
        F.count(F.when(content & F.col("reason").isNull(), 1)).alias("loaded"),
        F.count(F.when(content & F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
