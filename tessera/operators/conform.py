"""Coerce a result to a declared table schema before it is stored."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import timestamp_literal
from tessera.schemas import AUDIT_COLUMN
from tessera.settings import MAX_STRING_LENGTH

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def conform_schema(df: DataFrame, schema: T.StructType, max_len: int = MAX_STRING_LENGTH) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their types.

    A string longer than ``max_len`` or an integer outside 32 bits raises an
    error when the rows are computed, whatever the session's ANSI setting, so
    a table is never stored with values its declared types cannot hold.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(
                F.length(c) > max_len,
                F.raise_error(F.lit(f"{field.name}: value longer than {max_len} characters")),
            ).otherwise(c)
        elif isinstance(field.dataType, T.IntegerType):
            wide = c.cast("long")
            c = F.when(
                (wide < _INT_MIN) | (wide > _INT_MAX),
                F.raise_error(F.lit(f"{field.name}: value outside the 32-bit integer range")),
            ).otherwise(wide)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def audit_stamp(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Add the load time as ``dwh_create_date`` on every row."""
    return df.withColumn(AUDIT_COLUMN, timestamp_literal(as_of))
