"""Reusable data-quality checks. Each returns the offending rows; empty means pass."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import untrimmed


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key value (NULL is one value) held by more than one row, or NULL, with its row count."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    return counts.where((F.col("row_count") > 1) | any_null)


def any_untrimmed(cols: Sequence[str]) -> Column:
    """Whether any of ``cols`` has a leading or trailing space (NULL never reports)."""
    return reduce(or_, [untrimmed(c) for c in cols])


def untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has a leading or trailing space."""
    return df.where(any_untrimmed(cols))


def distinct_values(df: DataFrame, col: str, sort: bool = False) -> DataFrame:
    """The distinct values of one column, NULL included once; optionally sorted, NULL first."""
    out = df.select(col).distinct()
    return out.orderBy(F.col(col).asc_nulls_first()) if sort else out


def outside(col: str, lo=None, hi=None, allow_null: bool = True) -> Column:
    """Whether the value lies below ``lo`` or above ``hi``; NULL reports unless allowed."""
    c = F.col(col)
    terms = [] if lo is None else [c < F.lit(lo)]
    terms += [] if hi is None else [c > F.lit(hi)]
    terms += [] if allow_null else [c.isNull()]
    return reduce(or_, terms)


def out_of_range(df: DataFrame, col: str, lo=None, hi=None, allow_null: bool = True) -> DataFrame:
    """Rows whose value lies below ``lo`` or above ``hi``; NULL reports unless allowed."""
    return df.where(outside(col, lo, hi, allow_null))


def any_after(pairs: Sequence[tuple[str, str]]) -> Column:
    """Whether, for any (first, later) pair, ``first`` is after ``later``; NULL never reports."""
    return reduce(or_, [F.col(first) > F.col(later) for first, later in pairs])


def order_violations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where, for any (first, later) pair, ``first`` is after ``later``."""
    return df.where(any_after(pairs))


def invalid_int_dates(df: DataFrame, col: str, lo: int, hi: int, alias: str) -> DataFrame:
    """Integer dates that are <= 0, not 8 characters long, or outside [lo, hi]; 0 shown as NULL.

    Written in decimal, a positive integer has 8 characters exactly when it
    lies in 10000000..99999999, so every term compares the column with a
    literal and the whole test is pushed into the Parquet scan.
    """
    c = F.col(col)
    bad = (c <= 0) | (c < 10_000_000) | (c > 99_999_999) | (c > hi) | (c < lo)
    return df.where(bad).select(F.nullif(c, F.lit(0)).alias(alias))


def measure_violations(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct sorted (amount, quantity, price) triples that are missing, non-positive or inconsistent."""
    # The optimizer would write the long expression of a repaired amount into the filter wherever it is
    # named, which takes several times as long. Columns from a generator are computed once.
    measures = df.select(F.inline(F.array(F.struct(amount, quantity, price))))
    s, q, p = (F.col(c) for c in (amount, quantity, price))
    inconsistent = s.cast("long") != q.cast("long") * p.cast("long")
    missing = s.isNull() | q.isNull() | p.isNull()
    non_positive = (s <= 0) | (q <= 0) | (p <= 0)
    cond = missing | F.coalesce(inconsistent | non_positive, F.lit(False))
    return (
        measures.where(cond)
        .distinct()
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def date_outliers(df: DataFrame, col: str, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL never reports."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()
