"""Helpers shared by the corpus operators: stored intermediate tables and safe column names."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.settings import fresh_work_dir


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder in the cluster's shared directory, and read back.

    Costly columns are then computed once, lineage ends there, and the size
    of the result is known to the planner.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def masked(df: DataFrame) -> DataFrame:
    """``df`` with its columns renamed to c0, c1, ..., so that no input name clashes with a working column."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def masked_name(df: DataFrame, column: str) -> str:
    """The name that ``column`` of ``df`` has in ``masked(df)``."""
    return f"c{df.columns.index(column)}"


def unmasked(df: DataFrame, results: dict[str, Column] | None = None) -> list[Column]:
    """Select list that gives the columns of ``masked(df)`` their names back, followed by ``results``.

    A result with the name of an input column takes that column's place.
    """
    results = dict(results or {})
    columns = [results.pop(name, F.col(f"c{i}")).alias(name) for i, name in enumerate(df.columns)]
    return columns + [value.alias(name) for name, value in results.items()]


def blocks(texts: list[str], size: int, least: int = 0) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters together, or of one longer text.

    A shorter text counts as ``least`` characters, which bounds the number of texts in a range.
    """
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += max(len(text), least)
        if chars >= size:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
