"""Keep-one-row-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (top-1 per group).

    Catalyst turns the rank filter into a partial group limit that runs before
    the shuffle, so each map task sends at most one row per key: a key holding
    a large share of the rows does not pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__tessera_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def nulls_last_ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last, for each column: the usual tie-break order."""
    return [F.col(c).asc_nulls_last() for c in cols]
