"""Order-dependent results for groups that may hold a large share of a table.

A window over such a group puts all of it in one task. Here a group is first cut into
steps along the order: days, magnitudes of a number, or beginnings of a text. Rows are
compared in windows of one group and step. What lies in earlier or later steps is known
from one row per step, and a group has few steps however many rows it has. Nothing runs
until the result is asked for.

An order is a list of column names. ``-name`` sorts descending with NULLs last; ascending
columns have NULLs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Steps from a number to its double.
STEPS_PER_DOUBLING = 64


def sort_columns(order: Sequence[str]) -> list[Column]:
    return [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_first() for c in order]


def step_of(df: DataFrame, column: str) -> Column:
    """A coarser value that never falls where ``column`` rises: its day, magnitude or first letters."""
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return value.cast("date")
    if isinstance(kind, T.NumericType):
        size = F.log2(F.abs(value.cast("double")) + 1) * STEPS_PER_DOUBLING
        return F.floor(F.signum(value.cast("double")) * F.floor(size)).cast("long")
    if isinstance(kind, T.StringType):
        return F.substring(value, 1, 3)
    return value


def _in_steps(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``__at``, the group and step of each row. As a struct it is never NULL, whatever it holds."""
    fields = [F.col(g).alias(f"g{i}") for i, g in enumerate(groups)]
    return df.withColumn("__at", F.struct(*fields, step_of(df, order[0].removeprefix("-")).alias("step")))


def _over_steps(groups: Sequence[str], order: Sequence[str]) -> Window:
    """A window over the steps of each group, in their order."""
    step = F.col("__at.step")
    by_step = step.desc_nulls_last() if order[0].startswith("-") else step.asc_nulls_first()
    return Window.partitionBy(*[F.col(f"__at.g{i}") for i in range(len(groups))]).orderBy(by_step)


def with_running_sums(
    df: DataFrame, order: Sequence[str], sums: dict[str, Column], groups: Sequence[str] = ()
) -> DataFrame:
    """Add one column per entry of ``sums``: the running total of its value under ``order``, per group.

    Each total covers this row and all rows of its group before it. ``order`` must be a total
    order (include a unique column) for the result to be deterministic. NULL values count as 0.
    """
    values = {f"__v{i}": F.coalesce(value, F.lit(0)) for i, value in enumerate(sums.values())}
    rows = _in_steps(df.withColumns(values), groups, order)
    earlier = _over_steps(groups, order).rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.groupBy("__at").agg(*[F.sum(v).alias(v) for v in values]).select(
        "__at", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_earlier") for v in values]
    )
    here = Window.partitionBy("__at").orderBy(*sort_columns(order)).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({v: F.sum(v).over(here) for v in values}).join(steps, "__at")
    totals = {name: F.col(v) + F.col(f"{v}_earlier") for name, v in zip(sums, values)}
    return rows.withColumns(totals).drop("__at", *values, *[f"{v}_earlier" for v in values])


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the SQL ``rank()`` of each row within its group under ``order``. NULL groups are a group."""
    rows = _in_steps(df, groups, order)
    earlier = _over_steps(groups, order).rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.groupBy("__at").agg(F.count(F.lit(1)).alias("__rows")).select(
        "__at", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__earlier")
    )
    here = F.rank().over(Window.partitionBy("__at").orderBy(*sort_columns(order)))
    ranked = rows.withColumn("__here", here).join(steps, "__at")
    return ranked.withColumn(name, (F.col("__here") + F.col("__earlier")).cast("int")).drop("__at", "__here", "__earlier")


def with_next_in_group(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group, NULL for the last row.

    All columns of ``order`` are ascending. This is ``lead`` over a window per group. The last
    row of a step is followed by the first row of the group's next step.
    """
    rows = _in_steps(df, groups, order)
    # In a struct, a next row without a value differs from no next row.
    held = F.struct(F.col(value).alias("value"))
    steps = rows.groupBy("__at").agg(F.min_by(held, F.struct(*order)).alias("__first")).select(
        "__at", F.lead("__first").over(_over_steps(groups, order)).alias("__later")
    )
    here = F.lead(held).over(Window.partitionBy("__at").orderBy(*sort_columns(order)))
    followed = rows.withColumn("__next", here).join(steps, "__at")
    return followed.withColumn(name, F.coalesce("__next", "__later")["value"]).drop("__at", "__next", "__later")
