"""Validity intervals: closing version ranges and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.operators.ordered import with_next_in_group


def close_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tie_break: Sequence[str]
) -> DataFrame:
    """Set ``end`` to the day before the next version's start; the last version gets NULL.

    Versions of a key are ordered by ``start`` and then ``tie_break``, all
    ascending with NULLs first. The delivered end value is discarded. A key
    with very many versions is spread out by the day on which they start.
    """
    nxt = "__next_start"
    out = with_next_in_group(df, keys, [start, *tie_break], start, nxt)
    return out.withColumn(end, F.date_sub(F.col(nxt).cast("date"), 1)).drop(nxt)


def as_of_lookup(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_date: str,
    version_key: str,
    start: str,
    end: str,
    winner_order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """Attach to each fact row the version valid on its date (point-in-time join).

    A version matches when its key equals the fact's key and
    ``start <= date <= end`` (NULL end is open). Among several matches the one
    that is greatest under ``winner_order`` wins. All versions of a key come
    as one array, best first, so the join is on the key alone: it has one row per
    key however many dates the facts have, and no fact row is ever multiplied.
    The versions are the side that is held in memory, and facts stream past them unsorted.
    """
    starts, ends = F.col(start), F.col(end)
    possible = versions.where(F.col(version_key).isNotNull() & starts.isNotNull() & (ends.isNull() | (ends >= starts)))
    version = F.struct(
        F.struct(*winner_order).alias("order"), starts.alias("start"), ends.alias("end"), F.struct(*payload).alias("payload"),
    )
    by_key = possible.groupBy(F.col(version_key).alias("__vk")).agg(
        F.sort_array(F.collect_set(version), asc=False).alias("__versions")
    )
    day = F.col(fact_date)
    valid = F.filter("__versions", lambda v: (v["start"] <= day) & (v["end"].isNull() | (v["end"] >= day)))
    found = lookup_join(facts, by_key.hint("shuffle_hash"), fact_key, "__vk", "left")
    won = found.withColumn("__won", F.get(valid, F.lit(0))["payload"])
    return won.select(*facts.columns, *[F.col(f"__won.{c}").alias(c) for c in payload])
