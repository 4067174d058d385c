"""Join helpers for lookups of a large, possibly skewed side against a unique side."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.settings import ensure_checkpoint_dir

# Largest row count a lookup table may have to be copied to every executor.
BROADCAST_ROW_LIMIT = 100_000
# Largest number of single keys that may be copied to every executor.
LISTED_KEYS_LIMIT = 1_000_000
# Fraction of the large side sampled to find hot keys, and its seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows. A table over the limit is
    left to the planner, which shuffles it or broadcasts it only when adaptive
    execution measures it small at run time.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, by a count that stops one row above."""
    return df.limit(max_rows + 1).count() <= max_rows


def few_keys(keys: DataFrame, max_rows: int = LISTED_KEYS_LIMIT) -> DataFrame | None:
    """``keys`` marked for broadcast if they are at most ``max_rows``, else None. They are computed once, here."""
    ensure_checkpoint_dir(keys.sparkSession)
    kept = keys.limit(max_rows + 1).checkpoint()
    return F.broadcast(kept) if kept.count() <= max_rows else None


def blank_keys(lines: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``lines`` with ``key`` set to NULL where it is in the one column of ``keys``, which holds each value once.

    Where these are few, the lines are not moved.
    """
    keys = keys.toDF("__blanked")
    few = few_keys(keys)
    marked = lines.join(keys if few is None else few, F.col(key) == F.col("__blanked"), "left")
    return marked.withColumn(key, F.when(F.col("__blanked").isNull(), F.col(key))).drop("__blanked")


def hot_keys(
    df: DataFrame, key: str, tasks: int | None = None, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> dict:
    """Keys with more rows than one task's fair share, and over how many tasks to spread each.

    The share of a key is that in a seeded sample of ``df``. With ``tasks``
    shuffle partitions (the session's setting by default), a key with more than
    1/``tasks`` of the rows is hot, and is spread over as many tasks as its share
    of them. There are fewer hot keys than tasks. The sample only finds the keys;
    no row is ever dropped because of it.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(F.col(key).alias("k")).sample(False, fraction, seed)
    limit = sample.count() / tasks
    hot = sample.where(F.col("k").isNotNull()).groupBy("k").count().where(F.col("count") > limit)
    return {row["k"]: math.ceil(row["count"] / limit) for row in hot.collect()}


def lookup_join(
    facts: DataFrame, lookup: DataFrame, fact_key: str | list[str], lookup_key: str | list[str],
    how: str = "left", key_as: str | list[str] | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    hot: dict | Callable[[], dict] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on equal keys (one column or several, pairwise).

    A lookup of proven small size is broadcast. Otherwise both sides are
    shuffled by key and a salt. The rows of a hot key get salts by a hash of the
    whole row, over as many values as ``hot`` says, and only its lookup rows are
    copied once per salt. Rows with a NULL key match nothing and are spread over
    all tasks. All other rows have salt 0.

    Several key columns are tracked through one 64-bit hash of the key, which
    only decides what to salt; the join itself compares the columns. The
    lookup's key columns are returned as ``key_as`` (NULL where nothing matched)
    or dropped. ``max_broadcast_rows`` 0 skips the broadcast check, and ``hot``
    gives the hot keys as ``hot_keys`` does (or a function finding them, called
    only when needed) when they can be found on a cheaper input than ``facts``.
    """
    fkeys = [fact_key] if isinstance(fact_key, str) else list(fact_key)
    lkeys = [lookup_key] if isinstance(lookup_key, str) else list(lookup_key)
    names = None if key_as is None else ([key_as] if isinstance(key_as, str) else list(key_as))
    renamed = [f"__lookup_key{i}" for i in range(len(lkeys))]
    lookup = lookup.withColumnsRenamed(dict(zip(lkeys, renamed)))
    cond, no_key = F.lit(True), F.lit(False)
    for f, lk in zip(fkeys, renamed):
        cond, no_key = cond & (F.col(f) == F.col(lk)), no_key | F.col(f).isNull()
    single = len(fkeys) == 1
    fact_id = F.col(fkeys[0]) if single else F.xxhash64(*[F.col(c) for c in fkeys])
    lookup_id = F.col(renamed[0]) if single else F.xxhash64(*[F.col(c) for c in renamed])
    if max_broadcast_rows > 0 and is_small(lookup, max_broadcast_rows):
        out = facts.join(F.broadcast(lookup), cond, how)
    else:
        if hot is None:
            hot = hot_keys(facts.select(fact_id.alias("__key_id")), "__key_id")
        elif callable(hot):
            hot = hot()
        tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fact_salts, lookup_salts = F.when(no_key, tasks), F.when(F.lit(False), 1)
        for salts in sorted(set(hot.values())):
            keys = [key for key, spread in hot.items() if spread == salts]
            fact_salts = fact_salts.when(fact_id.isin(keys), salts)
            lookup_salts = lookup_salts.when(lookup_id.isin(keys), salts)
        salt = F.pmod(F.xxhash64(*facts.columns), fact_salts.otherwise(1)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), lookup_salts.otherwise(1) - 1))
        salted = facts.withColumn("__salt", salt)
        out = salted.join(lookup.withColumn("__lsalt", copies), cond & (F.col("__salt") == F.col("__lsalt")), how)
        out = out.drop("__salt", "__lsalt")
    if names:
        return out.withColumnsRenamed(dict(zip(renamed, names)))
    return out.drop(*renamed)
