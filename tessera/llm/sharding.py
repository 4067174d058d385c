"""Dividing a corpus into shards of nearly equal bytes by histogram sort.

Rows have a sort key, and a shard is a range of keys. Probes are placed on the
key range, and one pass over (key, size) counts the exact rows and bytes below
each of them. Where no probe meets its target, more are placed between its two
neighbours, until every splitter is within the tolerance. Rows are then
exchanged once, straight to their place.

The key follows a hash of the text, so copies of a text are neighbours and a
splitter goes beside them rather than between them while that keeps shards
nearly equal. Its low bits follow a hash of the id, so that a text with a large
share of all rows can be divided.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import masked, masked_name, read_corpus, unmasked

# Low bits of a key that tell copies of a text apart.
COPY_BITS = 20
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def corpus_key(text: Column, doc_id: Column) -> Column:
    """The sort key of a document: a hash of its text above ``COPY_BITS`` bits of a hash of its id."""
    low = (1 << COPY_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def counts_below(keyed: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact (rows, bytes) of ``keyed`` (key, size) with a key below each of the sorted probes, and in all."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1)
        for batch in batches:
            slot = np.searchsorted(edges, batch.column(0).to_numpy(), side="right")
            rows += np.bincount(slot, minlength=len(rows))
            size += np.bincount(slot, weights=batch.column(1).to_numpy(), minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(rows[some]), pa.array(size[some].astype(np.int64))], names=["slot", "n", "size"]
        )

    found = keyed.mapInArrow(count, "slot bigint, n bigint, size bigint").groupBy("slot").sum("n", "size").collect()
    histogram = np.zeros((len(edges) + 1, 2), np.int64)
    for slot, n, size in found:
        histogram[slot] = n, size
    return [tuple(map(int, row)) for row in histogram.cumsum(axis=0)]


def find_splitters(
    keyed: DataFrame, parts: int, tolerance: float = 0.01, copies_tolerance: float = 0.1, probes_each: int = 16
) -> list[tuple[int, int]]:
    """Keys that divide ``keyed`` (key, size) into parts of equal bytes, each with the exact rows below it.

    A splitter is within ``tolerance`` of a part's bytes of its target. It stands
    between two texts if one such place is within ``copies_tolerance``. Where a
    single row is larger than that, it stands at the nearer side of the row.
    """
    step = (HIGHEST - LOWEST) // (parts * probes_each)
    wanted = list(range(LOWEST + step, HIGHEST - step, step)) if parts > 1 else []
    below: dict[int, tuple[int, int]] = {LOWEST: (0, 0)}
    chosen: dict[int, int] = {}
    while True:
        wanted = sorted(set(wanted) - set(below))
        *found, total = counts_below(keyed, wanted)
        below.update(zip(wanted, found))
        below[HIGHEST] = total
        known, part = sorted(below), total[1] / parts
        sizes, wanted = [below[k][1] for k in known], []
        for i in set(range(1, parts)) - set(chosen):
            target = total[1] * i / parts
            at = min(max(bisect_left(sizes, target), 1), len(known) - 1)
            low, high = known[at - 1], known[at]
            missed = lambda key: abs(below[key][1] - target)
            nearest = min(low, high, key=missed)
            text = low >> COPY_BITS << COPY_BITS
            sides = [text, min(text + (1 << COPY_BITS), HIGHEST)]
            one_text = high <= sides[1]
            if one_text and not all(side in below for side in sides):
                wanted += sides
            elif one_text and min(map(missed, sides)) <= copies_tolerance * part:
                chosen[i] = min(sides, key=missed)
            elif below[high][0] - below[low][0] <= 1 or high - low <= 1:
                chosen[i] = nearest
            elif missed(nearest) <= tolerance * part and nearest % (1 << COPY_BITS) == 0:
                chosen[i] = nearest
            else:
                gap = max((high - low) // (probes_each + 1), 1)
                # Above the bits of copies, probes stand between texts.
                round_to = 1 if one_text else 1 << COPY_BITS
                wanted += [key for p in range(low + gap, high, gap) if low < (key := p // round_to * round_to) < high]
                if not one_text and gap < round_to:
                    wanted += range(sides[1], high, round_to)
        if len(chosen) >= parts - 1:
            return [(chosen[i], below[chosen[i]][0]) for i in sorted(chosen)]


def shard_by_bytes(
    docs: DataFrame, shards: int, key: str = "key", size: str = "size", exchange_bytes: int = 4 << 30
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, without gaps from 0.

    ``key`` is a bigint such as ``corpus_key`` gives, ``size`` the bytes of a row.
    Rows of a shard are sorted in ranges of about ``exchange_bytes`` each, so that
    no task needs a whole shard.

    With fewer rows than shards, some shards are empty. Equal rows get slots of
    their own. A NULL size counts as 0; a NULL key as the lowest.
    """
    rows = masked(docs).withColumns({
        "key": F.coalesce(F.col(masked_name(docs, key)), F.lit(LOWEST)),
        "size": F.coalesce(F.col(masked_name(docs, size)), F.lit(0)).cast("bigint"),
    })
    keyed = rows.select("key", "size")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = total // (shards * exchange_bytes) + 1
    splitters = find_splitters(keyed, shards * ranges)
    edges = np.array([k for k, _ in splitters], np.int64)
    first_row = np.array([0, *(n for _, n in splitters)], np.int64)

    @F.arrow_udf("struct<range:bigint,offset:bigint>")
    def place(keys: pa.Array) -> pa.Array:
        at = np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), side="right")
        offsets = first_row[at] - first_row[at // ranges * ranges]
        return pa.StructArray.from_arrays([pa.array(at.astype(np.int64)), pa.array(offsets)], names=["range", "offset"])

    placed = rows.withColumn("place", place("key")).withColumn("range", F.col("place.range"))
    within = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return placed.withColumn("within", within).select(*unmasked(docs, {
        "shard": F.floor(F.col("range") / ranges).cast("int"),
        "slot": F.col("place.offset") + F.col("within") - 1,
    }))


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Per document: its size, its place in one of ``shards`` shards of equal bytes, and a checksum of its text there."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, root, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 16).cast("long").alias("size"), corpus_key(text, F.col("doc_id")).alias("key"),
    )
    return shard_by_bytes(docs, shards).select(
        "doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
