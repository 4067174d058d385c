"""Groups of near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, and two texts are linked when theirs differ in at
most ``max_bits``. Equal fingerprints are collapsed first, so exact copies cost
nothing further. Each half of a fingerprint is then filed under every value of
a small Hamming ball around it. Fingerprints within ``max_bits`` differ in one
half by at most half as many bits, so their balls share a value there. Rows
filed under the same value are compared over all 64 bits.

A crowded value, as a large family of near copies makes, is not compared pair
by pair. Its fingerprints are filed a second time, under every value of the
ball of radius ``max_bits // 2`` around the whole fingerprint. For an even
``max_bits``, sharing such a value is the same as being linked, so each value
gives one star of links. Work therefore grows with the number of fingerprints,
never with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
HALF, LOW_HALF = np.uint64(32), np.uint64(0xFFFFFFFF)


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text over its shingles of ``shingle`` words, repeats included; 0 without words."""
    words = (text or "").translate(LOWER).encode().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = starts[shingle:] + [at]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits of the SimHash as a bigint."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


def ball(bits: int, radius: int) -> np.ndarray:
    """All masks over ``bits`` bits with at most ``radius`` ones, from the smallest number of ones."""
    return np.array(
        [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)], np.uint64
    )


def links_batch(left: np.ndarray, right: np.ndarray, crowded: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (left, right)] + [pa.array(np.full(len(left), crowded))],
        names=["a", "b", "crowded"],
    )


def smallest_reached(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of a few distinct fingerprints, the smallest that it reaches over links among them."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    reach = prints
    while True:
        lower = np.where(near, reach[None, :], np.iinfo(np.uint64).max).min(axis=1)
        if (lower == reach).all():
            return reach
        reach = lower


def compare_filed(batches: Iterator[pa.RecordBatch], max_bits: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Links among rows (slot, fingerprint) that arrive sorted by slot.

    A slot of at most ``crowd`` rows gives a star for each of its components.
    Rows of a larger slot are passed on as they are, marked as crowded, so a
    task never holds more than one batch and ``crowd`` rows.
    """
    slots, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    passing = -1  # the crowded slot that the last batch ended in

    def settle(slots: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(slots):
            return
        starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
        sizes = np.diff(np.r_[starts, len(slots)])
        crowded = (sizes > crowd) | (slots[starts] == passing)
        # Rows that all have the same half meet again in the slot of that half, and are compared there.
        halves = np.where(slots >> 32 == 1, prints >> HALF, prints & LOW_HALF)
        lowest, highest = np.minimum.reduceat(halves, starts), np.maximum.reduceat(halves, starts)
        elsewhere = (lowest == highest) & (lowest != slots[starts].view(np.uint64) & LOW_HALF)
        if crowded.any():
            group = prints[np.repeat(crowded, sizes)]
            yield links_batch(group, group, True)
        links = []
        for at in np.flatnonzero((sizes > 1) & ~crowded & ~elsewhere):
            group = prints[starts[at] : starts[at] + sizes[at]]
            smallest = smallest_reached(group, max_bits)
            links.append(np.stack([group, smallest])[:, group != smallest])
        if links:
            yield links_batch(*np.concatenate(links, axis=1), False)

    for batch in batches:
        if not batch.num_rows:
            continue
        slots = np.concatenate([slots, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        # The last slot may go on in the next batch, so it waits, unless it is known to be crowded.
        last = int(np.searchsorted(slots, slots[-1]))
        if len(slots) - last > crowd or slots[-1] == passing:
            last = len(slots)
        yield from settle(slots[:last], prints[:last])
        if last == len(slots):
            passing = slots[-1]
        slots, prints = slots[last:], prints[last:]
    yield from settle(slots, prints)


def fingerprint_links(prints: DataFrame, max_bits: int = 4, crowd: int = 256) -> DataFrame:
    """Links (a, b) that connect the distinct bigints of ``prints`` exactly as all pairs within ``max_bits`` do.

    ``max_bits`` is even. The links are a sparse subset: chains of them join
    every two fingerprints that lie within ``max_bits`` of each other.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    half_ball, whole_ball = ball(32, (max_bits // 2 + 1) // 2), ball(64, max_bits // 2)
    spark = prints.sparkSession

    def file_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for part in np.array_split(values, len(values) // 10_000 + 1):
                low, high = part & LOW_HALF, part >> HALF
                # The upper half is filed under slots of its own, by their highest bits.
                filed = [(half[:, None] ^ half_ball[None, :]).ravel() + np.uint64(side << 32)
                         for side, half in enumerate((low, high))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(filed).view(np.int64)),
                     pa.array(np.tile(np.repeat(part, len(half_ball)), 2).view(np.int64))],
                    names=["slot", "fingerprint"],
                )

    def file_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for part in np.array_split(values, len(values) // 500 + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part[:, None] ^ whole_ball[None, :]).ravel().view(np.int64)),
                     pa.array(np.repeat(part, len(whole_ball)).view(np.int64))],
                    names=["slot", "fingerprint"],
                )

    def star_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, hub = None, None
        for batch in batches:
            slots, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(slots):
                continue
            first = np.r_[True, slots[1:] != slots[:-1]]
            starts = np.flatnonzero(first)
            hubs = values[starts].copy()
            if slots[0] == slot:
                hubs[0] = hub
            to = hubs[np.cumsum(first) - 1]
            slot, hub = slots[-1], to[-1]
            pairs = np.unique(np.stack([values, to])[:, values != to], axis=1)
            yield links_batch(*pairs, False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compare_filed(batches, max_bits, crowd)

    filed, linked = "slot bigint, fingerprint bigint", "a bigint, b bigint, crowded boolean"
    found = stored(
        prints.mapInArrow(file_halves, filed).repartition("slot").sortWithinPartitions("slot")
        .mapInArrow(compare, linked).distinct(), "fingerprint-links",
    )
    crowded = found.where("crowded").select("a").distinct()
    dense = (
        crowded.mapInArrow(file_whole, filed).repartition("slot").sortWithinPartitions("slot")
        .mapInArrow(star_links, linked)
    )
    return found.where("not crowded").unionByName(dense).select("a", "b").distinct()


def near_duplicate_groups(printed: DataFrame, max_bits: int = 4, doc_id: str = "doc_id") -> DataFrame:
    """Documents with a ``fingerprint`` (bigint), with the component that each belongs to.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and reach each other over any chain of links. ``component`` is one of
    the component's fingerprints, the same for all its members, and
    ``component_id`` the smallest id among these.

    A NULL or blank text has fingerprint 0 and is linked like any other. A NULL
    id is never the smallest; a component of NULL ids only has component_id
    NULL. Repeated rows fall into one component.
    """
    rows = masked(printed).withColumn("print", F.col(masked_name(printed, "fingerprint")))
    smallest = F.min(masked_name(printed, doc_id)).alias("smallest")
    classes = stored(rows.groupBy("print").agg(smallest), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes.select("print"), max_bits)).toDF("print", "root")
    rooted = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    components = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = stored(rooted.join(components, "root").select("print", "root", "component_id"), "fingerprint-components")
    return rows.join(named, "print").select(*unmasked(printed, {
        "component": F.col("root"), "component_id": F.col("component_id"),
    }))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near duplicates, itself included."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(stored(fingerprints(docs).drop("text"), "fingerprints"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
