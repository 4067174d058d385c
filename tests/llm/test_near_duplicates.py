from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import fingerprint_links, fingerprints, near_duplicate_groups, simhash

MASK = (1 << 64) - 1


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def smallest_reached(prints: list[int], max_bits: int) -> dict[int, int]:
    values = np.array(sorted(prints), np.int64)
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= max_bits
    reach = values
    while not ((lower := np.where(near, reach[None, :], values.max()).min(axis=1)) == reach).all():
        reach = lower
    return dict(zip(values.tolist(), reach.tolist()))


def test_fingerprint_by_hand():
    words = "the quick Brown fox jumps over".lower().split()
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest() for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash("the quick  Brown\nfox jumps over", 4) == want
    assert simhash("Two words", 4) == xxhash.xxh64(b"two words", 42).intdigest()
    assert simhash(None, 4) == simhash(" \n", 4) == 0


@pytest.mark.parametrize("max_bits, crowd", [(4, 256), (4, 8), (2, 4), (6, 16), (0, 4)])
def test_links_join_what_all_pairs_join(spark, max_bits, crowd):
    """Families around a few centres, crowded enough to need the second filing, among unrelated fingerprints."""
    rng = random.Random(max_bits * 100 + crowd)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, MASK}
    for size in (2, 5, 60):
        centre = rng.getrandbits(64)
        for _ in range(size):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(max_bits + 2))))
    prints = [signed(p) for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "p bigint").repartition(5), max_bits, crowd)
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == smallest_reached(prints, max_bits)


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(999, i) for i in range(200, 500)]
    links = spark.createDataFrame([*chain, *hub, (7, 7)], "a bigint, b bigint")
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 200 for i in [*range(201, 500), 999]}


def test_odd_rows(odd_docs):
    printed = fingerprints(odd_docs)
    groups = near_duplicate_groups(printed)
    assert len(groups.columns) == len(odd_docs.columns) + 1  # component and fingerprint take the place of others
    rows = [(r.doc_id, r.text, r.component_id) for r in groups.collect()]
    assert len(rows) == 10
    assert {c for i, _, c in rows if i in (1, 5)} == {1}
    assert {c for _, text, c in rows if not (text or "").strip()} == {2}  # all blank texts are copies
    assert [c for _, text, c in rows if text == "no id at all"] == [None]
    assert near_duplicate_groups(printed.limit(0)).count() == 0
