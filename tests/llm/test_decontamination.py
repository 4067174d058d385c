from __future__ import annotations

import random
import re

import pytest

from tessera.llm.decontamination import find_benchmark_passages, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text: str | None, items: list[tuple[str, str | None]], window: int) -> tuple[int, set[int], list[str]]:
    words = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if size else ():
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item_id)
    return len(doc), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [16_000_000, 150])
def test_same_as_by_hand(spark, block_bytes):
    """Texts of so few words that passages of all lengths occur; small blocks take the benchmark in several parts."""
    rng = random.Random(3)
    vocabulary = ["a", "the", "Of", "x1", "Été", "世界", "it's"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(f"i{k}", some(n)) for k, n in enumerate([0, 1, 2, 4, 5, 6, 9, 12] * 2)] + [("null", None), ("copy", None)]
    items = [(i, t if i != "i1" else "lonely") for i, t in items]
    docs = [(k, some(rng.randrange(25)) + rng.choice(["", ". lonely"])) for k in range(80)] + [(80, None), (81, "")]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id string, text string"), window=5, block_bytes=block_bytes,
    ).collect()
    assert len(found) == len(docs)
    for row in found:
        hit = {i for span in row.passages.spans for i in range(span.start, span.end)}
        assert (row.passages.n_words, hit, row.passages["items"]) == by_hand(row.text, items, 5)


def test_words():
    assert words_of("It's A-4, Été\tÉ") == [w.encode() for w in ["it", "s", "a", "4", "Été", "É"]]
    assert words_of(None) == []


def test_odd_rows(spark, odd_docs):
    benchmark = spark.createDataFrame([(None, "few words"), (2, "few words"), (2, "few words"), (3, None)], "item_id int, text string")
    rows = find_benchmark_passages(odd_docs, benchmark).collect()
    assert len(rows) == 10
    assert {r.doc_id for r in rows if r.passages.spans} == {1, 5}
    assert {tuple(r.passages["items"]) for r in rows} == {(), ("2",)}
    assert find_benchmark_passages(odd_docs.limit(0), benchmark).count() == 0
    assert not any(r.passages.spans for r in find_benchmark_passages(odd_docs, benchmark.limit(0)).collect())
