"""Periodic runs against a search that tries every period at every word. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.periodic_runs import CommonExtensions, find_periodic_runs


def runs_by_trial(words, min_periods=4, min_words=6):
    """(start, length, period) of all runs, and the text without their repetitions."""
    smallest = {}
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(min_words, min_periods * period):
                smallest.setdefault((at, end + period), period)
            at = end + 1
    runs = sorted(((a, b - a, p) for (a, b), p in smallest.items()), key=lambda run: (run[0], run[2]))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        size, kinds = rng.choice([0, 1, 5, 20, 60, 200]), rng.choice([1, 2, 3, 5, 50])
        words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
        if size > 10 and rng.random() < 0.5:
            start = rng.randrange(size)
            period = 1 + (size - start) // rng.randint(3, 10)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        yield rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t", " \r\n"]).join(words) + rng.choice(["", "  "])


def test_all_runs_are_found_and_collapsed(spark):
    texts = list(made_up_texts(3, 600))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_periodic_runs(rows).collect():
        runs, collapsed = runs_by_trial(row.text.split())
        assert [tuple(run) for run in row.repeats.runs] == runs
        assert row.repeats.collapsed == collapsed
        assert row.repeats.n_words == len(row.text.split())


def test_common_extensions_equal_a_count_word_by_word():
    rng = np.random.default_rng(5)
    words = np.concatenate([np.tile(rng.integers(0, 3, 29), 20), rng.integers(0, 2, 400), [9]])
    i, j = rng.integers(0, len(words), (2, 4000))
    i, j = i[i != j], j[i != j]
    for a, b, length in zip(i, j, CommonExtensions(words).of(i, j)):
        assert (words[a : a + length] == words[b : b + length]).all()
        assert words[a + length] != words[b + length]


def test_a_long_loop_among_long_texts(spark):
    plain = " ".join(f"word{i * i % 10007}" for i in range(60_000))
    loop = " ".join(f"step{i % 12_345}" for i in range(100_000))
    rows = spark.createDataFrame([(1, plain), (2, loop)], "doc_id int, text string")
    found = {row.doc_id: row.repeats for row in find_periodic_runs(rows).collect()}
    assert found[1].n_words == 60_000
    assert [tuple(run) for run in found[2].runs] == [(0, 100_000, 12_345)]
    assert len(found[2].collapsed.split()) == 12_345


def test_odd_rows(odd_docs):
    found = find_periodic_runs(odd_docs)
    assert found.columns == [*odd_docs.columns, "repeats"]
    assert found.where("text IS NULL OR trim(text) = ''").select("repeats").distinct().count() == 1
    # The long text names 977 words in turn, so it loops.
    assert found.where("doc_id = 7").select(F.inline("repeats.runs")).collect() == [(0, 40_000, 977)]
    assert find_periodic_runs(odd_docs.limit(0)).count() == 0
