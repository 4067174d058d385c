"""The audit of filters against a replay of every order over single documents. All rows are made up."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from tessera.llm.filter_audit import audit_filters, failing_lists, gallop, mark_copies, merged


def test_merging_and_galloping():
    rng = random.Random(1)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(rng.randint(0, 6))]
        assert merged(lists) == sorted(set().union(*lists))
        for ids in lists:
            start, least = rng.randint(0, len(ids)), rng.randint(0, 61)
            assert gallop(ids, least, start) == next((i for i in range(start, len(ids)) if ids[i] >= least), len(ids))


def replay(rows, names):
    """The counts for one part, from removing its rows filter by filter."""
    effects, shapley = {}, dict.fromkeys(names, 0)
    for order in permutations(names):
        left = rows
        for step, name in enumerate(order, 1):
            removed, left = [r for r in left if r[name]], [r for r in left if not r[name]]
            shapley[name] += len(removed)
            effects["".join(order), step] = (
                len(left), len(removed), sum(bool(r[name]) for r in rows) - len(removed),
                sum(bool(r[name]) and sum(bool(r[n]) for n in names) == 1 for r in rows),
                sum(bool(r["good"]) for r in removed), sum(bool(r["toxic"]) for r in removed),
            )
    return {key: (*counts, shapley[key[0][key[1] - 1]]) for key, counts in effects.items()}


def test_every_order_equals_its_replay(spark):
    rng = random.Random(2)
    draw = lambda: rng.choice([True, False, False, None])
    rows = [{"lang": rng.choice(["en", "de", "", None]), **{k: draw() for k in ["A", "B", "C", "good", "toxic"]}} for _ in range(900)]
    rows += [{"lang": "clean", **dict.fromkeys(["A", "B", "C", "good", "toxic"], False)}] * 3
    judged = spark.createDataFrame(rows, "lang string, A boolean, B boolean, C boolean, good boolean, toxic boolean")
    lists = failing_lists(
        judged.repartition(7), {k: F.col(k) for k in "ABC"}, F.col("lang"), {k: F.col(k) for k in ["good", "toxic"]}
    )
    found = {}
    for part, order, step, *counts in audit_filters(lists, "ABC").collect():
        found.setdefault(part, {})[order, step] = tuple(counts)
    parts = {r["lang"] or "" for r in rows}
    assert found == {part: replay([r for r in rows if (r["lang"] or "") == part], "ABC") for part in parts}


def test_copies_and_odd_rows(spark, odd_docs):
    marked = mark_copies(odd_docs)
    assert marked.columns == [*(c for c in odd_docs.columns if c != "text"), "copied"]
    # Both rows of document 5 copy document 1; 3 has an empty text like 2, whose text is NULL.
    assert sorted(row.doc_id for row in marked.where("copied").collect()) == [3, 5, 5]
    assert marked.count() == odd_docs.count()
    nothing = {k: F.lit(False) for k in ["good", "toxic"]}
    empty = failing_lists(marked.limit(0), {"A": F.col("copied")}, F.col("lang"), nothing)
    assert audit_filters(empty, "A").count() == 0
