from __future__ import annotations

from tessera.llm.text_quality import COUNTS, METRICS, count_quality, group_fences, judge_quality, text_counts


def test_counts_by_hand():
    text = "a b c a b c\n#x  y$\n\n#x  y$\n \t"
    counts = dict(zip(COUNTS, text_counts(text)))
    # Words: a b c a b c #x y$ #x y$; only the window a b c comes twice.
    assert counts == {
        "n_words": 10, "word_chars": 14, "n_symbols": 4, "n_dup_lines": 1, "n_repeat_words": 6, "n_lines": 3, "n_capitals": 0,
    }
    # No-break space and the file separator are part of words.
    assert text_counts("a b\x1cc")[0] == 1
    assert text_counts(None) == text_counts("") == (0,) * len(COUNTS)


def prose(i: int, extra: str = "") -> str:
    return "\n".join(" ".join(f"w{(i * 37 + k * (k + i)) % 5003}{extra}" for k in range(j, j + 20)) for j in range(0, 80, 20))


def test_fences_follow_the_group(spark):
    # Every text of source "code" has symbols; in source "news" they are an exception.
    rows = [(i, prose(i, "#" if i % 2 else ""), "en", "code" if i % 2 else "news") for i in range(400)]
    rows += [(1000, prose(1000, "#"), "en", "news"), (1001, prose(1001), "en", "code"), (1002, prose(1002, "#"), "fr", "small")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(count_quality(docs)).collect()}
    assert not kept.pop(1000)
    assert all(kept.values())


def test_fences_move_without_a_jump_as_a_group_grows(spark):
    # Metrics of made-up documents: a source of growing size whose texts have many symbols, in a language without any.
    even = dict.fromkeys(METRICS, 0.0)
    sizes = [1, 2, 3, 5, 10, 20, 50, 90, 99, 100, 101, 110, 200, 500, 1000]
    fences = []
    for size in sizes:
        rows = [("en", "plain", *even.values())] * 2000 + [("en", "marked", *(even | {"symbol_share": 0.5}).values())] * size
        measured = spark.createDataFrame(rows, ["lang", "source", *METRICS])
        found = {row.source: row.fence.symbol_share for row in group_fences(measured, ["lang", "source"], 3.0, 100).collect()}
        fences.append(found["marked"])
    assert fences == sorted(fences)
    assert fences[0] < 0.07 and fences[-1] > 0.4
    # From one size to the next the fence rises by no more than the size does.
    assert all(b / a <= n / m + 0.001 for a, b, m, n in zip(fences, fences[1:], sizes, sizes[1:]))


def test_odd_rows(odd_docs):
    judged = judge_quality(count_quality(odd_docs))
    assert set(judged.columns) == {*odd_docs.columns, "counts", "base_failed", "kept"}
    rows = judged.collect()
    assert len(rows) == 10
    assert all(r.base_failed and not r.kept for r in rows)  # the long text repeats itself throughout
    assert judge_quality(count_quality(odd_docs.limit(0))).count() == 0
