from __future__ import annotations

import random

from tessera.llm.repeated_lines import WHITE_SPACE, drop_repeated_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(docs: dict[int, str | None], min_docs: int, min_chars: int) -> dict[int, tuple[str | None, int, int]]:
    key = lambda line: line.strip(WHITE_SPACE).translate(LOWER)
    lines = {i: (text or "").split("\n") for i, text in docs.items()}
    found: dict[str, set[int]] = {}
    for i, own in lines.items():
        for line in own:
            found.setdefault(key(line), set()).add(i)
    drops = lambda i, line: len(key(line)) >= min_chars and len(found[key(line)]) >= min_docs and i != max(found[key(line)])
    result = {}
    for i, own in lines.items():
        kept = [line for line in own if not drops(i, line)]
        text = docs[i] if len(kept) == len(own) else "\n".join(kept)
        result[i] = (text, len(own), len(own) - len(kept))
    return result


def test_same_as_by_hand(spark):
    rng = random.Random(5)
    pool = ["short", "A Line of Some Length", "  a line of some length\t", "Émile wrote this long line", "émile wrote this long line",
            "", " ", "another line that is long", "once more a line that is long\r"]
    docs = {i: "\n".join(rng.choices([*pool, f"only in document {i}"], k=rng.randrange(12))) for i in range(60)}
    docs[60] = None
    frame = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(frame, 3, 10).collect()}
    assert got == by_hand(docs, 3, 10)
    assert sum(n for _, _, n in got.values()) > 50


def test_line_in_every_document_stays_once(spark):
    frame = spark.range(500).selectExpr("id AS doc_id", "concat('a line that all of them have\\nown ', id) AS text")
    texts = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    assert texts[499].startswith("a line that all") and all(texts[i] == f"own {i}" for i in range(499))


def test_odd_rows(odd_docs):
    result = drop_repeated_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, "n_dropped"]  # n_lines takes the place of the column of that name
    rows = result.collect()
    assert len(rows) == 10
    # Three rows hold the same line; both rows with the largest id keep it.
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in rows if r.doc_id in (1, 5)) == [
        (1, "", 1), (5, "plain text of a few words", 0), (5, "plain text of a few words", 0)
    ]
    assert [(r.text, r.n_lines) for r in rows if r.doc_id == 2] == [(None, 1)]
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0
