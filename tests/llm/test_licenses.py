from __future__ import annotations

import random
import textwrap

from pyspark.sql import functions as F

from tessera.llm.licenses import NOTICES, PHRASES, find_licenses, notice_words, scan_words, stretch_length, words_in_order

NOTES = [("X", "one two three four five"), ("Y", "four five six"), ("Z", "one ONE seven")]


def by_hand(text: str | None, notices: list[tuple[str, str]], threshold: float) -> tuple[list[str], float]:
    labels, best = set(), 0.0
    words = words_in_order(text or "")
    for label, notice in notices:
        own = set(notice_words(notice))
        for at in range(len(words)):
            shared = len(own & set(words[at : at + stretch_length(notice)]))
            if shared >= threshold * len(own) - 1e-9:
                labels.add(label)
                best = max(best, shared / len(own))
    return sorted(labels), best


def test_matches_as_all_pairs_do(spark):
    rng = random.Random(4)
    pool = "one two three four five six seven eight".split()
    texts = [" ".join(rng.choices(pool, k=rng.randrange(9))) + rng.choice(["", "\n", ". "]) + " ".join(rng.choices(pool, k=rng.choice([4, 40]))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for threshold in (0.8, 0.6, 1.0):
        rows = find_licenses(scan_words(docs, NOTES), NOTES, threshold).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert (row.licenses.labels, round(row.licenses.score, 9)) == tuple(
                round(x, 9) if isinstance(x, float) else x for x in by_hand(row.text, NOTES, threshold)
            )


def test_phrases_and_notices(spark):
    text = "MIT License! The mit\nlicense, mitlicense; GNU General Public License\nLicensed under  CC-BY-NC, 4.0"
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    row = find_licenses(scan_words(docs)).first()
    assert dict(zip(PHRASES, row.scanned.places)) == {"mit license": [0, 3], "apache license": [], "general public license": [7]}
    assert row.scanned.n_words == 17 and row.licenses.labels == ["CC-BY-NC-4.0"] and row.licenses.score == 1.0


def labels_of(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [row.licenses.labels for row in find_licenses(scan_words(docs)).orderBy("doc_id").collect()]


def test_notices_over_several_lines(spark):
    bsd = (" * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions\n * are met:\n")
    mpl = ("# This Source Code Form is subject to the terms of the Mozilla Public\n"
           "# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one\n")
    before = "some other words\n" * 37
    assert labels_of(spark, [bsd, before + bsd + before, mpl, before + mpl]) == [["BSD"], ["BSD"], ["MPL-2.0"], ["MPL-2.0"]]


def test_headers_of_source_files(spark):
    free = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
            "any later version. {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.")
    headers = {
        "GPL": free.format("This program", ""), "LGPL": free.format("This library", "Lesser "),
        "AGPL": free.format("This program", "Affero "),
        "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                      "in compliance with the License.",
        **{label: notice.replace("[", "").replace("]", "") for label, notice in NOTICES
           if label in ("MIT", "BSD", "ISC", "Zlib", "Unlicense", "MPL-2.0")},
    }
    for mark in ("# ", "    // ", " * "):
        files = ["x = 1\n" + textwrap.fill(h, 60, initial_indent=mark, subsequent_indent=mark) for h in headers.values()]
        assert labels_of(spark, files) == [[label] for label in headers]


def test_similar_notices_of_other_licences(spark):
    others = [
        "Released under the Apache License.", "Licensed under CC BY 4.0.", "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC 3.0.", "This work is licensed under the Mozilla Public License.",
        "This work is licensed under the GNU Free Documentation License.", "Licensed under the Educational License, Version 2.0.",
        "The film was released in May under the name that its makers had chosen, and MIT has a license to show it.",
    ]
    assert labels_of(spark, others) == [[]] * len(others)
    assert labels_of(spark, [notice for _, notice in NOTICES]) == [[label] for label, _ in NOTICES]


def test_odd_rows(odd_docs):
    rows = find_licenses(scan_words(odd_docs)).collect()
    assert len(rows) == 10 and not any(r.licenses.labels for r in rows)
    assert {r.scanned.n_words for r in rows if not (r.text or "").strip()} == {0}
    assert find_licenses(scan_words(odd_docs.limit(0))).count() == 0
    assert find_licenses(scan_words(odd_docs, []), []).select(F.max("licenses.score")).first()[0] == 0
    assert all(len(notice_words(n)) > 3 for _, n in NOTICES)
