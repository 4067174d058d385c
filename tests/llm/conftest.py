"""Rows that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def odd_docs(spark):
    """Documents with NULLs in every column, blank, repeated and very long rows, and columns that clash."""
    long_text = " ".join(f"word{i % 977}" for i in range(40_000))
    rows = [
        (1, "plain text of a few words", "en", "a", 25), (2, None, "en", "a", None), (3, "", None, None, 0),
        (4, " \n\t\n", "en", None, 4), (5, "plain text of a few words", "en", "a", 25), (5, "plain text of a few words", "en", "a", 25),
        (None, "no id at all", "de", "b", 12), (None, None, None, None, None), (7, long_text, "en", "a", len(long_text)),
        (8, "é 世界 \U0001F600 ÉÉ\r\nzeile", "xx", "b", 15),
    ]
    frame = spark.createDataFrame(rows, DOCS)
    clashing = ["counts", "kept", "n_lines", "keeper", "fingerprint", "component", "row", "passages", "ids", "shard",
                "size", "key", "range", "language", "secrets", "scanned", "licenses", "lines", "words", "print", "id"]
    return frame.selectExpr("*", *(f"'own' AS {name}" for name in clashing))
