from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm.frames import blocks
from tessera.llm.language import held_out, identify_language, language_profiles

# Common words, from which the tests make up texts.
WORDS = {
    "en": "the of and to in is that for it was with are be this have from or had by not but what all were when we there can".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec mais comme".split(),
    "el": "και το να του η της με που την από για είναι τα στο οι τον σε τις θα αυτό δεν μια ένα στην έχει κατά".split(),
}


def texts(seed: int, n: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=30)).title(), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=n))]


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(texts(1, 600), "doc_id bigint, text string, lang string")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    assert list(profiles) == sorted(WORDS)
    rows = identify_language(docs.where(held_out(F.col("doc_id"))), profiles).collect()
    assert len(rows) > 150
    assert sum(r.language.lang == r.lang for r in rows) >= 0.98 * len(rows)
    assert all(0 < r.language.score <= 1 for r in rows)


def test_odd_rows(spark, odd_docs):
    profiles = language_profiles(spark.createDataFrame([*texts(2, 80), (90, None, "en"), (91, "x", None), (92, "1 2", "no")], "i int, text string, lang string"))
    assert list(profiles) == sorted(WORDS)
    rows = identify_language(odd_docs, profiles).collect()
    assert len(rows) == 10
    for row in rows:
        letters = any(map(str.isalpha, row.text or ""))
        assert (row.language.lang in WORDS) == letters and (row.language.lang == "und") != letters
    assert language_profiles(odd_docs.limit(0)) == {}
    assert {r.language.lang for r in identify_language(odd_docs, {}).collect()} == {"und"}


def test_short_texts_share_blocks_of_bounded_length():
    found = list(blocks(["ab", ""] * 50 + ["x" * 90] + ["ab"], 100, least=10))
    assert found[:10] == [(i, i + 10) for i in range(0, 100, 10)]
    assert found[10:] == [(100, 102)]
