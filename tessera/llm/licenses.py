"""Finding licence notices in text by an exact set-similarity join with known notices.

Notices are compared as sets of words with stretches of a text, runs of words up to
half as long again as the notice. Line breaks don't matter. A stretch matches if it
contains at least ``threshold`` of a notice's words, and the words that name the licence.

Words are ordered by the number of texts that hold them, rarest first. A matching
stretch must share a word with the prefix of the notice, the rarest words of which one
at least cannot be missing. Texts are cut into blocks that overlap, so that each stretch
lies whole in one, and blocks and notices are joined on these words alone. Pairs with
too few common words are dropped, and in the rest all stretches are compared. All of it
is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

# What stands between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices that projects and publishers put on their works, by the family of licences they name.
# Words in brackets tell the licence from others with a similar notice. A stretch of text must
# hold them all, those of one pair of brackets side by side.
NOTICES = [
    ("MIT", "Released under the [MIT] License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2].0."),
    ("GPL", "This work is licensed under the [GNU General Public] License."),
    ("GPL", "you can redistribute it and/or modify it under the terms of the [GNU General Public] License as "
            "published by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public] License as "
             "published by the Free Software Foundation"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the [GNU Affero General Public] License as "
             "published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the [public domain]."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. [2].0."),
    ("CC", "This work is licensed under a [Creative Commons] Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4].0."),
]


def words_in_order(text: str) -> list[str]:
    return [word for word in re.split(BETWEEN_WORDS, text.lower()) if word]


def notice_words(notice: str) -> list[str]:
    """The distinct words of a notice in lower case."""
    return sorted(set(words_in_order(notice)))


def naming_words(notice: str) -> list[str]:
    """The words in each pair of brackets, with a space before, between and after them."""
    return [f" {' '.join(words_in_order(name))} " for name in re.findall(r"\[(.*?)\]", notice)]


def stretch_length(notice: str) -> int:
    """How many words of a text may hold the notice: half as many again as it has."""
    return math.ceil(1.5 * len(words_in_order(notice)))


def phrase_places(words: Column, phrase: list[str]) -> Column:
    """The positions in an array of words where those of ``phrase`` stand one after the other."""
    def here(i: Column) -> Column:
        same = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            same = same & (F.get(words, i + k) == word)
        return same

    last = F.size(words) - len(phrase)
    places = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), here)
    return F.when((last >= 0) & F.array_contains(words, phrase[0]), places).otherwise(F.array().cast("array<int>"))


def match_notices(texts: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """Matches (row, label, containment) of ``texts`` (row, words) with notices.

    ``words`` are those of a text in order, with an empty string for each that is in no notice.
    """
    spark = texts.sparkSession
    counted = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    # At most as many rows as the notices have words, and one.
    counts = {row.word: row["count"] for row in counted.collect()}
    prefixes = []
    for label, notice in notices:
        words = sorted(notice_words(notice), key=lambda w: (counts.get(w, 0), w))
        needed = math.ceil(threshold * len(words) - 1e-9)
        shared = (label, words, needed, naming_words(notice), stretch_length(notice))
        prefixes += [(word, *shared) for word in words[: len(words) - needed + 1]]
    rare = F.array(*map(F.lit, sorted({word for word, *_ in prefixes}))).cast("array<string>")
    prefixes = spark.createDataFrame(
        prefixes, "word string, label string, notice array<string>, needed int, names array<string>, length int"
    )
    longest = max((stretch_length(notice) for _, notice in notices), default=1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest))
    blocks = texts.select("row", F.explode(F.transform(starts, lambda at: F.slice("words", at, 2 * longest))).alias("block"))
    sharing = blocks.select("row", "block", F.explode(F.array_intersect("block", rare)).alias("word"))

    def shared_words(at: Column) -> Column:
        """How many words of the notice are in the stretch that starts at ``at``; 0 if it doesn't name the licence."""
        stretch = F.slice("block", at, F.col("length"))
        spaced = F.concat(F.lit(" "), F.array_join(stretch, " "), F.lit(" "))
        named = F.forall("names", lambda name: F.contains(spaced, name))
        return F.when(named, F.size(F.array_intersect("notice", stretch))).otherwise(0)

    stretches = F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("length") + 1, F.lit(1)))
    return (
        sharing.join(F.broadcast(prefixes), "word")
        .where(F.size(F.array_intersect("notice", "block")) >= F.col("needed"))
        .select("row", "label", "notice", "needed", F.array_max(F.transform(stretches, shared_words)).alias("shared"))
        .where(F.col("shared") >= F.col("needed"))
        .select("row", "label", (F.col("shared") / F.size("notice")).alias("containment"))
    )


def scan_words(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``scanned``, all that ``find_licenses`` needs to know of a text.

    It has n_words; ``places``, an array per phrase of PHRASES of the positions
    where it stands; and ``words``, those of the text in order, with an empty string
    for each that is in no notice. A NULL or empty text has no words.
    """
    known = sorted({w for _, n in notices for w in notice_words(n)})
    text_col = F.coalesce(F.col(masked_name(docs, text)), F.lit(""))
    rows = masked(docs).withColumn("words", F.array_remove(F.split(F.lower(text_col), BETWEEN_WORDS), ""))
    return rows.select(*unmasked(docs, {"scanned": F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.array(*[phrase_places(F.col("words"), phrase.split()) for phrase in PHRASES]).alias("places"),
        F.transform("words", lambda word: F.when(word.isin(known), word).otherwise("")).alias("words"),
    )}))


def find_licenses(
    scanned: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Documents with ``scanned``, as ``scan_words`` gives it for the same notices, with their ``licenses``.

    ``licenses`` is a struct: ``labels`` of all notices that a stretch of the text
    matches, sorted, and ``score``, the largest share of a notice's words in a
    matching stretch. Without a match these are empty and 0. A stretch may match
    several notices. Repeated rows are returned one by one.
    """
    rows = masked(scanned).withColumns({
        "row": F.monotonically_increasing_id(), "words": F.col(masked_name(scanned, "scanned"))["words"],
    })
    rows = stored(rows, "license-words")
    matched = match_notices(rows.select("row", "words"), notices, threshold)
    labelled = matched.groupBy("row").agg(
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("containment").alias("score")
    )
    return rows.join(labelled, "row", "left").select(*unmasked(scanned, {"licenses": F.struct(
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )}))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where phrases that name a licence stand, and the labels of these and of matched notices."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_licenses(scan_words(docs).drop("text")).select("doc_id", "scanned.*", "licenses.*")
    all_places = F.flatten("places")
    named = F.filter(
        F.array(*[F.when(F.size(F.get("places", i)) > 0, label) for i, label in enumerate(PHRASES.values())]),
        lambda label: label.isNotNull(),
    )
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(all_places).cast("long").alias("n_base"),
        F.array_min(all_places).cast("long").alias("first_word"), F.array_max(all_places).cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, "labels")).alias("labels"), "score",
    )
