"""Filtering documents by quality rules whose thresholds follow the corpus.

Every document gets a few metrics. Quantile sketches of each metric are built
per language and source, and merged per language and for the whole corpus. The
upper fence of a metric lies above the sketch's third quartile by a multiple
of its interquartile range. The fence of a source is drawn towards that of its
language, and that one towards the whole corpus, the less the more documents it has. Documents are then joined with the fences of their
group and those beyond a fence are rejected.
"""

from __future__ import annotations

import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

SYMBOLS = "#*$%&|<>"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
]
COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

# Metrics with the least spread that a group is taken to have: a corpus free of symbols is
# no reason to reject a text with one of them, nor is one repeated line among a few.
METRICS = {"symbol_share": 0.02, "dup_line_share": 0.15, "repeat_share": 0.05, "capital_share": 0.05}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS for one text; all are 0 for NULL."""
    if text is None:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    spaces = sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals = len(data) - len(data.translate(None, string.ascii_uppercase.encode()))
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), capitals,
    )


@F.arrow_udf(COUNTS_TYPE)
def counts_of(texts: pa.Array) -> pa.Array:
    columns = zip(*(text_counts(t.as_py()) for t in texts)) if len(texts) else [()] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=COUNTS)


def _metrics() -> dict[str, Column]:
    words, lines = F.col("counts.n_words"), F.col("counts.n_lines")
    return {
        "symbol_share": F.try_divide(F.col("counts.n_symbols"), words),
        "dup_line_share": F.try_divide(F.col("counts.n_dup_lines"), lines),
        "repeat_share": F.try_divide(F.col("counts.n_repeat_words"), words),
        "capital_share": F.try_divide(F.col("counts.n_capitals"), F.col("counts.word_chars")),
    }


def group_fences(measured: DataFrame, groups: list[str], reach: float, prior_docs: int) -> DataFrame:
    """Per group the upper fence of each metric, from its own sketch and that of the next wider group.

    ``groups`` lists the grouping columns from wide to narrow. The fence is the weighted
    geometric mean of both groups' fences. The wider group weighs as much as ``prior_docs``
    documents, so a group's fence becomes its own without a jump as it grows.
    """
    own = measured.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in METRICS]
    )
    own = stored(own, "quality-sketches")
    fences = None
    for width in range(len(groups) + 1):
        level, merged = groups[:width], own.groupBy(*groups[:width]).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in METRICS]
        ).where("n > 0")
        quartile = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
        cut = merged.select(*level, "n", F.struct(*[
            (quartile(m, 0.75) + reach * F.greatest(quartile(m, 0.75) - quartile(m, 0.25), F.lit(spread))).alias(m)
            for m, spread in METRICS.items()
        ]).alias("own"))
        if fences is None:
            wider = cut.select(F.col("own").alias("fence")).first()
            values = [wider.fence[m] for m in METRICS] if wider else [None] * len(METRICS)
            fences = own.select(*groups).withColumn(
                "fence", F.struct(*[F.lit(v).cast("double").alias(m) for m, v in zip(METRICS, values)])
            )
            continue
        cut = cut.toDF(*(f"level_{c}" for c in level), "n", "own")
        same = F.lit(True)
        for c in level:
            same = same & F.col(c).eqNullSafe(F.col(f"level_{c}"))
        weight = F.col("n") / (F.col("n") + prior_docs)
        blend = lambda m: F.pow(F.col(f"own.{m}"), weight) * F.pow(F.col(f"fence.{m}"), 1 - weight)
        fences = fences.join(cut, same, "left").select(*groups, F.struct(*[blend(m).alias(m) for m in METRICS]).alias("fence"))
    return fences


def count_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``counts`` of COUNTS; a NULL text has all counts 0."""
    return docs.withColumn("counts", counts_of(F.col(text)))


def judge_quality(
    counted: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, reach: float = 3.0, prior_docs: int = 100,
    lang: str = "lang", source: str = "source",
) -> DataFrame:
    """Documents with ``counts``, as ``count_quality`` gives them, with ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` per cent of their words in repeated windows. Other
    documents are kept unless a metric lies beyond the fence of their language
    and source; documents that fail the base rules take no part in the sketches.

    A NULL text has no words and so fails. NULL languages and sources form
    groups of their own. Repeated rows get equal verdicts and each counts. Where
    a fence is unknown, for want of any document that passes, nothing is rejected.
    """
    rows = stored(masked(counted).withColumns({
        "counts": F.col(masked_name(counted, "counts")),
        "lang": F.col(masked_name(counted, lang)).cast("string"),
        "source": F.col(masked_name(counted, source)).cast("string"),
    }), "quality-counts")
    words, repeats = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    measured = rows.withColumns({
        "base_failed": (words < min_words) | (100 * repeats > max_repeat_percent * words), **_metrics()
    })
    fences = stored(
        group_fences(measured.where(~F.col("base_failed")), ["lang", "source"], reach, prior_docs), "quality-fences"
    ).toDF("of_lang", "of_source", "fence")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    beyond = F.lit(False)
    for m in METRICS:
        beyond = beyond | F.coalesce(F.col(m) > F.col(f"fence.{m}"), F.lit(False))
    return measured.join(fences, same, "left").select(*unmasked(counted, {
        "base_failed": F.col("base_failed"), "kept": ~F.col("base_failed") & ~beyond,
    }))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its counts, whether it fails the base rules, and whether it is kept."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang", "source")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_quality(count_quality(docs).drop("text"))
    return judged.select("doc_id", *[f"counts.{c}" for c in shown], "base_failed", "kept")
