"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram binds its letters: the
vectors are permuted by their place and multiplied, which gives a vector unlike
those of all other trigrams. A text bundles its trigrams by adding them up, and
so does a language over all its training texts. A text's language is the one
whose vector has the largest cosine with the text's own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import blocks, read_corpus

DIMENSIONS = 1024
SEED = 7
UNDETERMINED = "und"
# Characters of text that are bundled in one matrix product.
BLOCK_CHARS = 200_000
# A block has a row of counts per text, so short texts count as this many characters.
LEAST_CHARS = 500
# Different trigrams whose vectors are held at a time; a long text may have millions.
TRIGRAMS_AT_ONCE = 10_000


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """For each code point 0 if it is no letter, else one of 255 symbols, the same for both cases."""
    symbols = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            symbols[code] = 1 + ord(c.lower()[0]) % 255
    return symbols


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of all symbols, permuted for the first, second and third letter of a trigram."""
    vectors = np.random.default_rng(SEED).integers(0, 2, (256, DIMENSIONS), np.int8) * 2 - 1
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def trigrams(text: str) -> np.ndarray:
    """The trigrams of a text as numbers, its letters in lower case and all between words as one gap."""
    symbols = letter_symbols()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.uint32)
    symbols = symbols[np.concatenate([[True], (symbols[1:] | symbols[:-1]) > 0])]
    return symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]


def bundle(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of the vectors of its trigrams. A text without letters gives zeros."""
    grams = [trigrams(t) for t in texts]
    kinds, which = np.unique(np.concatenate(grams), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    counts = np.bincount(owner * len(kinds) + which, minlength=len(texts) * len(kinds)).reshape(len(texts), len(kinds))
    first, second, third = letter_vectors()
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(kinds), TRIGRAMS_AT_ONCE):
        part = slice(start, start + TRIGRAMS_AT_ONCE)
        bound = first[kinds[part] >> 16] * second[kinds[part] >> 8 & 255] * third[kinds[part] & 255]
        sums += counts[:, part].astype(np.float32) @ bound.astype(np.float32)
    return sums


PROFILE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("vector", T.ArrayType(T.DoubleType()))])


def _profile_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    vectors = pa.array([v.astype(np.float64) for v in sums.values()], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), vectors], names=["lang", "vector"])


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The vector of each language, bundled from all texts of ``labelled``; rows with a NULL take no part.

    ``lang`` holds language codes, so there are few of them. Each task sends one
    vector per language, and these are added up in a few tasks before they come
    here.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for t, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(code, []).append(t)
            for code, texts in by_lang.items():
                for start, end in blocks(texts, BLOCK_CHARS):
                    sums[code] = sums.get(code, 0) + bundle([" ".join(texts[start:end])])[0].astype(np.float64)
        yield _profile_batch(sums)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for code, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[code] = sums.get(code, 0) + vector.values.to_numpy()
        yield _profile_batch(sums)

    texts = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    sums = texts.dropna().mapInArrow(learn, PROFILE).repartition(16).mapInArrow(add_up, PROFILE)
    profiles: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():
        profiles[row.lang] = profiles.get(row.lang, 0) + np.array(row.vector)
    return {code: profiles[code] for code in sorted(profiles) if profiles[code].any()}


GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with the struct ``language``: the ``lang`` of the nearest profile and the cosine as ``score``.

    A NULL text, one without letters, and any text if there are no profiles are
    ``und`` with score 0. Of equally near languages the first in order is taken;
    a negative cosine counts as 0. Only the text is looked at, and all of it.
    """
    codes = [*profiles, UNDETERMINED]
    matrix = np.array([v / math.sqrt(v @ v) for v in profiles.values()]).reshape(len(profiles), DIMENSIONS)

    @F.arrow_udf(GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        best, score = np.full(len(texts), len(codes) - 1), np.zeros(len(texts))
        for start, end in blocks(texts, BLOCK_CHARS, LEAST_CHARS) if len(matrix) else ():
            vectors = bundle(texts[start:end]).astype(np.float64)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            cosines = vectors @ matrix.T / np.where(lengths > 0, lengths, 1)[:, None]
            best[start:end] = np.where(lengths > 0, cosines.argmax(axis=1), len(codes) - 1)
            score[start:end] = np.where(lengths > 0, cosines.max(axis=1), 0).clip(0, 1)
        return pa.StructArray.from_arrays([pa.array([codes[i] for i in best]), pa.array(score)], names=["lang", "score"])

    return docs.withColumn("language", guess(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is kept from training, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the language of its text, learned from the documents that are not held out."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
