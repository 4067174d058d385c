"""Prepares the documents of a folder for training a language model.

Each stage is a function of (spark, docs, root) that works on all documents its
predecessor kept. Its result is written and read again before the next stage.
All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import encode_texts, vocabulary_path
from tessera.llm.decontamination import find_benchmark_passages
from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked
from tessera.llm.near_duplicates import fingerprints, near_duplicate_groups
from tessera.llm.repeated_lines import drop_repeated_lines
from tessera.llm.text_quality import count_quality, judge_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules."""
    counted = count_quality(masked(docs), masked_name(docs, "text"))
    judged = judge_quality(counted, lang=masked_name(docs, "lang"), source=masked_name(docs, "source"))
    return judged.where("kept").select(*unmasked(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that repeat across them; n_chars follows the text."""
    text = masked_name(docs, "text")
    cleaned = drop_repeated_lines(masked(docs), doc_id=masked_name(docs, "doc_id"), text=text)
    return cleaned.select(*unmasked(docs, {"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {}))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    doc_id = masked_name(docs, "doc_id")
    printed = stored(
        fingerprints(masked(docs), text=masked_name(docs, "text")).withColumn("row", F.monotonically_increasing_id()),
        "fingerprinted-documents",
    )
    groups = near_duplicate_groups(printed.select("row", doc_id, "fingerprint"), doc_id=doc_id)
    # Among rows of the smallest id, and where no row has an id, the first row stays.
    smallest = F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id), "row"))
    kept = groups.groupBy("component").agg(smallest.alias("kept")).select("kept.row")
    return printed.join(kept, "row", "left_semi").select(*unmasked(docs))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no passage of a benchmark."""
    benchmark = read_corpus(spark, root, "benchmark")
    found = find_benchmark_passages(masked(docs), benchmark, text=masked_name(docs, "text"))
    return found.where(F.size("passages.spans") == 0).select(*unmasked(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The id and the tokens of every document."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
