"""Dropping lines that repeat across documents, such as menus, notices and other boilerplate.

Lines are exploded, normalised and hashed; documents are counted per hash; the
positions of lines over the threshold come back to their document, which is
reassembled from the lines between them. Only hashes and positions take part
in the counting and matching, and partial sums are formed before each shuffle,
so that a line found in every document costs one row per task. All of it is
built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_key(line: Column) -> Column:
    """What makes two lines the same: no outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: Column) -> list[Column]:
    """128 bits of hash, enough to keep apart the lines of any corpus."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines whose key has ``min_chars`` characters or more and is in ``min_docs`` documents.

    The document with the largest id holding such a line keeps it. The result
    has the columns of ``docs`` and n_lines (before dropping) and n_dropped.

    Each row counts as a document, so repeated rows count repeatedly; all rows
    with the largest id keep the line, and a NULL id is smaller than any other.
    A NULL text counts as one empty line and stays NULL. A document may become
    empty but is never removed.
    """
    rows, the_id, the_text = masked(docs), F.col(masked_name(docs, doc_id)), F.col(masked_name(docs, text))
    rows = rows.withColumns({"id": the_id, "print": F.xxhash64(the_text)})
    lines = F.split(F.coalesce(the_text, F.lit("")), "\n")
    long_enough = F.length("key") >= min_chars

    keys = F.filter(F.transform(lines, line_key), lambda k: F.length(k) >= min_chars)
    # Stored, so that the join below can send a small table to all tasks and split a very common line.
    repeated = stored(
        rows.select("id", F.explode(F.array_distinct(keys)).alias("key"))
        .select("id", *_hashes(F.col("key")))
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"), "repeated-lines",
    )
    dropped = (
        rows.select("id", "print", F.posexplode(F.transform(lines, line_key)).alias("pos", "key"))
        .where(long_enough).select("id", "print", "pos", *_hashes(F.col("key")))
        .join(repeated, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("of_id"), F.col("print").alias("of_print"))
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )
    same = F.col("id").eqNullSafe(F.col("of_id")) & F.col("print").eqNullSafe(F.col("of_print"))
    matched = rows.join(dropped, same, "left").withColumn("lines", lines)
    # The lines between two dropped positions stay together as one slice.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    matched = matched.withColumn("edges", F.when(F.col("dropped").isNotNull(), edges))
    pieces = F.transform(
        F.sequence(F.lit(1), F.size("edges") - 1),
        lambda i: F.slice("lines", F.get("edges", i - 1) + 2, F.get("edges", i) - F.get("edges", i - 1) - 1),
    )
    kept = F.when(F.col("edges").isNull(), the_text).otherwise(F.array_join(F.flatten(pieces), "\n"))
    return matched.select(*unmasked(docs, {
        text: kept,
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    }))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and the SHA-256 of what is left."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
