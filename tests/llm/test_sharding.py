from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import sharding
from tessera.llm.sharding import corpus_key, shard_by_bytes, sharded_documents


def sharded(docs, shards, **options):
    docs = docs.withColumns({"key": corpus_key(F.col("text"), F.col("doc_id")), "size": F.octet_length("text")})
    rows = shard_by_bytes(docs, shards, **options).collect()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(slots) <= set(range(shards))
    return rows


@pytest.mark.parametrize("exchange_bytes", [4 << 30, 2000])
def test_equal_bytes_and_copies_together(spark, exchange_bytes):
    # Sizes from 10 to 100 bytes; texts come in groups of up to four copies.
    docs = spark.range(4000).selectExpr("id AS doc_id", "rpad(cast(id - id % (1 + id % 4) AS string), int(10 + id % 91), 'x') AS text")
    rows = sharded(docs, 8, exchange_bytes=exchange_bytes)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
    shards_of = {}
    for row in rows:
        shards_of.setdefault(row.text, set()).add(row.shard)
    assert exchange_bytes < 4 << 30 or all(len(s) == 1 for s in shards_of.values())


def test_one_text_with_a_third_of_the_rows_is_divided(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same text', concat('text no. ', 1000 + id)) AS text")
    rows = sharded(docs, 10)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(10)]
    assert max(sizes) - min(sizes) < 0.25 * sum(sizes) / 10


def test_checksums_are_of_the_texts_in_the_shards(spark, scratch_dir, monkeypatch):
    texts = ["one", "", None, "é" * 50]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {row.doc_id: row.text_crc32 for row in sharded_documents(spark, scratch_dir, 2).collect()}
    assert found == {i: zlib.crc32((text or "").encode()) for i, text in enumerate(texts)}
    changing = lambda docs, shards: shard_by_bytes(docs, shards).withColumn("text", F.lit("changed on the way"))
    monkeypatch.setattr(sharding, "shard_by_bytes", changing)
    assert {row.text_crc32 for row in sharded_documents(spark, scratch_dir, 2).collect()} == {zlib.crc32(b"changed on the way")}


def test_odd_rows(odd_docs):
    assert len(sharded(odd_docs, 4)) == 10
    assert len(sharded(odd_docs, 1)) == 10
    assert sharded(odd_docs.limit(0), 4) == []
