from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tessera.llm.frames import stored


def prose(i: int) -> str:
    return "\n".join(" ".join(f"w{(i * 7919 + k * k * (i + 3)) % 9973}" for k in range(j, j + 25)) for j in range(0, 100, 25))


@pytest.fixture()
def folder(spark, scratch_dir):
    notice = "this notice stands at the foot of many pages"
    rows = [(i, f"{prose(i)}\n{notice}", "en", "a", 0) for i in range(60)]
    rows += [(100, prose(3).replace(" ", "  ", 9), "en", "a", 0), (101, "too short", "en", "a", 0), (102, prose(102) + "\n" + prose(500)[:80], "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(500))], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_every_stage_takes_effect(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "tokens":
            assert docs.columns == columns
        if name == "line dedup":
            assert docs.where("text LIKE '%this notice%'").count() == 1
            assert docs.where("n_chars <> length(text)").count() == 0
    clean = set(range(60))
    assert kept == [clean | {100, 102}, clean | {100, 102}, clean | {102}, clean, clean]
    assert docs.where("n_tokens < 100").count() == 0


def test_odd_rows(spark, odd_docs, folder):
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, folder)
            assert result.columns == docs.columns and result.count() <= docs.count()
