"""Streaming jobs: many micro-batches, a restart from the checkpoint, same result as batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tessera.sources.store import read_table, replace_table
from tessera.sources.tables import read_bronze
from tessera.streaming import sales
from tessera.streaming.sources import stream_landing, stream_table
from tests.oracle import normalized


def _split(spark, src_dir, table, out_dir, parts):
    """Write ``table`` as ``parts`` files, returned in arrival order (rows shuffled across files)."""
    df = read_bronze(spark, src_dir, table).withColumn("__part", (F.rand(7) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part{i}")
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing, upto):
    """Move the first ``upto`` parts into the landing folder (as a stream source would see them)."""
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"p{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_totals_of_a_stopped_stream_are_of_the_same_lines(spark, sf_small, scratch_dir, monkeypatch):
    paths = _split(spark, sf_small, "crm_sales_details", f"{scratch_dir}/parts", 3)
    # The third file repeats the lines of the first.
    landing, paths = f"{scratch_dir}/landing", [paths[0], paths[1], paths[0]]
    os.makedirs(landing)
    _arrive(paths, landing, 3)
    batches = []

    def run():
        src = stream_table(spark, landing, "crm_sales_details", max_files=1)
        sales._await(sales.start_quality_monitor(src, f"{scratch_dir}/monitor", f"{scratch_dir}/ckpt"))

    def seen():
        counts = {r.issue: r.lines for r in sales.quality_monitor_result(spark, f"{scratch_dir}/monitor").collect()}
        return counts["lines"], counts["repeated_line"]

    def stop_in_second_batch(before: bool):
        def replace(df, table):
            batches.append(table)
            if len(batches) == 2 and before:
                raise OSError("stopped before the table was replaced")
            replace_table(df, table)
            if len(batches) == 2:
                raise OSError("stopped before the batch was committed")
        return replace

    lines = [spark.read.parquet(p) for p in paths]
    upto = [lines[0], lines[0].unionByName(lines[1]), lines[0].unionByName(lines[1]).unionByName(lines[2])]
    want = [(df.count(), df.count() - df.distinct().count()) for df in upto]
    with monkeypatch.context() as patch:
        patch.setattr(sales, "replace_table", stop_in_second_batch(before=True))
        with pytest.raises(Exception, match="stopped before the table"):
            run()
    assert seen()[0] in {df.count() for df in lines} and seen()[1] >= 0
    batches[:] = ["one batch is done"]
    with monkeypatch.context() as patch:
        patch.setattr(sales, "replace_table", stop_in_second_batch(before=False))
        with pytest.raises(Exception, match="stopped before the batch"):
            run()
    between = seen()
    run()
    assert want[0][0] < between[0] < want[2][0]
    assert seen() == want[2]


def test_replaced_table_keeps_its_last_versions(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    replace_table(spark.range(100), table)
    for n in range(20):
        replace_table(spark.range(n), table, keep=3)
    assert read_table(spark, table).count() == 19
    assert len([name for name in os.listdir(table) if name.startswith("v-")]) == 3


def test_lines_seen_are_kept_on_disk(spark, sf_small, scratch_dir):
    before = spark.conf.get(sales.STATE_STORE)
    lines = stream_landing(spark, sf_small, "crm_sales_details")
    sales.start_quality_monitor(lines, f"{scratch_dir}/tables", f"{scratch_dir}/ckpt").awaitTermination()
    with open(f"{scratch_dir}/ckpt/offsets/0", encoding="utf-8") as started:
        assert "RocksDBStateStoreProvider" in started.read()
    assert spark.conf.get(sales.STATE_STORE) == before
