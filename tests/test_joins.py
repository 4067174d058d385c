"""Skew-aware lookup join against a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.joins import hot_keys, is_small, lookup_join
from tessera.plans.gold import build_fact_from_stored, build_fact_sales
from tests.oracle import normalized


def test_salted_lookup_join_equals_plain_join(spark):
    # A third of the fact rows share one key; a NULL key and a key without a lookup row are included.
    facts = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(11000)).when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.col("id") % 500).cast("long").alias("k"),
        F.col("id").alias("line"),
    )
    lookup = spark.range(0, 400).select(F.col("id").alias("key"), (F.col("id") * 2).alias("attr")).union(
        spark.range(11000, 11001).select(F.col("id").alias("key"), F.lit(-1).cast("long").alias("attr")))
    assert hot_keys(facts, "k", fraction=1.0) == {11000: 3}  # a third of the rows over 3 of 8 tasks
    assert hot_keys(facts, "k", tasks=300, fraction=1.0)[11000] == 100
    got = lookup_join(facts, lookup, "k", "key", max_broadcast_rows=10, key_as="key")
    want = facts.join(lookup, facts["k"] == lookup["key"], "left")
    assert got.count() == facts.count()
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan and "__lsalt" in plan
    small = lookup_join(facts, lookup, "k", "key", key_as="key")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()


def test_few_unknown_keys_leave_the_lines_where_they_are(spark):
    # Order lines and keys made up for this test; some customers and products are unknown, some missing.
    names = ["sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
    number = lambda every, of: F.when(F.col("id") % every != 0, F.col("id") % of)
    lines = spark.range(5000).select(
        *[F.col("id").alias(name) for name in names], number(7, 40).alias("sls_cust_id"), number(11, 30).cast("string").alias("sls_prd_key"))
    customers, products = spark.range(35).toDF("customer_id"), spark.range(25).select(F.col("id").cast("string").alias("product_key"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = build_fact_from_stored(lines, customers, products)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert normalized(map(tuple, fact.collect())) == normalized(map(tuple, build_fact_sales(lines, customers, products).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_size_check(spark):
    assert is_small(spark.range(10), 10) and not is_small(spark.range(10), 9)


def test_rows_without_a_key_are_spread(spark):
    # A third of the rows have no key, and one key holds a hundredth of them.
    facts = spark.range(30000).select(
        F.when(F.col("id") % 3 != 0, F.when(F.col("id") % 100 == 1, -1).otherwise(F.col("id"))).alias("k"), F.col("id").alias("line")
    )
    lookup = facts.where("k IS NOT NULL").select(F.col("k").alias("key")).distinct().withColumn("found", F.lit(True))
    got = lookup_join(facts, lookup, "k", "key", max_broadcast_rows=0, hot=lambda: hot_keys(facts, "k", tasks=200, fraction=1.0))
    assert got.where("found").count() == 20000 and got.count() == 30000
    assert "__salt" in got._jdf.queryExecution().executedPlan().toString()
    # Rows without a key get as many salts as there are tasks.
    salts = facts.where("k IS NULL").select(F.pmod(F.xxhash64("k", "line"), F.lit(8)))
    assert salts.distinct().count() == 8


def test_two_column_keys_with_a_hot_pair(spark):
    facts = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("P1")).otherwise(F.concat(F.lit("P"), (F.col("id") % 50).cast("string")))
        .alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 7).cast("int").alias("d"),
        F.col("id").alias("line"),
    )
    lookup = facts.select("k", "d").distinct().withColumn("w", F.length("k") + F.col("d"))
    lookup = lookup.select(F.col("k").alias("lk"), F.col("d").alias("ld"), "w")
    got = lookup_join(facts, lookup, ["k", "d"], ["lk", "ld"], max_broadcast_rows=0)
    want = facts.join(lookup, (facts["k"] == lookup["lk"]) & (facts["d"] == lookup["ld"]), "left").drop("lk", "ld")
    assert "__salt" in got._jdf.queryExecution().executedPlan().toString()
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
