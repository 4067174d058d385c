"""Running sums, ranks and next rows along an order against a brute-force computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.ordered import rank_within, with_running_sums


def test_running_sums_and_ranks_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        group = None if i % 17 == 0 else ("hot" if i % 3 else f"g{i % 5}")
        value = None if i % 29 == 0 else rng.randint(-5, 40)
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id long, grp string, v int").repartition(7)

    order = ["-v", "id"]
    got = {r.id: (r.cum, r.pos) for r in with_running_sums(df, order, {"cum": F.col("v"), "pos": F.lit(1)}).collect()}
    ordered = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    total = 0
    for pos, (i, _, v) in enumerate(ordered, start=1):
        total += v or 0
        assert got[i] == (total, pos)

    ranked = {r.id: r.rnk for r in rank_within(df, ["grp"], ["-v"], "rnk").collect()}
    for i, g, v in rows:
        same = [r for r in rows if r[1] == g]
        ahead = sum(1 for r in same if (v is not None and r[2] is not None and r[2] > v)
                    or (v is None and r[2] is not None))
        assert ranked[i] == ahead + 1


def test_next_in_group_matches_window_lead(spark):
    from pyspark.sql import Window

    from tessera.operators.ordered import with_next_in_group

    rng = random.Random(5)
    rows = []
    for i in range(4000):
        key = None if i % 13 == 0 else ("hot" if i % 2 else f"k{rng.randint(0, 40)}")
        start = None if i % 31 == 0 else rng.randint(0, 50)
        rows.append((i % 997, key, start))
    df = spark.createDataFrame(rows, "id long, key string, start int").repartition(5)
    got = with_next_in_group(df, ["key"], ["start", "id"], "start", "nxt")
    w = Window.partitionBy("key").orderBy(F.col("start").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.withColumn("nxt", F.lead("start").over(w))

    def multiset(frame):
        out = {}
        for r in frame.select("id", "key", "start", "nxt").collect():
            out[tuple(r)] = out.get(tuple(r), 0) + 1
        return out

    assert multiset(got) == multiset(want)


def test_steps_never_fall_where_values_rise(spark):
    from tessera.operators.ordered import step_of

    rng = random.Random(7)
    numbers = sorted({rng.randint(-(10 ** rng.randint(0, 17)), 10 ** rng.randint(0, 17)) for _ in range(20_000)})
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    steps = [row.step for row in df.select("n", step_of(df, "n").alias("step")).orderBy("n").collect()]
    assert steps == sorted(steps)
    assert len(set(steps)) < 8000


def test_a_key_with_most_versions_is_spread(spark):
    from tessera.operators.intervals import close_intervals

    versions = spark.range(50_000).selectExpr(
        "'K' AS key", "id", "timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, 0, 0, 0, id * 600) AS start",
        "CAST(NULL AS date) AS end",
    )
    closed = close_intervals(versions, ["key"], "start", "end", ["id"]).withColumn("task", F.spark_partition_id())
    assert closed.where("end IS NULL").count() == 1
    assert closed.where("end <> date_sub(CAST(start + interval 10 minutes AS date), 1)").count() == 0
    assert closed.groupBy("task").count().agg(F.max("count")).first()[0] < 15_000
