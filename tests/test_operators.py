"""Generic operators against brute-force Python on small made-up inputs."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lookbook.operators.batching import assign_batches, batch_key_lists, global_position
from lookbook.operators.graph import connected_components
from lookbook.operators.ordered import exact_median, previous_value, running_totals
from lookbook.operators.relational import best_per_group, heavy_hitters, pair_with, remaining_in_order, upsert_by_key


@pytest.mark.parametrize("n, sizes", [(250, [84, 83, 83]), (200, [67, 67, 66]), (0, [])])
def test_batch_sizes(spark, n, sizes):
    keys = spark.createDataFrame([(i * 7 + 3,) for i in range(n)], "id long")
    rows = assign_batches(keys, "id", 100).collect()
    counts = Counter(r.batch for r in rows)
    assert [counts[b] for b in sorted(counts)] == sizes
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(n))
    assert [r.id for r in ordered] == sorted(r.id for r in rows)
    assert all(a.batch <= b.batch for a, b in zip(ordered, ordered[1:]))


def test_batch_key_lists_in_position_order(spark):
    keys = spark.createDataFrame([(i,) for i in [50, 3, 9, 3, 27, 1]], "id long")
    # Five distinct keys, chunk size 2: k = 5 div 2 + 1 = 3 batches of 2, 2 and 1 keys.
    lists = batch_key_lists(assign_batches(keys, "id", 2), "id").orderBy("batch").collect()
    assert [(r.batch, r.ids, r.n_ids, r.first_pos) for r in lists] == [
        (0, "1,3", 2, 0),
        (1, "9,27", 2, 2),
        (2, "50", 1, 4),
    ]


def test_global_position_with_other_columns(spark):
    df = spark.range(1_000_000).withColumn("v", F.hash("id")).withColumn("other", F.col("id").cast("string"))
    placed = global_position(df, [F.col("v"), F.col("id")])
    lowest, highest, distinct = placed.where("other is not null").agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()
    assert (lowest, highest, distinct) == (0, 999_999, 1_000_000)


def test_global_position_descending(spark):
    rng = random.Random(1)
    data = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, v long")
    got = global_position(df, [F.col("v").desc(), F.col("id").asc()], partitions=7).collect()
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    assert [(r.id, r.v) for r in sorted(got, key=lambda r: r.pos)] == expected


def test_best_per_group_drops_null_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [(1, 10, None), (2, 10, 5), (3, 10, 5), (4, 20, None), (5, 30, 0)], "id long, skin long, sell long"
    )
    got = best_per_group(df, "skin", [("sell", "asc"), ("id", "asc")], drop_null=["sell"]).collect()
    assert sorted((r.skin, r.id, r.sell) for r in got) == [(10, 2, 5), (30, 5, 0)]


def test_upsert_is_idempotent(spark):
    base = spark.createDataFrame([(1, 10, 0), (2, 20, 0)], "k long, v long, seq long")
    updates = spark.createDataFrame([(2, 21, 1), (2, 22, 2), (3, 30, 1)], "k long, v long, seq long")
    once = upsert_by_key(base, updates, "k", [("seq", "desc")])
    twice = upsert_by_key(once, updates, "k", [("seq", "desc")])
    expected = [(1, 10, 0), (2, 22, 2), (3, 30, 1)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_previous_value_matches_plain_lag(spark):
    rng = random.Random(7)
    # One hot key holds most rows, spread over many buckets; others are sparse.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 5), t, rng.randint(0, 9)) for t in rng.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = previous_value(df, "k", ["t", "v"], "v", F.floor(F.col("t") / 250), out="prev").collect()
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for prev, cur in zip([None] + seq, seq):
            expected[(k, cur[1])] = None if prev is None else prev[2]
    assert {(r.k, r.t): r.prev for r in got} == expected


def test_exact_median(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 50)) for g in range(4) for _ in range(rng.randint(1, 40))]
    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g long, v long"), ["g"], "v").collect()}
    for g in got:
        assert got[g] == statistics.median(v for gg, v in rows if gg == g)


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    ids = [1] * 3000 + [2] * 400 + [3] * 120 + [rng.randint(10, 5000) for _ in range(20000)]
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "item_id long").repartition(6)
    n = len(ids)
    exact = Counter(ids)
    got = {r.item_id: r.est_quotes for r in heavy_hitters(df, "item_id", 0.01).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
        if count < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_connected_components(spark):
    members = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (6, None), (7, "d")]
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "id long")
    groups = spark.createDataFrame(members, "id long, group string")
    got = {r.id: r.cluster for r in connected_components(nodes, groups).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


@pytest.mark.parametrize("max_rows", [100, 3, 1])
def test_pair_with_gives_every_combination_once(spark, max_rows):
    left = spark.createDataFrame([(a,) for a in [1, 2, 2, 3, None, 5]], "account_id long")
    small = spark.createDataFrame([(i, i % 3) for i in range(10)] + [(4, 1)], "id long, skin long")
    pairs = pair_with(left, small, max_rows=max_rows)
    got = Counter(tuple(r) for r in pairs.collect())
    want = Counter((a, i, s) for (a,) in left.collect() for (i, s) in small.collect())
    assert got == want
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_running_totals_of_a_group_over_many_tasks(spark):
    rng = random.Random(4)
    data = [(None if i % 5 == 0 else "hot" if i % 5 < 4 else f"k{i % 9}", i, rng.randint(-5, 9), rng.getrandbits(62)) for i in range(2000)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "k string, at long, v long, x long")
    got = running_totals(df, ["k"], ["at"], sums=["v"], xors=["x"]).collect()
    totals, expected = {}, {}
    for k, at, v, x in sorted(data, key=lambda r: r[1]):
        before = totals.get(k, (0, 0))
        totals[k] = expected[at] = (before[0] + v, before[1] ^ x)
    assert {r["at"]: (r.running_v, r.running_x) for r in got} == expected


@pytest.mark.parametrize("max_rows", [1000, 10])
@pytest.mark.parametrize("lists", [[], ["shop"]])
def test_remaining_in_order(spark, max_rows, lists):
    rng = random.Random(6)
    offered = [(shop, v, rng.choice([None, 1, 2, 3])) for shop in ("a", "b")[: 1 + len(lists)] for v in range(-9, 21)]
    owners = [(o, "ab"[o % 2] if lists else "a") for o in range(25)]
    held = [(o, v) for o in range(20) for v in range(-9, 25) if rng.random() < 0.4] * 2
    got = remaining_in_order(
        spark.createDataFrame(owners, "owner long, shop string"),
        spark.createDataFrame(offered, "shop string, v long, price int").select(*lists, "v", "price"),
        spark.createDataFrame(held, "owner long, v long"),
        "owner", "v", ["price", "v"], lists, max_rows,
    ).collect()
    expected = set()
    for owner, shop in owners:
        left = sorted((p or 0, v) for s, v, p in offered if s == shop and (owner, v) not in held)
        expected |= {(owner, shop, i + 1, v) for i, (_, v) in enumerate(left)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("max_rows", [1000, 5])
def test_first_remaining_are_found_near_the_top(spark, max_rows):
    held = [(1, v) for v in range(12)] + [(2, 1)] * 2 + [(3, v) for v in range(20)]
    got = remaining_in_order(
        spark.range(1, 5).toDF("owner"), spark.range(20).toDF("v"), spark.createDataFrame(held, "owner long, v long"),
        "owner", "v", ["v"], max_rows=max_rows, first=3,
    ).collect()
    assert {tuple(r) for r in got} == {(1, i + 1, 12 + i) for i in range(3)} | {(2, 1, 0), (2, 2, 2), (2, 3, 3)} | {(4, i + 1, i) for i in range(3)}
    assert len(got) == 9
