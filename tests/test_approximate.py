"""Approximate and Unicode-dependent queries against exact answers at sf0.01."""

import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lookbook.functions.columns import utc_day
from lookbook.plans import catalog, market
from lookbook.plans.market import read_current_quotes
from lookbook.sources.tables import read_raw


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_items_per_day_within_five_percent(spark, base):
    q = read_raw(spark, base, "quote_records")
    exact = {
        r.day: (r.rows, r.items)
        for r in q.groupBy(utc_day("observed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("item_id").alias("items"))
        .collect()
    }
    got = market.approx_distinct_items_per_day(spark, base).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        rows, items = exact[r.day]
        assert r.rows == rows
        assert abs(r.distinct_items - items) <= 0.05 * items


def test_sell_percentiles_rank_error(spark, base):
    cur = read_current_quotes(spark, base).select(F.col("item_id").alias("id"), "sell")
    items = catalog.catalogue(spark, base).select("id", "rarity")
    sells = defaultdict(list)
    for r in cur.join(items, "id").collect():
        sells[r.rarity].append(r.sell)
    got = market.approx_sell_percentiles_by_rarity(spark, base).collect()
    assert {r.rarity for r in got} == set(sells)
    for r in got:
        values = sorted(sells[r.rarity])
        n = len(values)
        assert r.n == n
        for p, v in [(0.5, r.p50_sell), (0.9, r.p90_sell)]:
            assert v in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_at_scale(spark, base):
    q = read_raw(spark, base, "quote_records")
    counts = {r.item_id: r.c for r in q.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    got = {r.item_id: r.est_quotes for r in market.heavy_hitter_items(spark, base).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n


def normal_form(name):
    text = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
    return text or None


def test_duplicate_names_brute_force(spark, base):
    items = catalog.catalogue(spark, base).select("id", "name").collect()
    ids = defaultdict(set)
    for r in items:
        if r.name:
            key = normal_form(r.name)
            if key:
                ids[key].add(r.id)
    expected = {k: (len(v), min(v)) for k, v in ids.items() if len(v) >= 2}
    got = {r.name_key: (r.items, r.min_id) for r in catalog.duplicate_item_names(spark, base).collect()}
    assert got == expected


def test_look_clusters_brute_force(spark, base):
    items = catalog.catalogue(spark, base).select("id", "name", "skin").collect()
    parent = {r.id: r.id for r in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in items:
        if r.skin is not None:
            groups[("s", r.skin)].append(r.id)
        key = normal_form(r.name) if r.name else None
        if key:
            groups[("n", key)].append(r.id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for i in parent:
        comp[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in comp.values() for i in m}
    got = {r.id: (r.cluster, r.size) for r in catalog.item_look_clusters(spark, base).collect()}
    assert got == expected
