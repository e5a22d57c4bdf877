"""Shards of nearly equal bytes, also with one key on a third of all rows."""

from collections import defaultdict

from lookbook.llm.sharding import assign_shards


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(None if i % 3 == 0 else i % 50, 16 + i * i % 997, i, "clash") for i in range(3000)]
    records = spark.createDataFrame(rows, "key long, size long, row long, shard string")
    got = assign_shards(records, "key", "size", shards=7).collect()
    assert sorted(r.row for r in got) == list(range(3000))
    total, largest = sum(r.size for r in got), max(r.size for r in got)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(7))
    last = (False, -1)
    for _, members in sorted(shards.items()):
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - total / 7) <= largest
        keys = [(r.key is not None, r.key or 0) for r in sorted(members, key=lambda r: r.slot)]
        assert keys == sorted(keys) and keys[0] >= last
        last = keys[-1]


def test_fewer_rows_than_shards_and_none(spark):
    records = spark.createDataFrame([(1, 5), (1, 500)], "key long, size long")
    got = assign_shards(records, "key", "size", shards=9).collect()
    assert len(got) == 2 and all(0 <= r.shard < 9 for r in got)
    assert assign_shards(records.where("key > 9"), "key", "size").count() == 0
