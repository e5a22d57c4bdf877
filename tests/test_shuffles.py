"""Jobs that move large tables between tasks no more often than they need to."""

import datetime as dt

import pytest

from fixtures import write_fixture
from lookbook.plans import advice, allocation, forecast, wardrobe
from lookbook.streaming.alerts import bucket_alerts


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("shuffles")))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_waves_are_fitted_where_an_items_days_are(spark):
    daily = spark.createDataFrame([(1, d, 1, 0.1 * d) for d in range(9)], "item_id long, day int, n long, moved double")
    fits = forecast.fit_waves(daily, [0, 7])
    assert fits.count() == 2
    assert plan(fits).count("Exchange") == 1


def test_owned_skins_are_counted_without_another_distinct(spark, base):
    found = wardrobe.collection_completion_by_account(spark, base)
    assert "count(distinct" not in found._jdf.queryExecution().analyzed().toString()
    assert {(r.type, r.total_skins, r.owned) for r in found.collect()} == {("Armor", 2, 1), ("Weapon", 3, 0), ("Back", 1, 0)}


def test_only_looks_on_order_are_compared_with_orders(spark, base):
    found = advice.review_open_orders(spark, base)
    assert "LeftSemi" in plan(found)
    assert {(r.order_id, r.advice) for r in found.collect()} == {(5001, "repeated"), (5002, "buy now"), (5003, "keep")}


def test_accounts_of_a_look_are_not_totalled_one_by_one(spark, base, monkeypatch):
    totalled, running_totals = [], allocation.running_totals

    def counted(df, *args, **kwargs):
        totalled.append(df.columns)
        return running_totals(df, *args, **kwargs)

    monkeypatch.setattr(allocation, "running_totals", counted)
    got = allocation.allocate(wardrobe.Wardrobes(spark, base), allocation.read_current_quotes(spark, base)).collect()
    assert sorted(r.id for r in got) == [2, 6, 10, 11, 14]
    assert len(totalled) == 1 and "place" not in totalled[0]


def test_alerts_are_found_where_an_hours_rows_are(spark):
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t + dt.timedelta(minutes=n), t, price, 5, 0, 100) for n, price in enumerate([60, 50, 30])]
    schema = "item_id long, observed_at timestamp, ingested_at timestamp, sell_price long, bucket long, day long, carry long"
    found = bucket_alerts(spark.createDataFrame(rows, schema).repartition("day", "bucket"))
    assert plan(found).count("Exchange") == 1
    assert {(r.prev_sell, r.sell) for r in found.collect()} == {(100, 60), (50, 30)}


def test_skins_owned_and_on_order_count_once(spark):
    items = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None)], "id long, skin long")
    skins = spark.createDataFrame([(7, 10), (8, 10), (8, 30)], "account_id long, skinid long")
    orders = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (9, 1), (9, 2), (9, 4)], "account_id long, itemid long")
    counts = {r.skin: r["_blocked"] for r in wardrobe.count_skin_blocks(items, skins, orders).collect()}
    assert counts == {10: 3, 20: 1, 30: 1}
