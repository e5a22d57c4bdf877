"""Results with a row for each account and look keep a look's rows together, and listings are dealt to all tasks."""

import itertools

import pytest

from lookbook.plans import advice, wardrobe
from lookbook.sources.tables import read_raw


@pytest.mark.parametrize("query", [wardrobe.unlock_candidates, advice.alert_new_lows])
def test_rows_of_an_item_come_together(spark, data_dir, query):
    ids = [r.id for r in query(spark, f"{data_dir}/sf0.01").select("id").collect()]
    assert len(ids) > len(set(ids)) == len(list(itertools.groupby(ids)))


def test_latest_listings_are_dealt_to_all_tasks(spark, data_dir):
    latest = wardrobe.latest_usable(read_raw(spark, f"{data_dir}/sf0.01", "wardrobe_listings"))
    assert latest.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
