"""The unlock report on a hand-built wardrobe whose answers were worked out by hand."""

import pytest

from fixtures import ACCOUNT, write_fixture
from lookbook.plans import  wardrobe


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("golden")))


def ordered_ids(df, key, value):
    rows = df.where(f"{key} = {value}").orderBy("position").collect()
    return [r.id for r in rows]


def test_candidates(spark, base):
    rows = wardrobe.unlock_candidates(spark, base).where(f"account_id = {ACCOUNT}").collect()
    assert sorted(r.id for r in rows) == [1, 2, 6, 7, 9, 10, 11, 14]


def test_owned_minis_are_item_ids(spark, base):
    rows = wardrobe.load_account_minis(spark, base).collect()
    assert [(r.account_id, r.miniid) for r in rows] == [(ACCOUNT, 12)]
