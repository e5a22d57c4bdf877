"""Price forecasts beat the median on days they have not seen, and follow a made-up wave."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lookbook.plans.forecast import LEARN_UNTIL, forecast_errors, forecast_item_prices, forecast_prices
from lookbook.schemas import RAW_TABLES
from lookbook.sources.tables import read_raw

UTC = dt.timezone.utc


def test_better_than_the_median(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    forecasts = forecast_item_prices(spark, base)
    quotes = read_raw(spark, base, "quote_records")
    known = quotes.where((F.col("sell_price") > 0) & (F.col("ingested_at") < F.lit(LEARN_UNTIL))).select("item_id").distinct()
    assert forecasts.count() == 30 * known.count()
    assert forecasts.where("sell is null or sell <= 0").isEmpty()
    found = forecast_errors(forecasts, quotes, LEARN_UNTIL).first()
    assert found.quotes >= 4000 and found.error < 0.98 * found.median_error


def test_follows_a_wave_and_uses_no_later_row(spark):
    start, until = dt.datetime(2025, 12, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, tzinfo=UTC)

    def price(day, phase):
        return round(10_000 * math.exp(0.5 * math.sin(2 * math.pi * day / 60 + phase)))

    rows = []
    for day in range(212):
        for item in (1, 2):
            seen = start + dt.timedelta(days=day, hours=5)
            rows.append((item, 1, 1, price(day, item), 1, False, seen, seen))
    rows.append((3, 1, 1, 700, 1, False, start, start))
    late = (4, 1, 1, 700, 1, False, start, until)
    schema = RAW_TABLES["quote_records"]
    got = forecast_prices(spark.createDataFrame([*rows, late], schema), until).collect()
    assert {r.item_id for r in got} == {1, 2, 3}
    for r in got:
        expected = 700 if r.item_id == 3 else price((r.day - start.date()).days, r.item_id)
        assert abs(math.log(r.sell / expected)) < 0.05
    early = spark.createDataFrame([r for r in rows if r[-1] < until], schema)
    again = {(r.item_id, r.day): r.sell for r in forecast_prices(early, until).collect()}
    assert again == pytest.approx({(r.item_id, r.day): r.sell for r in got})
