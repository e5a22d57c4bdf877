"""Streaming jobs restart from their checkpoints without losing or double-counting rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lookbook.plans.market import current_quotes, drop_alerts
from lookbook.plans.wardrobe import latest_usable
from lookbook.schemas import QUOTE_RECORDS, WARDROBE_LISTINGS
from lookbook.streaming import jobs
from lookbook.streaming.alerts import PARTS, read_drop_alerts, read_summary, run_drop_alerts
from lookbook.streaming.feeds import fold_log, latest_by_key, read_log

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def quote(item, buy, sell, minutes, late_minutes=0):
    observed = T + dt.timedelta(minutes=minutes)
    return (item, buy, 1, sell, 1, False, observed, observed + dt.timedelta(minutes=late_minutes + 1))


# Made-up feed: the second file repeats a row, brings a late row with an
# older market time, a malformed row and a newer quote.
FIRST = [quote(1, 10, 12, 0), quote(1, 11, 13, 30), quote(2, 5, 6, 10), quote(3, 7, 9, 90)]
SECOND = [quote(1, 11, 13, 30), quote(1, 9, 10, 20, late_minutes=600), quote(2, None, 4, 40), quote(2, 4, 5, 70)]


@pytest.fixture
def feed(spark, tmp_path):
    folder = tmp_path / "feed"

    def land(rows, name):
        spark.createDataFrame(rows, QUOTE_RECORDS).coalesce(1).write.parquet(str(folder / name))

    land(FIRST, "part1")
    return str(folder), land, tmp_path


def landed(spark, folder):
    return spark.read.schema(QUOTE_RECORDS).parquet(f"{folder}/*")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, v if v is not None else 0) for v in t])


def test_current_quotes_restart(spark, feed):
    folder, land, tmp = feed
    ck, table = str(tmp / "ck"), str(tmp / "current")
    jobs.run_current_quotes(spark, f"{folder}/*", ck, table)
    assert rows(jobs.read_current_quotes_table(spark, table)) == rows(current_quotes(landed(spark, folder)))
    land(SECOND, "part2")
    jobs.run_current_quotes(spark, f"{folder}/*", ck, table)
    jobs.run_current_quotes(spark, f"{folder}/*", ck, table)
    got = rows(jobs.read_current_quotes_table(spark, table))
    assert got == rows(current_quotes(landed(spark, folder)))
    # The late row (item 1, observed at minute 20) never replaces the newer quote.
    assert [r for r in got if r[0] == 1][0][1:3] == (11, 13)


def test_dedup_restart(spark, feed):
    folder, land, tmp = feed
    ck, table = str(tmp / "ck"), str(tmp / "dedup")
    jobs.run_dedup(spark, f"{folder}/*", ck, table)
    land(SECOND, "part2")
    jobs.run_dedup(spark, f"{folder}/*", ck, table)
    jobs.run_dedup(spark, f"{folder}/*", ck, table)
    got = jobs.read_deduplicated(spark, table)
    assert rows(got) == rows(landed(spark, folder).distinct())


def test_rows_weeks_late_are_kept(spark, feed):
    folder, land, tmp = feed
    # Made-up quotes whose market time lies 10 and 20 days before the others, each landing in a later run.
    day = 24 * 60
    parts = [[quote(1, 5, 6, 30 * day)], [quote(1, 7, 8, 20 * day), quote(1, 5, 6, 30 * day)], [quote(1, 9, 9, 10 * day)]]
    for i, part in enumerate(parts):
        land(part, f"late{i}")
        jobs.run_dedup(spark, f"{folder}/*", str(tmp / "ck1"), str(tmp / "dedup"))
        jobs.run_hourly_windows(spark, f"{folder}/*", str(tmp / "ck2"), str(tmp / "hourly"))
    every = landed(spark, folder)
    assert rows(jobs.read_deduplicated(spark, str(tmp / "dedup"))) == rows(every.distinct())
    assert rows(jobs.read_hourly_windows(spark, str(tmp / "hourly"))) == rows(jobs.hourly_windows(every))


def test_hourly_windows_restart(spark, feed):
    folder, land, tmp = feed
    ck, table = str(tmp / "ck"), str(tmp / "hourly")
    jobs.run_hourly_windows(spark, f"{folder}/*", ck, table)
    land(SECOND, "part2")
    jobs.run_hourly_windows(spark, f"{folder}/*", ck, table)
    got = jobs.read_hourly_windows(spark, table)
    all_rows = landed(spark, folder)
    expected = all_rows.groupBy("item_id", F.window("observed_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min("sell_price").alias("min_sell"), F.max("buy_price").alias("max_buy")
    )
    assert rows(got.select(*expected.columns)) == rows(expected)


@pytest.mark.parametrize("fold_after", [1, 2, 20])
def test_drop_alerts_stream_equals_batch(spark, tmp_path, fold_after):
    # Made-up feed in three files. A late ask of 100 in the third file lands
    # in the hour before an ask of 70, which then becomes an alert at exactly 70%.
    first = [quote(1, 1, 100, 0), quote(1, 1, 60, 30), quote(2, 1, 50, 10), quote(2, 1, 50, 10)]
    second = [quote(1, 1, 70, 130), quote(1, 1, 40, 200), quote(2, 1, 20, 70), quote(2, 1, None, 80)]
    third = [quote(1, 1, 100, 100, late_minutes=900), quote(1, 1, 0, 210), quote(3, 1, 9, 5)]
    folder = tmp_path / "feed"
    root = str(tmp_path / "alerts")
    ck = str(tmp_path / "ck")
    for i, part in enumerate([first, second, third]):
        spark.createDataFrame(part, QUOTE_RECORDS).coalesce(1).write.parquet(str(folder / f"part{i}"))
        run_drop_alerts(spark, f"{folder}/*", ck, root, fold_after)
        got = rows(read_drop_alerts(spark, root))
        assert got == rows(drop_alerts(landed(spark, str(folder))))
    assert any(r[0] == 1 and r[4] == 70 for r in got)
    run_drop_alerts(spark, f"{folder}/*", ck, root)
    assert rows(read_drop_alerts(spark, root)) == rows(drop_alerts(landed(spark, str(folder))))


def test_summary_reads_only_wanted_parts(spark, tmp_path, capsys):
    # Made-up quotes of 40 items, whose summary spreads over many parts.
    spark.createDataFrame([quote(i, 1, i, 0) for i in range(40)], QUOTE_RECORDS).write.parquet(str(tmp_path / "feed"))
    run_drop_alerts(spark, str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "alerts"))
    summary = str(tmp_path / "alerts" / "summary")
    every, some = [read_summary(spark, summary, parts, 1) for parts in (list(range(PARTS)), [3, 5])]
    assert every.count() == 40 and 0 <= some.count() < 10
    some.explain("formatted")
    assert "PartitionFilters: [part" in capsys.readouterr().out


def test_folded_logs_read_the_same(spark, feed):
    folder, land, tmp = feed
    jobs_of = {
        "current": (jobs.run_current_quotes, jobs.read_current_quotes_table, current_quotes),
        "dedup": (jobs.run_dedup, jobs.read_deduplicated, lambda q: q.distinct()),
        "hourly": (jobs.run_hourly_windows, jobs.read_hourly_windows, jobs.hourly_windows),
    }
    # Made-up later files: a repeat with a newer quote, then a late row.
    for i, part in enumerate([[], SECOND, [quote(1, 8, 9, 600), quote(1, 11, 13, 30)], [quote(2, 3, 3, 5, late_minutes=900)]]):
        if part:
            land(part, f"more{i}")
        for name, (run, read, batch) in jobs_of.items():
            table = str(tmp / name)
            run(spark, f"{folder}/*", str(tmp / f"{name}-ck"), table, 2)
            assert rows(read(spark, table)) == rows(batch(landed(spark, folder)))
    for name in jobs_of:
        assert len(list((tmp / name / "_base").glob("upto=*/snapshot=0/_SUCCESS"))) == 2


def test_failed_fold_leaves_the_log_readable(spark, feed):
    folder, _, tmp = feed
    table = str(tmp / "current")
    jobs.run_current_quotes(spark, f"{folder}/*", str(tmp / "ck"), table)
    merge = latest_by_key("item_id")
    before = rows(read_log(spark, table, merge))
    broken = F.raise_error(F.lit("made-up failure")).cast("long")
    with pytest.raises(Exception, match="made-up failure"):
        fold_log(spark, table, lambda log: merge(log).withColumn("buy", broken), 1)
    assert rows(read_log(spark, table, merge)) == before
    assert fold_log(spark, table, merge, 1) and not fold_log(spark, table, merge, 1)
    assert rows(read_log(spark, table, merge)) == before


def test_owned_ids_after_restarts(spark, tmp_path):
    # Made-up listings: gains, losses, a failed fetch, a late older listing, and an account that loses all.
    def listing(account, kind, body, minutes, status=200):
        return account, kind, status, body, T + dt.timedelta(minutes=minutes)

    parts = [
        [listing(1, "skins", "[1, 2, 2]", 0), listing(2, "skins", "[5]", 0), listing(1, "minis", "[7]", 0)],
        [listing(1, "skins", "[2, 3]", 10), listing(2, "skins", "no list", 10, 500)],
        [listing(1, "skins", "[9]", 5), listing(2, "skins", "[]", 20)],
        [listing(1, "skins", "[1, 3]", 30), listing(2, "skins", "[5, 6]", 30)],
    ]
    folder, table = tmp_path / "feed", str(tmp_path / "wardrobe")
    columns = ["account_id", "kind", "status", "body", "fetched_at"]
    for i, part in enumerate(parts):
        made = spark.createDataFrame(part, "account_id long, kind string, status int, body string, fetched_at timestamp")
        typed = made.select(*[F.col(f.name).cast(f.dataType) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WARDROBE_LISTINGS])
        typed.coalesce(1).write.parquet(str(folder / f"part{i}"))
        jobs.run_wardrobe_latest(spark, f"{folder}/*", str(tmp_path / "ck"), table, fold_after=3)
        latest = latest_usable(spark.read.schema(WARDROBE_LISTINGS).parquet(f"{folder}/*"))
        owned = latest.select("account_id", "kind", F.explode(F.array_distinct("ids")).alias("id"))
        assert rows(jobs.read_owned_ids(spark, table)) == rows(owned)
    # The last batch wrote what changed, and nothing else.
    last = spark.read.parquet(f"{table}/ids/batch=3").select("account_id", "id", "owned")
    assert rows(last) == [(1, 1, True), (1, 2, False), (2, 5, True), (2, 6, True)]
