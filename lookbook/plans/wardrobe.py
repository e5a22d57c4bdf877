"""Account wardrobes: owned skins, owned minis, open orders and candidates.

Wardrobe listings land as raw API responses (status and body). A listing
is usable when it succeeded and its body is a JSON array of integer ids;
each account's latest usable listing per kind is its current ownership.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.functions.columns import EQUIPMENT_TYPES, MINI_TYPE, parse_id_array
from lookbook.operators.relational import broadcast_if_small, remaining_in_order
from lookbook.plans.catalog import build_catalog
from lookbook.sources.snapshots import publish_snapshot, read_current
from lookbook.sources.storage import fresh_dir, materialize
from lookbook.sources.tables import read_raw, read_received

SKINS = "skins"
MINIS = "minis"
# Stored account tables and the name of their id column.
ACCOUNT_TABLES = {"unlocked": "skinid", "minis": "miniid", "buys": "itemid"}
STORED_ACCOUNTS = "account_id long, id long, relation string"


def parsed_listings(listings: DataFrame) -> DataFrame:
    """Listings with ``ids`` parsed from the body (null when not an id array)."""
    return listings.withColumn("ids", parse_id_array("body"))


def usable_listings(listings: DataFrame, kind: str | None = None) -> DataFrame:
    parsed = parsed_listings(listings if kind is None else listings.where(F.col("kind") == kind))
    return parsed.where((F.col("status") == 200) & F.col("ids").isNotNull())


def latest_usable(listings: DataFrame, kind: str | None = None) -> DataFrame:
    """Each (account, kind)'s usable listing with the latest fetch time.

    Only the text takes part in the choice, and its ids are parsed again afterwards. A short text lists many ids,
    so the listings are then dealt evenly to all tasks, however few bytes they are.
    """
    key = ["account_id", "kind"]
    newest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "body")).alias("newest")
    latest = usable_listings(listings, kind).groupBy(*key).agg(newest)
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest.repartition(tasks, *key).select(
        *key, F.timestamp_micros(-F.col("newest.age")).alias("fetched_at"), "newest.body", parse_id_array("newest.body").alias("ids")
    )


def owned_skins(listings: DataFrame) -> DataFrame:
    """(account_id, skinid): distinct ids of each account's latest skins listing."""
    latest = latest_usable(listings, SKINS)
    return latest.select("account_id", F.explode(F.array_distinct("ids")).alias("skinid"))


def listed_minis(listings: DataFrame, mini_defs: DataFrame) -> DataFrame:
    """(account_id, miniid): the unlocking item of every listed mini. Minis of one item repeat it."""
    latest = latest_usable(listings, MINIS)
    listed = latest.select("account_id", F.explode(F.array_distinct("ids")).alias("mini_id"))
    defs = broadcast_if_small(mini_defs.select("mini_id", F.col("item_id").alias("miniid")), stored=True)
    return listed.join(defs, "mini_id").select("account_id", "miniid")


def owned_minis(listings: DataFrame, mini_defs: DataFrame) -> DataFrame:
    """(account_id, miniid): owned minis translated to their unlocking item ids."""
    return listed_minis(listings, mini_defs).distinct()


def ordered_items(buy_orders: DataFrame) -> DataFrame:
    """(account_id, itemid, orders): distinct items each account has on order."""
    return buy_orders.groupBy("account_id", F.col("item_id").alias("itemid")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def wardrobe_accounts(listings: DataFrame) -> DataFrame:
    return listings.select("account_id").distinct()


def ordered_skins(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(account_id, skin) of every ordered item. Items of one skin repeat it."""
    item_skins = broadcast_if_small(
        items.where(F.col("skin").isNotNull()).select(F.col("id").alias("itemid"), "skin"), stored=True
    )
    return orders.select("account_id", "itemid").join(item_skins, "itemid").select("account_id", "skin")


def blocked_skins(items: DataFrame, skins: DataFrame, orders: DataFrame) -> DataFrame:
    """(account_id, skin) pairs an account owns or has an item on order for."""
    return skins.select("account_id", F.col("skinid").alias("skin")).unionByName(ordered_skins(items, orders)).distinct()


def count_skin_blocks(items: DataFrame, skins: DataFrame, orders: DataFrame) -> DataFrame:
    """(skin, _blocked): how many accounts own a skin or have an item of it on order.

    ``skins`` has each skin of an account once, so it is counted in place. Only ordered skins, which are few,
    are made distinct, and an owned skin that is on order too counts with the orders.
    """
    ordered = materialize(ordered_skins(items, orders).distinct(), "ordered-skins")
    owned = skins.select("account_id", F.col("skinid").alias("skin"))
    only_owned = owned.join(broadcast_if_small(ordered, stored=True), ["account_id", "skin"], "left_anti")
    return only_owned.unionByName(ordered).groupBy("skin").agg(F.count(F.lit(1)).alias("_blocked"))


def blocked_minis(minis: DataFrame, orders: DataFrame) -> DataFrame:
    """(account_id, id) item ids an account owns as a mini or has on order."""
    owned = minis.select("account_id", F.col("miniid").alias("id"))
    return owned.unionByName(orders.select("account_id", F.col("itemid").alias("id"))).distinct()


def look_code(kind: Column, look: Column) -> Column:
    """One number for a look of either kind: skins keep their id, minis have the ones below 0. Ids are never negative."""
    return F.when(kind == "skin", look).otherwise(-1 - look)


def equipment_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("type").isin(EQUIPMENT_TYPES) & F.col("skin").isNotNull())


def mini_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("type") == MINI_TYPE)


class Wardrobes:
    """The account-side inputs of one landing folder, or what had been received of them before a time.

    The catalogue is read by many branches of the plans built on it, so it
    is derived once and written to the shared work folder; the
    other inputs stay lazy.
    """

    def __init__(self, spark: SparkSession, base_dir: str, before: dt.datetime | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.listings = read_received(spark, base_dir, "wardrobe_listings", before)
        self.mini_defs = read_raw(spark, base_dir, "mini_defs")
        self.buy_orders = read_received(spark, base_dir, "buy_orders", before)
        self.items = materialize(build_catalog(read_received(spark, base_dir, "item_records", before)), "catalogue")

    def accounts(self) -> DataFrame:
        return wardrobe_accounts(self.listings)

    def skins(self) -> DataFrame:
        return owned_skins(self.listings)

    def minis(self) -> DataFrame:
        return owned_minis(self.listings, self.mini_defs)

    def orders(self) -> DataFrame:
        return ordered_items(self.buy_orders)

    def blocked_skins(self) -> DataFrame:
        return blocked_skins(self.items, self.skins(), self.orders())

    def blocked_minis(self) -> DataFrame:
        return blocked_minis(self.minis(), self.orders())

    def blocked_looks(self) -> DataFrame:
        """``(account_id, kind, look)``: skins by their own id and minis by item id that an account has or has ordered."""
        skins = self.blocked_skins().select("account_id", F.lit("skin").alias("kind"), F.col("skin").alias("look"))
        return skins.unionByName(self.blocked_minis().select("account_id", F.lit("mini").alias("kind"), F.col("id").alias("look")))

    def listed_looks(self) -> DataFrame:
        """The rows of ``blocked_looks``, some more than once. Nothing is shuffled to make them distinct."""
        orders = self.orders()
        skins = self.skins().toDF("account_id", "look").unionByName(ordered_skins(self.items, orders).toDF("account_id", "look"))
        minis = listed_minis(self.listings, self.mini_defs).toDF("account_id", "look")
        minis = minis.unionByName(orders.select("account_id", F.col("itemid").alias("look")))
        return skins.select("account_id", F.lit("skin").alias("kind"), "look").unionByName(
            minis.select("account_id", F.lit("mini").alias("kind"), "look")
        )


def find_candidates(w: Wardrobes) -> DataFrame:
    """Per account, items unlocking a skin or mini it neither owns nor has on order.

    Each item takes the accounts that have its look out of the list of all. So an item's rows come together, and
    stored files hold the item once and only the account for each row.
    """
    accounts = w.accounts()
    skins = equipment_items(w.items).select("id", F.lit("skin").alias("kind"), "skin")
    minis = mini_items(w.items).select("id", F.lit("mini").alias("kind"), "skin")
    skin_side = remaining_in_order(skins, accounts, w.blocked_skins(), "skin", "account_id", ["account_id"])
    mini_side = remaining_in_order(minis, accounts, w.blocked_minis(), "id", "account_id", ["account_id"])
    return skin_side.unionByName(mini_side).select("account_id", "id", "kind", "skin")


def load_account_skins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owned skins of every account from its latest successful skins listing."""
    return owned_skins(read_raw(spark, base_dir, "wardrobe_listings"))


def load_account_minis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owned minis of every account as item ids."""
    return owned_minis(read_raw(spark, base_dir, "wardrobe_listings"), read_raw(spark, base_dir, "mini_defs"))


def load_open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct items each account has on order, with the order count."""
    return ordered_items(read_raw(spark, base_dir, "buy_orders"))


def store_wardrobe(spark: SparkSession, base_dir: str, root: str) -> str:
    """Write the unlocked, minis and buys tables of all accounts as one new snapshot under ``root``; return its path.

    The tables are partitions of one snapshot, so readers see all three new ones or all three old ones.
    """
    loads = {"unlocked": load_account_skins, "minis": load_account_minis, "buys": load_open_orders}
    parts = [
        load(spark, base_dir).select("account_id", F.col(ACCOUNT_TABLES[name]).alias("id"), F.lit(name).alias("relation"))
        for name, load in loads.items()
    ]
    return publish_snapshot(parts[0].unionByName(parts[1]).unionByName(parts[2]), root, ["relation"])


def read_account_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current unlocked, minis or buys table: account_id and the table's own id column."""
    stored = read_current(spark, root, STORED_ACCOUNTS).where(F.col("relation") == name)
    return stored.select("account_id", F.col("id").alias(ACCOUNT_TABLES[name]))


def load_wardrobe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all accounts into a new store and return the rows of its three tables."""
    root = fresh_dir(spark, "wardrobe")
    store_wardrobe(spark, base_dir, root)
    return read_current(spark, root, STORED_ACCOUNTS).select("relation", "account_id", "id")


def unlock_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, catalogue items that unlock something it still misses."""
    return find_candidates(Wardrobes(spark, base_dir))


def wardrobe_id_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every successful listing exploded to one row per listed id with its position."""
    usable = usable_listings(read_raw(spark, base_dir, "wardrobe_listings"))
    return usable.select("account_id", "kind", "fetched_at", F.posexplode("ids").alias("pos", "id")).select(
        "account_id", "kind", "fetched_at", F.col("pos").cast("int").alias("pos"), "id"
    )


def listing_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind and status: fetches, accounts, parsed bodies and listed ids."""
    parsed = parsed_listings(read_raw(spark, base_dir, "wardrobe_listings"))
    return parsed.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("account_id").alias("accounts"),
        F.count("ids").alias("parsed"),
        F.coalesce(F.sum(F.size("ids")), F.lit(0)).cast("long").alias("ids"),
    )


def account_listing_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids gained and lost between each account's first and latest usable listings."""
    usable = usable_listings(read_raw(spark, base_dir, "wardrobe_listings"))
    ends = usable.groupBy("account_id", "kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("ids", F.struct("fetched_at", "body")).alias("first"),
        F.max_by("ids", F.struct("fetched_at", "body")).alias("last"),
    )
    ends = ends.where(F.col("n") >= 2)
    changes = F.concat(
        F.transform(F.array_except("last", "first"), lambda i: F.struct(i.alias("id"), F.lit("gained").alias("change"))),
        F.transform(F.array_except("first", "last"), lambda i: F.struct(i.alias("id"), F.lit("lost").alias("change"))),
    )
    return ends.select("account_id", "kind", F.explode(changes).alias("c")).select(
        "account_id", "kind", "c.id", "c.change"
    )


def mini_unlock_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts owning each listed mini id, and whether the mini catalogue knows it."""
    latest = latest_usable(read_raw(spark, base_dir, "wardrobe_listings"), MINIS)
    listed = latest.select("account_id", F.explode("ids").alias("mini_id"))
    counts = listed.groupBy("mini_id").agg(F.countDistinct("account_id").alias("accounts"))
    defs = read_raw(spark, base_dir, "mini_defs").select("mini_id", "item_id")
    return counts.join(defs, "mini_id", "left").select(
        "mini_id", "accounts", F.col("item_id").isNotNull().alias("known"), "item_id"
    )


def skin_ownership_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts own each skin id, known to the catalogue or not."""
    return load_account_skins(spark, base_dir).groupBy("skinid").agg(F.countDistinct("account_id").alias("accounts"))


def collection_completion_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and equipment type: catalogue skins of the type and how many it owns."""
    w = Wardrobes(spark, base_dir)
    type_skins = equipment_items(w.items).select("type", "skin").distinct()
    totals = type_skins.groupBy("type").agg(F.count(F.lit(1)).alias("total_skins"))
    owned = (
        w.skins()
        .join(broadcast_if_small(type_skins), F.col("skinid") == F.col("skin"))
        .groupBy("account_id", "type")
        # Both sides are distinct, so each of an account's skins comes once for a type.
        .agg(F.count(F.lit(1)).alias("owned"))
    )
    grid = w.accounts().select("account_id", F.explode(F.array(*[F.lit(t) for t in EQUIPMENT_TYPES])).alias("type"))
    out = grid.join(F.broadcast(totals), "type", "left").join(owned, ["account_id", "type"], "left")
    total = F.coalesce("total_skins", F.lit(0)).cast("long")
    owned_n = F.coalesce("owned", F.lit(0)).cast("long")
    return out.select(
        "account_id",
        "type",
        total.alias("total_skins"),
        owned_n.alias("owned"),
        F.when(total > 0, owned_n / total).alias("share"),
    )
