"""A small hand-built wardrobe: 15 items, one account, their quotes and requests.

All names, ids and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from lookbook.schemas import (
    BUY_ORDERS,
    ITEM_RECORDS,
    MINI_DEFS,
    QUOTE_RECORDS,
    QUOTE_RESPONSES,
    REPORT_REQUESTS,
    WARDROBE_LISTINGS,
)

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
ACCOUNT = 1

# id, name, type, subtype, rarity, skin, chat, untradeable, buy, sell
ITEMS = [
    (1, "Iron Sword", "Weapon", "Sword", "Fine", 10, "c1", False, 4000, 25000),
    (2, "Steel Sword", "Weapon", "Sword", "Rare", 10, "c2", False, 9000, 15000),
    (3, "Owned Helm", "Armor", "Helm", "Fine", 20, "c3", False, 100, 200),
    (4, "Ordered Coat", "Armor", "Coat", "Rare", 30, "c4", False, 300, 400),
    (5, "Twin Coat", "Armor", "Coat", "Fine", 30, "c5", False, 100, 150),
    (6, "Cape <A&B>", "Back", None, "Exotic", 40, None, False, 2000, 5000),
    (7, "Other Cape", "Back", None, "Exotic", 40, "c7", False, 3000, 5000),
    (8, "Bare Axe", "Weapon", "Axe", "Basic", None, "c8", False, 10, 20),
    (9, "Unlisted Bow", "Weapon", "Bow", "Rare", 50, "c9", False, None, None),
    (10, "Bound Staff", "Weapon", "Staff", "Rare", 60, "c10", True, 1, 0),
    (11, "Mini Cat", "MiniPet", None, "Fine", None, "c11", False, 20000, 25000),
    (12, "Mini Dog", "MiniPet", None, "Fine", None, "c12", False, 50, 60),
    (13, "Mini Owl", "MiniPet", None, "Rare", None, "c13", False, 70, 80),
    (14, "Mini Fox", "MiniPet", None, "Rare", None, "c14", False, 4500, 5000),
    (15, "Potion", "Consumable", "Food", "Basic", 70, "c15", False, 5, 6),
]

# Report requests: id, types, rarities, max_buy, max_sell, style.
ALL_TYPES = "Armor,Back,Weapon,MiniPet"
REQUESTS = [
    (100, ALL_TYPES, None, None, None, "raw"),
    (101, ALL_TYPES, None, 10000, None, "raw"),
    (102, ALL_TYPES, None, None, 5000, "raw"),
    (103, ALL_TYPES, None, None, 0, "raw"),
    (104, ALL_TYPES, "Fine", None, None, "raw"),
    (105, "MiniPet", None, None, None, "raw"),
    (106, "Consumable", None, None, None, "raw"),
    (107, ALL_TYPES, None, None, None, "rounded"),
    (108, ALL_TYPES, None, None, None, "decimal"),
    (109, ALL_TYPES, None, 5, 5, "raw"),
]


def _quote_body(*quotes):
    parts = [
        f'{{"id":{i},"whitelisted":false,"buys":{{"quantity":1,"unit_price":{b}}},"sells":{{"quantity":1,"unit_price":{s}}}}}'
        for i, b, s in quotes
    ]
    return "[" + ",".join(parts) + "]"


# Lookup responses: a quote for two candidates, an error page, a later
# re-quote of item 1 and a quote for item 15, which is no candidate.
RESPONSES = [
    (3001, 0, 200, "1,9", _quote_body((1, 4000, 25000), (9, 700, 900))),
    (3002, 1, 503, "2", "<html><body>503 Service Unavailable</body></html>"),
    (3003, 2, 200, "1", _quote_body((1, 4100, 24000))),
    (3004, 3, 200, "15", _quote_body((15, 5, 6))),
]


def write_fixture(spark, folder: str) -> str:
    """Write the raw tables of the fixture under ``folder`` and return it."""
    records = [
        (i, name, typ, rarity, ["AccountBound"] if notrade else [], chat, skin, (sub, None), T0, 1)
        for i, name, typ, sub, rarity, skin, chat, notrade, _, _ in ITEMS
    ]
    listings = [
        (ACCOUNT, "skins", T0, 200, "[20]"),
        (ACCOUNT, "minis", T0, 200, "[900]"),
    ]
    minis = [(900, 12, "Mini Dog", 1), (901, 11, "Mini Cat", 2)]
    orders = [(5001, ACCOUNT, 4, 250, 1, T0), (5002, ACCOUNT, 4, 260, 2, T0), (5003, ACCOUNT, 13, 60, 1, T0), (5004, ACCOUNT, 999, 1, 1, T0)]
    quotes = [
        (i, buy, 1, sell, 1, False, T0, T0 + dt.timedelta(seconds=5))
        for i, *_, buy, sell in ITEMS
        if buy is not None
    ]
    requests = [(rid, ACCOUNT, T0, types, rar, mb, ms, style) for rid, types, rar, mb, ms, style in REQUESTS]
    responses = [(b, T0 + dt.timedelta(hours=h), st, ids, body) for b, h, st, ids, body in RESPONSES]
    for name, rows, schema in [
        ("item_records", records, ITEM_RECORDS),
        ("wardrobe_listings", listings, WARDROBE_LISTINGS),
        ("mini_defs", minis, MINI_DEFS),
        ("buy_orders", orders, BUY_ORDERS),
        ("quote_records", quotes, QUOTE_RECORDS),
        ("report_requests", requests, REPORT_REQUESTS),
        ("quote_responses", responses, QUOTE_RESPONSES),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
