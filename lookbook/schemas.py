"""Declared schemas of every landed input and every stored table.

Inputs are never schema-inferred: a declared schema keeps column types
stable across files and lets the Parquet reader prune columns.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ITEM_DETAILS = _struct(("type", StringType()), ("weight_class", StringType()))

ITEM_RECORDS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("rarity", StringType()),
    ("flags", ArrayType(StringType())),
    ("chat_link", StringType()),
    ("default_skin", LongType()),
    ("details", ITEM_DETAILS),
    ("fetched_at", TimestampType()),
    ("fetch_batch", LongType()),
)

WARDROBE_LISTINGS = _struct(
    ("account_id", LongType()),
    ("kind", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

MINI_DEFS = _struct(
    ("mini_id", LongType()),
    ("item_id", LongType()),
    ("name", StringType()),
    ("sort_order", IntegerType()),
)

BUY_ORDERS = _struct(
    ("order_id", LongType()),
    ("account_id", LongType()),
    ("item_id", LongType()),
    ("price", LongType()),
    ("quantity", IntegerType()),
    ("created", TimestampType()),
)

QUOTE_RECORDS = _struct(
    ("item_id", LongType()),
    ("buy_price", LongType()),
    ("buy_qty", IntegerType()),
    ("sell_price", LongType()),
    ("sell_qty", IntegerType()),
    ("whitelisted", BooleanType()),
    ("observed_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

QUOTE_RESPONSES = _struct(
    ("batch_id", LongType()),
    ("requested_at", TimestampType()),
    ("status", IntegerType()),
    ("ids", StringType()),
    ("body", StringType()),
)

REPORT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("account_id", LongType()),
    ("requested_at", TimestampType()),
    ("types", StringType()),
    ("rarities", StringType()),
    ("max_buy", LongType()),
    ("max_sell", LongType()),
    ("style", StringType()),
)

RAW_TABLES = {
    "item_records": ITEM_RECORDS,
    "wardrobe_listings": WARDROBE_LISTINGS,
    "mini_defs": MINI_DEFS,
    "buy_orders": BUY_ORDERS,
    "quote_records": QUOTE_RECORDS,
    "quote_responses": QUOTE_RESPONSES,
    "report_requests": REPORT_REQUESTS,
}

# Element of a price lookup response body: one market quote object.
QUOTE_OBJECT = _struct(
    ("id", LongType()),
    ("whitelisted", BooleanType()),
    ("buys", _struct(("quantity", LongType()), ("unit_price", LongType()))),
    ("sells", _struct(("quantity", LongType()), ("unit_price", LongType()))),
)

# Stored tables.
ITEMS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("subtype", StringType()),
    ("rarity", StringType()),
    ("skin", LongType()),
    ("chat", StringType()),
    ("notrade", BooleanType()),
)

PRICES = _struct(("id", LongType()), ("buy", LongType()), ("sell", LongType()))

# Response table written by the batched lookup.
LOOKUP_ANSWERS = _struct(
    ("batch_id", LongType()),
    ("status", IntegerType()),
    ("ids", StringType()),
    ("body", StringType()),
)
