"""Catalogue loading, validation, history and catalogue-wide reports.

Raw catalogue records arrive one row per fetched record, with repeats and
rewrites of the same item id. The stored catalogue keeps each item's
latest valid record, flattened into the ``items`` shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.functions.columns import escape_markup, flag_untradeable
from lookbook.functions.text import name_key
from lookbook.operators.graph import connected_components, with_component_size
from lookbook.operators.relational import best_per_group
from lookbook.sources.snapshots import publish_snapshot, read_current
from lookbook.sources.storage import fresh_dir
from lookbook.sources.tables import read_raw

# Fields a catalogue record must carry; a record missing any is invalid.
REQUIRED_FIELDS = ["id", "name", "type", "rarity", "flags"]


def valid_records(records: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return records.where(cond)


def invalid_records(records: DataFrame) -> DataFrame:
    """Records that break a required-field rule, kept aside for inspection."""
    cond = F.lit(False)
    for name in REQUIRED_FIELDS:
        cond = cond | F.col(name).isNull()
    return records.where(cond)


def flatten_items(records: DataFrame) -> DataFrame:
    """Nested catalogue record -> stored item shape."""
    return records.select(
        "id",
        "name",
        "type",
        F.col("details.type").alias("subtype"),
        "rarity",
        F.col("default_skin").alias("skin"),
        F.col("chat_link").alias("chat"),
        flag_untradeable("flags").alias("notrade"),
    )


def build_catalog(records: DataFrame) -> DataFrame:
    """Latest valid record per item id (by fetch time, then batch), flattened."""
    latest = best_per_group(
        valid_records(records), "id", [("fetched_at", "desc"), ("fetch_batch", "desc")]
    )
    return flatten_items(latest)


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_catalog(read_raw(spark, base_dir, "item_records"))


def find_violations(records: DataFrame) -> DataFrame:
    """Required-field and repeated-id violations, one row per (id, rule)."""
    checks = [F.sum(F.col(n).isNull().cast("long")).alias(f"missing_{n}") for n in REQUIRED_FIELDS[1:]]
    per_id = records.groupBy("id").agg(F.count(F.lit(1)).alias("repeated_id"), *checks)
    per_id = per_id.withColumn(
        "repeated_id", F.when(F.col("repeated_id") > 1, F.col("repeated_id")).otherwise(F.lit(0))
    )
    rules = [f"missing_{n}" for n in REQUIRED_FIELDS[1:]] + ["repeated_id"]
    stacked = per_id.select(
        "id",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("records")) for r in rules])).alias("v"),
    )
    return stacked.select("id", "v.rule", "v.records").where(F.col("records") > 0)


def load_item_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item catalogue snapshot built from landed catalogue records."""
    return catalogue(spark, base_dir)


def catalog_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue records that break the load's constraints."""
    return find_violations(read_raw(spark, base_dir, "item_records"))


def flatten_item_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record flattened, repeats and invalid rows included."""
    raw = read_raw(spark, base_dir, "item_records")
    return _flatten_with_fetch(raw)


def _flatten_with_fetch(records: DataFrame) -> DataFrame:
    return records.select(
        "id",
        "name",
        "type",
        F.col("details.type").alias("subtype"),
        "rarity",
        F.col("default_skin").alias("skin"),
        F.col("chat_link").alias("chat"),
        flag_untradeable("flags").alias("notrade"),
        "fetched_at",
        "fetch_batch",
    )


def _ordered_distinct_valid(records: DataFrame) -> DataFrame:
    return valid_records(records).distinct()


def _record_order(*attributes: str):
    """An item's records in time; those of one fetch are told apart by ``attributes``, so reruns agree."""
    return Window.partitionBy("id").orderBy("fetched_at", "fetch_batch", *attributes)


def build_history(records: DataFrame) -> DataFrame:
    """Versions of each item's attributes with validity intervals (SCD type 2)."""
    rows = _ordered_distinct_valid(records).select(
        "id",
        "name",
        "type",
        F.col("details.type").alias("subtype"),
        "rarity",
        F.col("default_skin").alias("skin"),
        F.col("chat_link").alias("chat"),
        "flags",
        "fetched_at",
        "fetch_batch",
    )
    attrs = F.struct("name", "type", "rarity", "subtype", "skin", "chat", "flags")
    rows = rows.withColumn("_attrs", attrs).withColumn("_prev", F.lag("_attrs").over(_record_order("_attrs")))
    starts = rows.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_attrs")))
    by_version = _record_order("_attrs")
    versions = starts.select(
        "id",
        F.row_number().over(by_version).cast("int").alias("version"),
        "name",
        "type",
        "subtype",
        "rarity",
        "skin",
        "chat",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_version).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def store_history(records: DataFrame, root: str) -> str:
    """Write the history of ``records`` as the next snapshot of the table at ``root``; return its path."""
    return publish_snapshot(build_history(records), root)


def catalog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of catalogue attributes with validity intervals, written as a table and read back."""
    root = fresh_dir(spark, "catalogue-history")
    store_history(read_raw(spark, base_dir, "item_records"), root)
    return read_current(spark, root)


# Attributes watched by catalogue change alerts.
WATCHED_ATTRIBUTES = ["name", "rarity", "default_skin", "flags"]


def build_changes(records: DataFrame) -> DataFrame:
    rows = _ordered_distinct_valid(records).select(
        "id",
        "fetched_at",
        "fetch_batch",
        F.col("name").alias("name"),
        F.col("rarity").alias("rarity"),
        F.col("default_skin").cast("string").alias("default_skin"),
        F.to_json("flags").alias("flags"),
    )
    order = _record_order(*WATCHED_ATTRIBUTES)
    for a in WATCHED_ATTRIBUTES:
        rows = rows.withColumn(f"_old_{a}", F.lag(a).over(order))
    rows = rows.withColumn("_first", F.row_number().over(order) == 1)
    diffs = F.array(
        *[
            F.struct(F.lit(a).alias("attribute"), F.col(f"_old_{a}").alias("old_value"), F.col(a).alias("new_value"))
            for a in WATCHED_ATTRIBUTES
        ]
    )
    changed = F.filter(diffs, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    return (
        rows.where(~F.col("_first"))
        .select("id", "fetched_at", F.explode(changed).alias("d"))
        .select("id", "d.attribute", "d.old_value", "d.new_value", F.col("fetched_at").alias("changed_at"))
    )


def catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each watched attribute change between consecutive valid records of an item."""
    return build_changes(read_raw(spark, base_dir, "item_records"))


def items_per_skin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per skin: items unlocking it, their distinct types, untradeable count, smallest id."""
    items = catalogue(spark, base_dir).where(F.col("skin").isNotNull())
    return items.groupBy("skin").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("type").alias("types"),
        F.sum(F.col("notrade").cast("long")).alias("untradeable"),
        F.min("id").alias("min_id"),
    )


def catalog_rollup_type_rarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item counts per (type, rarity), per type and overall, in one rollup."""
    items = catalogue(spark, base_dir)
    agg = items.rollup("type", "rarity").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("items"),
        F.count("skin").alias("with_skin"),
        F.sum(F.col("notrade").cast("long")).alias("untradeable"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "type", "rarity", "items", "with_skin", "untradeable")


def untradeable_share_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    items = catalogue(spark, base_dir)
    agg = items.groupBy("type").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("notrade").cast("long")).alias("untradeable")
    )
    return agg.withColumn("share", F.col("untradeable") / F.col("items"))


def _keyed_names(items: DataFrame) -> DataFrame:
    named = items.where(F.col("name").isNotNull() & (F.col("name") != ""))
    return named.select("id", name_key("name").alias("name_key")).where(F.col("name_key").isNotNull())


def duplicate_item_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised names shared by two or more item ids."""
    keyed = _keyed_names(catalogue(spark, base_dir))
    agg = keyed.groupBy("name_key").agg(F.countDistinct("id").alias("items"), F.min("id").alias("min_id"))
    return agg.where(F.col("items") >= 2)


def item_look_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items connected by shared skins or shared normalised names."""
    items = catalogue(spark, base_dir)
    by_skin = items.where(F.col("skin").isNotNull()).select(
        "id", F.concat(F.lit("s:"), F.col("skin").cast("string")).alias("group")
    )
    by_name = _keyed_names(items).select("id", F.concat(F.lit("n:"), F.col("name_key")).alias("group"))
    labels = connected_components(items.select("id"), by_skin.unionByName(by_name))
    return with_component_size(labels).select("id", "cluster", "size")


def escape_markup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue names and chat links escaped for safe page output."""
    items = catalogue(spark, base_dir)
    return items.select("id", escape_markup("name").alias("name_html"), escape_markup("chat").alias("chat_html"))


def refresh_catalog(spark: SparkSession, base_dir: str, table_root: str, quarantine_root: str) -> str:
    """Load the catalogue: report violations, quarantine invalid records, publish a snapshot.

    Violations and invalid records are written as new snapshots under
    ``quarantine_root`` first; the catalogue snapshot under ``table_root``
    becomes current only once it is completely written, so a failed load
    leaves the previous catalogue in place. Returns the new snapshot path.
    """
    from lookbook.sources.snapshots import publish_snapshot

    records = read_raw(spark, base_dir, "item_records")
    publish_snapshot(find_violations(records), f"{quarantine_root}/violations")
    publish_snapshot(invalid_records(records), f"{quarantine_root}/invalid_records")
    return publish_snapshot(build_catalog(records), table_root)
