"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles. Each set gets a fixed-length
sketch (Dahlgaard, Knudsen and Thorup, 2017): every round throws all
shingles into hashed bins and keeps the smallest value of each, until no bin
is empty; from half the rounds on, one bin is served after the other, so every
coordinate is sure to fill. Two sketches agree in a coordinate with a
probability equal to the similarity of the sets, with variance no larger than
for independent hashes.

Sketches are cut into bands. Sets that share a band are compared on their
full shingles, never on estimates:

1. Equal sets become one.
2. In every band, each set is compared with the most central one only, so a
   group of n copies costs n comparisons. Links make components.
3. Where a band still holds several components, sets of different ones are
   compared if they share a shingle among their rarest few, which two similar
   sets must do. That finds the remaining links without trying all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.llm.shingles import Grouped, blocks, mix, shingle_sets
from lookbook.llm.text import FILLED
from lookbook.operators.graph import components_of_edges
from lookbook.sources.storage import materialize

# A pair of similarity 0.8 shares none of 20 bands of 4 coordinates with probability 3e-5, one of 0.85 with 4e-7.
BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS
EMPTY = np.uint64((1 << 64) - 1)


def sketch(sets: Grouped) -> np.ndarray:
    """One row of COORDINATES values for each set; rows of empty sets stay at EMPTY."""
    t, n = COORDINATES, len(sets.ends)
    out = np.full(n * t, EMPTY, np.uint64)
    values, rows = sets.values, sets.rows()
    for i in range(2 * t):
        hashed = mix(values, 101 + i)
        # The high half chooses the bin, the low half is the value; later rounds never displace earlier ones.
        bins = ((hashed >> np.uint64(32)) * np.uint64(t) >> np.uint64(32)).astype(np.int64) if i < t else i - t
        np.minimum.at(out, rows * t + bins, np.uint64(i << 32) | (hashed & np.uint64(0xFFFFFFFF)))
        unfilled = (out.reshape(n, t) == EMPTY).any(axis=1)[rows]
        if not unfilled.any():
            break
        values, rows = values[unfilled], rows[unfilled]
    return out.reshape(n, t)


def _bands(sketches: np.ndarray) -> np.ndarray:
    """One hash for each band, different for different bands."""
    out = np.zeros((len(sketches), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        out = mix(out + sketches[:, k::BAND_ROWS], k + 1)
    return mix(out + np.arange(BANDS, dtype=np.uint64))


def _totals(sets: Grouped, seed: int) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets.values, seed), dtype=np.uint64)))
    return sums[sets.ends] - sums[np.concatenate(([0], sets.ends[:-1]))]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _sketch_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                bands = _bands(sketch(sets))
                # 128 bits name a set, so that different sets do not meet by chance.
                names = np.ascontiguousarray(np.column_stack((_totals(sets, 1), _totals(sets, 2))))
                n = part.num_rows
                offsets = pa.py_buffer(np.arange(0, 16 * (n + 1), 16, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_key"),
                        pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(names)]),
                        pa.array(np.diff(sets.ends, prepend=0).astype(np.int64)),
                        _lists(bands.ravel(), np.arange(1, n + 1) * BANDS),
                    ],
                    ["doc_id", "text_key", "set", "n_shingles", "bands"],
                )

    return run


def _shingle_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays([part.column("set"), _lists(*sets)], ["set", "shingles"])

    return run


def _similar(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` similar."""
    left = contents.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
    right = contents.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    both = F.size("of_a") + F.size("of_b")
    # b is the side that many pairs may share; its shingles are joined last and not shuffled again.
    joined = pairs.join(left, "a").join(right, "b").withColumn("common", common)
    return joined.where(100 * F.col("common") >= percent * (both - F.col("common"))).select("a", "b")


def _pairs_with_center(members: DataFrame) -> DataFrame:
    """Each set with the most central set of each of its bands: the one with most company in all its bands."""
    central = members.groupBy("set").agg(F.sum("size").alias("company"))
    centers = members.join(central, "set").groupBy("band").agg(F.max(F.struct("company", "set"))["set"].alias("b"))
    return members.join(centers, "band").where(F.col("set") != F.col("b")).select(F.col("set").alias("a"), "b").distinct()


def _pairs_of_rare_shingles(members: DataFrame, labels: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a band's company and one of their rarest shingles.

    Similar sets of m and n shingles have at least ``need`` in common. With all
    shingles in one order, rarest first, the first common one must therefore
    leave enough places behind it in both sets.
    """
    labelled = members.join(labels, members["set"] == labels["node"], "left").select(
        "band", "set", F.coalesce("component", "set").alias("component")
    )
    labelled = materialize(labelled, "labelled")
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    still_open = labelled.join(mixed.where("low <> high"), "band").select("set", "component").distinct()
    n = F.size("shingles")
    listed = contents.join(still_open, "set").select("set", "component", n.alias("n"), F.explode("shingles").alias("shingle"))
    listed = materialize(listed, "listed")
    counts = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
    order = Window.partitionBy("set").orderBy("sets", "shingle")
    placed = listed.join(counts, "shingle").withColumn("place", F.row_number().over(order))
    prefix = placed.where((F.col("sets") > 1) & (100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n")))
    prefix = materialize(prefix.select("shingle", "set", "component", "n", "place"), "prefixes")
    # The largest component of a shingle needs no comparison within itself, so only the others look for partners.
    sizes = prefix.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("rows", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("components")
    )
    shared = materialize(prefix.join(largest.where("components > 1"), "shingle"), "prefixes")
    x, y = shared.where("component <> largest").alias("x"), shared.alias("y")
    total = F.col("x.n") + F.col("y.n")
    behind = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    possible = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.set") < F.col("y.set")))
        & ((100 + percent) * behind >= percent * total)
    )
    return x.join(y, possible).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``set``, ``n_shingles``, ``component`` and ``component_id``, one row for each of ``docs``.

    Documents whose sets of ``words``-word shingles (A to Z in lower case)
    have ``percent`` % or more of their union in common are linked.
    ``component_id`` is the smallest id that a document reaches through
    links, its own included. Texts with fewer words have one shingle. Null
    and blank texts have none and link to nothing, not even to each other.
    Rows that repeat an id are documents of their own with that id, and null
    ids are passed over in choosing the smallest. ``text_key`` is the xxhash64 of the text.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, text_key long, set binary, n_shingles long, bands array<long>"
    sketches = materialize(source.mapInArrow(_sketch_batches(words), schema), "sketches")
    sample = F.min(F.struct("doc_id", "text_key"))
    sets = sketches.where("n_shingles > 0").groupBy("set").agg(
        sample.alias("sample"), F.min("doc_id").alias("least"), F.any_value("bands").alias("bands")
    )
    sets = materialize(sets, "sets")

    buckets = sets.select("set", F.explode("bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(buckets.join(crowded, "band"), "members")

    chosen = sets.join(members.select("set").distinct(), "set").select("set", "sample.*")
    same = source["doc_id"].eqNullSafe(chosen["doc_id"]) & (source["text_key"] == chosen["text_key"])
    contents = source.join(chosen, same).select("set", "text").mapInArrow(_shingle_batches(words), "set binary, shingles array<long>")
    contents = materialize(contents.groupBy("set").agg(F.any_value("shingles").alias("shingles")), "contents")

    links = materialize(_similar(_pairs_with_center(members), contents, percent), "links")
    labels = materialize(components_of_edges(links), "labels")
    more = materialize(_similar(_pairs_of_rare_shingles(members, labels, contents, percent), contents, percent), "links")
    if not more.isEmpty():
        labels = components_of_edges(links.union(more))

    first = sets.select("set", "least").join(labels, sets["set"] == labels["node"], "left")
    component = F.coalesce("component", "set").alias("component")
    first = materialize(first.select("set", component, "least"), "first")
    ids = first.groupBy("component").agg(F.min("least").alias("component_id"))
    named = first.select("set", "component").join(ids, "component")
    return sketches.drop("bands").join(named, "set", "left").select(
        "doc_id", "text_key", "set", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others) without near copies: of each component, one with the smallest id stays.

    Null and blank texts have no copies and all stay.
    """
    found = near_duplicates(docs, words, percent).where("component is not null")
    first = found.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    keys = [F.xxhash64("first.doc_id").alias("_id_key"), F.col("first.text_key").alias("_text_key")]
    keyed = docs.withColumns({"_id_key": F.xxhash64("doc_id"), "_text_key": F.xxhash64("text")})
    # Rows equal in id and text are one document written twice.
    kept = keyed.join(first.select(*keys), ["_id_key", "_text_key"]).dropDuplicates(["_id_key", "_text_key"])
    blank = F.coalesce(~F.col("text").rlike(FILLED), F.lit(True))
    return kept.select(*docs.columns).unionByName(docs.where(blank))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on three-word shingles, from 85 % similarity."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), words=3, percent=85)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
