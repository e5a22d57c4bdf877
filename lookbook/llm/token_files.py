"""Token ids of documents in ORC files.

Documents are put in ascending order of their id, encoded, and written as ORC.
ORC keeps integers run-length encoded in stripes. Its row indexes and Bloom
filters on ``doc_id`` let a lookup of some documents skip all other stripes,
and readers take the stripes of one file in parallel.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lookbook.llm.arrow import lists, sliced, with_columns
from lookbook.sources.storage import fresh_dir

END_ID = 2
TOKENIZER = "word_bpe_49k.json"
# Text encoded at a time, and distinct words whose ids a worker remembers.
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class _Encoder:
    """Encodes each distinct word once: the tokenizer never joins text across white space."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> pa.Array:
        """A list of ids for each of these distinct words."""
        new = [word for word in words if word not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            ids = found.ids
            self.known[word] = struct.pack(f"<{len(ids)}i", *ids)
        ids = [self.known[word] for word in words]
        if len(self.known) > KNOWN_WORDS:
            for word in new:
                del self.known[word]
        return lists(np.frombuffer(b"".join(ids), "<i4"), np.cumsum([len(x) // 4 for x in ids]))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """A worker process keeps its encoder, and so the frequent words, from task to task."""
    return _Encoder(tokenizer_json)


def _encode_batches(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for part in sliced(batches, "text", SLICE_BYTES):
            words = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
            coded = words.flatten().dictionary_encode()
            ids = encoder.encode(coded.dictionary.to_pylist()).take(coded.indices)
            # The ids of a text reach from those of its first word to those of its last.
            yield with_columns(part, "text", ids=pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values))

    return run


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Return ``doc_id``, ``record`` and ``ids`` in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``. ``end_id`` closes every document. A null or
    empty text has only that id. Null ids come first, and rows with
    one id follow each other in the order of their texts' hashes. ``record`` grows
    with the position in the order.

    The tokenizer must split text at white space, as those with word-end marks do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    order = ["doc_id", "_tie"]
    placed = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie")).repartitionByRange(*order)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    encoded = placed.sortWithinPartitions(*order).drop("_tie").mapInArrow(_encode_batches(tokenizer_json), schema)
    ids = F.concat("ids", F.array(F.lit(end_id))).alias("ids")
    return encoded.select("doc_id", F.monotonically_increasing_id().alias("record"), ids)


def write_token_files(encoded: DataFrame, path: str) -> None:
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; filters on ``doc_id`` skip stripes that cannot hold it."""
    return spark.read.orc(path)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
        ends = ids.offsets.to_numpy().astype(np.int64)
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield with_columns(
            batch, "ids", n_tokens=pa.array(np.diff(ends)), ids_crc32=pa.array(crc, pa.int64())
        )


def token_index(written: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    schema = f"doc_id {written.schema['doc_id'].dataType.simpleString()}, record long, n_tokens long, ids_crc32 long"
    # The high bits of a record number name the write task, so each group is as large as one file.
    counted = written.mapInArrow(_digest_batches, schema).withColumn("_file", F.shiftright("record", 33))
    totals = written.select(F.shiftright("record", 33).alias("_file"), F.size("ids").cast("long").alias("n"))
    totals = totals.groupBy("_file").agg(F.sum("n").alias("n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_file").orderBy("record")
    start = F.col("_offset") + F.sum("n_tokens").over(inside) - F.col("n_tokens")
    return counted.join(F.broadcast(offsets), "_file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents and index what the files hold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = fresh_dir(spark, "tokens")
    write_token_files(encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)), path)
    return token_index(read_token_files(spark, path))
