"""Benchmark passages in documents, also with small changes.

A passage with at most k edits, cut into k + 1 pieces, must keep at least one
piece unchanged. So every test item is cut that way, all pieces are searched in
one pass over each text, and the text around each hit is compared with the
whole item by Myers' bit-parallel edit distance. Very short items are searched
as they are, as whole words, and their matches are marked.

Documents are never shuffled. Test items travel to the tasks in blocks of
bounded size. A task searches a pile of texts for one block after the other, so a
larger benchmark takes more time, not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lookbook.llm.arrow import output_schema, sliced, with_columns
from lookbook.sources.storage import materialize

# One edit is allowed for this many characters.
CHARS_PER_EDIT = 16
# Shorter items may be everyday phrases: they allow no edit, and their matches are marked as short.
MIN_CHARS = 24
# Expected text of the items that are searched for at once.
BLOCK_BYTES = 2 << 20
# Blocks that one job sends to its tasks. Beyond them, the documents found so far are written for the next job.
BLOCKS_PER_JOB = 32
SLICE_BYTES = 4 << 20
# Text that a task holds while it goes through several blocks.
PILE_BYTES = 32 << 20
MATCH = "struct<item_id:{0},distance:int,start:int,length:int,short:boolean>"


def normalised(text: str | None) -> str:
    """Lower-case words with single blanks between them."""
    return " ".join((text or "").lower().split())


class Pattern:
    """An item's bit masks for Myers' algorithm."""

    def __init__(self, text: str):
        self.text, self.size, self.short = text, len(text), len(text) < MIN_CHARS
        self.budget = 0 if self.short else self.size // CHARS_PER_EDIT
        self.masks: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            self.masks[char] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Offset and text of ``budget + 1`` pieces of nearly equal length."""
        cuts = [self.size * i // (self.budget + 1) for i in range(self.budget + 2)]
        return ((a, self.text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    def nearest(self, text: str) -> tuple[int, int]:
        """Smallest edit distance between the item and any part of ``text``, and where the first such part ends."""
        full, high = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, distance = full, 0, self.size
        best = (distance, 0)
        for end, char in enumerate(text, 1):
            equal = self.masks.get(char, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | (full & ~(horizontal | plus)), plus & horizontal
            if up & high:
                distance += 1
            elif down & high:
                distance -= 1
                if distance < best[0]:
                    best = (distance, end)
            up, down = (up << 1) & full, (down << 1) & full
            plus, minus = down | (full & ~(vertical | up)), up & vertical
        return best


class Finder:
    """Searches texts for all items of one block."""

    def __init__(self, items: dict[str, list]):
        self.patterns = [(Pattern(text), ids) for text, ids in items.items()]
        places = defaultdict(list)
        for number, (pattern, _) in enumerate(self.patterns):
            for offset, piece in pattern.pieces():
                places[piece].append((number, offset + len(piece)))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[tuple]:
        best: dict[int, tuple[int, int]] = {}
        seen = set()
        for last, places in self.pieces.iter(text):
            for number, offset in places:
                start = last + 1 - offset
                if (number, start) in seen or best.get(number, (1,))[0] == 0:
                    continue
                seen.add((number, start))
                pattern = self.patterns[number][0]
                if pattern.short:
                    if not (text[max(start - 1, 0) : start].isalnum() or text[last + 1 : last + 2].isalnum()):
                        best[number] = (0, start)
                    continue
                low = max(start - pattern.budget, 0)
                distance, end = pattern.nearest(text[low : start + pattern.size + pattern.budget])
                if distance <= pattern.budget:
                    found = (distance, max(low + end - pattern.size, 0))
                    best[number] = min(best.get(number, found), found)
        return [
            {"item_id": item, "distance": distance, "start": start, "length": pattern.size, "short": pattern.short}
            for number, (distance, start) in best.items()
            for pattern, ids in [self.patterns[number]]
            for item in ids
        ]


def _match_batches(blocks: list[Broadcast], kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = Finder(blocks[0].value) if len(blocks) == 1 else None
        for part in sliced(batches, "text", SLICE_BYTES if only else PILE_BYTES):
            texts = [normalised(text) for text in part.column("text").to_pylist()]
            found: list[list] = [[] for _ in texts]
            for block in blocks:
                finder = only or Finder(block.value)
                for matches, text in zip(found, texts, strict=True):
                    matches += finder.matches(text)
                del finder
            yield with_columns(part, "", _found=pa.array(found, kind))

    return run


def _blocks(items: DataFrame) -> Iterator[dict[str, list]]:
    """Item ids by normalised text, about BLOCK_BYTES of text at a time."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for number in range(count):
        block = defaultdict(list)
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == number).select("item_id", "text").distinct()
        for row in rows.collect():
            if text := normalised(row.text):
                block[text].append(row.item_id)
        if block:
            yield dict(block)


def match_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``matches`` to every row of ``docs``: the items of ``items`` (item_id, text) that its ``text`` holds.

    Each match has the item's id, its edit distance from the nearest passage,
    and the passage's place in the normalised text. Case and white space make
    no difference. Null and empty texts match nothing. Items under MIN_CHARS
    characters must stand in the text unchanged and as whole words, and their
    matches have ``short`` set. Items with equal texts are all reported, and repeated
    documents are matched alike. An input column ``matches`` is replaced.
    """
    kind = f"array<{MATCH.format(items.schema['item_id'].dataType.simpleString())}>"
    out = docs.drop("matches").withColumn("matches", F.array().cast(kind))
    matches = out.schema["matches"].dataType
    schema = output_schema(out, _found=matches)
    context, blocks, first = docs.sparkSession.sparkContext, _blocks(items), True
    while sent := [context.broadcast(block) for block in islice(blocks, BLOCKS_PER_JOB)]:
        source = out if first else materialize(out, "matched")
        found = source.mapInArrow(_match_batches(sent, to_arrow_type(matches)), schema)
        out, first = found.withColumn("matches", F.concat("matches", "_found")).drop("_found"), False
    return out


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its edit distance."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    matched = match_items(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return matched.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
