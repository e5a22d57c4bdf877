"""SentencePiece encoding as a best path, and decoding.

A text is cut into vocabulary pieces so that the sum of their log
probabilities is largest. Pieces never cross the start of a word, so words are
independent and a task remembers their ids.

A giant text is cut into chunks that different tasks encode. A chunk does not
know whether a piece reaches into it from the left, so it first reports a
matrix: the best score for every number of characters taken by the piece
before it and every number that its own last piece takes from the next chunk.
In max-plus algebra these matrices multiply like any others. Their running
product fixes the state at every boundary, and each chunk then finds its own path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from lookbook.llm.arrow import lists, output_schema, sliced, with_columns
from lookbook.sources.storage import materialize

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
CHUNK_CHARS = 1 << 15
SLICE_BYTES = 4 << 20
IDS_AT_ONCE = 1 << 20
KNOWN_WORDS = 200_000
# An unknown character costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0
NEVER = -np.inf
END = ""


class Vocabulary(NamedTuple):
    name: str
    # Id and log probability of each piece.
    scores: dict[str, tuple[int, float]]
    # The pieces as a tree: each character leads to what can follow, and a piece's log probability is under END.
    tree: dict
    byte_ids: list[int]
    texts: list[bytes]
    longest: int
    unknown: float


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and log probabilities of a SentencePiece model with byte fallback.

    A unigram model's scores are used as they are. Files of merge models hold ranks
    (0, -1, -2, ...) in their place; a piece of rank r then has the probability that Zipf's law
    gives it, in proportion to 1 / (r + 1).
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if np.all(scores == np.round(scores)):
        scores = -np.log1p(-scores) - np.log(np.sum(1 / (1 - scores)))
    texts = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).encode() for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    pieces = {model.id_to_piece(i): (i, float(s)) for i, s in zip(plain, scores, strict=True)}
    longest = max(map(len, pieces))
    tree: dict = {}
    for piece, (_, score) in pieces.items():
        node = tree
        for character in piece:
            node = node.setdefault(character, {})
        node[END] = score
    unknown = float(scores.min()) - UNKNOWN_PENALTY
    return Vocabulary(model_file, pieces, tree, byte_ids, texts, longest, unknown)


def normalised(text: str | None) -> str:
    """Blanks as visible marks, with one before the first word; empty stays empty."""
    return (BLANK + text.replace(" ", BLANK)) if text else ""


def best_scores(text: str, vocabulary: Vocabulary, entry: int = 0, last_start: int | None = None) -> tuple[list, list]:
    """For each end, the best score of ``text[entry:end]`` and where its last piece starts; none starts at ``last_start`` or later."""
    n, tree, unknown = len(text), vocabulary.tree, vocabulary.unknown
    best, back = [NEVER] * (n + 1), [-1] * (n + 1)
    best[entry] = 0.0
    for start in range(entry, n if last_start is None else min(last_start, n)):
        so_far = best[start]
        if so_far == NEVER:
            continue
        end, node = start + 1, tree.get(text[start])
        value = so_far + (node.get(END, unknown) if node else unknown)
        if value > best[end]:
            best[end], back[end] = value, start
        while node and end < n:
            node = node.get(text[end])
            end += 1
            if node and END in node and so_far + node[END] > best[end]:
                best[end], back[end] = so_far + node[END], start
    return best, back


def _ids(text: str, back: list, end: int, entry: int, vocabulary: Vocabulary) -> list[int]:
    out = []
    while end > entry:
        piece = vocabulary.scores.get(text[back[end] : end])
        out.append([piece[0]] if piece else [vocabulary.byte_ids[b] for b in text[back[end] : end].encode()])
        end = back[end]
    return list(chain.from_iterable(reversed(out)))


class _WordIds(dict):
    """Ids of words as packed numbers, found when first asked for. Lists of ids would take four times the memory."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = _ids(word, best_scores(word, self.vocabulary)[1], len(word), 0, self.vocabulary)
        self[word] = found = np.array(ids, np.int32).tobytes()
        return found


def packed_ids(text: str, words: _WordIds) -> bytes:
    """Ids of a text with visible blanks, which begins and ends with whole words."""
    return b"".join([words[word] for word in WORD.findall(text)])


def encode_text(text: str | None, words: _WordIds) -> list[int]:
    return np.frombuffer(packed_ids(normalised(text), words), np.int32).tolist()


def word_starts(text: str, low: int, high: int) -> tuple[int, int] | None:
    """First and last place in (low, high) where a word starts, which no piece crosses."""
    starts = re.compile(f"(?<=[^{BLANK}]){BLANK}")
    first = starts.search(text, low + 1, high)
    if first is None:
        return None
    last = high - 1
    while not (text[last] == BLANK and text[last - 1] != BLANK):
        last -= 1
    return first.start(), last


def transfer(text: str, size: int, vocabulary: Vocabulary) -> np.ndarray:
    """Best score from each entry to each exit of a chunk of ``size`` characters, followed by what comes after it.

    What all paths share, the words between the first and the last word start, is left out.
    """
    states = vocabulary.longest
    cuts = word_starts(text, 0, size)

    def exits(tail: str, length: int, entry: int) -> np.ndarray:
        row = np.full(states, NEVER)
        found = best_scores(tail, vocabulary, entry, length)[0][length : length + states]
        row[: len(found)] = found
        return row

    out = np.full((states, states), NEVER)
    if cuts is None:
        for entry in range(min(states, size + 1)):
            out[entry] = exits(text, size, entry)
        return out
    first, last = cuts
    after = exits(text[last:], size - last, 0)
    for entry in range(min(states, first + 1)):
        out[entry] = best_scores(text[:first], vocabulary, entry)[0][first] + after
    return out


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """State before each chunk and after the last on the best path; the path begins and ends in state 0."""
    scores = [np.where(np.arange(len(matrices[0])) == 0, 0.0, NEVER)]
    for matrix in matrices:
        scores.append((scores[-1][:, None] + matrix).max(axis=0))
    states = [0]
    for score, matrix in zip(reversed(scores[:-1]), reversed(matrices), strict=True):
        states.append(int((score + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def encode_chunk(text: str, size: int, entry: int, leave: int, words: _WordIds) -> list[int]:
    """Ids of the pieces that start in a chunk, given the states at its ends."""
    vocabulary, end = words.vocabulary, size + leave
    cuts = word_starts(text, entry, size)
    last = cuts[1] if cuts else entry
    tail = text[last:end]
    back = best_scores(tail, vocabulary, 0, size - last)[1]
    before = np.frombuffer(packed_ids(text[entry:last], words), np.int32).tolist()
    return before + _ids(tail, back, len(tail), 0, vocabulary)


def _encode_batches(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(vocabulary)
        for part in sliced(batches, "_text", SLICE_BYTES):
            found = [packed_ids(normalised(text), words) for text in part.column("_text").to_pylist()]
            values = np.frombuffer(b"".join(found), np.int32)
            yield with_columns(part, "_text", ids=lists(values, np.cumsum([len(x) // 4 for x in found])))

    return run


def _chunk_batches(states: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i in range(batch.num_rows):
                text = normalised(batch.column("_text")[i].as_py())
                number += 1
                for part, start in enumerate(range(0, len(text), CHUNK_CHARS)):
                    size = min(CHUNK_CHARS, len(text) - start)
                    yield with_columns(
                        batch.slice(i, 1),
                        "_text",
                        _key=pa.array([number]),
                        _part=pa.array([part], pa.int32()),
                        _size=pa.array([size], pa.int32()),
                        _chunk=pa.array([text[start : start + size + states - 1]]),
                    )

    return run


def _transfer_batches(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_chunk", SLICE_BYTES):
            pairs = zip(batch.column("_chunk").to_pylist(), batch.column("_size").to_pylist(), strict=True)
            matrices = [transfer(text, size, vocabulary).ravel() for text, size in pairs]
            yield with_columns(batch.select(["_key", "_part"]), "", _matrix=pa.array(matrices, pa.list_(pa.float64())))

    return run


def _states_of_text(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("_part")
    n = int(len(rows["_matrix"].iloc[0]) ** 0.5)
    states = boundary_states([np.asarray(m).reshape(n, n) for m in rows["_matrix"]])
    return pd.DataFrame({"_key": rows["_key"], "_part": rows["_part"], "_entry": states[:-1], "_leave": states[1:]})


def _trace_batches(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(vocabulary)
        for batch in sliced(batches, "_chunk", SLICE_BYTES):
            columns = [batch.column(c).to_pylist() for c in ("_chunk", "_size", "_entry", "_leave")]
            found = [encode_chunk(*row, words) for row in zip(*columns, strict=True)]
            yield with_columns(batch.select(["_key", "_part"]), "", _ids=pa.array(found, pa.list_(pa.int32())))

    return run


def _encode_giants(docs: DataFrame, vocabulary: Vocabulary, schema: StructType) -> DataFrame:
    cut = output_schema(
        docs, "_text", _key=LongType(), _part=IntegerType(), _size=IntegerType(), _chunk=StringType()
    )
    chunks = materialize(docs.mapInArrow(_chunk_batches(vocabulary.longest), cut), "chunks")
    work = chunks.select("_key", "_part", "_size", "_chunk").repartition("_key", "_part")
    matrices = work.mapInArrow(_transfer_batches(vocabulary), "_key long, _part int, _matrix array<double>")
    # One text holds 2 GB at most, so its matrices fit one task.
    states = matrices.groupBy("_key").applyInPandas(_states_of_text, "_key long, _part int, _entry int, _leave int")
    traced = work.join(states, ["_key", "_part"]).mapInArrow(
        _trace_batches(vocabulary), "_key long, _part int, _ids array<int>"
    )
    whole = traced.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_part", "_ids"))).alias("_parts"))
    ids = F.flatten(F.transform("_parts", lambda p: p["_ids"])).alias("ids")
    rows = chunks.where("_part = 0").join(whole, "_key")
    return rows.select(*[F.col(f"`{c}`") for c in schema.names if c != "ids"], ids)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", and_decode: bool = False) -> DataFrame:
    """Add ``ids`` to every row of ``docs``: the ids of the best cut of ``text`` into pieces.

    Null and empty texts have no ids, and equal texts have equal ones. Characters outside the
    vocabulary become the ids of their bytes. An input column ``ids`` is replaced. With ``and_decode``,
    the result is that of ``decode`` on these ids, made by the same tasks.
    """
    source = docs.drop("ids").withColumn("_text", F.col(text))
    schema = output_schema(source, "_text", ids=ArrayType(IntegerType()))
    giant = F.coalesce(F.length("_text") >= CHUNK_CHARS, F.lit(False))
    giants = _encode_giants(source.where(giant), vocabulary, schema)
    if not and_decode:
        return source.where(~giant).mapInArrow(_encode_batches(vocabulary), schema).unionByName(giants)
    there, back, whole = _encode_batches(vocabulary), _decode_batches(vocabulary.texts), decode(giants, vocabulary)
    return source.where(~giant).mapInArrow(lambda batches: back(there(batches)), whole.schema).unionByName(whole)


def _decode_batches(texts: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array([text.replace(BLANK.encode(), b" ") for text in texts], pa.large_binary())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy().astype(np.int64)
            for start, stop in _rows_of_size(sizes, IDS_AT_ONCE):
                part = batch.slice(start, stop - start)
                found = spelled.take(part.column("ids").flatten())
                places = np.frombuffer(found.buffers()[1], np.int64)[found.offset : found.offset + len(found) + 1]
                ends = np.cumsum(sizes[start:stop])
                low, high = places[ends - sizes[start:stop]], places[ends]
                joined = memoryview(found.buffers()[2] or b"")
                # The blank before the first word was added for encoding.
                decoded = [str(joined[x + 1 : y], "utf-8", "replace") for x, y in zip(low, high, strict=True)]
                yield with_columns(part, "", decoded=pa.array(decoded, pa.string()))

    return run


def _rows_of_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``limit`` values in all, or one row."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + limit, "right")), start + 1)
        yield start, stop
        start = stop


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; the mark U+2581 comes back as a blank."""
    source = encoded.drop("decoded")
    return source.mapInArrow(_decode_batches(vocabulary.texts), output_schema(source, decoded=StringType()))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again; ``exact`` says that the same text came back."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    expected = F.crc32(F.translate(F.coalesce("text", F.lit("")), BLANK, " "))
    found = encode(docs.select("doc_id", "text", expected.alias("_crc32")), vocabulary, and_decode=True)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.crc32("decoded") == F.col("_crc32")).alias("exact")
    )
