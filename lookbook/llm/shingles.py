"""Hashed words and word shingles of Arrow string columns, computed with NumPy.

Words are hashed where they lie in the column's buffer: a running sum of
bytes times powers of an odd constant gives the hash of any stretch of bytes
as one difference. All sums are modulo 2**64. No string is ever cut out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Bytes hashed at a time.
BLOCK_BYTES = 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Grouped(NamedTuple):
    """Values of several rows behind each other; row ``i`` has ``values[ends[i - 1]:ends[i]]``."""

    values: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, so that equal values stay equal and others look random."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without its nulls' remains, and where each row ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def word_bounds(raw: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; words end at ASCII white space and with their text."""
    space = _IS_SPACE[raw]
    text_starts = np.concatenate(([0], text_ends[:-1])).astype(np.int64)
    inner = text_starts[(text_starts > 0) & (text_starts < len(raw))]
    first = ~space
    first[1:] &= space[:-1]
    first[inner] = ~space[inner]
    last = ~space
    last[:-1] &= space[1:]
    last[inner - 1] = ~space[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array) -> Grouped:
    """Hash of each word, with A to Z in lower case; words are separated by ASCII white space."""
    raw, text_ends = utf8_bytes(texts)
    starts, ends = word_bounds(raw, text_ends)
    hashes = np.empty(len(starts), np.uint64)
    powers = _powers(min(len(raw), BLOCK_BYTES) + 1, BASE)
    inverse = _powers(min(len(raw), BLOCK_BYTES) + 1, BASE_INVERSE)
    at = 0
    while at < len(starts):
        # Blocks begin and end at words; one longer than a block gets a block of its own.
        base = starts[at]
        stop = max(np.searchsorted(ends, base + BLOCK_BYTES, "right"), at + 1)
        block = _FOLD[raw[base : ends[stop - 1]]].astype(np.uint64) + np.uint64(1)
        if len(block) >= len(powers):
            powers, inverse = _powers(len(block) + 1, BASE), _powers(len(block) + 1, BASE_INVERSE)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block * powers[: len(block)], dtype=np.uint64)))
        low, high = starts[at:stop] - base, ends[at:stop] - base
        hashes[at:stop] = (sums[high] - sums[low]) * inverse[low]
        at = stop
    return Grouped(mix(hashes), np.searchsorted(starts, text_ends, "left"))


def shingle_sets(texts: pa.Array, words: int) -> Grouped:
    """Sorted distinct hashes of every run of ``words`` words in each row.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    hashed = word_hashes(texts)
    n = len(hashed.values)
    counts = np.diff(hashed.ends, prepend=0)
    run = np.zeros(n, np.uint64)
    for k in range(words):
        run[: n - k] += mix(hashed.values[k:], k + 1) if k < n else 0
    row = hashed.rows()
    whole = np.arange(n) + words <= hashed.ends[row]
    values, rows = mix(run[whole]), row[whole]
    # Short texts: combine what there is, with the number of words.
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        part = hashed.values[hashed.ends[i] - counts[i] : hashed.ends[i]]
        one = sum(int(mix(part[k : k + 1], k + 1)[0]) for k in range(len(part))) + int(counts[i])
        values, rows = np.append(values, mix(np.array([one % (1 << 64)], np.uint64))), np.append(rows, i)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[new], rows[new]
    return Grouped(values, np.searchsorted(rows, np.arange(len(texts)), "right"))


def blocks(batch: pa.RecordBatch, column: str, limit: int = 2 * BLOCK_BYTES):
    """Slices of a batch with about ``limit`` bytes of ``column`` each, at least one row."""
    _, ends = utf8_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + limit, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_tails(texts: pa.Array) -> np.ndarray:
    """The last three bytes of each word as one number, with A to Z in lower case."""
    raw, text_ends = utf8_bytes(texts)
    starts, ends = word_bounds(raw, text_ends)
    out = np.zeros(len(starts), np.int64)
    for k in (1, 2, 3):
        out = out * 256 + np.where(ends - k >= starts, _FOLD[raw[np.maximum(ends - k, 0)]], 0)
    return out
