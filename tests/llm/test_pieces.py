"""Piece encoding against the SentencePiece library, exact round trips, and chunks against whole texts."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lookbook.llm import pieces as P

FILE = os.path.join(os.environ["TOKENIZER_DIR"], P.MODEL)
TEXTS = [
    "Hello world, this is a plain sentence.", " two  blanks   here ", "L'été à Zürich\nnew line\ttab", "日本語テキスト", "😀 emoji \x00",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", " ", "x",
]


@pytest.fixture(scope="module")
def vocabulary():
    return P.load_vocabulary(FILE)


def varint(n):
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def unigram_model(vocabulary):
    """The model file with log probabilities as scores and its type set to unigram."""
    raw, at, out = open(FILE, "rb").read(), 0, b""
    score = {text: value for text, (_, value) in vocabulary.scores.items()}
    while at < len(raw):
        tag, at, size, shift = raw[at], at + 1, 0, 0
        while True:
            size, shift, at = size | (raw[at] & 127) << shift, shift + 7, at + 1
            if raw[at - 1] < 128:
                break
        body, at = raw[at : at + size], at + size
        if tag == 10:
            text = body[2 : 2 + body[1]]
            if text.decode() in score:
                body = body[: 2 + body[1]] + b"\x15" + struct.pack("<f", score[text.decode()])
        elif tag == 18:
            body = body.replace(b"\x18\x02 ", b"\x18\x01 ", 1)
        out += bytes([tag]) + varint(len(body)) + body
    return SentencePieceProcessor(model_proto=out)


def total(ids, vocabulary):
    score = {i: value for i, value in vocabulary.scores.values()}
    return sum(score.get(i, 0.0) for i in ids)


def test_equals_the_library_on_the_same_scores(vocabulary):
    library, words = unigram_model(vocabulary), P._WordIds(vocabulary)
    for text in TEXTS:
        ids, expected = P.encode_text(text, words), library.encode(text)
        assert ids == expected or abs(total(ids, vocabulary) - total(expected, vocabulary)) < 1e-3, text
        assert library.decode(ids) == text


def test_chunks_give_the_best_path_of_the_whole(vocabulary):
    rng, words = random.Random(1), P._WordIds(vocabulary)
    for trial in range(60):
        alphabet = "theanding" if trial % 2 else "the and  ing日"
        text = P.normalised("".join(rng.choices(alphabet, k=rng.randrange(40, 200))))
        size = rng.randrange(17, 60)
        starts = range(0, len(text), size)
        chunks = [(text[a : a + size + vocabulary.longest - 1], min(size, len(text) - a)) for a in starts]
        states = P.boundary_states([P.transfer(chunk, n, vocabulary) for chunk, n in chunks])
        found = []
        for (chunk, n), entry, leave in zip(chunks, states[:-1], states[1:], strict=True):
            found += P.encode_chunk(chunk, n, entry, leave, words)
        whole = P.best_scores(text, vocabulary)
        expected = P._ids(text, whole[1], len(text), 0, vocabulary)
        assert b"".join(vocabulary.texts[i] for i in found).decode() == text
        assert np.isclose(total(found, vocabulary), total(expected, vocabulary))


def test_tables_round_trip(spark, vocabulary):
    texts = [*TEXTS, None, "", "some words again " * 8000, "unbroken" * 9000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = P.decode(P.encode(docs.union(docs), vocabulary), vocabulary).collect()
    assert len(got) == 2 * len(texts)
    words = P._WordIds(vocabulary)
    for row in got:
        assert row.decoded == (texts[row.doc_id] or "")
        if row.doc_id < len(texts) - 1:
            assert row.ids == P.encode_text(row.text, words)
    assert P.encode(docs.where("doc_id = 99"), vocabulary).count() == 0
    again = P.encode(docs.union(docs), vocabulary, and_decode=True).select("doc_id", "text", "ids", "decoded").collect()
    assert sorted(again, key=str) == sorted(got, key=str)


def test_decodes_millions_of_ids_in_slices(vocabulary):
    word = P.encode_text("some", P._WordIds(vocabulary))
    ids = [word * n for n in (1, 3_000_000 // len(word), 0, 2, 900_000, 900_000)] + [None]
    batch = pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.list_(pa.int32()))})
    parts = list(P._decode_batches(vocabulary.texts)([batch.slice(1)]))
    assert len(parts) > 2
    decoded = [text for part in parts for text in part.column("decoded").to_pylist()]
    assert decoded == [" ".join(["some"] * (len(x or ()) // len(word))) for x in ids[1:]]
