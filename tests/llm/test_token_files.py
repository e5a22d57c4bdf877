"""Stored token ids equal those of the tokenizer on each whole text."""

import os
import struct
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lookbook.llm.token_files import TOKENIZER, encode_documents, read_token_files, token_index, write_token_files

TEXTS = [
    "Plain words, and MORE words!", None, "", "  \t\n", "l'été s'en va; don't 12345", "日本語\u3000テキスト é e\u0301 ΣΑΣ σ",
    "x" * 5000, "word " * 40_000, "tab\tline\x0bfeed\x0c \x1cseparator <|endoftext|> a<|startoftext|>b",
]


def test_round_trip(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = [(100 - i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", ""), (100, TEXTS[0], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = str(tmp_path / "tokens")
    write_token_files(encode_documents(docs, file), path)
    written = read_token_files(spark, path)
    tokenizer = Tokenizer.from_file(file)
    ordered = sorted(((-1 if i is None else i, t) for i, t, _ in rows), key=lambda r: r[0])
    expected, start = [], 0
    for doc_id, text in ordered:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in token_index(written).collect())
    assert got == expected
    assert written.where(F.col("doc_id") == 98).first().ids == [2]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    write_token_files(encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)), path)
    assert token_index(spark.read.schema("doc_id long, record long, ids array<int>").orc(path)).count() == 0
