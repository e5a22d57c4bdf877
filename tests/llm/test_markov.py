"""The hidden Markov model against sums over all state paths, and on real documents."""

import itertools
import math
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lookbook.llm import markov as M


def small_model(states=2):
    rng = np.random.default_rng(1)
    moves, emits = rng.uniform(0.1, 1, (states, states)), rng.uniform(0.1, 1, (states, M.CLASSES))
    even = np.array([0.3, 0.7])
    return M.Model(even, even[::-1], moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def paths(classes, model):
    for states in itertools.product(range(2), repeat=len(classes)):
        p = model.start[states[0]] * model.emits[states[0], classes[0]]
        for (a, b), c in zip(itertools.pairwise(states), classes[1:], strict=True):
            p *= model.moves[a, b] * model.emits[b, c]
        yield states, p


def filled(classes):
    rows = -(-len(classes) // M.STRETCH)
    return np.array([*classes, *[M.FILLER] * (rows * M.STRETCH - len(classes))], np.uint16).reshape(rows, M.STRETCH)


def test_likelihood_and_expected_counts_equal_path_sums():
    model, classes = small_model(), [5, 9, 5, 7, 7, 9, 1]
    every = list(paths(classes, model))
    total = sum(p for _, p in every)
    assert np.isclose(M.log_likelihoods(filled(classes), np.array([1]), model)[0], math.log10(total))
    start, moves, emits = M.expected_counts(filled(classes), np.array([True]), model)
    for a in range(2):
        assert np.isclose(start[a], sum(p for s, p in every if s[0] == a) / total)
        assert np.isclose(emits[a, 7], sum(p * ((s[3] == a) + (s[4] == a)) for s, p in every) / total)
        for b in range(2):
            assert np.isclose(moves[a, b], sum(p * list(itertools.pairwise(s)).count((a, b)) for s, p in every) / total)


@pytest.mark.parametrize("in_turn", [64, 2, 0])
def test_long_documents_are_exact(monkeypatch, in_turn):
    monkeypatch.setattr(M, "STRETCHES_IN_TURN", in_turn)
    model, rng = small_model(), np.random.default_rng(2)
    documents = [rng.integers(0, M.CLASSES, n) for n in (1, 64, 65, 1000)]
    got = M.log_likelihoods(np.vstack([filled(d) for d in documents]), np.array([len(filled(d)) for d in documents]), model)
    for document, found in zip(documents, got, strict=True):
        state, log = model.start * model.emits[:, document[0]], 0.0
        for c in document[1:]:
            log, state = log + math.log10(state.sum()), state / state.sum()
            state = (state @ model.moves) * model.emits[:, c]
        assert np.isclose(found, log + math.log10(state.sum()))


@pytest.mark.parametrize("in_turn", [64, 2, 0])
def test_expected_counts_link_the_stretches_of_a_document(monkeypatch, in_turn):
    monkeypatch.setattr(M, "STRETCHES_IN_TURN", in_turn)
    model, rng = small_model(), np.random.default_rng(3)
    documents = [rng.integers(0, 50, n) for n in (150, 1, 64, 65)]
    first = np.concatenate([np.arange(len(filled(d))) == 0 for d in documents])
    start, moves, emits = M.expected_counts(np.vstack([filled(d) for d in documents]), first, model)
    expected = np.zeros((2, 2))
    for d in documents:
        ahead, behind = [model.start * model.emits[:, d[0]]], [np.ones(2)]
        for c in d[1:]:
            ahead.append(ahead[-1] @ model.moves * model.emits[:, c])
            ahead[-1] /= ahead[-1].sum()
        for c in d[:0:-1]:
            behind.insert(0, model.moves @ (model.emits[:, c] * behind[0]))
            behind[0] /= behind[0].sum()
        for t in range(1, len(d)):
            both = ahead[t - 1][:, None] * model.moves * model.emits[:, d[t]] * behind[t]
            expected += both / both.sum()
    assert np.allclose(moves, expected)
    assert np.isclose(start.sum(), 4) and np.isclose(emits.sum(), 280)


def test_every_pass_reads_all_documents(spark, monkeypatch):
    texts = spark.range(5000).selectExpr("id AS doc_id", "concat('word ', id) AS text", "false AS held_out")
    read = []
    monkeypatch.setattr(M, "baum_welch", lambda sequences, model: read.append(sequences.count()) or model)
    M.score_documents(texts)
    assert set(read) == {5000}


def test_documents_beat_word_frequencies(spark, data_dir):
    source = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "never seen words"), (None, "x")], "doc_id long, text string")
    docs = source.union(odd)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    got = M.score_documents(docs.withColumn("held_out", held)).collect()
    texts = docs.collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)), None] for r in texts}
    learned = Counter(w for i, ws in words.items() if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    n, v = sum(learned.values()), len(learned)
    assert len(got) == len(words)
    for r in got:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(learned[w] > 0 for w in ws), n)
        assert np.isclose(r.base_score, sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in ws))
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert M.score_documents(docs).count() == 0


def test_blocks_of_words_stay_small_in_memory(monkeypatch):
    monkeypatch.setattr(M, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    numbers = np.random.default_rng(3).integers(0, 50_000, (400, 7_000)).astype(str)
    # Made-up texts of random numbers, about 16 MB in all.
    docs = pa.record_batch({"doc_id": np.arange(400), "text": [" ".join(n) for n in numbers], "held_out": np.zeros(400, bool)})
    tracemalloc.start()
    blocks = list(M._block_batches(iter([docs])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(b["doc_ids"][0]) for b in blocks) == 400 and peak < 171e6
    words = M.word_hashes(docs["text"]).values
    spelled = [b["words"].flatten().to_numpy()[M._from_planes(b["codes"][0].as_buffer())] for b in blocks]
    assert (np.concatenate(spelled) == words.view(np.int64)).all()
