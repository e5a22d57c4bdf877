"""A hidden Markov language model of whole documents.

Every word belongs to a class: frequent words have one each, rare words share
one with words of the same ending. Hidden states emit classes, and a class
emits its words by their smoothed frequency:

    p(words) = p(classes | hidden Markov model) * product of p(word | class)

Word counts come from all training documents. The model's own counts do too:
each Baum-Welch pass adds up expected counts over all partitions, of which
only totals of a fixed size come back. Scoring runs the scaled forward
recursion over a whole document, for many documents at once. The few that are
very long would leave it with little to do at once. They are taken as stretches of
words, each a product of transition and emission matrices.

Words are never joined one by one. A block of documents lists its distinct
words once, gets their counts, and looks them up itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.llm.arrow import lists, sliced
from lookbook.llm.shingles import word_hashes, word_tails
from lookbook.sources.storage import materialize

BLOCK_BYTES = 8 << 20
STATES = 8
OWN_CLASSES = 2048
TAIL_CLASSES = 1024
END_CLASS = OWN_CLASSES + TAIL_CLASSES
CLASSES = END_CLASS + 1
# Emits nothing: fills up stretches behind the end of a document.
FILLER = CLASSES
STRETCH = 64
STRETCHES_AT_ONCE = 2048
# Documents with more stretches are cut at them, and each stretch becomes a matrix.
STRETCHES_IN_TURN = 64
PASSES = 7
# Every state emits every class as if seen this often in addition, in proportion to its frequency.
PRIOR = 50.0


class Words(NamedTuple):
    """Totals of the training words, of a fixed size."""

    tokens: int
    distinct: int
    documents: int
    class_tokens: np.ndarray
    class_words: np.ndarray


class Model(NamedTuple):
    start: np.ndarray
    share: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _planes(codes: np.ndarray) -> bytes:
    """Codes as all their lowest bytes, then all the next ones, and so on: small codes leave long runs of zeros, which compress."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 33
    for part in sliced(batches, "text", BLOCK_BYTES):
        hashed = word_hashes(part.column("text"))
        words, first, codes = np.unique(hashed.values, return_index=True, return_inverse=True)
        # The most frequent word gets code 0.
        order = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
        code = np.empty(len(words), np.int32)
        code[order] = np.arange(len(words), dtype=np.int32)
        words, first, codes = words[order], first[order], code[codes]
        training = ~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(codes[training[hashed.rows()]], minlength=len(words))
        tails = word_tails(part.column("text"))[first] * 2654435761 % (1 << 32) * TAIL_CLASSES >> 32
        block += 1
        one = np.array([len(words)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([block]),
                *[pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in ("doc_id", "held_out")],
                lists(hashed.ends.astype(np.int64), np.array([part.num_rows])),
                pa.array([_planes(codes)], pa.binary()),
                lists(words.view(np.int64), one),
                lists(tails.astype(np.int32), one),
                lists(counts.astype(np.int64), one),
            ],
            ["block", "doc_ids", "held_out", "ends", "codes", "words", "tails", "counts"],
        )


def _count_words(blocks: DataFrame) -> tuple[DataFrame, Words]:
    """``(word, count, class)`` of each training word, and the totals."""
    listed = blocks.select(F.explode(F.arrays_zip("words", "tails", "counts")).alias("w")).where("w.counts > 0")
    counted = listed.groupBy(F.col("w.words").alias("word")).agg(
        F.sum("w.counts").alias("count"), F.any_value("w.tails").alias("tail")
    )
    counted = materialize(counted, "words")
    training = F.size(F.filter("held_out", lambda h: ~h))
    documents = blocks.agg(F.sum(training)).first()[0] or 0
    top = [r.word for r in counted.orderBy(F.desc("count"), "word").limit(OWN_CLASSES).collect()]
    own = np.sort(np.array(top, np.int64))
    own_words = counted.sparkSession.createDataFrame(
        pa.table({"word": pa.array(own, pa.int64()), "own": pa.array(np.arange(len(own), dtype=np.int32))})
    )
    rare = counted.join(F.broadcast(own_words), "word", "left_anti")
    kinds = counted.groupBy().agg(F.sum("count"), F.count(F.lit(1))).first()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in rare.groupBy("tail").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tokens[OWN_CLASSES + row.tail], distinct[OWN_CLASSES + row.tail] = row.n, row.v
    total = Words((kinds[0] or 0) + documents, kinds[1] + (documents > 0), documents, tokens, distinct)
    place = F.coalesce("own", OWN_CLASSES + F.col("tail")).cast("short").alias("class")
    return counted.join(F.broadcast(own_words), "word", "left").select("word", "count", place), total


def _sequence_batches(total: Words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
                flat = {n: c.flatten() for n, c in row.items() if n not in ("block", "codes")}
                # Words without a count are rare ones, which share a class by their ending.
                classes = OWN_CLASSES + flat["tails"].to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.zeros(len(classes), np.int64)
                places = flat["places"].to_numpy(zero_copy_only=False)
                counts[places] = flat["found"].to_numpy(zero_copy_only=False)
                classes[places] = flat["classes"].to_numpy(zero_copy_only=False)
                own = classes < OWN_CLASSES
                # A class of one word emits it for sure.
                inside = np.where(
                    own, 0.0, np.log10((counts + 1) / (total.class_tokens[classes] + total.class_words[classes] + 1))
                )
                scale = np.log10(total.tokens + total.distinct + 1)
                codes = _from_planes(row["codes"][0].as_buffer())
                ends = flat["ends"].to_numpy(zero_copy_only=False)

                def per_document(values: np.ndarray, codes=codes, ends=ends) -> np.ndarray:
                    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                    return np.bincount(rows, values[codes], len(ends)).astype(np.float64)

                n_words = np.diff(ends, prepend=0)
                base = per_document(np.log10(counts + 1) - scale) + np.log10(total.documents + 1) - scale
                spelled = np.insert(classes[codes], ends, END_CLASS).astype(np.uint16)
                offsets = np.concatenate(([0], 2 * (ends + np.arange(1, len(ends) + 1)))).astype(np.int32)
                sequences = pa.Array.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(spelled.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        flat["doc_ids"],
                        flat["held_out"],
                        pa.array(n_words + 1),
                        pa.array((per_document((counts > 0) * 1.0) + (total.documents > 0)).astype(np.int64)),
                        pa.array(base),
                        pa.array(per_document(inside)),
                        sequences,
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "inside", "classes"],
                )

    return run


def _stretches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all documents as rows of STRETCH, filled up at each document's end, and each document's number of rows."""
    column = batch.column("classes")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) // 2
    flat = np.frombuffer(column.buffers()[2], np.uint16)[ends[0] : ends[-1]]
    sizes = np.diff(ends)
    rows = -(-sizes // STRETCH)
    out = np.full(rows.sum() * STRETCH, FILLER, np.uint16)
    shift = (np.cumsum(rows) - rows) * STRETCH - (ends[:-1] - ends[0])
    out[np.arange(len(flat)) + np.repeat(shift, sizes)] = flat
    return out.reshape(-1, STRETCH), rows


def _emissions(model: Model) -> np.ndarray:
    """One row for each class, and one of ones for the filler."""
    return np.vstack((model.emits.T, np.ones(len(model.start))))


def _products(classes: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch as one matrix from the state before it to its last state, and the log10 of what was divided out."""
    states, emissions = len(model.start), _emissions(model)
    products, logs = np.empty((len(classes), states, states)), np.zeros(len(classes))
    for a in range(0, len(classes), STRETCHES_AT_ONCE):
        part = slice(a, a + STRETCHES_AT_ONCE)
        seen = emissions[classes[part].T]
        product = np.where(first[part, None, None], np.eye(states), model.moves) * seen[0][:, None, :]
        for t in range(1, STRETCH):
            product = (product.reshape(-1, states) @ model.moves).reshape(product.shape) * seen[t][:, None, :]
            if t % 16 == 15:
                size = product.max(axis=(1, 2))
                product /= size[:, None, None]
                logs[part] += np.log10(size)
        products[part] = product
    return products, logs


def _step(classes: np.ndarray, state: np.ndarray, begins: bool, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The state after a stretch of each document, given the one before it, and the log10 likelihood of the stretch."""
    out, logs, emissions = np.empty_like(state), np.zeros(len(state)), _emissions(model)
    for a in range(0, len(classes), STRETCHES_AT_ONCE):
        part = slice(a, a + STRETCHES_AT_ONCE)
        seen, now = emissions[classes[part].T], state[part]
        for t in range(STRETCH):
            now = (now if begins and t == 0 else now @ model.moves) * seen[t]
            if t % 16 == 15:
                size = now.sum(axis=1, keepdims=True)
                now = now / size
                logs[part] += np.log10(size[:, 0])
        out[part] = now
    return out, logs


def _step_back(classes: np.ndarray, fit: np.ndarray, model: Model) -> np.ndarray:
    """How well each state before a stretch fits the stretch and all later words, given how well its last states fit those."""
    out, emissions = np.empty_like(fit), _emissions(model)
    for a in range(0, len(classes), STRETCHES_AT_ONCE):
        part = slice(a, a + STRETCHES_AT_ONCE)
        seen, now = emissions[classes[part].T], fit[part]
        for t in range(STRETCH - 1, -1, -1):
            now = (now * seen[t]) @ model.moves.T
            if t % 16 == 0:
                now = now / now.max(axis=1, keepdims=True)
        out[part] = now
    return out


def _abreast(rows: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ..., the documents that have more than k stretches."""
    longest_first = np.argsort(-rows, kind="stable")
    return [longest_first[: np.count_nonzero(rows > k)] for k in range(rows.max(initial=0))]


def _stretches_of(start_row: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers of all stretches of some documents."""
    return np.repeat(start_row - (np.cumsum(rows) - rows), rows) + np.arange(rows.sum())


def _surroundings(classes: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch, the state before it given all earlier words, and how well each last state fits all later words."""
    start_row = np.flatnonzero(first)
    rows = np.diff(start_row, append=len(classes))
    before, after = np.tile(model.start, (len(classes), 1)), np.ones((len(classes), len(model.start)))
    short = rows <= STRETCHES_IN_TURN
    longer = _abreast(rows[short])
    for k in range(1, len(longer)):
        at = start_row[short][longer[k]] + k
        before[at] = _step(classes[at - 1], before[at - 1], k == 1, model)[0]
    for k in range(len(longer) - 1, 0, -1):
        at = start_row[short][longer[k]] + k
        after[at - 1] = _step_back(classes[at], after[at], model)

    giants = _stretches_of(start_row[~short], rows[~short])
    products = np.empty((len(classes) if len(giants) else 0, len(model.start), len(model.start)))
    if len(giants):
        products[giants] = _products(classes[giants], first[giants], model)[0]
    longer = _abreast(rows[~short])
    for k in range(1, len(longer)):
        at = start_row[~short][longer[k]] + k
        moved = np.einsum("ds,dst->dt", before[at - 1], products[at - 1])
        before[at] = moved / moved.sum(axis=1, keepdims=True)
    for k in range(len(longer) - 1, 0, -1):
        at = start_row[~short][longer[k]] + k
        fit = np.einsum("dst,dt->ds", products[at], after[at])
        after[at - 1] = fit / fit.max(axis=1, keepdims=True)
    return before, after


def expected_counts(classes: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions of whole documents; ``first`` marks the stretches that begin one."""
    around = _surroundings(classes, first, model)
    totals = [np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits)]
    for a in range(0, len(classes), STRETCHES_AT_ONCE):
        part = slice(a, a + STRETCHES_AT_ONCE)
        for total, more in zip(totals, _stretch_counts(classes[part], first[part], *[x[part] for x in around], model), strict=True):
            total += more
    return tuple(totals)


def _stretch_counts(
    classes: np.ndarray, first: np.ndarray, before: np.ndarray, after: np.ndarray, model: Model
) -> tuple[np.ndarray, ...]:
    n, states = len(classes), len(model.start)
    seen = _emissions(model)[classes.T]
    ahead, behind = np.empty((STRETCH, n, states)), np.empty((STRETCH, n, states))
    scale = np.empty((STRETCH, n, 1))
    state = np.where(first[:, None], model.start, before @ model.moves)
    for t in range(STRETCH):
        state = (state if t == 0 else state @ model.moves) * seen[t]
        scale[t] = state.sum(axis=1, keepdims=True)
        ahead[t] = state = state / scale[t]
    moves = np.zeros((states, states))
    behind[-1] = after / (ahead[-1] * after).sum(axis=1, keepdims=True)
    for t in range(STRETCH - 1, 0, -1):
        later = behind[t] * seen[t] / scale[t]
        real = classes[:, t] != FILLER
        moves += ahead[t - 1][real].T @ later[real]
        behind[t - 1] = later @ model.moves.T
    # From the last word of the stretch before to the first of this one.
    moves += before[~first].T @ (behind[0] * seen[0] / scale[0])[~first]
    weights = ahead * behind
    flat = classes.T.ravel()
    emits = [np.bincount(flat, weights[:, :, s].ravel(), CLASSES + 1)[:CLASSES] for s in range(states)]
    return weights[0][first].sum(axis=0), moves * model.moves, np.array(emits)


def _expected_batches(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits)]
        for batch in batches:
            classes, rows = _stretches(batch)
            first = np.zeros(len(classes), bool)
            first[np.cumsum(rows) - rows] = True
            for total, more in zip(totals, expected_counts(classes, first, model), strict=True):
                total += more
        flat = np.concatenate([total.ravel() for total in totals])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat), dtype=np.int32), "expected": flat})

    return run


def baum_welch(sequences: DataFrame, model: Model) -> Model:
    """One pass: expected counts of all partitions, added up, make the next model."""
    found = sequences.select("classes").mapInArrow(_expected_batches(model), "place int, expected double")
    rows = found.groupBy("place").agg(F.sum("expected").alias("expected")).toArrow()
    states = len(model.start)
    flat = np.zeros(states + states * states + states * CLASSES)
    flat[rows["place"].to_numpy()] = rows["expected"].to_numpy()
    start, moves, emits = np.split(flat, [states, states + states * states])
    moves, emits = moves.reshape(states, states) + 1.0, emits.reshape(states, CLASSES)
    overall = emits.sum(axis=0) + 1.0
    share = emits.sum(axis=1) + 1.0
    emits = emits + PRIOR * overall / overall.sum()
    start = start + 1.0
    return Model(
        start / start.sum(),
        share / share.sum(),
        moves / moves.sum(axis=1, keepdims=True),
        emits / emits.sum(axis=1, keepdims=True),
    )


def train(sequences: DataFrame) -> Model:
    """Learn from all training documents in every pass."""
    rng = np.random.default_rng(5)
    emits = rng.uniform(0.5, 1.5, (STATES, CLASSES))
    even = np.full(STATES, 1 / STATES)
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Model(even, even, moves, emits / emits.sum(axis=1, keepdims=True))
    for _ in range(PASSES):
        model = baum_welch(sequences, model)
    return model


def log_likelihoods(classes: np.ndarray, rows: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 likelihood of each document, by the scaled forward recursion."""
    start_row = np.cumsum(rows) - rows
    out, state = np.zeros(len(rows)), np.tile(model.start, (len(rows), 1))
    short = np.flatnonzero(rows <= STRETCHES_IN_TURN)
    for k, active in enumerate(_abreast(rows[short])):
        at = short[active]
        state[at], logs = _step(classes[start_row[at] + k], state[at], k == 0, model)
        out[at] += logs

    long = np.flatnonzero(rows > STRETCHES_IN_TURN)
    giants = _stretches_of(start_row[long], rows[long])
    products, logs = _products(classes[giants], np.isin(giants, start_row[long]), model)
    begins = np.cumsum(rows[long]) - rows[long]
    if len(long):
        out[long] = np.add.reduceat(logs, begins)
    for k, active in enumerate(_abreast(rows[long])):
        at = long[active]
        moved = np.einsum("ds,dst->dt", state[at], products[begins[active] + k])
        size = moved.sum(axis=1, keepdims=True)
        state[at] = moved / size
        out[at] += np.log10(size[:, 0])
    return out


def _score_batches(model: Model, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = log_likelihoods(*_stretches(batch), model) + batch.column("inside").to_numpy()
            kept = ["doc_id", "held_out", "n_tokens", "n_known"]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in kept],
                    pa.array(np.full(batch.num_rows, tokens)),
                    batch.column("base_score"),
                    pa.array(score),
                ],
                [*kept, "train_tokens", "base_score", "score"],
            )

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from rows of ``docs`` (doc_id, text, held_out) that are not held out, and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10 by word
    frequencies alone) and ``score`` (log10 by the model). Words have A to Z in lower case, and an end token
    closes each document; a null or empty text has only that. Repeated rows count and are scored each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    layout = (
        f"block long, doc_ids array<{kind}>, held_out array<boolean>, ends array<long>, codes binary, "
        "words array<long>, tails array<int>, counts array<long>"
    )
    blocks = materialize(docs.select("doc_id", "text", "held_out").mapInArrow(_block_batches, layout), "blocks")
    counts, total = _count_words(blocks)
    places = blocks.select("block", F.posexplode("words").alias("place", "word")).join(counts, "word")
    found = places.groupBy("block").agg(F.collect_list(F.struct("place", "count", "class")).alias("found"))
    # Only word codes and endings travel with the documents; the words themselves stay behind.
    kept = [c for c in blocks.columns if c not in ("words", "counts")]
    known = blocks.select(*kept).join(found, "block", "left").select(
        *kept,
        F.coalesce("found.place", F.array().cast("array<int>")).alias("places"),
        F.coalesce("found.count", F.array().cast("array<long>")).alias("found"),
        F.coalesce("found.class", F.array().cast("array<short>")).alias("classes"),
    )
    layout = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, inside double, classes binary"
    sequences = materialize(known.mapInArrow(_sequence_batches(total), layout), "sequences")
    model = train(sequences.where("not held_out"))
    layout = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return sequences.mapInArrow(_score_batches(model, total.tokens), layout)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out")
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", held_out))
