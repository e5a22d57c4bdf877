"""Language of a text by the nearest centroid.

Texts become TF-IDF vectors of hashed letter n-grams. Each language has a few
centroids, found by k-means among its training texts, because one language may be
written in several manners. A text gets the language of the centroid with the
largest cosine. If even that one is further away than nearly all training texts
of this language and of like length were, the text is rejected as none of the
known languages.

Training takes a bounded sample; every text is then judged by itself in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from lookbook.llm.arrow import output_schema, sliced, with_columns
from lookbook.llm.shingles import utf8_bytes

UNKNOWN = "und"
# Expected number of training texts, shared evenly among the languages.
TRAINING_TEXTS = 6_000
FEATURES = 1 << 12
CENTROIDS = 3
KMEANS_ROUNDS = 10
# Short texts are further from every centroid. So a text is measured against training texts
# cut to the largest of these lengths, in characters, that it reaches.
LENGTHS = (8, 32, 128, 512, 2048)
# It is rejected when its cosine is below this share of the one that all but the lowest twentieth of them reach.
REJECT_SHARE, LOWEST = 0.55, 0.05
SLICE_BYTES = 1 << 19
# Each row of counts has FEATURES numbers, so few are made at a time.
ROWS_AT_ONCE = 256

# Letters in lower case; other ASCII characters count as one blank.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    # Least cosine for each centroid, by the number of LENGTHS that a text reaches.
    limits: np.ndarray


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed counts of 1 to 3 neighbouring bytes for each text."""
    raw, ends = utf8_bytes(texts)
    letters = _FOLD[raw]
    row = np.repeat(np.arange(len(ends)) * FEATURES, np.diff(ends, prepend=0))
    out = np.zeros(len(ends) * FEATURES, np.float32)
    code = letters
    for n in (1, 2, 3):
        if n > 1:
            code = code[:-1] * np.uint32(256) + letters[n - 1 :]
        inside = row[: len(code)] == row[n - 1 :]
        slot = (code * np.uint32(2654435761) + np.uint32(n << 20)) >> np.uint32(20)
        out += np.bincount((row[: len(code)] + slot)[inside], minlength=len(out))
    return out.reshape(-1, FEATURES)


def _to_vectors(logs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Turn the logarithms of counts into unit vectors, in place."""
    logs *= weights
    logs /= np.maximum(np.sqrt(np.einsum("ij,ij->i", logs, logs)), 1e-9)[:, None]
    return logs


def _cosines(texts: pa.Array, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Cosine of each text and each centroid."""
    out = np.zeros((len(texts), len(centroids)), np.float32)
    for a in range(0, len(texts), ROWS_AT_ONCE):
        logs = np.log1p(ngram_counts(texts.slice(a, ROWS_AT_ONCE)))
        out[a : a + ROWS_AT_ONCE] = _to_vectors(logs, weights) @ centroids.T
    return out


def _limits(texts: pa.Array, weights: np.ndarray, centroids: np.ndarray) -> list[float]:
    """Least cosines for texts of one language that reach none, one, two ... of LENGTHS."""
    out, sizes = [0.0], pc.utf8_length(texts)
    for length in LENGTHS:
        cut = pc.utf8_slice_codeunits(texts.filter(pc.greater_equal(sizes, length)), 0, length)
        nearest = _cosines(cut, weights, centroids).max(axis=1)
        out.append(REJECT_SHARE * float(np.quantile(nearest, LOWEST)) if len(cut) else out[-1])
    return out


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """Up to CENTROIDS centroids of unit vectors, by k-means on cosines from far-apart starts."""
    centers = vectors[:1]
    while len(centers) < min(CENTROIDS, len(vectors)):
        centers = np.vstack((centers, vectors[(vectors @ centers.T).max(axis=1).argmin()]))
    for _ in range(KMEANS_ROUNDS):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centers))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centers


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    languages, vectors, starts, seen = [], [], [], np.zeros(FEATURES)
    for part in sliced(batches, "text", SLICE_BYTES):
        languages.append(np.array(part.column("lang").to_pylist()))
        vectors.append(np.log1p(ngram_counts(part.column("text"))))
        seen += (vectors[-1] > 0).sum(axis=0)
        starts.append(pc.utf8_slice_codeunits(part.column("text"), 0, LENGTHS[-1]))
    if not languages:
        return
    parts = list(zip(languages, vectors, strict=True))
    languages = np.concatenate(languages)
    weights = np.log((1 + len(languages)) / (1 + seen)).astype(np.float32) + 1
    for part in vectors:
        _to_vectors(part, weights)
    names, centers = [], []
    for language in sorted(set(languages)):
        found = _clusters(np.concatenate([rows[of == language] for of, rows in parts]))
        names += [language] * len(found)
        centers.append(found)
    centers = np.concatenate(centers)
    texts = pa.concat_arrays(starts)
    limits = {x: _limits(texts.filter(pa.array(languages == x)), weights, centers) for x in set(names)}
    yield pa.RecordBatch.from_pydict(
        {
            "lang": names,
            "centroid": list(centers.astype(np.float32)),
            "weights": [weights] * len(names),
            "limits": [limits[name] for name in names],
        }
    )


def train(labelled: DataFrame) -> Model:
    """Learn from ``text`` and ``lang``; rows without a language or a letter are left out.

    About TRAINING_TEXTS different texts are drawn by their hash, so the same table gives the same
    model. Copies of a text count once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    different = usable.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = different.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    share = sizes.crossJoin(F.broadcast(sizes.agg(F.count(F.lit(1)).alias("languages"))))
    share = share.select("lang", (F.lit(float(TRAINING_TEXTS)) / (F.col("languages") * F.col("rows"))).alias("share"))
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # There is one share for each language.
    sample = usable.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("text", "lang").distinct()
    schema = "lang string, centroid array<float>, weights array<float>, limits array<double>"
    # The sample is bounded, so one task holds it.
    rows = sample.repartition(1).sortWithinPartitions("lang", "text").mapInArrow(_fit_batches, schema).collect()
    if not rows:
        return Model([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros((0, len(LENGTHS) + 1)))
    centroids = np.array([r.centroid for r in rows], np.float32)
    limits = np.array([r.limits for r in rows])
    return Model([r.lang for r in rows], centroids, np.array(rows[0].weights, np.float32), limits)


def _predict_batches(model: Model):
    languages = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text", SLICE_BYTES):
            n = part.num_rows
            nearest, score, limit = np.full(n, len(model.languages)), np.zeros(n), np.zeros(n)
            if model.languages:
                cosines = _cosines(part.column("text"), model.weights, model.centroids)
                nearest, score = cosines.argmax(axis=1), cosines.max(axis=1).astype(np.float64)
                sizes = pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
                limit = model.limits[nearest, np.searchsorted(LENGTHS, sizes, "right")]
            known = part.column("_letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            score = np.clip(np.where(known, score, 0.0), 0.0, 1.0)
            yield with_columns(
                part,
                "_letters",
                lang_pred=pc.take(languages, pa.array(np.where(known, nearest, len(model.languages)))),
                score=pa.array(score),
                rejected=pa.array(~known | (score < limit)),
            )

    return run


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row of ``docs``.

    Only ``text`` is looked at. Null texts and texts without a letter are ``und`` with
    score 0 and rejected. Equal texts get equal results, and input columns with the names
    of added ones are replaced.
    """
    source = docs.drop("lang_pred", "score", "rejected")
    source = source.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = output_schema(source, "_letters", lang_pred=StringType(), score=DoubleType(), rejected=BooleanType())
    return source.mapInArrow(_predict_batches(model), schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify(docs.drop("lang"), train(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
