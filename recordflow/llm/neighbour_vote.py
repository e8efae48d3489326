"""Text quality by nearest neighbours in a latent-semantic space.

Labelled texts become short vectors: counts of hashed terms, projected onto the
main directions of their own term matrix. Each document is compared with all of
them by exact cosine products, and its closest neighbours vote on its label,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.hashing import Powers, Spans, text_bytes, word_bounds
from recordflow.llm.tables import keyed_texts, staged, table, text_chunks

#: Hashed terms: byte trigrams, and one for words equal to the one before.
TRIGRAMS = 2047
TERMS = TRIGRAMS + 1


class Model(NamedTuple):
    weights: np.ndarray  # of terms
    directions: np.ndarray  # terms x rank
    vectors: np.ndarray  # labelled texts x rank, of length one
    labels: np.ndarray
    neighbours: int


def term_counts(column: pa.Array, powers: Powers) -> np.ndarray:
    """Dampened term counts of each text, of length one if it has any."""
    data, bounds = text_bytes(column)
    counts = np.zeros((len(bounds) - 1, TERMS))
    if len(data) > 2:
        wide = data.astype(np.uint32)
        terms = ((wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(7)) % np.uint32(TRIGRAMS)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = text[:-2] == text[2:]
        counts += np.bincount(text[:-2][whole] * TERMS + terms[whole], minlength=counts.size).reshape(counts.shape)
        starts, ends, first = word_bounds(data, bounds)
        words = Spans(data.astype(np.uint64) + np.uint64(1), powers)(starts, ends)
        again = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
        again[first[:-1][first[:-1] < len(words)]] = False
        counts[:, -1] = np.bincount(text[starts[again]], minlength=len(counts)) * 3.0  # a repeat replaces about three trigrams
    counts = np.log1p(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)


def labelled_sample(docs: DataFrame, labels: DataFrame, examples: int) -> DataFrame:
    """``(text, label)`` of at most ``examples`` rows per label, the ones whose
    text hashes lowest. Rows without text or label are left out, and copies of
    a text count once per label. Ids and hashes are shuffled, texts are not: the choice,
    which is bounded, is sent to them."""
    texts = keyed_texts(docs).filter(F.length("text") > 0)
    known = labels.filter(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    keys = texts.select("doc_id", "version").join(known, "doc_id").groupBy("version", "label").agg(F.min("doc_id").alias("doc_id"))
    keys = keys.select("doc_id", "version", "label")
    lowest = [keys.filter(F.col("label") == v).orderBy("version", "doc_id").limit(examples) for v in (0, 1)]
    chosen = staged(lowest[0].union(lowest[1]), "labelled-sample")
    return texts.join(F.broadcast(chosen), ["doc_id", "version"]).dropDuplicates(["doc_id", "version", "label"]).select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, examples: int = 2000, rank: int = 48, neighbours: int = 15) -> Model:
    """Fit on ``docs(doc_id, text)`` and their ``labels(doc_id, label)``, on at
    most ``examples`` texts per label."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for chunk in text_chunks(batches, limit=1 << 20):
            rows = term_counts(chunk["text"], powers).astype("<f4")
            yield pa.record_batch([chunk["label"], pa.array([r.tobytes() for r in rows], pa.binary())], names=["label", "terms"])

    sample = labelled_sample(docs, labels, examples).mapInArrow(measure, "label int, terms binary").toPandas()
    if sample.empty:
        return Model(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0), neighbours)
    terms = np.frombuffer(b"".join(sample["terms"]), "<f4").reshape(len(sample), TERMS).astype(np.float64)
    weights = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
    weighted = terms * weights
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    directions = directions[:, ::-1][:, :rank]
    return Model(weights, directions, unit(weighted @ directions), sample["label"].to_numpy(np.float64), neighbours)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def vote(model: Model, terms: np.ndarray) -> np.ndarray:
    """Share of label 1 among the closest labelled texts, by similarity. Without
    any similar text, one half."""
    if not len(model.vectors):
        return np.full(len(terms), 0.5)
    scores = np.empty(len(terms))
    vectors = unit((terms * model.weights) @ model.directions).astype(np.float32)
    known = model.vectors.T.astype(np.float32)
    k = min(model.neighbours, known.shape[1])
    for start in range(0, len(terms), 256):
        cosines = vectors[start : start + 256] @ known
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 4
        total = weight.sum(axis=1)
        share = (weight * model.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
        scores[start : start + 256] = np.where(total > 1e-9, np.clip(share, 0, 1), 0.5)
    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 to 1, to ``docs(doc_id, text)``. Texts that are
    null, or too short for a single term, get one half."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for chunk in text_chunks(batches, limit=1 << 20):
            scores = vote(model, term_counts(chunk["text"], powers))
            yield pa.record_batch([chunk["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(judge, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score every document. A quarter of the ids is held out: their labels are
    never learnt from, so they show how good the scores are."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
