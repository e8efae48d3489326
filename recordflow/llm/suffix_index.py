"""Remove long byte strings that occur more than once in a corpus.

The index is a family of suffix arrays. Of the suffixes of a text, one per run
of windows is listed (see ``repeats``). An array is sorted by the fingerprint
of each suffix's head, not by the alphabet: equal heads are neighbours in both
orders, which is all that matches of a fixed length need, and an entry takes 8
bytes instead of hundreds. Every batch of documents brings its own array. It is
merge-scanned against the arrays that are there, and arrays of equal size are
merged, so each entry is merged only as often as the index doubles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.hashing import Powers, Spans
from recordflow.llm.repeats import Units, drop_repeats, leftmost_minimum
from recordflow.llm.tables import table


class SuffixLevels:
    """Sorted arrays of distinct keys, each less than half as long as the one before."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add a batch. Returns which of its entries are the first of their
        key, and the numbers of all entries, old and new, now found to repeat."""
        numbers = self.size + np.arange(len(keys))
        self.size += len(keys)
        order = np.argsort(keys, kind="stable")
        ordered, found = keys[order], numbers[order]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)]
        twice = ~first
        repeated = [found[twice], found[:-1][twice[1:]]] if len(keys) else []
        for level_keys, level_numbers in self.levels:
            at = np.minimum(np.searchsorted(level_keys, ordered), len(level_keys) - 1)
            hit = level_keys[at] == ordered
            repeated += [found[hit], level_numbers[at[hit]]]
            first &= ~hit
        if first.any():
            self.levels.append((ordered[first], found[first]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            (a, a_numbers), (b, b_numbers) = self.levels[-2:]
            merged = np.concatenate([a, b])
            order_both = np.argsort(merged, kind="stable")
            self.levels[-2:] = [(merged[order_both], np.concatenate([a_numbers, b_numbers])[order_both])]
        new = np.zeros(len(keys), bool)
        new[order[first]] = True
        return new, np.concatenate([np.zeros(0, np.int64), *repeated])


def found_elsewhere(batches: list[np.ndarray], name: str) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key occurs more than once, and the first entry of each key."""
    index = SuffixLevels()
    added = [index.add(np.ascontiguousarray(b[name])) for b in batches]
    repeated = np.zeros(index.size, bool)
    for _, numbers in added:
        repeated[numbers] = True
    return repeated, np.concatenate([np.zeros(0, bool), *[new for new, _ in added]])


def byte_units(data: np.ndarray, bounds: np.ndarray, powers: Powers) -> Units:
    return Units(data.astype(np.uint64) + np.uint64(1), bounds)


def drop_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: texts as UTF-8 without
    the bytes of any ``length``-byte string that also starts elsewhere, in the
    same document or another. All copies go, judged on the input.

    Null texts are empty; repeated rows are copies of each other; rows without
    a doc_id are kept whole and not compared.
    """
    part = min(64, length // 3)

    def choose(units: Units, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        hashes = spans.every(part)
        position = leftmost_minimum(hashes, length - part + 1)
        return position, hashes[position]

    def keep(doc_ids: pa.Array, texts: pa.Array, first: list[np.ndarray], last: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for text, starts, ends in zip(texts.cast(pa.large_binary()).to_pylist(), first, last, strict=True):
            # The spans are sorted by start: a new one begins where no earlier one reaches.
            reach = np.maximum.accumulate(ends) if len(ends) else ends
            gap = np.flatnonzero(starts[1:] > reach[:-1]) + 1
            begins, stops = starts[np.append(0, gap)] if len(starts) else starts, np.append(reach[gap - 1], reach[-1:])
            kept = b"".join(text[a:b] for a, b in zip([0, *stops.tolist()], [*begins.tolist(), len(text)], strict=True))
            rows.append((len(text), len(text) - len(kept), len(begins), kept))
        columns = zip(*rows, strict=True)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.record_batch([doc_ids, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return drop_repeats(docs, length, byte_units, choose, found_elsewhere, keep, schema)


def unique_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat."""
    kept = drop_repeated_bytes(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
