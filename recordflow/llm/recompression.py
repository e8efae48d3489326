"""Remove passages of words that an earlier document already holds.

Words are compressed in rounds, in every document alike: two equal neighbours
get one new name, and so do pairs of a name from one half of all names followed
by one from the other. A name is the hash of what it stands for, so all tasks
give equal names to equal passages. Inside a repeated passage the names are the
same everywhere; only the ones at its edges depend on what surrounds it. Names
shared between documents therefore reveal repeats (see ``repeats``), and hashes
of the words themselves verify them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.hashing import Powers, Spans, mix, word_bounds
from recordflow.llm.repeats import Units, drop_repeats, leftmost_minimum
from recordflow.llm.tables import table

#: Most words under one name after each round: one of equal neighbours, two of pairs.
ROUNDS = (2, 2, 4)
#: Whether a name begins at a word depends on this many words on either side.
REACH = 4


def compress(units: Units) -> tuple[np.ndarray, np.ndarray]:
    """Names after all rounds, and the position at which each begins."""
    names, at = units.values, np.arange(len(units.values))
    size = np.ones(len(names), np.int64)
    text = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))
    for number, most in enumerate(ROUNDS):
        left, right = names[:-1], names[1:]
        inside = (text[at[1:]] == text[at[:-1]]) & (size[1:] + size[:-1] <= most)
        if number == 0:
            # Where a longer run of equal names splits depends on its far end, so those stay.
            same = np.concatenate([[False], inside & (left == right), [False]])
            joins = same[1:-1] & ~same[:-2] & ~same[2:]
        else:
            side = (names >> np.uint64(number)) & np.uint64(1) == 1
            joins = inside & ~side[:-1] & side[1:]
        first = np.flatnonzero(joins)
        names, size = names.copy(), size.copy()
        names[first] = mix(names[first] * np.uint64(0x9E3779B97F4A7C15) + names[first + 1])
        size[first] += size[first + 1]
        stay = np.ones(len(names), bool)
        stay[first + 1] = False
        names, at, size = names[stay], at[stay], size[stay]
    return names, at


def word_units(data: np.ndarray, bounds: np.ndarray, powers: Powers) -> Units:
    starts, ends, first = word_bounds(data, bounds)
    return Units(Spans(data.astype(np.uint64) + np.uint64(1), powers)(starts, ends), first)


def earlier_first(batches: list[np.ndarray], name: str) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key also occurs earlier, by document and position, and the
    earliest entry of each key. Repeated rows count once."""
    runs = np.concatenate(batches)
    order = np.lexsort([runs["start"], runs["version"], runs["doc_id"], runs[name]])
    ordered = runs[order]
    new = np.concatenate([[True], ordered[name][1:] != ordered[name][:-1]])[: len(runs)]
    head = ordered[np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))] if len(runs) else ordered
    later = np.any([ordered[c] != head[c] for c in ("doc_id", "version", "start")], axis=0)
    repeated, example = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
    repeated[order[later]] = True
    example[order[new]] = True
    return repeated, example


def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: texts without the words of any
    passage of ``length`` words that also starts earlier, in a document with a
    smaller id or before it in the same one; the rest is joined by spaces.

    Null texts are empty; rows repeated in full count as one document; rows
    without a doc_id are kept whole and not compared.
    """
    if length < 2 * REACH + 2 * ROUNDS[-1]:
        raise ValueError("passages must have at least 16 words")

    def choose(units: Units, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        names, at = compress(units)
        begins = np.full(len(units.values), np.iinfo(np.uint64).max, np.uint64)
        begins[at] = names
        # Only names that the passage itself determines, wherever it stands.
        inner = length - 2 * REACH - ROUNDS[-1] + 1
        windows = len(units.values) - length + 1
        position = REACH + leftmost_minimum(begins[REACH : REACH + windows + inner - 1], inner)
        return position, mix(begins[position] ^ spans(position - REACH, position + ROUNDS[-1] + REACH))

    def keep(doc_ids: pa.Array, texts: pa.Array, first: list[np.ndarray], last: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for text, starts, ends in zip(texts.cast(pa.large_binary()).to_pylist(), first, last, strict=True):
            words = text.split()
            left = words
            if len(starts):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((len(words), len(words) - len(left), b" ".join(left)))
        columns = zip(*rows, strict=True)
        types = [pa.int64(), pa.int64(), pa.binary()]
        return pa.record_batch([doc_ids, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names=["doc_id", "n_words", "n_removed", "kept"])

    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    return drop_repeats(docs, length, word_units, choose, earlier_first, keep, schema)


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words seen before."""
    kept = drop_repeated_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
