"""Find long passages that repeat anywhere in a corpus, exactly.

Comparing every window of a corpus with every other one would shuffle far more
than the corpus itself. Instead, each window picks an anchor inside it by its
content alone, so equal windows pick equal anchors. Neighbouring windows
mostly share one and form a run.

1. Runs meet by anchor. A run whose anchor is unique holds no repeat. A run
   equal to another one repeats as a whole.
2. Only where runs with one anchor differ, at the edges of copied passages,
   are windows compared one by one.
3. The findings return to their documents, which drop what is covered.

Each task settles repeats among its own documents first and sends one example
on, so a passage that a third of all documents share stays small. Entries
travel as compressed arrays, many per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.hashing import Powers, Spans, mix, text_bytes
from recordflow.llm.tables import keyed_texts, shuffle_partitions, staged, text_chunks

#: ``length`` windows from unit ``start`` of a document on. ``content`` is their
#: common text's hash, ``anchor`` that of their anchor.
RUN = np.dtype([("content", "<u8"), ("anchor", "<u8"), ("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("length", "<i4"), ("state", "u1")])
#: States: to be compared; known to repeat; both; windows to be compared singly.
OPEN, REPEATED, TEST = 1, 2, 4


class Units(NamedTuple):
    """How a text splits into units, and where the texts of a chunk begin."""

    values: np.ndarray
    bounds: np.ndarray


#: From a chunk's bytes and text bounds to its units.
Split = Callable[[np.ndarray, np.ndarray, Powers], Units]
#: From units and their spans to the anchor's position and hash per window.
Choose = Callable[[Units, Spans], tuple[np.ndarray, np.ndarray]]
#: From runs, in batches, and the name of a hash, to which of them repeat, and one example of each.
Resolve = Callable[[list[np.ndarray], str], tuple[np.ndarray, np.ndarray]]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def leftmost_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbours, the first if tied."""
    low = np.uint64((1 << 26) - 1)
    if len(hashes) > int(low):  # one very long text
        half = len(hashes) // 2
        return np.concatenate([leftmost_minimum(hashes[: half + width - 1], width), half + leftmost_minimum(hashes[half:], width)])
    return (sliding_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), width) & low).astype(np.int64)


def find_runs(units: Units, spans: Spans, window: int, choose: Choose) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's runs, and the text each belongs to."""
    n = len(units.values) - window + 1
    if n <= 0:
        return np.zeros(0, RUN), np.zeros(0, np.int64)
    position, anchor = choose(units, spans)
    text = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))[:n]
    first = np.flatnonzero(np.concatenate([[True], (position[1:] != position[:-1]) | (text[1:] != text[:-1])]))
    stop = np.minimum(np.append(first[1:], n), units.bounds[text[first] + 1] - window + 1)
    whole = stop > first  # windows that cross the end of a text are none
    first, stop = first[whole], stop[whole]
    runs = np.zeros(len(first), RUN)
    runs["content"] = spans(first, stop - 1 + window)
    runs["anchor"] = anchor[first]
    runs["start"] = first - units.bounds[text[first]]
    runs["length"] = stop - first
    return runs, text[first]


def pack(runs: np.ndarray) -> bytes:
    """Bytes of equal rank next to each other compress well."""
    columns = np.ascontiguousarray(runs.view(np.uint8).reshape(len(runs), RUN.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(columns)


def unpack(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(RUN.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(RUN).ravel()


def dealt(runs: np.ndarray, to: np.ndarray, name: str) -> Iterator[pa.RecordBatch]:
    """One row of packed runs per receiver."""
    order = np.argsort(to, kind="stable")
    runs, to = runs[order], to[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(to)) + 1, [len(to)]])
    rows = [(int(to[a]), pack(runs[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
    if rows:
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=[name, "runs"])


def row_hash(doc_id: np.ndarray, number: np.ndarray) -> np.ndarray:
    return mix(doc_id.astype(np.uint64) * np.uint64(3) + number.astype(np.uint64))


def receiver(runs: np.ndarray, name: str, buckets: int) -> np.ndarray:
    """Runs to be compared meet by hash; settled ones only pass, so they spread."""
    to = np.where(runs["state"] & OPEN > 0, runs[name], row_hash(runs["doc_id"], runs["start"]))
    return (to % np.uint64(buckets)).astype(np.int64)


def ahead(runs: np.ndarray, resolve: Resolve) -> np.ndarray:
    """Settle repeats within a task; only one example of each stays open."""
    repeated, example = resolve([runs], "content")
    runs["state"] = example * OPEN + repeated * REPEATED
    return runs


def drop_repeats(docs: DataFrame, window: int, split: Split, choose: Choose, resolve: Resolve, keep: Callable, schema: str) -> DataFrame:
    """Rows that ``keep`` makes of ``docs(doc_id, text)`` and the repeats found.

    ``keep(doc_ids, texts, first, last)`` gets the doc_ids and the texts of a
    group of documents as Arrow arrays, and per document the array bounds of
    its covered spans; it returns a record batch. Null texts are empty. Rows
    without a doc_id come back as they are.
    """
    spark = docs.sparkSession
    buckets = shuffle_partitions(spark)
    groups = 2 * buckets
    texts = keyed_texts(docs)
    by_run = "bucket int, runs binary"
    by_document = "part int, runs binary"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for chunk in text_chunks(batches):
            units = split(*text_bytes(chunk["text"]), powers)
            runs, text = find_runs(units, Spans(units.values, powers), window, choose)
            runs["doc_id"] = chunk["doc_id"].to_numpy()[text]
            runs["version"] = chunk["version"].to_numpy()[text]
            runs = ahead(runs, resolve)
            yield from dealt(runs, receiver(runs, "anchor", buckets), "bucket")

    def compare(table: pa.Table) -> pa.Table:
        batches = [unpack(r) for r in table["runs"].to_pylist()]
        runs = np.concatenate(batches)
        open_ones = np.flatnonzero(runs["state"] & OPEN)
        waiting = [b[b["state"] & OPEN > 0] for b in batches]
        repeated, example = resolve(waiting, "content")
        runs["state"][open_ones[repeated]] |= REPEATED
        if runs["anchor"].any():  # else these are single windows
            # Different runs around one anchor may still share some windows.
            at = open_ones[example]
            cuts = np.cumsum([len(w) for w in waiting])[:-1]
            samples = [w[e] for w, e in zip(waiting, np.split(example, cuts), strict=True)]
            _, several = shared(samples, "anchor")
            runs["state"][at[several]] |= TEST
        runs = runs[runs["state"] & (REPEATED | TEST) > 0]
        rows = list(dealt(runs, (runs["doc_id"] ^ runs["version"]) % groups, "part"))
        return pa.Table.from_batches(rows, pa.schema([("part", pa.int32()), ("runs", pa.binary())]))

    def inspect(part: pa.Table, found: pa.Table) -> pa.Table:
        powers, out = Powers(), []
        runs = joined(found)
        runs = runs[runs["state"] & TEST > 0]
        for chunk in text_chunks(part.combine_chunks().to_batches()) if len(runs) else []:
            units = split(*text_bytes(chunk["text"]), powers)
            which, text = matched(runs, chunk)
            lengths = which["length"].astype(np.int64)
            at = np.repeat(units.bounds[text] + which["start"] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            windows = np.repeat(which, lengths)
            windows["content"] = Spans(units.values, powers)(at, at + window)
            windows["start"] = at - np.repeat(units.bounds[text], lengths)
            windows["length"], windows["anchor"] = 1, 0
            already = windows["state"] & REPEATED
            windows = ahead(windows, resolve)
            windows["state"] |= already
            out += dealt(windows, receiver(windows, "content", buckets), "bucket")
        return pa.Table.from_batches(out, pa.schema([("bucket", pa.int32()), ("runs", pa.binary())]))

    def finish(part: pa.Table, found: pa.Table) -> pa.Table:
        runs, out = joined(found), []
        runs = runs[runs["state"] & REPEATED > 0]
        for chunk in text_chunks(part.combine_chunks().to_batches()):
            which, text = matched(runs, chunk)
            order = np.lexsort([which["start"], text])
            which, text = which[order], text[order]
            first = which["start"].astype(np.int64)
            last = first + which["length"] - 1 + window
            cuts = np.searchsorted(text, np.arange(chunk.num_rows + 1))
            out.append(keep(chunk["doc_id"], chunk["text"], [first[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], [last[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
        return pa.Table.from_batches(out)

    runs = texts.filter(F.col("doc_id").isNotNull()).mapInArrow(gather, by_run)
    found = staged(runs.groupBy("bucket").applyInArrow(compare, by_document), "repeated-runs")
    # Both steps below need the texts in the same groups, so Spark shuffles them once.
    place = F.coalesce("doc_id", F.lit(0)).cast("long").bitwiseXOR(F.col("version"))
    parts = texts.withColumn("part", F.pmod(place, F.lit(groups)).cast("int"))
    edges = parts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(inspect, by_run)
    more = edges.groupBy("bucket").applyInArrow(compare, by_document)
    return parts.groupBy("part").cogroup(found.unionByName(more).groupBy("part")).applyInArrow(finish, schema)


def joined(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, RUN), *[unpack(r) for r in table["runs"].to_pylist()]])


def matched(runs: np.ndarray, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each row of ``chunk``, and the rows' numbers. Repeated rows
    each get their runs."""
    known = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    rows = row_hash(chunk["doc_id"].fill_null(0).to_numpy(), chunk["version"].to_numpy())
    order = np.argsort(keys := row_hash(runs["doc_id"], runs["version"]), kind="stable")
    low, high = np.searchsorted(keys[order], rows, "left"), np.searchsorted(keys[order], rows, "right")
    counts = np.where(known, high - low, 0)
    at = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return runs[order[at]], np.repeat(np.arange(len(rows)), counts)


def shared(batches: list[np.ndarray], name: str) -> tuple[np.ndarray, np.ndarray]:
    """``(example, several)``: the first entry of each hash; all entries of
    hashes that occur more than once."""
    keys = np.concatenate([b[name] for b in batches])
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    example = np.zeros(len(keys), bool)
    example[first] = True
    return example, counts[inverse] > 1
