"""Pack documents into token sequences of a fixed length, wasting little.

Each task packs its share best-fit: the longest piece first, each into the
fullest sequence that still has room. No two sequences of a task then fit
together, so at most one of them is half empty or more. Only these few can still
join others. They become items themselves and move up a merge tree, where fewer
and fewer tasks pack them together, along with as many sequences of each size as
they could fill. All others are done at once, so no task of the tree grows with
the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import shuffle_partitions, staged, table, text_chunks
from recordflow.llm.vocabulary import bpe_encoder, vocabulary_path

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Pieces travel as packed rows of five integers inside the item that holds them.
MEMBER = np.dtype([("doc_id", "<i8"), ("known", "?"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i8"), ("ids_crc32", "<i8")])


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, length: int) -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into pieces of ``length``
    ids; only the last piece may be shorter. A null text is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe_encoder(vocabulary)
        for chunk in text_chunks(batches):
            rows = []
            for doc_id, tokens in zip(chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"].to_pylist()), strict=True):
                ids = np.append(tokens, np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items best-fit in decreasing order; returns the items of each bin."""
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}  # bins by the room they have left
    sizes: list[int] = []  # the keys of room, ascending
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        at = bisect_left(sizes, need)
        if at < len(sizes):
            left = sizes[at]
            number = room[left].pop()
            if not room[left]:
                del room[left], sizes[at]
            left -= need
        else:
            number, left = len(bins), capacity - need
            bins.append([])
        bins[number].append(item)
        if left:
            if left not in room:
                room[left] = []
                insort(sizes, left)
            room[left].append(number)
    return bins


def pack(pieces: DataFrame, capacity: int, slack: int = 0, fan_in: int = 8, items_per_task: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` of at most ``capacity``.

    A sequence with at most ``slack`` unused places is done at once; others are
    packed again one level up, ``fan_in`` tasks' worth in one. There a task's
    sequences meet at most one half-empty sequence of each other task, so more
    of one size than it meets on all levels need not move up.
    """
    spark = pieces.sparkSession
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    item = "level int, task int, number int, size bigint, members binary, open boolean"
    tasks = max(1, shuffle_partitions(spark), -(-pieces.count() // items_per_task))
    levels, above = 0, tasks
    while above > 1:
        levels, above = levels + 1, -(-above // fan_in)
    spare = (fan_in - 1) * levels

    def rows(level: int, task: int, packed: list[tuple[int, bytes]]) -> pa.Table:
        moving, seen = [], Counter()
        for size, _ in packed:
            seen[size] += 1
            moving.append(size < capacity - slack and seen[size] <= spare)
        columns = [[level] * len(packed), [task] * len(packed), list(range(len(packed))), [s for s, _ in packed], [m for _, m in packed], moving]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.bool_()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["level", "task", "number", "size", "members", "open"])

    def pack_pieces(group: pa.Table) -> pa.Table:
        members = np.zeros(group.num_rows, MEMBER)
        members["known"] = group["doc_id"].is_valid().to_numpy()
        for name in names:
            members[name] = group[name].fill_null(0).to_numpy()
        members = members[np.lexsort([members["piece"], members["doc_id"]])]
        return rows(0, group["task"][0].as_py(), [(int(members["length"][b].sum()), members[b].tobytes()) for b in best_fit(members["length"], capacity)])

    def pack_items(group: pa.Table) -> pa.Table:
        group = group.sort_by([("task", "ascending"), ("number", "ascending")])
        sizes, members = group["size"].to_numpy(), group["members"].to_pylist()
        packed = [(int(sizes[b].sum()), b"".join(members[i] for i in b)) for b in best_fit(sizes, capacity)]
        return rows(group["level"][0].as_py() + 1, group["parent"][0].as_py(), packed)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["sequence_id"].to_pylist(), batch["members"].to_pylist(), strict=True):
                m = np.frombuffer(packed, MEMBER)
                ids = pa.array(m["doc_id"].copy(), mask=~m["known"])
                rest = [pa.array(m[n].copy()) for n in names[1:]]
                places = [pa.array(np.full(len(m), number)), pa.array(np.cumsum(m["length"]) - m["length"])]
                yield pa.record_batch([ids, *rest, *places], names=[*names, "sequence_id", "offset"])

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "start"), F.lit(tasks)).cast("int"))
    items = staged(dealt.groupBy("task").applyInArrow(pack_pieces, item), "packed")
    done = []
    while tasks > 1:
        done.append(items.filter("not open"))
        tasks = -(-tasks // fan_in)
        left = items.filter("open").withColumn("parent", (F.col("task") % tasks).cast("int"))
        items = staged(left.groupBy("parent").applyInArrow(pack_items, item), "packed")
    sequences = items
    for part in done:
        sequences = sequences.unionByName(part)
    number = F.shiftleft(F.col("level").cast("long"), 56) + F.shiftleft(F.col("task").cast("long"), 28) + F.col("number")
    return sequences.select(number.alias("sequence_id"), "members").mapInArrow(unpack, f"{PIECES}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, length: int = 2048) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack the pieces into sequences of at
    most ``length`` ids. Repeated rows are packed as often as they occur."""
    return pack(staged(token_pieces(docs, vocabulary, end_id, length), "pieces"), length)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` in sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"))
