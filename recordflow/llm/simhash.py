"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles
that differ in few bits, found exactly with distributed vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import keyed_texts, staged, table, text_chunks
from recordflow.llm.vantage import build, link, route
from recordflow.operators.components import component_roots


def shingle_hashes(text: bytes, words: int, seed: int) -> list[int]:
    """XXH64 of each shingle of lower-case words, joined by spaces; a shorter
    text is one shingle, an empty one has none."""
    parts = text.lower().split()
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]) if parts else ends
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist(), strict=False)]


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, version, print)``: a bit is 1 if it is set in over half of the hashes
    of ``docs(doc_id, text)``. Texts without words get 0."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=2 << 20):
            prints = np.zeros(chunk.num_rows, np.uint64)
            for row, text in enumerate(chunk["text"].cast(pa.large_binary()).to_pylist()):
                hashes = np.array(shingle_hashes(text, words, seed), ">u8")
                if len(hashes):
                    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
                    set_bits = np.add.reduce(bits, axis=0, dtype=np.int64)
                    prints[row] = int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")
            yield pa.record_batch([chunk["doc_id"], chunk["version"], pa.array(prints.view(np.int64))], names=["doc_id", "version", "print"])

    return keyed_texts(docs).mapInArrow(sign, "doc_id bigint, version bigint, print bigint")


def near_links(prints: DataFrame, near: int, shard_size: int = 20_000) -> DataFrame:
    """``(a, b)``: links that connect all of the distinct ``prints(print)``
    within ``near`` bits of each other, directly or through others.

    A bounded sample, eight per shard and 20,000 at least, places the vantage
    points of the upper tree. Its leaves are the shards. Prints near a border
    visit the shard beyond it.
    """
    shards = -(-prints.count() // shard_size)
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(max(20_000, 8 * shards)).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    tree, _ = build(sample, max(0, (shards - 1).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for shard, home, guests in route(tree, values, near):
                packed = [pa.array([x], t) for x, t in ((shard, pa.int32()), (home.tobytes(), pa.binary()), (guests.tobytes(), pa.binary()))]
                yield pa.record_batch(packed, names=["shard", "home", "guests"])

    def meet(group: pa.Table) -> pa.Table:
        home, guests = (np.frombuffer(b"".join(group[c].to_pylist()), np.uint64) for c in ("home", "guests"))
        a, b = link(home, guests, near)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.mapInArrow(deal, "shard int, home binary, guests binary").groupBy("shard").applyInArrow(meet, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, near: int = 2, seed: int = 42) -> DataFrame:
    """``(doc_id, version, fingerprint, component_id, component_version)`` for
    every row of ``docs(doc_id, text)``: its SimHash in hex, and the row with
    the smallest doc_id that it is linked to by fingerprints at most ``near``
    bits apart, itself included; rows without an id come last. Null and empty
    texts share the fingerprint zero."""
    signed = staged(fingerprints(docs, words, seed), "fingerprints")
    # Copies share a fingerprint and meet as one.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version")
    first = staged(signed.groupBy("print").agg(F.min(row).alias("row")), "distinct-fingerprints")
    groups = component_roots(staged(near_links(first.select("print"), near), "links")).withColumnRenamed("id", "print")
    labelled = first.join(groups, "print", "left").withColumn("label", F.coalesce("component", "print"))
    smallest = labelled.groupBy("label").agg(F.min("row").alias("first"))
    classes = labelled.join(smallest, "label").select("print", F.col("first.doc_id").alias("component_id"), F.col("first.version").alias("component_version"))
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return signed.join(classes, "print").select("doc_id", "version", fingerprint, "component_id", "component_version")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_duplicates(table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")
