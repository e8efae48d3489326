"""Token files: a corpus as token ids in compressed wavelet matrices.

Documents are range-partitioned by id, so files follow document order. A file
holds one row per shard of a few million tokens: the matrix's bit planes, and
the ids and lengths of its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import keyed_texts, shuffle_partitions, table, text_chunks
from recordflow.llm.vocabulary import bpe_encoder, vocabulary_path
from recordflow.llm.wavelet import WaveletMatrix
from recordflow.session import work_folder

SHARDS = "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, shard_tokens: int = 4_000_000) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to ``folder``, each
    document followed by ``end_id``. A null text is empty; null ids come first."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe_encoder(vocabulary, capacity=1_500_000)
        end = np.array([end_id], np.uint32)
        number = TaskContext.get().partitionId() << 32
        ids, doc_ids, lengths, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            row = {"shard": number, "n_tokens": size, "doc_ids": doc_ids, "lengths": lengths, "planes": [p.tobytes() for p in matrix.planes]}
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

        for chunk in text_chunks(batches):
            for doc_id, tokens in zip(chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"].to_pylist()), strict=True):
                ids += [tokens, end]
                doc_ids.append(doc_id)
                lengths.append(len(tokens) + 1)
                size += len(tokens) + 1
                if size >= shard_tokens:
                    yield shard()
                    number += 1
                    ids, doc_ids, lengths, size = [], [], [], 0
        if doc_ids:
            yield shard()

    ordered = (
        keyed_texts(docs)
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, SHARDS).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, decoded from the
    files: ``start`` counts the ids of all documents before it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"]).tokens().astype("<u4", copy=False)
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(ids[s : s + n]) for s, n in zip(starts, lengths, strict=True)]
                columns = [pa.array(np.full(len(starts), row["shard"])), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARDS).parquet(folder)
    documents = shards.mapInArrow(decode, "shard bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per shard of millions of tokens, so the running sum is small.
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    offsets = shards.select("shard", before.alias("before"))
    return documents.join(offsets, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back."""
    folder = work_folder(spark, "token-files")
    write_token_files(table(spark, root, "documents"), folder, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder)
