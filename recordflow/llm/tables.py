"""Helpers shared by the corpus operators: reading tables, staging
intermediate results in the shared folder, and cutting Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import work_folder

#: ASCII white space, the separators between words: space, \t, \n, \v, \f, \r.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work area and read it
    back: later steps neither recompute it nor depend on one executor."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, text)`` with null texts as empty ones. ``version``
    tells apart rows that share a doc_id but not their text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition for tables keyed by ``keyed_texts``; null ids match."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["version"] == right["version"])


def keep_rows(docs: DataFrame, chosen: DataFrame, *extra: str) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, version)`` is in ``chosen``, with
    its columns ``extra``; repeated rows are all kept."""
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    names = F.col("doc_id").alias("_id"), F.col("version").alias("_version")
    keys = chosen.select(*names, *extra).dropDuplicates(["_id", "_version"])
    found = docs["doc_id"].eqNullSafe(keys["_id"]) & (version == keys["_version"])
    return docs.drop(*extra).join(keys, found).drop("_id", "_version")


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``limit``
    bytes together (a longer text is a run of its own), to bound memory."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)
