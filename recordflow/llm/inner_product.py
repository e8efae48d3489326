"""Exact search for the largest inner products, in buckets of similar length.

Vectors are range-partitioned by length, so a block of neighbours has a longest
one, which bounds every product with it. The longest vectors are searched
first. They give each query a score that its result must reach, and with it a
threshold on the cosine in every other block. Above one, the block is skipped.
Where it is high, one coordinate rules out most vectors; where it is low, their
length does. What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import shuffle_partitions, staged, table

#: Cosines from which on a coordinate prunes better than the length.
STEEP = 0.3
#: Allowance for rounding when bounds are compared.
SLACK = 1e-6


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, vector, length)`` with components ``floor(scale * x)``.

    Vectors that are null, or hold a null or non-finite component, take no part.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2**52, F.floor(scaled).cast("double")).otherwise(scaled)  # doubles beyond are whole

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return vectors.filter(fine).select("vec_id", F.transform("embedding", whole).alias("vector")).withColumn("length", F.sqrt(squares))


def packed(rows: DataFrame, most: int) -> DataFrame:
    """Blocks of up to ``most`` neighbouring rows, numbered in their order.
    ``longest`` and ``least`` bound the lengths and the floors in a block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                vectors = part["vector"].to_pylist()
                matrix = np.zeros((len(vectors), max(1, *map(len, vectors))))
                for row, vector in enumerate(vectors):  # shorter vectors end in zeros
                    matrix[row, : len(vector)] = vector
                lengths, floors = part["length"].to_numpy(), part["floor"].to_numpy()
                reach = float(np.min(np.where(floors > 0, floors / np.maximum(lengths, 1e-300), 0)))
                arrays = [pa.array([x.tobytes()], pa.binary()) for x in (part["vec_id"].to_numpy(), floors, matrix)]
                yield pa.record_batch([pa.array([place]), pa.array([float(lengths.max())]), pa.array([reach]), *arrays], names=["place", "longest", "reach", "ids", "floors", "matrix"])
                place += 1

    return rows.mapInArrow(pack, "place bigint, longest double, reach double, ids binary, floors binary, matrix binary")


def candidates(query: np.ndarray, matrix: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray:
    """Rows whose product with ``query`` may reach ``least``; lengths descend."""
    size = float(np.linalg.norm(query))
    if least <= 0 or size == 0 or not len(lengths) or lengths[0] == 0:
        return np.arange(len(lengths)) if least <= 0 else np.zeros(0, np.int64)
    cosine = least / (size * lengths[0]) - SLACK
    if cosine > 1:
        return np.zeros(0, np.int64)
    reach = np.searchsorted(-lengths, -least / size * (1 - SLACK), side="right")
    if cosine < STEEP:
        return np.arange(reach)
    # Two directions with this cosine can differ only so much in one coordinate.
    at = int(np.argmax(np.abs(query)))
    own = query[at] / size
    spread = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - own**2))
    share = matrix[:reach, at] / np.maximum(lengths[:reach], 1e-300)
    low = own * cosine - spread if own >= 0 else -1.0
    high = own * cosine + spread if own < 0 else 1.0
    return np.flatnonzero((share >= low - SLACK) & (share <= high + SLACK))


def products(matrix: np.ndarray, query: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole numbers with rows no longer than ``longest``.
    Where doubles could round, they are computed as Python integers; those beyond
    64 bits become the nearest end."""
    scores = matrix @ query
    if longest * np.linalg.norm(query) < 2**52:
        return scores.astype(np.int64)
    large = np.flatnonzero(~(np.abs(matrix) @ np.abs(query) < 2**53))
    scores[large] = 0
    scores = scores.astype(np.int64)
    factors = [int(x) for x in query] if len(large) else []
    for row in large.tolist():
        exact = sum(int(x) * y for x, y in zip(matrix[row], factors, strict=True))
        scores[row] = min(max(exact, -(2**63)), 2**63 - 1)
    return scores


def search(pairs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each block for each query that is sent to it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield batch.slice(at, 1).to_pylist()[0]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            matrix, queries = np.frombuffer(row["matrix"]).reshape(len(ids), -1), np.frombuffer(row["queries"]).reshape(len(asked), -1)
            width = max(matrix.shape[1], queries.shape[1])
            matrix, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, queries))
            lengths, found = np.linalg.norm(matrix, axis=1), []
            for query_id, query, floor in zip(asked.tolist(), queries, np.frombuffer(row["floors"]).tolist(), strict=True):
                at = candidates(query, matrix, lengths, floor)
                at = at[ids[at] != query_id]
                scores = products(matrix[at], query, lengths[0])
                best = np.flatnonzero(scores >= floor - abs(floor) * 1e-15)
                best = best[np.lexsort([ids[at[best]], -scores[best]])[:k]]
                found += [(query_id, i, int(s)) for i, s in zip(ids[at[best]].tolist(), scores[best].tolist(), strict=True)]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return pairs.select("ids", "matrix", "query_ids", "queries", "floors").mapInArrow(multiply, "query_id bigint, vec_id bigint, score bigint")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the
    ``k`` rows of ``vectors`` with the largest inner product of whole
    components, ties to the smaller ``vec_id``, without the query's own id.

    Both have ``(vec_id, embedding)``. Shorter vectors count as ending in
    zeros. A query id that occurs twice is asked once; a vector that occurs
    twice is found twice. Rows without an id take no part.
    """
    parts = shuffle_partitions(vectors.sparkSession)
    no_floor = F.lit(float("-inf")).alias("floor")
    rows = whole_vectors(vectors).filter("vec_id is not null").select("*", no_floor)
    ordered = rows.repartitionByRange(parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    blocks = staged(packed(ordered, block), "vector-blocks").drop("floors", "reach")
    # One row per block of thousands, in descending order of length.
    number = F.row_number().over(Window.orderBy("place")) - 1
    sizes = staged(blocks.select("place", "longest", number.alias("number")), "block-lengths")
    asked = staged(whole_vectors(queries).filter("vec_id is not null").dropDuplicates(["vec_id"]), "queries")

    def ask(questions: DataFrame, first: int, last: int) -> DataFrame:
        sent = packed(questions, 512).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("number"), "reach", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), "floors")
        wanted = sent.join(sizes, "number").filter(F.col("longest") * (1 + SLACK) >= F.col("reach"))
        return search(wanted.drop("longest").join(blocks, "place"), k)

    count = sizes.count()
    # The longest vectors first: they set the score that all others must reach.
    found = staged(ask(asked.select("*", no_floor), 0, 0), "first-products")
    if count > 1:
        floors = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
        known = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        alike = known.repartitionByRange(parts, F.col("floor") / F.greatest("length", F.lit(1.0)), "vec_id")
        found = found.unionByName(ask(alike, 1, count - 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector by id."""
    vectors = table(spark, root, "embeddings")
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"))
