"""Ranked lexical search: the documents that share the rarest terms with a text.

The questions are read in blocks of bounded size. For each block, one pass over
the documents keeps how often they hold the block's terms, in shards of a few
thousand documents. Each shard then grows a ball tree, which is searched for the
best documents of every question. A term's weight is part of the documents'
vectors, not of the questions', so common terms do not widen the balls.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.ball_tree import Rows, best, grow
from recordflow.llm.tables import staged, table, text_chunks

#: ASCII characters other than letters and digits separate terms; A-Z become lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SHARD = "n_texts bigint, n_terms bigint, doc_ids array<bigint>, sizes binary, starts binary, terms binary, counts binary"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def question_blocks(questions: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """Blocks of ``(item_id, text)`` whose texts hold about ``limit`` bytes
    together; the driver holds one partition of questions at a time."""
    block, size = [], 0
    for row in questions.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_terms(docs: DataFrame, number: dict[bytes, int], most: int) -> DataFrame:
    """Shards of up to ``most`` documents: how often each holds the terms in
    ``number``. Documents with none of them only add to the totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, sizes, starts, terms, counts, totals = [], [], [], [], [], [0, 0]

        def shard() -> pa.RecordBatch:
            arrays = [np.array(x, np.int64).tobytes() for x in (sizes, starts, terms, counts)]
            columns = [pa.array([totals[0]]), pa.array([totals[1]]), pa.array([doc_ids], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in arrays)]
            return pa.record_batch(columns, names=["n_texts", "n_terms", "doc_ids", "sizes", "starts", "terms", "counts"])

        for chunk in text_chunks(batches):
            for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True):
                words = terms_of(text)
                totals = [totals[0] + (len(words) > 0), totals[1] + len(words)]
                found = Counter(map(number.get, words))
                found.pop(None, None)
                if found:
                    doc_ids.append(doc_id)
                    sizes.append(len(words))
                    starts.append(len(terms))
                    terms += found.keys()
                    counts += found.values()
                if len(doc_ids) >= most or len(terms) >= 100 * most:
                    yield shard()
                    doc_ids, sizes, starts, terms, counts, totals = [], [], [], [], [], [0, 0]
        yield shard()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(count, SHARD)


def holders(shards: DataFrame, width: int) -> dict[int, int]:
    """How many documents hold each term of the block."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(width, np.int64)
        for batch in batches:
            for terms in batch["terms"].to_pylist():
                n += np.bincount(np.frombuffer(terms, np.int64), minlength=width)
        held = np.flatnonzero(n)
        yield pa.record_batch([pa.array(held), pa.array(n[held])], names=["term", "n"])

    per_term = shards.select("terms").mapInArrow(tally, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in per_term.collect()}


def rank_documents(docs: DataFrame, questions: DataFrame, k: int = 20, block: int = 4 << 20, shard: int = 8192) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of
    ``questions(item_id, text)`` the ``k`` rows of ``docs(doc_id, text)`` with
    the highest score above 0, equal ones by ascending ``doc_id``.

    Null texts have no terms. Repeated documents each take a rank, and those
    without an id come last among equals. The same text asked twice under one
    id is asked once; different texts under one id are ranked apart.
    """
    spark = docs.sparkSession
    asked = questions.filter("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    results = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for items in question_blocks(asked, block):
        results = results.unionByName(staged(_rank_block(docs, items, k, shard), "ranked-documents"))
    return results


def _rank_block(docs: DataFrame, items: list[tuple[int, str]], k: int, shard: int) -> DataFrame:
    questions = [Counter(terms_of(text)) for _, text in items]
    number = {term: i for i, term in enumerate(sorted({t for q in questions for t in q}))}
    width = len(number)
    shards = staged(count_terms(docs, number, shard), "term-counts")
    # One number per term of the block.
    held = holders(shards, width)
    n_texts, n_terms = shards.agg(F.sum("n_texts"), F.sum("n_terms")).first()
    weights = np.zeros(width, np.int64)
    for term, n in held.items():
        weights[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1)))
    wanted = [({number[t]: n for t, n in q.items()}, item_id) for q, (item_id, _) in zip(questions, items, strict=True)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard need not look for less than the k-th best of the task's earlier shards.
        floors = [1] * len(wanted)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if not row["doc_ids"]:
                    continue
                sizes, starts, terms, counts = (np.frombuffer(row[name], np.int64) for name in ("sizes", "starts", "terms", "counts"))
                lengths = np.array([75 + 25 * n * n_texts // n_terms for n in sizes.tolist()], np.int64)
                spread = np.repeat(lengths, np.diff(np.append(starts, len(terms))))
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * spread))
                # In ascending order of id, places break ties.
                ids = pa.array(row["doc_ids"], pa.int64())
                order = pc.sort_indices(ids, null_placement="at_end").to_numpy().astype(np.int64)
                tree = grow(Rows(starts, terms, values).take(order), width, np.arange(len(order)), leaf=128)
                found = []
                for i, (query, item_id) in enumerate(wanted):
                    if query:
                        vector = np.zeros(width, np.int64)
                        vector[list(query)] = list(query.values())
                        places, scores = best(tree, vector, k, floors[i])
                        if len(places) == k:
                            floors[i] = max(floors[i], int(scores[-1]))
                        found += [(i, item_id, row["doc_ids"][order[p]], s) for p, s in zip(places.tolist(), scores.tolist(), strict=True)]
                columns = list(zip(*found, strict=True)) or [[], [], [], []]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["question", "item_id", "doc_id", "score"])

    found = shards.mapInArrow(search, "question bigint, item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
