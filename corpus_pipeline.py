"""A training corpus from raw documents, stage by stage.

Every stage takes ``(spark, docs, root)`` and returns a table; ``run`` writes it
as Parquet and hands what it reads back to the next one. All stages but the
last return the columns of ``documents``. They need no other table, so ``root``
is only used by ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.fertility import quality_rules
from recordflow.llm.line_dedup import dedup_lines
from recordflow.llm.mixing import mix
from recordflow.llm.packing import pack_documents
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.tables import keep_rows, staged, table
from recordflow.llm.vocabulary import vocabulary_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_prose(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules(docs, vocabulary_path("piece_bpe_32k.model"))
    return keep_rows(docs, judged.filter("kept")).select(COLUMNS)


def drop_seen_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with nearly the same words, keep the one with the smallest
    id, and one row of it. Different texts are all kept, also those that share
    an id or have none."""
    same = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("version") == F.col("component_version"))
    first = near_duplicates(docs.select("doc_id", "text")).filter(same)
    kept = keep_rows(docs, first.withColumn("kept_version", F.col("version")), "kept_version")
    return kept.dropDuplicates(["doc_id", "kept_version"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target; a document may be taken up to three times."""
    taken = mix(docs).filter("copies > 0").select("doc_id", "version", "copies").distinct()
    return keep_rows(docs, taken, "copies").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 2048 ids, as the pieces they hold."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", drop_seen_lines),
    ("near-duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
