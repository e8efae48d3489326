"""Line deduplication: a line that an earlier document already holds is dropped.

Only fingerprints of lines are shuffled. They are range-partitioned and sorted
by document and position, so that each task streams over a line's occurrences
and knows the first document at once. What comes back to the documents is one
bitmap of dropped lines each, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import keyed_texts, shuffle_partitions, staged, table

BLANKS = " \t\n\x0b\f\r"
#: Documents of one line are first compared within this many groups, so that
#: a line found everywhere is spread over as many tasks.
GROUPS = 64


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case.

    ``lower`` would also fold letters beyond A-Z. Read as Latin-1, every byte
    of a longer UTF-8 character stays apart from A-Z, and although ``lower``
    moves some lead bytes, the number of bytes that follow still tells them
    apart; so two keys are equal only if their lines are equal but for A-Z.
    """
    return F.lower(F.decode(F.encode(F.btrim(line, F.lit(BLANKS)), "UTF-8"), "ISO-8859-1"))


def dropped_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``(doc_id, version, words, n_dropped)``: for each document that loses
    lines, a bitmap of their positions in 64-bit words.

    A line counts if its key has at least ``min_length`` characters. It stays
    in the document with the smallest id, with all its repeats there; null ids
    come first. Documents sharing an id count as one.
    """
    spark = docs.sparkSession
    n = shuffle_partitions(spark)
    lines = keyed_texts(docs).select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    keys = lines.filter(F.length(F.btrim("line", F.lit(BLANKS))) >= min_length).withColumn("key", line_key(F.col("line")))
    # Two hashes of 64 bits: one alone would join different lines in a large corpus.
    marks = staged(
        keys.select("doc_id", "version", "line_no", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-marks",
    ).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))

    def first_document(*key: str) -> Column:
        return F.first("doc_id").over(Window.partitionBy(*key).orderBy("doc_id", "line_no"))

    def later(first: Column) -> Column:
        return F.coalesce(F.col("doc_id") > first, F.col("doc_id").isNotNull() & first.isNull())

    in_groups = marks.repartitionByRange(n, "h1", "h2", "group").withColumn("late", later(first_document("h1", "h2", "group")))
    # A line already known to be late needs no second look: it takes a key of its own.
    own = F.xxhash64("doc_id", "line_no", "version")
    leaders = in_groups.withColumn("h1", F.when(F.col("late"), own).otherwise(F.col("h1")))
    flagged = leaders.repartitionByRange(n, "h1", "h2").withColumn("late", F.col("late") | later(first_document("h1", "h2")))
    return (
        flagged.filter("late")
        .groupBy("doc_id", "version", F.expr("line_no div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line_no % 64)")).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"),
            F.max("word").alias("last"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
        .select(
            "doc_id",
            "version",
            F.expr("transform(sequence(0L, last), w -> coalesce(bits[w], 0L))").alias("words"),
            "n_dropped",
        )
    )


def dedup_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names. A null text
    becomes an empty one; an empty text is one empty line."""
    drops = dropped_lines(docs, min_length).select("doc_id", "version", F.col("words").alias("_words"), F.col("n_dropped").alias("_dropped"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.withColumn("text", text).withColumn("_version", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(drops["doc_id"]) & (rows["_version"] == drops["version"])
    joined = rows.join(drops, same, "left").select(*[rows[c] for c in rows.columns], "_words", "_dropped")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: F.coalesce(F.getbit(F.get("_words", F.floor(i / 64).cast("int")), (i % 64).cast("int")), F.lit(0)) == 0)
    return (
        joined.withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce("_dropped", F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("_version", "_words", "_dropped")
    )


def line_dedup_digests(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the SHA-256 of the remaining text per document."""
    kept = dedup_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
