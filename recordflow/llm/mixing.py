"""Mix sources to target weights, in whole documents and without sorting.

Every document has a fixed pseudo-random hash. A source takes the documents
whose hash lies below a threshold; the threshold is found from a histogram of
sizes by hash range, refined only in the range where the budget runs out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import WORD, staged, table

#: Hash bits resolved per round, and rounds: 4 x 12 bits tell documents apart.
BITS, ROUNDS = 12, 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. No target exceeds ``most`` times its source's size; what
    that leaves over goes to the others by weight. So each target is
    ``min(most * size, level * weight)`` with one common level, which running
    sums over the sources in the order in which they reach their limit give.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limits = per_source.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    full = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))) / F.sum("weight").over(rest)
    # The first source that stays below its limit sets the level for all after it.
    levels = limits.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everything)["level"]
    target = F.coalesce(F.least("limit", common * F.col("weight")), F.col("limit"))
    return levels.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def take_by_hash(items: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``copies``: how often the mix takes each row of
    ``items(source, size, mark, ...)``.

    Whole passes over a source come first; the rest of its target is filled
    with the documents whose hash lies below a threshold. ``mark`` tells rows
    apart; rows that share it share their fate.
    """
    hashed = items.withColumn("hash", F.xxhash64(F.lit(seed), "mark"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        "source", passes.alias("passes"), (F.col("target") - passes * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("prefix")
    )
    state = staged(state, "mix-state")
    for done in range(ROUNDS):
        # Only rows in the range where the budget ran out are counted again.
        prefix = F.shiftrightunsigned("hash", 64 - BITS * done) if done else F.lit(0).cast("long")
        bucket = F.shiftrightunsigned("hash", 64 - BITS * (done + 1))
        s = state.select(F.col("source").alias("s"), "budget", "prefix")
        histogram = (
            hashed.withColumn("at", prefix)
            .join(s, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("prefix")))
            .groupBy("s", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
        )
        below = F.sum("size").over(Window.partitionBy("s").orderBy("bucket")) - F.col("size")
        edge = (
            histogram.withColumn("below", below)
            .filter(F.col("below") <= F.col("budget"))
            .groupBy("s")
            .agg(F.max_by(F.struct("bucket", "below"), "bucket").alias("edge"))
        )
        old = state
        joined = old.join(edge, old["source"].eqNullSafe(edge["s"]), "left")
        state = staged(
            joined.select(
                "source",
                "passes",
                (F.col("budget") - F.coalesce("edge.below", F.lit(0))).alias("budget"),
                F.coalesce("edge.bucket", F.shiftleft("prefix", BITS)).alias("prefix"),
            ),
            "mix-state",
        )
    last = F.shiftrightunsigned("hash", 64 - BITS * ROUNDS)
    s = state.withColumnRenamed("source", "s")
    # The document on the threshold is taken if at least half of it fits.
    extra = (last < F.col("prefix")) | ((last == F.col("prefix")) & (F.col("budget") * 2 >= F.col("size")) & (F.col("budget") > 0))
    return (
        hashed.join(s, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("copies", (F.coalesce("passes", F.lit(0)) + extra.cast("int")).cast("int"))
        .drop("s", "passes", "budget", "prefix", "hash")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``(doc_id, version, source, size, source_size, target, copies)``: how
    often each document enters the mix. Sizes are words; null texts have none.
    The same table gives the same mix again."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    version = F.xxhash64(text)
    sizes = staged(docs.select("doc_id", version.alias("version"), "source", size.alias("size")), "mix-sizes")
    targets = staged(source_targets(sizes, weights, most), "mix-targets")
    taken = take_by_hash(sizes.withColumn("mark", F.xxhash64("doc_id", "version")), targets).drop("mark")
    t = targets.withColumnRenamed("source", "t")
    return taken.join(t, taken["source"].eqNullSafe(t["t"]), "left").drop("t")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's target."""
    mixed = mix(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
