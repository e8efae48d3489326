"""Previous row within a key in a total order, safe for hot keys.

A window partitioned by the key alone sends all rows of a key to one task.
Here rows are range-partitioned on (key, order), so a hot key is spread over
many consecutive partitions; the window then runs per (partition, key), and
the first row of each such slice takes its predecessor from the last row of
the previous partition (one row per partition, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import cut_lineage


def with_previous(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding the value of ``c`` in the previous row of
    the same ``key`` in ``order_cols`` order (null for the first row).

    ``order_cols`` must make the order total within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so the partition boundaries and the rows agree (the range
    # bounds are sampled from an input whose order may vary between runs).
    ranged = cut_lineage(
        df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order_cols])
        .sortWithinPartitions(key, *order_cols)
        .withColumn("_m", F.monotonically_increasing_id())
        .withColumn("_p", F.shiftright("_m", 33))
    )
    vals = F.struct(*[F.col(c).alias(c) for c in value_cols])
    last_of_part = ranged.groupBy("_p").agg(F.max_by(F.struct(F.col(key).alias("k"), vals.alias("v")), F.col("_m")).alias("_l"))
    # Last row of the nearest earlier non-empty partition; the table has one
    # row per partition, so its window runs over a bounded input.
    before = F.lag("_l").over(Window.orderBy("_p"))
    boundary = last_of_part.select("_p", before.alias("_b")).select(
        "_p", F.col("_b.k").alias("_bk"), F.col("_b.v").alias("_bv")
    )
    w = Window.partitionBy("_p", key).orderBy("_m")
    local = ranged.withColumn("_prev", F.lag(vals).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    joined = local.join(F.broadcast(boundary), "_p", "left")
    carried = F.when(F.col("_first") & (F.col("_bk") == F.col(key)), F.col("_bv"))
    prev = F.when(F.col("_first"), carried).otherwise(F.col("_prev"))
    out = joined.withColumn("_pv", prev)
    return out.select(
        *[F.col(c) for c in df.columns], *[F.col("_pv").getField(c).alias(prefix + c) for c in value_cols]
    )
