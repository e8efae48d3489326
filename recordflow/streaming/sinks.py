"""Exactly-once folder sinks for streaming queries and readers of their
final state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordering import first_by_key


def epoch_writer(out: str, split: Callable[[DataFrame], dict[str, DataFrame]] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to
    ``<out>/<name>/epoch=<id>``; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        parts = split(batch) if split else {"rows": batch}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch_id}")

    return write


def run_available(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "append",
    split: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so a later call resumes where this one stopped."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out, split))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_appended(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows appended to an epoch sink."""
    if not _has_data(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str], schema) -> DataFrame:
    """Final state of an update-mode sink: per key, the row of the last epoch."""
    if not _has_data(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(folder)
    latest = first_by_key(rows, list(keys), [("epoch", True, True)])
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _has_data(spark: SparkSession, folder: str) -> bool:
    from recordflow.sources.files import path_exists

    return path_exists(spark, folder)
