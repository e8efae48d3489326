"""Erasing customers from every layer that stores their records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.json_text import OBJECTS, json_elements
from recordflow.functions.text import is_blank
from recordflow.operators.responses import element_id
from recordflow.session import work_folder
from recordflow.sources.files import read_parquet, write_parquet
from recordflow.sources.layout import replace_partitions


def _is_one_of(c: Column, ids: Sequence[int]) -> Column:
    return F.coalesce(c.isin(list(ids)), F.lit(False))


def _rewrite_runs(spark: SparkSession, path: str, changed: list[int], rows: DataFrame) -> None:
    """Put ``rows`` in the place of the folders of the runs in ``changed``."""
    staged = work_folder(spark, "erased")
    rows.filter(F.col("run_id").isin(changed)).write.partitionBy("run_id").parquet(staged)
    replace_partitions(spark, staged, path, changed)


def erase_rows(spark: SparkSession, path: str, ids: Sequence[int], by_run: bool = True) -> dict[int | None, int]:
    """Remove the rows of the customers ``ids`` from a Parquet folder and return
    how many each run lost; a folder that is not kept by run counts as one.

    Only runs that hold such a row are written anew, and what they replace
    expires at once. The counts pass through the driver, one number per run.
    """
    rows = read_parquet(spark, path, glob=None)
    run = F.col("run_id").cast("bigint") if by_run else F.lit(None).cast("bigint")
    hit = _is_one_of(F.col("id"), ids)
    removed = {r["run"]: r["n"] for r in rows.filter(hit).groupBy(run.alias("run")).agg(F.count("*").alias("n")).collect()}
    if removed and by_run:
        _rewrite_runs(spark, path, list(removed), rows.filter(~hit))
    elif removed:
        write_parquet(rows.filter(~hit), path, keep=0)
    return removed


def erase_from_bodies(spark: SparkSession, path: str, ids: Sequence[int]) -> dict[int, tuple[int, int]]:
    """Remove the objects of the customers ``ids`` from response bodies kept by
    run: ``{run: (objects removed, bodies made null)}``.

    A body that loses no object stays as it is. One that is not blank but no
    JSON object or array of objects cannot be searched, so it becomes null.
    """
    rows = read_parquet(spark, path, glob=None)
    found = json_elements("body")
    read = rows.withColumn("_shape", found["shape"]).withColumn("_all", found["elements"])
    kept = read.withColumn("_kept", F.filter("_all", lambda e: ~_is_one_of(element_id(e), ids)))
    searched = F.col("_shape") == OBJECTS
    lost = F.when(searched, F.size("_all") - F.size("_kept")).otherwise(0)
    blanked = ~is_blank("body") & ~F.coalesce(searched, F.lit(False))
    judged = kept.withColumn("_lost", lost).withColumn("_blanked", blanked)
    sums = judged.groupBy(F.col("run_id").cast("bigint").alias("run")).agg(F.sum("_lost").alias("lost"), F.count_if("_blanked").alias("blanked"))
    changed = {r["run"]: (r["lost"], r["blanked"]) for r in sums.filter("lost > 0 or blanked > 0").collect()}
    if changed:
        left = F.concat(F.lit("["), F.array_join("_kept", ","), F.lit("]"))
        body = F.when(~F.col("_blanked"), F.when(F.col("_lost") > 0, left).otherwise(F.col("body")))
        _rewrite_runs(spark, path, list(changed), judged.withColumn("body", body).select(rows.columns))
    return changed


def erase_customers_from(spark: SparkSession, raw: str, published: str, responses: str, ids: Sequence[int]) -> DataFrame:
    """Erase the customers ``ids`` from the raw records and the responses, both
    kept by run, and from the published users. Returns what was removed:
    ``(layer, run_id, n_removed, n_blanked)``. Erasing them again changes nothing.
    """
    report = [("user_records", run, n, 0) for run, n in erase_rows(spark, raw, ids).items()]
    report += [("published_users", None, n, 0) for n in erase_rows(spark, published, ids, by_run=False).values()]
    report += [("api_responses", run, *n) for run, n in erase_from_bodies(spark, responses, ids).items()]
    return spark.createDataFrame(report, "layer string, run_id bigint, n_removed bigint, n_blanked bigint")
