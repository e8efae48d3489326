"""Streams: restarts neither lose nor repeat rows, late files are picked up."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from recordflow.streaming import jobs
from recordflow.streaming.jobs import ELEMENT_SCHEMA, ingest_stream, stream_table
from recordflow.streaming.sinks import read_appended, read_latest, run_available
from recordflow.schemas import RAW_COLUMNS
from tests.oracle import spark_rows


def test_stream_dedup_survives_restart(spark, small_root):
    watch = tempfile.mkdtemp(prefix="recordflow-watch-")
    out = tempfile.mkdtemp(prefix="recordflow-out-")
    df = spark.read.parquet(os.path.join(small_root, "user_records.parquet")).select(*RAW_COLUMNS)
    half = tempfile.mkdtemp(prefix="recordflow-half-")
    df.repartition(2).write.mode("overwrite").parquet(half)
    files = sorted(f for f in os.listdir(half) if f.endswith(".parquet"))
    # First file arrives, the stream runs and stops; then the second arrives.
    shutil.copy(os.path.join(half, files[0]), os.path.join(watch, "user_records.parquet"))
    schema = df.schema

    def stream():
        return (
            spark.readStream.schema(schema).option("pathGlobFilter", "user_records*.parquet").parquet(watch).dropDuplicates(RAW_COLUMNS)
        )

    run_available(stream(), out, os.path.join(out, "_checkpoint"))
    run_available(stream(), out, os.path.join(out, "_checkpoint"))  # restart, nothing new
    shutil.copy(os.path.join(half, files[1]), os.path.join(watch, "user_records-2.parquet"))
    run_available(stream(), out, os.path.join(out, "_checkpoint"))
    got = read_appended(spark, os.path.join(out, "rows"), schema)
    assert spark_rows(got) == spark_rows(df.distinct())


def test_update_sink_keeps_latest_state(spark):
    out = tempfile.mkdtemp(prefix="recordflow-upd-")
    for epoch, rows in enumerate([[(1, 5), (2, 1)], [(1, 7)]]):
        spark.createDataFrame(rows, "k bigint, n bigint").write.mode("overwrite").parquet(f"{out}/rows/epoch={epoch}")
    got = read_latest(spark, f"{out}/rows", ["k"], spark.createDataFrame([], "k bigint, n bigint").schema)
    assert sorted(map(tuple, got.collect())) == [(1, 7), (2, 1)]


def test_ingest_stream_equals_batch_and_restart(spark, small_root):
    from recordflow.jobs.fetching import checked_responses
    from recordflow.operators.responses import element_rows

    out = tempfile.mkdtemp(prefix="recordflow-ing-")
    ingest_stream(stream_table(spark, small_root, "api_responses"), out)
    ingest_stream(stream_table(spark, small_root, "api_responses"), out)
    got = read_appended(spark, f"{out}/raw", ELEMENT_SCHEMA)
    want = element_rows(checked_responses(spark, small_root))
    assert spark_rows(got) == spark_rows(want.select(*ELEMENT_SCHEMA.fieldNames()))
    assert got.groupBy("response_id", "position").count().filter(F.col("count") > 1).count() == 0


def test_versions_keep_earliest_time_when_older_rows_arrive_late(spark, small_root):
    from recordflow.streaming.jobs import record_versions

    df = spark.read.parquet(os.path.join(small_root, "user_records.parquet")).select(*RAW_COLUMNS)
    watch = tempfile.mkdtemp(prefix="recordflow-watch-")
    out = tempfile.mkdtemp(prefix="recordflow-ver-")
    newer = df.filter(F.col("run_id") > 10)
    older = df.filter(F.col("run_id") <= 10)
    staged = tempfile.mkdtemp(prefix="recordflow-stage-")
    newer.coalesce(1).write.mode("overwrite").parquet(os.path.join(staged, "a"))
    older.coalesce(1).write.mode("overwrite").parquet(os.path.join(staged, "b"))

    def move(part, name):
        src = os.path.join(staged, part)
        f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
        shutil.copy(os.path.join(src, f), os.path.join(watch, name))

    def stream():
        return spark.readStream.schema(df.schema).option("pathGlobFilter", "raw*.parquet").parquet(watch)

    move("a", "raw-1.parquet")
    record_versions(stream(), out)
    move("b", "raw-2.parquet")
    got = record_versions(stream(), out)
    want = (
        df.filter(F.col("id").isNotNull())
        .groupBy("id", record_fingerprint_col())
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    assert spark_rows(got) == spark_rows(want)
    emitted = spark.read.parquet(f"{out}/rows").count()
    # Nothing in a file that is sent again is new.
    move("a", "raw-3.parquet")
    assert spark_rows(record_versions(stream(), out)) == spark_rows(want)
    assert spark.read.parquet(f"{out}/rows").count() == emitted


def record_fingerprint_col():
    from recordflow.functions.fingerprint import record_fingerprint

    return record_fingerprint().alias("fingerprint")


def test_streams_read_tables_that_are_folders_of_parts(spark, small_root, tmp_path):
    for name in ("user_records", "api_responses"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_run_counts, jobs.stream_error_windows, jobs.stream_record_versions, jobs.stream_drop_repeated_rows, jobs.stream_ingest_responses):
        from_file, from_parts = (sorted(map(str, job(spark, str(r)).collect())) for r in (small_root, tmp_path))
        assert from_file and from_file == from_parts, job.__name__
