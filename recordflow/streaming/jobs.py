"""Streaming jobs over the raw layer and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.fingerprint import record_fingerprint
from recordflow.functions.web import url_host
from recordflow.operators.responses import classify_bodies, element_rows
from recordflow.schemas import RAW_COLUMNS
from recordflow.session import cut_lineage, spread, work_folder
from recordflow.sources.files import is_folder
from recordflow.streaming.sinks import read_appended, read_latest, run_available


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of table ``name`` in the folder ``root`` read as a stream.

    A table that is a folder of part files is read part by part, and parts that
    arrive later are picked up. A table that is a single file is read once."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)


def ingest_stream(responses: DataFrame, out: str) -> None:
    """Check each arriving response and append its records to ``out/raw``;
    bad responses go to ``out/quarantine`` with their reason."""

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        # Each micro-batch is checked as a static frame, spread over every
        # core first when it arrives in fewer splits than there are cores.
        checked = cut_lineage(classify_bodies(spread(batch)))
        return {
            "raw": element_rows(checked),
            "quarantine": checked.filter(F.col("reason").isNotNull()).select("response_id", "run_id", "status", "error", "reason"),
        }

    run_available(responses.filter(F.col("body").isNotNull()), out, f"{out}/_checkpoint", "append", split)


def stream_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored responses through the ingest checks; the landed
    records read back after the stream has caught up."""
    out = work_folder(spark, "stream_ingest")
    ingest_stream(stream_table(spark, root, "api_responses"), out)
    return read_appended(spark, f"{out}/raw", ELEMENT_SCHEMA)


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("first_fetched_at", T.TimestampType()),
    ]
)


def record_versions(raw: DataFrame, out: str) -> DataFrame:
    """Run the version stream over ``raw`` into ``out`` (resuming from its
    checkpoint) and return each (id, fingerprint) with its earliest fetch
    time. A version is emitted when it is new or its time improves; repeats and
    unchanged records emit nothing."""
    spark = raw.sparkSession
    keyed = raw.filter(F.col("id").isNotNull()).withColumn("arrived", F.current_timestamp())
    # The earliest row is news if it arrived in the current micro-batch.
    state = keyed.groupBy("id", record_fingerprint().alias("fingerprint")).agg(
        F.min(F.struct("fetched_at", "arrived")).alias("first"), F.max("arrived").alias("now")
    )
    versions = state.filter(F.col("first.arrived") == F.col("now")).select("id", "fingerprint", F.col("first.fetched_at").alias("first_fetched_at"))
    run_available(versions, out, f"{out}/_checkpoint", "update")
    return read_latest(spark, f"{out}/rows", ["id", "fingerprint"], VERSION_SCHEMA)


def stream_record_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (id, fingerprint) of the streamed raw rows with its
    earliest fetch time."""
    return record_versions(stream_table(spark, root, "user_records"), work_folder(spark, "stream_versions"))


def stream_drop_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct streamed raw row once (all eleven columns compared)."""
    out = work_folder(spark, "stream_distinct")
    raw = stream_table(spark, root, "user_records").select(*RAW_COLUMNS)
    run_available(raw.dropDuplicates(RAW_COLUMNS), out, f"{out}/_checkpoint", "append")
    schema = spark.read.parquet(f"{root.rstrip('/')}/user_records.parquet").select(*RAW_COLUMNS).schema
    return read_appended(spark, f"{out}/rows", schema)


RUN_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def stream_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running row and distinct-id counts per run over streamed raw rows.

    The stream keeps one counter per (run, id) in update mode; the final
    table sums them per run, which keeps distinct ids exact without a
    per-run set in the state.
    """
    out = work_folder(spark, "stream_runs")
    raw = stream_table(spark, root, "user_records")
    counts = raw.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts, out, f"{out}/_checkpoint", "update")
    per_key = read_latest(spark, f"{out}/rows", ["run_id", "id"], RUN_COUNT_SCHEMA)
    return per_key.groupBy("run_id").agg(F.sum("n").cast("bigint").alias("n_rows"), F.count("id").alias("n_ids"))


ERROR_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_2xx", T.LongType()),
        T.StructField("n_no_reply", T.LongType()),
    ]
)


def stream_error_windows(spark: SparkSession, root: str, lateness: str = "3650 days") -> DataFrame:
    """Outcomes per host in one-hour event-time windows of streamed
    responses; the watermark allows ``lateness`` so no row is discarded."""
    out = work_folder(spark, "stream_windows")
    r = stream_table(spark, root, "api_responses").withWatermark("requested_at", lateness)
    s = F.col("status")
    g = r.groupBy(url_host("url").alias("host"), F.window("requested_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((s >= 200) & (s < 300), 1)).alias("n_2xx"),
        F.count(F.when(s.isNull(), 1)).alias("n_no_reply"),
    )
    flat = g.select("host", F.col("window.start").alias("window_start"), "n", "n_2xx", "n_no_reply")
    run_available(flat, out, f"{out}/_checkpoint", "update")
    return read_latest(spark, f"{out}/rows", ["host", "window_start"], ERROR_WINDOW_SCHEMA)


STREAM_ERROR_WINDOWS_SQL = """
SELECT lower(nullif(regexp_extract(trim(url), '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)', 1), '')) AS host,
       date_trunc('hour', requested_at) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE status >= 200 AND status < 300) AS n_2xx, count(*) FILTER (WHERE status IS NULL) AS n_no_reply
FROM api_responses GROUP BY 1, 2
"""

STREAM_RUN_COUNTS_SQL = "SELECT run_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM user_records GROUP BY run_id"


DISTINCT_RAW_ROWS_SQL = """
SELECT DISTINCT id, name, username, email, phone, website, company, address, run_id, response_id, fetched_at FROM user_records
"""

FIRST_SEEN_VERSIONS_SQL = """
SELECT id, sha256(concat_ws(chr(31), coalesce(name, '\\N'), coalesce(username, '\\N'), coalesce(email, '\\N'),
       coalesce(phone, '\\N'), coalesce(website, '\\N'), coalesce(company.name, '\\N'), coalesce(company.catchPhrase, '\\N'),
       coalesce(company.bs, '\\N'), coalesce(address.street, '\\N'), coalesce(address.suite, '\\N'),
       coalesce(address.city, '\\N'), coalesce(address.zipcode, '\\N'), coalesce(address.geo.lat, '\\N'),
       coalesce(address.geo.lng, '\\N'))) AS fingerprint, min(fetched_at) AS first_fetched_at
FROM user_records WHERE id IS NOT NULL GROUP BY 1, 2
"""
