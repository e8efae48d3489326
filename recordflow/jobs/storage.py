"""Jobs that exercise the storage layers: raw JSON, processed Parquet,
catalog tables and the run-partitioned raw layer."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.cleaning import current_users, raw_records
from recordflow.jobs.sqlparts import LATEST_USERS, UPPER_NAME
from recordflow.operators.clean import clean_customers, project
from recordflow.plans.erasure import erase_customers_from
from recordflow.schemas import RAW_COLUMNS, RAW_SCHEMA, USER_COLUMNS, CONTACT_COLUMNS
from recordflow.session import work_folder
from recordflow.sources.catalog import load_table, read_table, table_versions, use_version
from recordflow.sources.files import (
    disk_path,
    read_json,
    read_parquet,
    remove_own_paths,
    write_json_arrays,
    write_json_lines,
    write_parquet,
)
from recordflow.sources.layout import compact_into, partition_bytes, partition_folders, write_partitions
from recordflow.sources.small_files import write_parquet_groups
from recordflow.sources.tables import read_named


def _published_as_raw(spark: SparkSession, root: str) -> DataFrame:
    """Published rows shaped like raw rows (a different snapshot to overwrite)."""
    pub = read_named(spark, root, "published_users")
    return pub.select(
        *USER_COLUMNS,
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.col("loaded_at").alias("fetched_at"),
    )


def _database() -> str:
    return f"recordflow_{uuid.uuid4().hex[:12]}"


def write_raw_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw layer as JSON lines over an earlier snapshot and read it
    back with the raw schema."""
    out = work_folder(spark, "raw_json")
    write_json_lines(_published_as_raw(spark, root), out)
    write_json_lines(raw_records(spark, root), out)
    return read_json(spark, out, multiline=False, schema=RAW_SCHEMA).select(*RAW_COLUMNS)


RAW_ROWS_SQL = "SELECT id, name, username, email, phone, website, company, address, run_id, response_id, fetched_at FROM user_records"


def read_raw_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw layer as one pretty-printed JSON array per response and
    read the folder back with the schema inferred (malformed files fail)."""
    out = work_folder(spark, "raw_arrays")
    write_json_arrays(raw_records(spark, root), out, "response_id")
    return read_json(spark, out, multiline=True, failfast=True)


def write_processed_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned users over an earlier write of the raw rows and read
    the folder back."""
    out = work_folder(spark, "processed")
    raw = raw_records(spark, root)
    write_parquet(raw, out)
    write_parquet(clean_customers(raw), out)
    return read_parquet(spark, out)


def read_parquet_glob(spark: SparkSession, root: str) -> DataFrame:
    """Read only ``*.parquet`` files of a folder holding stray files too."""
    out = work_folder(spark, "glob")
    raw_records(spark, root).write.mode("overwrite").parquet(out)
    # A stray text file and a second _SUCCESS marker beside the data files.
    spark.range(1).select(F.lit("stray note").alias("value")).write.mode("append").text(out)
    return read_parquet(spark, out, glob="*.parquet")


def create_table_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """First load of the published users into a new database and table."""
    name = f"{_database()}.users"
    load_table(read_named(spark, root, "published_users"), name, work_folder(spark, "table"))
    return read_table(spark, name)


PUBLISHED_ROWS_SQL = "SELECT * FROM published_users"


def replace_table_contents(spark: SparkSession, root: str) -> DataFrame:
    """Load all published users, then from a new session only the even ids
    without ``loaded_at``; the second load replaces rows and schema."""
    name = f"{_database()}.users"
    path = work_folder(spark, "table")
    pub = read_named(spark, root, "published_users")
    load_table(pub, name, path)
    other = spark.newSession()
    second = read_named(other, root, "published_users").filter(F.col("id") % 2 == 0).select(*USER_COLUMNS)
    load_table(second, name, path)
    return read_table(spark, name)


EVEN_ID_ROWS_SQL = "SELECT id, name, username, email, phone, website, company, address FROM published_users WHERE id % 2 = 0"


def read_table_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Load the published users into a table and read five contact columns
    back by the table's qualified name."""
    name = f"{_database()}.users"
    load_table(read_named(spark, root, "published_users"), name, work_folder(spark, "table"))
    return read_table(spark, name, CONTACT_COLUMNS)


TABLE_CONTACTS_SQL = "SELECT id, name, email, phone, website FROM published_users"


def load_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw layer into Parquet (with a stray file beside it), then
    load only the ``*.parquet`` files into the users table twice: the second
    load replaces the first, and the table is read back by name."""
    processed = work_folder(spark, "processed")
    write_parquet(clean_customers(raw_records(spark, root)), processed)
    spark.range(1).select(F.lit("stray note").alias("value")).write.mode("append").text(processed)
    name = f"{_database()}.users"
    table_path = work_folder(spark, "table")
    load_table(project(read_named(spark, root, "published_users"), USER_COLUMNS), name, table_path)
    load_table(read_parquet(spark, processed, glob="*.parquet"), name, table_path)
    return read_table(spark, name)


def landed_runs(df: DataFrame) -> DataFrame:
    """Raw rows as read from run folders, whose names give no integer width."""
    return df.withColumn("run_id", F.col("run_id").cast("bigint")).select(*RAW_COLUMNS)


def write_runs_partitioned(spark: SparkSession, root: str, rewrite_runs=(5, 6)) -> DataFrame:
    """Write the raw layer in one folder per run, then rewrite two runs with
    their e-mail blanked, replacing only those runs' folders."""
    out = work_folder(spark, "runs")
    raw = raw_records(spark, root)
    write_partitions(raw, out, replace_all=True)
    changed = raw.filter(F.col("run_id").isin(list(rewrite_runs))).withColumn("email", F.lit(None).cast("string"))
    write_partitions(changed, out)
    return landed_runs(read_parquet(spark, out, glob=None))


REWRITTEN_RUNS_SQL = """
SELECT id, name, username, CASE WHEN run_id IN (5, 6) THEN NULL ELSE email END AS email, phone, website, company, address,
       run_id, response_id, fetched_at
FROM user_records
"""


def compact_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw layer as many small files (one per response), compact
    each run's files into files of about 128 MB or fewer, point each run of
    the table at its compacted files, then remove the small files."""
    base = work_folder(spark, "compact")
    small, big = f"{base}/small", f"{base}/compacted"
    raw = raw_records(spark, root)
    folder = disk_path(spark, small)
    if folder:
        write_parquet_groups(raw, folder, "run_id", "response_id")
    else:
        # A folder per response in that of its run; the files keep their response_id.
        per_response = raw.withColumn("response", F.col("response_id")).repartition("run_id", "response_id")
        per_response.write.partitionBy("run_id", "response").parquet(small)
    name = f"{_database()}.raw"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    columns = ", ".join(f"{c} {t}" for c, t in raw.dtypes)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (run_id) LOCATION '{base}/table'")
    runs = partition_bytes(spark, small)
    if runs:
        added = " ".join(f"PARTITION (run_id = {run}) LOCATION '{small}/run_id={run}'" for run in runs)
        spark.sql(f"ALTER TABLE {name} ADD {added}")
    compact_into(spark, small, big, inner="response")
    # Swap run by run: each partition points at its small files or at its
    # compacted ones, never both, and the table stays readable throughout.
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda run: spark.sql(f"ALTER TABLE {name} PARTITION (run_id = {run}) SET LOCATION '{big}/run_id={run}'"), runs))
    spark.catalog.refreshTable(name)
    remove_own_paths(spark, [small])
    return landed_runs(spark.table(name))


def retain_recent_runs(spark: SparkSession, root: str, keep: int = 8) -> DataFrame:
    """Write the raw layer per run, then delete the folders of all runs but
    the ``keep`` most recent landed ones."""
    out = work_folder(spark, "retain")
    raw = raw_records(spark, root)
    write_partitions(raw, out, replace_all=True)
    runs = read_named(spark, root, "runs").filter(F.col("landed")).select("run_id")
    kept = {r["run_id"] for r in runs.orderBy(F.desc("run_id")).limit(keep).collect()}
    present = [r["run_id"] for r in raw.select("run_id").distinct().collect()]
    remove_own_paths(spark, partition_folders(spark, out, [v for v in present if v not in kept]))
    return landed_runs(read_parquet(spark, out, glob=None))


RECENT_RUNS_SQL = """
SELECT id, name, username, email, phone, website, company, address, run_id, response_id, fetched_at FROM user_records
WHERE run_id IN (SELECT run_id FROM runs WHERE landed ORDER BY run_id DESC LIMIT 8)
"""


RAW_ARRAY_ROWS_SQL = """
SELECT CASE WHEN address IS NOT NULL THEN
         struct_pack(city := address.city,
                     geo := CASE WHEN address.geo IS NOT NULL THEN struct_pack(lat := address.geo.lat, lng := address.geo.lng) END,
                     street := address.street, suite := address.suite, zipcode := address.zipcode) END AS address,
       CASE WHEN company IS NOT NULL THEN struct_pack(bs := company.bs, catchPhrase := company.catchPhrase, name := company.name) END AS company,
       email, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS fetched_at, id, name, phone, response_id, run_id,
       username, website
FROM user_records
"""


def roll_back_users_table(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """Load the customers of each landed run in turn, keep the last ``keep``
    versions of the table, then put the oldest of them back in place."""
    folder, path, name = work_folder(spark, "runs"), work_folder(spark, "table"), f"{_database()}.users"
    write_partitions(raw_records(spark, root), folder, replace_all=True)
    # In one folder per run, each load reads its own rows only.
    by_run = landed_runs(read_parquet(spark, folder, glob=None, schema=RAW_SCHEMA))
    runs = read_named(spark, root, "runs").filter("landed").select("run_id").orderBy("run_id")
    for run in runs.collect():
        load_table(current_users(by_run.filter(F.col("run_id") == run["run_id"])).select(*USER_COLUMNS), name, path, keep)
    use_version(spark, name, table_versions(spark, path)[0])
    return read_table(spark, name)


def rolled_back_sql(keep: int) -> str:
    """The users as the ``keep``-th newest landed run delivered them."""
    run = f"(SELECT min(run_id) FROM (SELECT run_id FROM runs WHERE landed ORDER BY run_id DESC LIMIT {keep}))"
    latest = LATEST_USERS.replace("WHERE id IS NOT NULL", f"WHERE id IS NOT NULL AND run_id = {run}")
    return f"WITH {latest} SELECT id, {UPPER_NAME} AS name, username, email, phone, website, company, address FROM latest"


ROLLED_BACK_USERS_SQL = rolled_back_sql(3)


def erase_customers(spark: SparkSession, root: str, ids=(7,)) -> DataFrame:
    """Copy the layers that hold customer records, by run where they have one,
    erase the customers ``ids`` from the copies and report what was removed."""
    base = work_folder(spark, "erasure")
    raw, published, responses = f"{base}/user_records", f"{base}/published_users", f"{base}/api_responses"
    write_partitions(raw_records(spark, root), raw, replace_all=True)
    write_parquet(read_named(spark, root, "published_users"), published)
    write_partitions(read_named(spark, root, "api_responses"), responses, replace_all=True)
    return erase_customers_from(spark, raw, published, responses, ids)
