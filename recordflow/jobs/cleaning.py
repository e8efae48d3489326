"""Jobs of the processed layer: null ids, projection, dedup, upper-casing,
the cleaning job itself and the current snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.sqlparts import LATEST_USERS, UPPER_NAME
from recordflow.operators.clean import clean_customers, dedup, drop_null_keys, project, uppercase
from recordflow.operators.versions import latest_by_id
from recordflow.schemas import CONTENT_LEAVES, RAW_COLUMNS, USER_COLUMNS
from recordflow.session import work_folder
from recordflow.sources.files import read_parquet, write_parquet
from recordflow.sources.tables import read_named


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "user_records").select(*RAW_COLUMNS)


def drop_null_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a non-null id, every column and repeat kept."""
    return drop_null_keys(raw_records(spark, root), ["id"])


NON_NULL_ID_ROWS_SQL = """
SELECT id, name, username, email, phone, website, company, address, run_id, response_id, fetched_at
FROM user_records WHERE id IS NOT NULL
"""


def project_user_columns(spark: SparkSession, root: str) -> DataFrame:
    """The eight customer columns of every raw row, in their fixed order."""
    return project(read_named(spark, root, "user_records"), USER_COLUMNS)


USER_COLUMNS_SQL = "SELECT id, name, username, email, phone, website, company, address FROM user_records"


def dedup_by_id_any(spark: SparkSession, root: str) -> DataFrame:
    """One arbitrary whole row per id (null ids are one group)."""
    return dedup(raw_records(spark, root), ["id"])


def dedup_latest_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The latest raw row per non-null id, columns unchanged."""
    return latest_by_id(raw_records(spark, root))


LATEST_ROW_PER_ID_SQL = f"""
WITH {LATEST_USERS}
SELECT id, name, username, email, phone, website, company, address, run_id, response_id, fetched_at FROM latest
"""


def upper_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its name upper-cased (full Unicode mapping)."""
    return uppercase(raw_records(spark, root), ["name"])


UPPER_NAMES_SQL = f"""
SELECT id, {UPPER_NAME} AS name, username, email, phone, website, company, address, run_id, response_id, fetched_at
FROM user_records
"""


def clean_user_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The processed-layer job: one row per non-null id, name upper-cased,
    eight columns, written as Parquet over the previous output and read back.
    ``out`` is the layer's folder; without it, each call gets a new one."""
    out = out or work_folder(spark, "processed")
    write_parquet(clean_customers(read_named(spark, root, "user_records")), out)
    return read_parquet(spark, out)


def current_users(raw: DataFrame) -> DataFrame:
    """Latest version per id with the name upper-cased."""
    return uppercase(latest_by_id(raw), ["name"])


def build_current_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current snapshot: latest version per id, name upper-cased, with
    the run and fetch time of the winning row; written as Parquet over the
    snapshot in ``out``, or to a new folder without it."""
    cols = USER_COLUMNS + ["run_id", "fetched_at"]
    out = out or work_folder(spark, "current")
    write_parquet(current_users(raw_records(spark, root)).select(*cols), out)
    return read_parquet(spark, out)


CURRENT_USERS_SQL = f"""
WITH {LATEST_USERS}
SELECT id, {UPPER_NAME} AS name, username, email, phone, website, company, address, run_id, fetched_at FROM latest
"""


def flatten_users(df: DataFrame) -> DataFrame:
    """Nested company and address leaves as flat columns."""
    return df.select("id", *[F.col(path).alias(name) for name, path in CONTENT_LEAVES])


def flatten_current_users(spark: SparkSession, root: str) -> DataFrame:
    """Current users with company and address leaves as flat columns."""
    return flatten_users(current_users(raw_records(spark, root)))


FLAT_CURRENT_USERS_SQL = f"""
WITH {LATEST_USERS}
SELECT id, {UPPER_NAME} AS name, username, email, phone, website,
       company.name AS company_name, company.catchPhrase AS company_catch_phrase, company.bs AS company_bs,
       address.street AS street, address.suite AS suite, address.city AS city, address.zipcode AS zipcode,
       address.geo.lat AS lat, address.geo.lng AS lng
FROM latest
"""
