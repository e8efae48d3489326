"""Catalog tables: loading, replacing, swapping in new snapshots, reading."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.files import _fs, note_written, path_exists, remove_own_folder, remove_written


def _database(name: str) -> str | None:
    parts = name.split(".")
    return parts[-2] if len(parts) > 1 else None


def ensure_database(spark: SparkSession, name: str) -> None:
    db = _database(name)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def load_table(df: DataFrame, name: str, path: str, keep: int | None = None) -> str:
    """Create the database and table when absent, else replace all rows and
    the schema.

    Rows are fully written to a new version under ``path`` before the catalog
    points the table at it. So readers see the old rows or the new ones, and a
    failed load leaves the old ones and no files of its own. With ``keep``, all
    but the newest ``keep`` versions expire, see ``expire_versions``.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    version = f"{path.rstrip('/')}/snapshot-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    try:
        df.write.parquet(version)
        use_version(spark, name, version)
    except Exception:
        remove_own_folder(spark, version)
        raise
    note_written(spark, version)
    if keep is not None:
        expire_versions(spark, name, path, keep)
    return name


def use_version(spark: SparkSession, name: str, version: str) -> None:
    """Point the table at the files of one of its versions.

    With an unchanged schema this is one change of the catalog. A table of the
    new schema is made ready beside the old one, then the two change names.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    elif spark.table(name).schema == spark.read.parquet(version).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    else:
        ready, aside = (f"{name}_{uuid.uuid4().hex}" for _ in range(2))
        spark.sql(f"CREATE TABLE {ready} USING parquet LOCATION '{version}'")
        spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")
        try:
            spark.sql(f"ALTER TABLE {ready} RENAME TO {name}")
        except Exception:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")
            spark.sql(f"DROP TABLE {ready}")
            raise
        spark.sql(f"DROP TABLE {aside}")
    spark.catalog.refreshTable(name)


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions that loads left under ``path``, the oldest first."""
    fs, folder = _fs(spark, path)
    found = [str(s.getPath()) for s in fs.listStatus(folder)] if fs.exists(folder) else []
    complete = [f for f in found if re.fullmatch(r"snapshot-[0-9]+-[0-9a-f]+", f.rsplit("/", 1)[1]) and path_exists(spark, f"{f}/_SUCCESS")]
    return sorted(complete)


def current_version(spark: SparkSession, name: str) -> str:
    """The folder whose files the table reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def expire_versions(spark: SparkSession, name: str, path: str, keep: int) -> list[str]:
    """Remove all but the newest ``keep`` versions of the table, never the one it
    reads, however old. Only versions that this process wrote are removed;
    returns the expired ones of earlier processes, for their owner to remove."""
    versions, current = table_versions(spark, path), current_version(spark, name).rsplit("/", 1)[1]
    old = versions[: max(0, len(versions) - keep)]
    return remove_written(spark, [v for v in old if v.rsplit("/", 1)[1] != current])


def read_table(spark: SparkSession, name: str, columns=None) -> DataFrame:
    """Read a catalog table by its qualified name, optionally projecting.

    The session's cached file listing is refreshed first, since a load from
    another session or application may have replaced the files.
    """
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    return df.select(*columns) if columns else df
