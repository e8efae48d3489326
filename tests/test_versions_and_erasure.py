"""Old copies expire, earlier versions come back, erased customers are gone.
All customers and bodies are made up."""

import os

import pytest
from pyspark.sql import functions as F
from recordflow.sources import files
from recordflow.sources.catalog import current_version, expire_versions, load_table, read_table, table_versions, use_version
from recordflow.sources.files import read_parquet, replaced_copies, write_parquet


def test_replaced_folders_expire(spark, tmp_path):
    path = str(tmp_path / "out")
    for i in range(10):
        write_parquet(spark.range(i, i + 1), path, keep=2)
    assert [r.id for r in read_parquet(spark, path).collect()] == [9]
    assert [read_parquet(spark, c).first().id for c in replaced_copies(spark, path)] == [7, 8]


def test_copies_of_other_processes_are_left_to_their_owner(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    for i in range(3):
        write_parquet(spark.range(i), path)
    monkeypatch.setattr(files, "_written", set())
    left = files.expire_copies(spark, path, keep=0)
    assert left == replaced_copies(spark, path) and len(left) == 2


def test_versions_of_a_table_expire_and_come_back(spark, tmp_path):
    name, path = "recordflow_test_db.versions", str(tmp_path / "table")
    for i in range(6):
        load_table(spark.range(i, i + 1).withColumn(f"c{i // 5}", F.lit(i)), name, path, keep=3)
    versions = table_versions(spark, path)
    assert len(versions) == 3 and current_version(spark, name).endswith(versions[-1].rsplit("/", 1)[1])
    use_version(spark, name, versions[0])
    assert read_table(spark, name).collect() == [(3, 3)] and read_table(spark, name).columns == ["id", "c0"]
    assert expire_versions(spark, name, path, keep=1) == []
    assert table_versions(spark, path) == [versions[0], versions[2]]
    with pytest.raises(Exception):
        load_table(spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("id")), name, path, keep=1)
    assert read_table(spark, name).collect() == [(3, 3)]
