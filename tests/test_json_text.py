"""Reading JSON bodies: all texts are made up, many deliberately broken."""

import json
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from recordflow.jobs import fetching
from recordflow.operators.responses import broken_off, classify_bodies, element_rows, listed_elements
from recordflow.sources.files import read_parquet

SCHEMA = "response_id long, target_id long, run_id long, status int, error string, body string, url string"


def test_a_body_that_breaks_off_gives_its_first_objects(spark):
    objects = [{"id": i, "name": f"n, {i}]", "tags": [1, {"x": None}]} for i in range(4)]
    body = json.dumps(objects, indent=1)
    rows = [(i, 1, 1, 200, None, body[:i], "u") for i in range(len(body) + 1)]
    checked = classify_bodies(spark.createDataFrame(rows, SCHEMA))
    whole = [(r.position, r.id, r.record) for r in element_rows(checked).collect()]
    assert whole == [(i, i, json.dumps(o, separators=(",", ":"))) for i, o in enumerate(objects)]
    ends = [i for i in range(len(body)) if body[: i + 1].endswith("\n }")]
    got = {}
    for r in listed_elements(broken_off(checked)).collect():
        got.setdefault(r.response_id, []).append((r.position, r.id, r.record))
    assert got == {i: whole[: sum(e < i for e in ends)] for i in range(ends[0] + 1, len(body))}


def test_skipped_bodies_are_counted_and_scalars_told_from_arrays(spark, tmp_path):
    bodies = ['[{"id": 1, "a.b": {"c": 1}}]', "42", "[1]", "[{", " "]
    rows = [(i, i, 1, 200, None, b, "u") for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "api_responses.parquet"))
    skipped = Observation()
    assert fetching.parse_response_bodies(spark, str(tmp_path), skipped).count() == 1
    assert skipped.get == {"n_skipped": 4}
    assert fetching.schema_drift_per_run(spark, str(tmp_path)).first().n_bad_bodies == 3
    assert {r.path for r in fetching.infer_response_schema(spark, str(tmp_path)).collect()} == {"id", "a.b", "a.b.c"}


def test_pages_of_broken_bodies_are_listed(spark, tmp_path, monkeypatch):
    rows = [(1, 1, 1, 200, None, '[{"id": 5}, {', " HTTPS://h.test/A "), (2, 2, 1, 200, None, "[{", "b"), (3, 3, 1, 200, None, "<html>", "c"), (4, 4, 1, 500, None, "[{", "d")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "api_responses.parquet"))
    monkeypatch.setattr(fetching, "work_folder", lambda spark, purpose: os.path.join(tmp_path, purpose))
    assert [tuple(r) for r in fetching.recover_truncated_responses(spark, str(tmp_path)).collect()] == [(1, 1, 0, 5, '{"id":5}')]
    again = read_parquet(spark, str(tmp_path / "recovered" / "fetch-again")).collect()
    assert sorted((r.response_id, r.url, r.n_recovered) for r in again) == [(1, "https://h.test/a", 1), (2, "b", 0)]
