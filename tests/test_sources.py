"""Readers, writers, catalog loads and response checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recordflow.jobs import cleaning, fetching, storage
from recordflow.operators.responses import check_status, classify_bodies, element_rows, typed_users
from recordflow.schemas import RAW_COLUMNS
from recordflow.sources import files
from recordflow.plans.backfill import replay_loads
from recordflow.sources.catalog import load_table, read_table
from recordflow.sources.files import read_json, read_parquet, write_json_arrays, write_json_lines
from tests.oracle import spark_rows


def scratch():
    return tempfile.mkdtemp(prefix="recordflow-test-")


RESPONSES = "response_id bigint, run_id bigint, target_id bigint, status int, error string, body string"


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


def test_classify_bodies(spark):
    # Made-up response bodies, some deliberately broken.
    rows = [
        (1, 1, 1, 200, None, '[{"id": 1, "name": "a", "x": [1]}, {"id": "2"}]'),
        (2, 1, 2, 200, None, '{"id": 3}'),
        (3, 1, 3, 200, None, '[{"id": 4}] trailing'),
        (4, 1, 4, 200, None, '[{"id": 5'),
        (5, 1, 5, 200, None, ""),
        (6, 1, 6, 200, None, "<html>down</html>"),
        (7, 1, 7, 200, None, "[1, 2]"),
        (8, 1, 8, 503, None, '{"error": "busy"}'),
        (9, 1, 9, None, "timeout", None),
        (10, 1, 10, 200, None, "  [ ]  "),
    ]
    got = {r.response_id: r.reason for r in classify_bodies(responses(spark, rows)).collect()}
    assert got == {1: None, 2: None, 3: "not_json", 4: "not_json", 5: "empty", 6: "not_json", 7: "not_objects", 8: "status", 9: "transport_error", 10: None}
    # One value and nothing after it; a key may occur twice.
    tails = [" garbage]", '[{"id": 2}]', ',[{"id": 2}]', "]", "}", ',"b":[1]', "}]"]
    after = [(i, 1, i, 200, None, f'[{{"id": 1}}]{tail}') for i, tail in enumerate(tails)]
    assert {r.reason for r in classify_bodies(responses(spark, after)).collect()} == {"not_json"}
    odd = [(1, 1, 1, 200, None, '{"id": 1, "id": 2}'), (2, 1, 2, 200, None, "[{'id': 1}]"), (3, 1, 3, 200, None, '{"id": NaN}')]
    assert {r.response_id: r.reason for r in classify_bodies(responses(spark, odd)).collect()} == {1: None, 2: "not_json", 3: "not_json"}
    elems = element_rows(classify_bodies(responses(spark, rows))).collect()
    assert sorted((r.response_id, r.position, r.id) for r in elems) == [(1, 0, 1), (1, 1, 2), (2, 0, 3)]
    first = [r.record for r in elems if r.response_id == 1 and r.position == 0][0]
    assert first == '{"id":1,"name":"a","x":[1]}'
    typed = typed_users(element_rows(classify_bodies(responses(spark, rows))))
    assert sorted(r.id for r in typed.collect()) == [1, 2, 3]


def test_check_status_fail_mode_raises_before_write(spark):
    df = responses(spark, [(1, 1, 1, 200, None, "[]"), (2, 1, 2, 500, None, "x")])
    with pytest.raises(RuntimeError):
        check_status(df, "fail")
    assert [r.response_id for r in check_status(df, "drop").collect()] == [1]
    ok = responses(spark, [(1, 1, 1, 204, None, "")])
    assert check_status(ok, "fail").count() == 1


def test_parse_bodies_fail_and_skip(spark):
    rows = [(1, 1, 1, 200, None, '[{"id": 1}]'), (2, 1, 2, 200, None, "[{")]
    checked = classify_bodies(responses(spark, rows))
    with pytest.raises(ValueError):
        fetching.parse_bodies(checked, on_bad="fail")
    parsed, skipped = fetching.parse_bodies(checked, on_bad="skip")
    assert skipped.count() == 1 and parsed.count() == 1


def test_json_layouts_round_trip(spark, small_root):
    raw = storage.raw_records(spark, small_root).repartition(4)
    lines = scratch()
    write_json_lines(raw, lines)
    back = read_json(spark, lines, schema=raw.schema).select(*RAW_COLUMNS)
    assert spark_rows(back) == spark_rows(raw)
    arrays = scratch()
    write_json_arrays(raw, arrays, "response_id")
    n_files = len([f for f in os.listdir(arrays) if f.startswith("part-")])
    assert n_files == raw.select("response_id").distinct().count()
    inferred = read_json(spark, arrays, multiline=True)
    assert inferred.count() == raw.count()
    assert inferred.columns == sorted(inferred.columns)


def test_many_small_array_files_are_read_in_few_tasks(spark):
    folder = os.path.join(scratch(), "arrays")
    rows = spark.range(1400).select(F.when(F.col("id") >= 2, F.expr("id div 2")).alias("page"), "id", F.lit("é\n").alias("v"))
    write_json_arrays(rows, folder, "page")
    assert len(os.listdir(folder)) == 700  # no check sums or marks beside them
    back = read_json(spark, folder, multiline=True)
    assert back.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert spark_rows(back.select("page", "id", "v")) == spark_rows(rows)


def test_truncated_array_file_fails_read(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('[{"id": 1}, {"id": 2')  # made-up truncated file
    with pytest.raises(Exception):
        read_json(spark, folder, multiline=True, failfast=True).collect()


@pytest.mark.parametrize("job", [cleaning.clean_user_records, cleaning.build_current_users])
def test_a_layer_is_replaced_in_its_own_folder(spark, small_root, tmp_path, job):
    root, out = tmp_path / "tables", str(tmp_path / "layer")
    expected = job(spark, small_root, out).count()
    rows = spark.read.parquet(f"{small_root}/user_records.parquet")
    few = {r.id for r in rows.filter("id is not null").select("id").distinct().orderBy("id").limit(3).collect()}
    rows.filter(F.col("id").isin(few)).write.parquet(str(root / "user_records.parquet"))
    assert expected > 3
    assert {r.id for r in job(spark, str(root), out).collect()} == few
    assert spark.read.parquet(out).count() == 3


def test_glob_read_ignores_stray_files(spark, small_root):
    df = read_parquet(spark, os.path.join(small_root, "runs.parquet"))
    folder = scratch()
    df.write.mode("overwrite").parquet(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not data")
    assert read_parquet(spark, folder).count() == df.count()


def test_table_second_load_replaces_rows_and_schema(spark):
    path = os.path.join(scratch(), "t")
    a = spark.range(5).withColumn("x", F.lit("a"))
    load_table(a, "recordflow_test_db.t", path)
    b = spark.range(2).withColumn("y", F.lit(1))
    load_table(b, "recordflow_test_db.t", path)
    back = read_table(spark, "recordflow_test_db.t")
    assert back.columns == ["id", "y"] and back.count() == 2
    # A new session sees and replaces the same table.
    other = spark.newSession()
    load_table(other.range(3).withColumn("y", F.lit(2)), "recordflow_test_db.t", path)
    assert read_table(spark, "recordflow_test_db.t").count() == 3


def test_ingest_lands_per_run_and_quarantines(spark):
    rows = [
        (1, 1, 1, 200, None, '[{"id": 1}, {"id": 2}]'),
        (2, 2, 2, 200, None, '{"id": 3, "extra": true}'),
        (3, 2, 3, 502, None, "<html/>"),
        (4, 2, 4, 200, None, None),
    ]
    out = scratch()
    landed = fetching.ingest(classify_bodies(responses(spark, rows).filter("body is not null")), out).collect()
    assert sorted((r.run_id, r.id) for r in landed) == [(1, 1), (1, 2), (2, 3)]
    assert [d for d in sorted(os.listdir(os.path.join(out, "raw"))) if d.startswith("run_id=")] == ["run_id=1", "run_id=2"]
    q = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.response_id, r.reason) for r in q] == [(3, "status")]
    # A rerun with the same responses gives the same rows.
    again = fetching.ingest(classify_bodies(responses(spark, rows).filter("body is not null")), out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, landed))


def test_infer_schema_types(spark):
    rows = [(1, 1, 1, 200, None, '[{"id": 1, "a": 1, "b": "x", "c": {"d": null}, "t": ["q"]}, {"id": "2", "a": 1.5, "b": 3}]')]
    elems = element_rows(classify_bodies(responses(spark, rows)))
    got = {r.path: (r.spark_type, r.n_present) for r in fetching.infer_schema_rows(elems).collect()}
    assert got["id"] == ("string", 2)
    assert got["a"] == ("double", 2)
    assert got["b"] == ("string", 2)
    assert got["c"] == ("struct", 1)
    assert got["c.d"] == ("string", 0)
    assert got["t"] == ("array<string>", 1)


def test_failed_load_keeps_the_old_table(spark):
    base = scratch()
    load_table(spark.range(3), "recordflow_test_db.pub", base)
    load_table(spark.range(5, 7), "recordflow_test_db.pub", base)
    assert sorted(r.id for r in read_table(spark, "recordflow_test_db.pub").collect()) == [5, 6]
    load_table(spark.range(2).withColumn("x", F.lit("a")), "recordflow_test_db.pub", base)
    assert read_table(spark, "recordflow_test_db.pub").columns == ["id", "x"]
    with pytest.raises(Exception):
        load_table(spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("z")), "recordflow_test_db.pub", base)
    assert read_table(spark, "recordflow_test_db.pub").count() == 2


def test_replayed_loads_leave_the_last_complete_one(spark):
    base = scratch()
    name = f"recordflow_test_db.replay_{os.path.basename(base).replace('-', '_')}"
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id"))
    loads = [(1, broken), (2, spark.range(4)), (3, broken), (4, spark.range(0)), (5, spark.range(2))]
    got = [tuple(r) for r in replay_loads(spark, loads, name, base).orderBy("run_id").collect()]
    assert got == [(1, False, None, 0), (2, True, 2, 4), (3, False, 2, 4), (4, True, 4, 0), (5, True, 5, 2)]
    assert len(os.listdir(base)) == 3  # one folder per complete load


def test_failed_json_write_keeps_previous_snapshot(spark):
    folder = os.path.join(scratch(), "raw")
    first = spark.range(3).select(F.col("id"), F.lit("a").alias("v"))
    write_json_lines(first, folder)
    failing = spark.range(3).select(F.col("id"), F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise("b").alias("v"))
    with pytest.raises(Exception):
        write_json_lines(failing, folder)
    back = read_json(spark, folder, schema=first.schema)
    assert sorted((r.id, r.v) for r in back.collect()) == [(0, "a"), (1, "a"), (2, "a")]


def test_failed_switch_keeps_previous_snapshot(spark, monkeypatch):
    folder = os.path.join(scratch(), "processed")
    files.write_parquet(spark.range(3), folder)
    move, calls = files._move, []

    def second_fails(fs, source, target):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("made-up failure")
        move(fs, source, target)

    monkeypatch.setattr(files, "_move", second_fails)
    with pytest.raises(OSError):
        files.write_parquet(spark.range(5), folder)
    assert read_parquet(spark, folder).count() == 3


def test_time_buckets_ignore_session_zone(spark, small_root):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = {(r.host, r.hour.isoformat() if r.hour else None, r.n) for r in fetching.error_rates_hourly(spark, small_root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {(r.host, r.hour.isoformat() if r.hour else None, r.n) for r in fetching.error_rates_hourly(spark, small_root).collect()}
    assert shifted == utc


def test_empty_inputs(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write("[]")
    assert read_json(spark, folder, multiline=True).count() == 0
    none = responses(spark, [(1, 1, 1, 200, None, "[]")])
    assert fetching.infer_schema_rows(element_rows(classify_bodies(none))).count() == 0


def test_ingest_replaces_its_runs_and_keeps_other_runs(spark):
    out = scratch()

    def land(*rows):
        return fetching.ingest(classify_bodies(responses(spark, list(rows))), out)

    land((1, 33, 1, 200, None, '[{"id": 1234567890123456789}]'), (2, 33, 2, 502, None, "<html/>"))
    both = land((3, 34, 3, 200, None, '[{"id": 9223372036854775807}, {"id": 9223372036854775808}]'), (4, 34, 4, 200, None, ""))
    assert {(r.run_id, r.id) for r in both.collect()} == {(33, 1234567890123456789), (34, 9223372036854775807), (34, None)}
    assert {r.response_id for r in fetching.read_quarantine(spark, out).collect()} == {2, 4}
    # Run 33 again, with nothing good and nothing new: its old rows are gone.
    again = land((2, 33, 2, 502, None, "<html/>"))
    assert {r.run_id for r in again.collect()} == {34}
    land((1, 33, 1, 200, None, '[{"id": 5}]'))
    assert {r.response_id for r in fetching.read_quarantine(spark, out).collect()} == {4}
