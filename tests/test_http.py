"""HTTP fetch with a stand-in transport (the urls are made up for the test)."""

import time
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.operators.responses import check_status
from recordflow.plans.run import STAGES, run_from_urls, stage_rows
from recordflow.sources.http import fetch


def fake_transport():
    def get(url, timeout):
        if "missing" in url:
            return 404, '{"error": "not found"}'
        if "broken" in url:
            return 500, "<html>error</html>"
        if "slow" in url:
            raise TimeoutError(f"read timed out after {timeout} s")
        return 200, '[{"id": 1}]'

    return get


def test_fetch_records_status_body_and_error(spark):
    urls = spark.createDataFrame(
        [(i, u) for i, u in enumerate(["https://h.test/ok", "https://h.test/missing", "https://h.test/broken", "https://h.test/slow"])],
        "response_id bigint, url string",
    )
    got = {r.url.rsplit("/", 1)[1]: r for r in fetch(urls, "url", timeout=30.0, transport=fake_transport, partitions=2).collect()}
    assert (got["ok"].status, got["ok"].body, got["ok"].error) == (200, '[{"id": 1}]', None)
    assert got["missing"].status == 404 and got["broken"].status == 500
    assert got["slow"].status is None and "timed out after 30.0 s" in got["slow"].error
    assert all(r.elapsed_ms is not None and r.elapsed_ms >= 0 for r in got.values())
    fetched = fetch(urls, "url", transport=fake_transport)
    with pytest.raises(RuntimeError):
        check_status(fetched, "fail")
    assert [r.url for r in check_status(fetched, "drop").collect()] == ["https://h.test/ok"]


def slow_transport():
    """Answers after 0.2 s with the time, thread and task of the call."""
    import os
    import threading

    def get(url, timeout):
        start = time.time()
        time.sleep(0.2)
        return 200, f"{start} {time.time()} {threading.get_ident()} {os.getpid()}"

    return get


def test_requests_run_in_parallel_within_the_limit_of_a_host(spark):
    urls = spark.range(48).select(F.concat(F.lit("https://"), F.when(F.col("id") < 40, "a").otherwise("b"), F.lit(".test/"), "id").alias("url"))
    rows = fetch(urls, transport=slow_transport, partitions=4, per_host=8).collect()
    assert len({r.url for r in rows}) == 48
    calls = [(r.url[8], *map(float, r.body.split()[:2])) for r in rows]
    most = {host: max(sum(h == host and s <= at < e for h, s, e in calls) for h, at, _ in calls if h == host) for host in "ab"}
    assert 4 < most["a"] <= 8 and most["b"] <= 8
    assert len({r.body.split()[3] for r in rows}) > 1 and len({r.body.split()[2] for r in rows}) > 4


def test_a_passing_fault_is_asked_again(spark):
    def failing_transport():
        asked = {}

        def get(url, timeout):
            asked[url] = asked.get(url, 0) + 1
            if url.endswith("gone"):
                return 404, None
            if url.endswith("reset"):
                return None, None, "connection reset"
            return (200, "ok") if asked[url] == 3 else (503, "busy")

        return get

    urls = spark.createDataFrame([("https://h.test/busy",), ("https://h.test/gone",), ("https://h.test/reset",)], "url string")
    rows = fetch(urls, transport=failing_transport, tries=4, wait=0.01).collect()
    got = {r.url.rsplit("/", 1)[1]: (r.n_requests, r.status, r.body, r.error) for r in rows}
    assert got == {"busy": (3, 200, "ok", None), "gone": (1, 404, None, None), "reset": (4, None, None, "connection reset")}


def test_a_run_goes_on_after_its_last_finished_stage(spark, tmp_path):
    asked, broken = tmp_path / "asked", tmp_path / "broken"
    asked.mkdir()
    broken.touch()

    def noting(kind, answer):
        def call(*request):
            (asked / f"{kind}-{time.time_ns()}").touch()
            return answer

        return lambda: call

    def failing_model():
        raise ConnectionError("made-up failure")

    pages = spark.createDataFrame([(1, "https://h.test/1")], "target_id bigint, url string")
    table, body = "recordflow_test_db.resumed", '[{"id": 1, "name": "a"}, {"id": 2}]'

    def start(until, model=noting("model", "summary")):
        return run_from_urls(spark, pages, 1, str(tmp_path / "run"), table, model, noting("page", (200, body)), until=until)

    for stage in STAGES[:-1]:
        assert start(stage) is None
    with pytest.raises(Exception, match="made-up"):
        start("summarise", failing_model)
    for _ in range(2):
        row = start("summarise").first()
        assert (row.n_landed, row.n_clean, row.n_records, row.response) == (2, 2, 2, "summary")
    assert [f.name.split("-")[0] for f in sorted(asked.iterdir())] == ["model", "page"]
    rows = {r.stage: r.n_rows for r in stage_rows(spark, 1, str(tmp_path / "run"), table).collect()}
    assert rows == {"fetch": 1, "land": 2, "clean": 2, "load": 2, "summarise": 1}
