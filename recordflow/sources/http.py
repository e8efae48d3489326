"""Fetching URLs over HTTP as a distributed job."""

from __future__ import annotations

import sys
import threading
import time
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.web import url_host
from recordflow.sources.calls import add_results, in_order, row_values

# Functions of this module travel to the workers with the job, so they need no copy of it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport factory is called once per task and returns a function
# ``(url, timeout) -> (status, body)`` that raises on transport failure. It may
# return the text of such a failure as a third value instead. Several threads call it.
TransportFactory = Callable[[], Callable[[str, float], tuple]]


def urllib_transport() -> Callable[[str, float], tuple[int, str]]:
    """Plain HTTP GET without auth, paging or retry; HTTP error statuses are
    returned, not raised."""
    import urllib.error
    import urllib.request

    def get(url: str, timeout: float) -> tuple[int, str]:
        if not url.strip().lower().startswith(("http://", "https://")):
            raise ValueError("only http and https urls are fetched")
        try:
            with urllib.request.urlopen(url.strip(), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


def may_pass(status: int | None, error: str | None) -> bool:
    """Whether a failed reply may be a passing fault: no reply, a host that asks
    to slow down, or a fault on its side."""
    return error is not None or status is None or status == 429 or status >= 500


def fetch(
    df: DataFrame,
    url_col: str = "url",
    timeout: float = 30.0,
    transport: TransportFactory = urllib_transport,
    partitions: int | None = None,
    per_host: int = 32,
    in_flight: int = 16,
    tries: int = 1,
    wait: float = 1.0,
    host: Column | None = None,
) -> DataFrame:
    """GET every ``url_col`` of ``df`` and add the last reply's ``status``,
    ``body``, ``error`` (transport failure text, null on a reply) and
    ``elapsed_ms``, and ``n_requests``.

    A reply that may be a passing fault is asked for again, up to ``tries``
    requests in all, after ``wait`` seconds that double each time. Rows are dealt
    to ``partitions`` tasks, by default one per core, with up to ``in_flight``
    requests each. A host, by default that of the url, never has more than
    ``per_host`` requests in flight: its rows go to so many tasks at most, which
    share the limit. Write the result before using it twice: every action on the
    returned frame fetches again.
    """
    tasks = partitions or df.sparkSession.sparkContext.defaultParallelism
    slots = min(per_host, tasks)
    added = {"status": T.IntegerType(), "body": T.StringType(), "error": T.StringType(), "elapsed_ms": T.IntegerType(), "n_requests": T.IntegerType()}
    out_schema = T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])

    def run(batches):
        get = transport()
        limits = defaultdict(lambda: threading.Semaphore(per_host // slots))
        fields = pa.schema([("status", pa.int32()), ("body", pa.string()), ("error", pa.string()), ("elapsed_ms", pa.int32()), ("n_requests", pa.int32())])

        def ask(url, limit):
            for request in range(1, tries + 1):
                with limit:
                    start = time.monotonic()
                    try:
                        status, body, *failure = get(url, timeout)
                        error = failure[0] if failure else None
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    elapsed = int((time.monotonic() - start) * 1000)
                if request == tries or not may_pass(status, error):
                    return status, body, error, elapsed, request
                time.sleep(wait * 2 ** (request - 1))

        for batch in batches:
            requests = ((url, limits[h]) for url, h in row_values(batch, url_col, "_host"))
            yield from add_results(batch.drop_columns(["_host"]), in_order(ask, requests, in_flight), fields)

    named = df.withColumn("_host", F.coalesce(url_host(url_col) if host is None else host, F.lit("")))
    slot = F.pmod(F.xxhash64(url_col), F.lit(slots))
    dealt = named.repartitionById(tasks, F.pmod(F.xxhash64("_host") + slot, F.lit(tasks)).cast("int"))
    return dealt.mapInArrow(run, out_schema)
