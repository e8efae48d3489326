"""Replay of earlier loads into the users table, one run after the other."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.catalog import load_table, read_table

log = logging.getLogger(__name__)


def replay_loads(spark: SparkSession, loads: Iterable[tuple[int, DataFrame]], table: str, path: str) -> DataFrame:
    """Load the customers of each ``(run_id, customers)`` in turn, each load in
    place of the one before, and report what the table holds after it.

    A load that breaks off is logged and reported, and the next one goes on:
    until then the table keeps the rows of the last complete load. Returns
    ``(run_id, loaded, table_run, n_rows)``; ``table_run`` is null while no load
    has completed. Only these four values per run pass through the driver.
    """
    report, table_run, n_rows = [], None, 0
    for run_id, customers in loads:
        try:
            load_table(customers, table, path)
            loaded, table_run = True, run_id
        except (PySparkException, Py4JJavaError) as error:
            log.warning("load of run %s broke off: %s", run_id, type(error).__name__)
            loaded = False
        if table_run is not None:
            n_rows = read_table(spark, table).count()
        report.append((run_id, loaded, table_run, n_rows))
    return spark.createDataFrame(report, "run_id bigint, loaded boolean, table_run bigint, n_rows bigint")
