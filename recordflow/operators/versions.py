"""Latest version of each customer in the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recordflow.functions.fingerprint import record_fingerprint
from recordflow.operators.clean import drop_null_keys
from recordflow.operators.ordering import first_by_key

# Order that picks the current version of a customer among its raw rows:
# newest fetch, then the later run and response, then the smallest e-mail
# in binary order with null last; rows still tied are ordered by their content
# fingerprint, so the choice never depends on input order.
LATEST_ORDER = [
    ("fetched_at", True, True),
    ("run_id", True, True),
    ("response_id", True, True),
    ("email", False, True),
    ("_fp", False, True),
]


def latest_by_id(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null id: its latest version, with ``columns`` or all
    columns of ``raw``, unchanged."""
    keyed = drop_null_keys(raw, ["id"]).withColumn("_fp", record_fingerprint())
    return first_by_key(keyed, ["id"], LATEST_ORDER, columns or raw.columns)
