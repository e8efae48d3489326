"""Content fingerprints of raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.schemas import CONTENT_LEAVES

# Separator between leaves (unit separator) and the text written for null.
LEAF_SEPARATOR = "\u001f"
NULL_LEAF = "\\N"


def record_fingerprint() -> Column:
    """Lower-case hex SHA-256 of the fourteen content leaves joined by the
    unit separator, each raw, null (or under a null parent) written as \\N."""
    leaves = [F.coalesce(F.col(path), F.lit(NULL_LEAF)) for _, path in CONTENT_LEAVES]
    return F.sha2(F.concat_ws(LEAF_SEPARATOR, *leaves), 256)


def content_struct(name_col: Column | None = None) -> Column:
    """The compared content of a record as one struct."""
    name = name_col if name_col is not None else F.col("name")
    return F.struct(
        name.alias("name"),
        F.col("username"),
        F.col("email"),
        F.col("phone"),
        F.col("website"),
        F.col("company"),
        F.col("address"),
    )
