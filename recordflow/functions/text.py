"""Generic text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including Unicode space separators.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (null stays null)."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def upper_full(c) -> Column:
    """Upper-case with full Unicode case mapping (``ß`` becomes ``SS``).

    Spark's ``upper`` already applies the full mapping and keeps combining
    marks, spacing and characters without case as they are.
    """
    return F.upper(col_of(c))


def fold_key(c) -> Column:
    """Grouping key that ignores case and outer white space."""
    return F.lower(strip(c))


def is_blank(c) -> Column:
    """True when the text is null or white space only."""
    return col_of(c).isNull() | (strip(c) == F.lit(""))
