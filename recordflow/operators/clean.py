"""The cleaning transform of the processed layer and its parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import upper_full
from recordflow.operators.ordering import first_by_key
from recordflow.schemas import USER_COLUMNS


def drop_null_keys(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Drop rows where any key is null; nulls in other columns stay."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def project(df: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """Keep ``columns`` in that order and drop the rest.

    A missing column raises before any data is read, at analysis time.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        from pyspark.errors import AnalysisException

        raise AnalysisException(f"missing columns: {', '.join(missing)}")
    return df.select(*columns)


def uppercase(df: DataFrame, columns: Sequence[str] = ("name",)) -> DataFrame:
    """Upper-case text columns with full Unicode mapping; null stays null."""
    return df.withColumns({c: upper_full(c) for c in columns})


def dedup(df: DataFrame, keys: Sequence[str] = ("id",), order_by=None) -> DataFrame:
    """One whole input row per key; null keys form one group.

    Without ``order_by`` any row of the key survives, as ``dropDuplicates``
    keeps it. With ``order_by`` (a list of ``(column, descending, nulls_last)``
    or plain ascending column names) the first row in that order survives.
    Both plans aggregate partially before the shuffle, so a hot key is cut
    down to one row per map task before it moves.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return first_by_key(df, keys, order_by)


def clean_customers(df: DataFrame, order_by=None) -> DataFrame:
    """Dedup on id, drop the null id, upper-case the name, keep eight columns."""
    project(df.limit(0), USER_COLUMNS)
    return (
        df.transform(lambda d: dedup(d, ["id"], order_by))
        .transform(drop_null_keys)
        .transform(uppercase)
        .transform(lambda d: project(d, USER_COLUMNS))
    )
