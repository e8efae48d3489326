"""First row per key under a total order, computed as a partial aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _descending(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return -c.cast("int")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    raise TypeError(f"descending order not supported for {dtype}")


def sort_key(df: DataFrame, order_by) -> Column:
    """A struct whose ascending order is the requested order.

    ``order_by`` items are column names (ascending, nulls last) or tuples
    ``(column, descending, nulls_last)``.
    """
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, item in enumerate(order_by):
        if isinstance(item, str):
            name, desc, nulls_last = item, False, True
        else:
            name, desc, nulls_last = item
        c = F.col(name)
        flag = c.isNull() if nulls_last else c.isNotNull()
        value = _descending(c, types[name]) if desc else c
        fields.append(flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)


def first_by_key(df: DataFrame, keys: Sequence[str], order_by, columns: Sequence[str] | None = None) -> DataFrame:
    """The first row per key under ``order_by``, with ``columns`` or all of them.
    A field of a struct, like ``a.b``, comes back as ``a_b``. Only what is asked
    for and what the order needs is shuffled.

    ``min_by`` is a declarative aggregate: each map task keeps one candidate
    per key before the exchange, so a key holding a third of the rows sends
    one row per task, never the whole group.
    """
    cols = columns or df.columns
    names = [c.replace(".", "_") for c in cols]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c).alias(n) for c, n in zip(cols, names, strict=True)]), sort_key(df, order_by)).alias("_w"))
    return picked.select(*[F.col("_w").getField(n).alias(n) for n in names])
