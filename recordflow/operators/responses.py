"""Checking stored API responses and turning good bodies into records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json_text import BROKEN, OBJECTS, json_elements
from recordflow.functions.text import strip
from recordflow.schemas import ADDRESS_TYPE, COMPANY_TYPE

# Why a response yields no records.
REASON_TRANSPORT = "transport_error"
REASON_STATUS = "status"
REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECTS = "not_objects"


def is_bad_status(status="status", error="error"):
    """A response failed when it has no 2xx status or carries a transport error."""
    s = F.col(status)
    return s.isNull() | (s < 200) | (s >= 300) | F.col(error).isNotNull()


def check_status(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Keep responses with a 2xx status and no transport error.

    ``on_error="fail"`` first runs a check and raises if any response is bad,
    so nothing downstream is written; ``"drop"`` filters them out.
    """
    bad = is_bad_status()
    if on_error == "fail":
        first = df.filter(bad).select("response_id", "status", "error").limit(1).collect()
        if first:
            r = first[0]
            raise RuntimeError(f"response {r['response_id']} failed: status={r['status']} error={r['error']}")
        return df
    if on_error == "drop":
        return df.filter(~bad)
    raise ValueError(f"unknown on_error: {on_error}")


def classify_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``elements`` (the objects of the body as JSON texts, values as they
    were sent), ``shape`` (see ``json_elements``) and ``reason`` (null for a good
    response). Good: status 200, no transport error, and a body of strict JSON
    that is an array of objects or one object.
    """
    found = json_elements(body)
    shape = found["shape"]
    reason = (
        F.when(F.col("error").isNotNull(), F.lit(REASON_TRANSPORT))
        .when(F.col("status").isNull() | (F.col("status") != 200), F.lit(REASON_STATUS))
        .when(strip(body) == "", F.lit(REASON_EMPTY))
        .when(shape.isNull() | (shape == BROKEN), F.lit(REASON_NOT_JSON))
        .when(shape != OBJECTS, F.lit(REASON_NOT_OBJECTS))
    )
    return df.select("*", found["elements"].alias("elements"), shape.alias("shape"), reason.alias("reason"))


def element_rows(checked: DataFrame, keep=("response_id", "run_id")) -> DataFrame:
    """One row per element of each good body: ``position`` (0-based),
    ``record`` (compact JSON text of the element) and ``id`` (the element's
    id when it is an integer, quoted or not)."""
    return listed_elements(checked.withColumn("elements", F.when(F.col("reason").isNull(), F.col("elements"))), keep)


def listed_elements(checked: DataFrame, keep=("response_id", "run_id")) -> DataFrame:
    """``element_rows`` of all bodies, whatever was wrong with them."""
    # The outer explode has no filter that Catalyst would push below a
    # preceding repartition, so the parsing stays spread over its tasks.
    rows = checked.select(*keep, F.posexplode_outer("elements").alias("position", "record")).filter(F.col("position").isNotNull())
    return rows.select(*keep, F.col("position").cast("int").alias("position"), element_id("record").alias("id"), "record")


def element_id(record) -> F.Column:
    """The id in a JSON object's text when it is an integer, quoted or not."""
    raw_id = F.get_json_object(record, "$.id")
    return F.when(raw_id.rlike(r"^-?[0-9]+$"), raw_id.try_cast("bigint"))


# Reading schema of a user object; the id is read as text so that a quoted
# integer is accepted.
_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("company", COMPANY_TYPE),
        T.StructField("address", ADDRESS_TYPE),
    ]
)


def broken_off(checked: DataFrame) -> DataFrame:
    """Responses of status 200 whose body starts as an array but is no strict
    JSON, mostly because it breaks off. Their ``elements`` are the objects that
    are complete."""
    starts = F.col("body").rlike(r"^[ \t\n\r]*\[")
    return checked.filter((F.col("reason") == REASON_NOT_JSON) & starts)


def typed_users(elements: DataFrame, keep=("response_id", "position")) -> DataFrame:
    """Element rows read by name into the eight customer columns; missing
    keys and JSON null give null, extra keys are ignored."""
    u = F.from_json("record", _ELEMENT_SCHEMA)
    return elements.select(*keep, "id", u.alias("u")).select(
        *keep,
        "id",
        *[F.col("u").getField(c).alias(c) for c in ["name", "username", "email", "phone", "website", "company", "address"]],
    )
