"""Column lists and schemas of the customer record."""

from pyspark.sql import types as T

# The eight customer columns, in the order the processed layer keeps them.
USER_COLUMNS = ["id", "name", "username", "email", "phone", "website", "company", "address"]

# The five columns rendered into prompts.
CONTACT_COLUMNS = ["id", "name", "email", "phone", "website"]

# Lineage columns the raw layer adds to each landed record.
LINEAGE_COLUMNS = ["run_id", "response_id", "fetched_at"]

RAW_COLUMNS = USER_COLUMNS + LINEAGE_COLUMNS

# Content columns compared when deciding whether a record changed.
CONTENT_COLUMNS = ["name", "username", "email", "phone", "website", "company", "address"]

COMPANY_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("catchPhrase", T.StringType()),
        T.StructField("bs", T.StringType()),
    ]
)

GEO_TYPE = T.StructType([T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())])

ADDRESS_TYPE = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geo", GEO_TYPE),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("company", COMPANY_TYPE),
        T.StructField("address", ADDRESS_TYPE),
    ]
)

RAW_SCHEMA = T.StructType(
    USER_SCHEMA.fields
    + [
        T.StructField("run_id", T.LongType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The fourteen leaf fields of a record's content, as (output name, path).
CONTENT_LEAVES = [
    ("name", "name"),
    ("username", "username"),
    ("email", "email"),
    ("phone", "phone"),
    ("website", "website"),
    ("company_name", "company.name"),
    ("company_catch_phrase", "company.catchPhrase"),
    ("company_bs", "company.bs"),
    ("street", "address.street"),
    ("suite", "address.suite"),
    ("city", "address.city"),
    ("zipcode", "address.zipcode"),
    ("lat", "address.geo.lat"),
    ("lng", "address.geo.lng"),
]
