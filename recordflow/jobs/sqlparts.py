"""Shared fragments of the DuckDB queries that state the jobs' results."""

# Upper case with the full mapping of the sharp s ("ß" to "SS"), which DuckDB's
# upper maps to a single capital sharp s.
UPPER_NAME = "upper(replace(name, 'ß', 'SS'))"

# Content fingerprint of a raw row: SHA-256 of the fourteen content leaves
# joined by the unit separator, null leaves written as \N.
FINGERPRINT = (
    "sha256(concat_ws(chr(31), "
    + ", ".join(
        f"coalesce({p}, '\\N')"
        for p in [
            "name",
            "username",
            "email",
            "phone",
            "website",
            "company.name",
            "company.catchPhrase",
            "company.bs",
            "address.street",
            "address.suite",
            "address.city",
            "address.zipcode",
            "address.geo.lat",
            "address.geo.lng",
        ]
    )
    + "))"
)

# Latest version per non-null id of the raw layer; rows still tied are
# ordered by their content fingerprint so the choice never depends on order.
LATEST_USERS = f"""
latest AS (
  SELECT * FROM user_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at DESC, run_id DESC, response_id DESC, email ASC NULLS LAST, {FINGERPRINT}) = 1
)"""

# Trim and validity of e-mails, as SQL expressions over a column ``e``.
EMAIL_NORM = "lower(trim({e}))"
EMAIL_VALID = "coalesce(regexp_full_match(trim({e}), '[^@\\s]+@[^@\\s.]+(\\.[^@\\s.]+)+'), false)"

# Geo validity over a struct ``g``.
DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
GEO_LAT = f"CASE WHEN regexp_full_match(trim({{g}}.lat), {DECIMAL}) THEN CAST(trim({{g}}.lat) AS DOUBLE) END"
GEO_LNG = f"CASE WHEN regexp_full_match(trim({{g}}.lng), {DECIMAL}) THEN CAST(trim({{g}}.lng) AS DOUBLE) END"
GEO_VALID = (
    "coalesce({g} IS NOT NULL AND (" + GEO_LAT + ") BETWEEN -90 AND 90 AND (" + GEO_LNG + ") BETWEEN -180 AND 180, false)"
)

# A rendered contact record.
RECORD = (
    "chr(10) || 'Customer ID: ' || coalesce(CAST(id AS VARCHAR), 'None') || chr(10) || "
    "'Customer Name: ' || coalesce(name, 'None') || chr(10) || "
    "'Email: ' || coalesce(email, 'None') || chr(10) || "
    "'Phone: ' || coalesce(phone, 'None') || chr(10) || "
    "'Website: ' || coalesce(website, 'None') || chr(10)"
)

PROMPT_PREFIX = "chr(10) || 'Summarize the following customer data' || chr(10) || 'in 5 concise bullet points.' || chr(10) || chr(10)"


def email_valid(e: str) -> str:
    return EMAIL_VALID.format(e=e)


def email_norm(e: str) -> str:
    return EMAIL_NORM.format(e=e)


def geo_valid(g: str) -> str:
    return GEO_VALID.format(g=g)
