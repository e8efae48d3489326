"""Profiles of the raw layer and of current customers: counts per company,
city, domain and grid cell, normalised contact fields, shared e-mails and
usernames, record rules, null rates, estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.contact import (
    email_domain,
    email_normalized,
    email_valid,
    phone_digits,
    phone_extension,
    phone_national,
    valid_email_or_null,
    website_host,
)
from recordflow.functions.geo import geo_valid, parse_decimal
from recordflow.functions.rules import RULES, broken_rules
from recordflow.functions.text import fold_key
from recordflow.jobs.cleaning import raw_records
from recordflow.jobs.sqlparts import LATEST_USERS, email_norm, email_valid as email_valid_sql, geo_valid as geo_valid_sql
from recordflow.operators.versions import latest_by_id
from recordflow.session import work_folder
from recordflow.sources.files import read_parquet, write_parquet


def latest_users(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The latest version of each customer, with ``id`` and ``columns``, or all columns."""
    return latest_by_id(raw_records(spark, root), ["id", *columns] if columns else None)


def shared_keys(df: DataFrame, key: str, out: str) -> DataFrame:
    """Keys held by two or more ids, with the ascending ids. ``df`` holds one
    row per id (a current snapshot), so plain counts are distinct counts and
    no second shuffle for a distinct aggregate is needed."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("n_ids") >= 2)
        .select(F.col(key).alias(out), "n_ids", "ids")
    )


def duplicate_emails_across_ids(spark: SparkSession, root: str) -> DataFrame:
    """Valid normalised e-mails that two or more current ids share."""
    cur = latest_users(spark, root, "email").select("id", valid_email_or_null("email").alias("k"))
    return shared_keys(cur, "k", "email")


SHARED_EMAILS_SQL = f"""
WITH {LATEST_USERS}
SELECT {email_norm('email')} AS email, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM latest WHERE {email_valid_sql('email')}
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def username_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Usernames that collide across current ids when case and outer white
    space are ignored."""
    cur = latest_users(spark, root, "username").select("id", fold_key("username").alias("k"))
    return shared_keys(cur, "k", "username")


USERNAME_CONFLICTS_SQL = f"""
WITH {LATEST_USERS}
SELECT lower(trim(username)) AS username, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM latest WHERE username IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def users_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per company name, ignoring case and outer spaces."""
    cur = latest_users(spark, root, "company.name")
    # One row per id, so a row count is the distinct id count.
    return cur.groupBy(fold_key(F.col("company_name")).alias("company")).agg(F.count(F.lit(1)).alias("n_users"))


USERS_PER_COMPANY_SQL = f"""
WITH {LATEST_USERS}
SELECT lower(trim(company.name)) AS company, count(DISTINCT id) AS n_users FROM latest GROUP BY 1
"""


def users_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per city, and how many have valid coordinates."""
    cur = latest_users(spark, root, "address.city", "address.geo")
    # One row per id, so row counts are distinct id counts.
    return cur.groupBy(F.col("address_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count(F.when(geo_valid(F.col("address_geo")), 1)).alias("n_geo_valid"),
    )


USERS_PER_CITY_SQL = f"""
WITH {LATEST_USERS}
SELECT address.city AS city, count(DISTINCT id) AS n_users,
       count(DISTINCT CASE WHEN {geo_valid_sql('address.geo')} THEN id END) AS n_geo_valid
FROM latest GROUP BY 1
"""


def top_email_domains(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` e-mail domains with the most current customers."""
    cur = latest_users(spark, root, "email").filter(email_valid("email"))
    counts = cur.groupBy(email_domain("email").alias("domain")).agg(F.count(F.lit(1)).alias("n_users"))
    top = counts.orderBy(F.desc("n_users"), F.asc("domain")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_users"), F.asc("domain"))).cast("int").alias("rank"),
        "domain",
        "n_users",
    )


TOP_EMAIL_DOMAINS_SQL = f"""
WITH {LATEST_USERS},
d AS (SELECT split_part({email_norm('email')}, '@', -1) AS domain, count(DISTINCT id) AS n_users
      FROM latest WHERE {email_valid_sql('email')} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, domain) AS INTEGER) AS rank, domain, n_users
FROM d ORDER BY n_users DESC, domain LIMIT 20
"""


def geo_points(cur: DataFrame) -> DataFrame:
    """Ids with valid coordinates as (id, lat, lng) in degrees."""
    return cur.filter(geo_valid(F.col("address.geo"))).select(
        "id",
        parse_decimal(F.col("address.geo.lat")).alias("lat"),
        parse_decimal(F.col("address.geo.lng")).alias("lng"),
    )


def geo_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per one-degree cell of valid coordinates."""
    pts = geo_points(latest_users(spark, root, "address"))
    return pts.groupBy(
        F.floor("lat").cast("int").alias("cell_lat"), F.floor("lng").cast("int").alias("cell_lng")
    ).agg(F.count(F.lit(1)).alias("n_users"))


GEO_GRID_COUNTS_SQL = f"""
WITH {LATEST_USERS}
SELECT CAST(floor(CAST(trim(address.geo.lat) AS DOUBLE)) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(trim(address.geo.lng) AS DOUBLE)) AS INTEGER) AS cell_lng,
       count(DISTINCT id) AS n_users
FROM latest WHERE {geo_valid_sql('address.geo')} GROUP BY 1, 2
"""


def normalize_emails(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw e-mail with its normalised form and validity."""
    e = raw_records(spark, root).select("email").filter(F.col("email").isNotNull()).distinct()
    return e.select("email", email_normalized("email").alias("normalized"), email_valid("email").alias("valid"))


NORMALIZED_EMAILS_SQL = f"""
SELECT email, {email_norm('email')} AS normalized, {email_valid_sql('email')} AS valid
FROM (SELECT DISTINCT email FROM user_records WHERE email IS NOT NULL)
"""


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw phone split into digits, national number and extension."""
    p = raw_records(spark, root).select("phone").filter(F.col("phone").isNotNull()).distinct()
    return p.select(
        "phone",
        phone_digits("phone").alias("digits"),
        phone_national("phone").alias("national"),
        phone_extension("phone").alias("extension"),
    )


NORMALIZED_PHONES_SQL = """
WITH p AS (
  SELECT phone, regexp_replace(regexp_extract(phone, '^[^xX]*'), '[^0-9]', '', 'g') AS digits,
         regexp_replace(regexp_extract(phone, '^[^xX]*[xX](.*)$', 1), '[^0-9]', '', 'g') AS ext
  FROM (SELECT DISTINCT phone FROM user_records WHERE phone IS NOT NULL))
SELECT phone, digits,
       CASE WHEN length(digits) = 10 THEN digits
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 2) END AS national,
       nullif(ext, '') AS extension
FROM p
"""


def normalize_websites(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw website reduced to a bare lower-case host."""
    w = raw_records(spark, root).select("website").filter(F.col("website").isNotNull()).distinct()
    return w.select("website", website_host("website").alias("host"))


NORMALIZED_WEBSITES_SQL = """
SELECT website,
  nullif(regexp_replace(regexp_replace(regexp_replace(lower(trim(website)), '^https?://', ''), '^www\\.', ''), '/+$', ''), '') AS host
FROM (SELECT DISTINCT website FROM user_records WHERE website IS NOT NULL)
"""


def parse_geo(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct text coordinate pair parsed, with its validity."""
    g = (
        raw_records(spark, root)
        .filter(F.col("address.geo").isNotNull())
        .select(F.col("address.geo.lat").alias("lat_text"), F.col("address.geo.lng").alias("lng_text"))
        .distinct()
    )
    return g.select(
        "lat_text",
        "lng_text",
        parse_decimal("lat_text").alias("lat"),
        parse_decimal("lng_text").alias("lng"),
        geo_valid(F.struct(F.col("lat_text").alias("lat"), F.col("lng_text").alias("lng"))).alias("valid"),
    )


PARSED_GEO_SQL = f"""
WITH g AS (SELECT DISTINCT address.geo.lat AS lat_text, address.geo.lng AS lng_text, address.geo AS geo
           FROM user_records WHERE address.geo IS NOT NULL)
SELECT lat_text, lng_text,
       CASE WHEN regexp_full_match(trim(lat_text), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(lat_text) AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(trim(lng_text), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(lng_text) AS DOUBLE) END AS lng,
       {geo_valid_sql('geo')} AS valid
FROM g
"""

# Fields whose null share is measured, with the path that reaches each.
NULL_RATE_FIELDS = [
    "id",
    "name",
    "username",
    "email",
    "phone",
    "website",
    "company",
    "company.name",
    "company.catchPhrase",
    "company.bs",
    "address",
    "address.street",
    "address.suite",
    "address.city",
    "address.zipcode",
    "address.geo",
    "address.geo.lat",
    "address.geo.lng",
]


def null_rates_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw rows per run where each field (or a parent) is null.

    Counts are aggregated per run first; only the small per-run result is
    unpivoted into one row per field.
    """
    raw = raw_records(spark, root)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.sum(F.when(F.col(f).isNull(), 1).otherwise(0)).alias(f"n{i}") for i, f in enumerate(NULL_RATE_FIELDS)
    ]
    per_run = raw.groupBy("run_id").agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n{i}").alias("n_null")) for i, f in enumerate(NULL_RATE_FIELDS)])
    ).alias("s")
    return per_run.select("run_id", "n_rows", stacked).select(
        "run_id",
        "s.field",
        "n_rows",
        F.col("s.n_null").cast("bigint").alias("n_null"),
        (F.col("s.n_null") / F.col("n_rows")).alias("null_rate"),
    )


NULL_RATES_SQL = "WITH u AS (SELECT * FROM user_records)\n" + "\nUNION ALL\n".join(
    f"SELECT run_id, '{f}' AS field, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"(count(*) FILTER (WHERE {f} IS NULL)) / count(*) AS null_rate FROM u GROUP BY run_id"
    for f in NULL_RATE_FIELDS
)


def split_by_rules(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, quarantined rows with the rules each breaks)."""
    judged = raw.withColumn("reasons", broken_rules())
    good = judged.filter(F.size("reasons") == 0).drop("reasons")
    bad = judged.filter(F.size("reasons") > 0)
    return good, bad


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Split the raw layer by the record rules: quarantined rows (whole, with
    their reasons) are written to their own table, good rows to the folder
    that cleaning reads; returns the quarantined rows read back."""
    good, bad = split_by_rules(raw_records(spark, root))
    out = work_folder(spark, "quarantine")
    write_parquet(bad, f"{out}/quarantined")
    write_parquet(good, f"{out}/good")
    return read_parquet(spark, f"{out}/quarantined").select("run_id", "response_id", "id", "reasons")


_RULE_SQL = {
    "bad_email": f"NOT {email_valid_sql('email')}",
    "bad_geo": f"NOT {geo_valid_sql('address.geo')}",
    "null_id": "id IS NULL",
    "null_name": "(name IS NULL OR trim(name) = '')",
}

QUARANTINED_ROWS_SQL = f"""
WITH r AS (
  SELECT run_id, response_id, id,
         list_filter([{', '.join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(_RULE_SQL.items()))}], lambda x: x IS NOT NULL) AS reasons
  FROM user_records)
SELECT * FROM r WHERE len(reasons) > 0
"""


def quality_report_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, rows breaking each record rule and rows breaking none."""
    raw = raw_records(spark, root)
    flags = {name: check() for name, check in RULES.items()}
    any_broken = None
    for c in flags.values():
        any_broken = c if any_broken is None else any_broken | c
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(flags["null_id"], 1)).alias("n_null_id"),
        F.count(F.when(flags["null_name"], 1)).alias("n_null_name"),
        F.count(F.when(flags["bad_email"], 1)).alias("n_bad_email"),
        F.count(F.when(flags["bad_geo"], 1)).alias("n_bad_geo"),
        F.count(F.when(~any_broken, 1)).alias("n_good"),
    )


QUALITY_PER_RUN_SQL = f"""
SELECT run_id, count(*) AS n_rows,
  count(*) FILTER (WHERE {_RULE_SQL['null_id']}) AS n_null_id,
  count(*) FILTER (WHERE {_RULE_SQL['null_name']}) AS n_null_name,
  count(*) FILTER (WHERE {_RULE_SQL['bad_email']}) AS n_bad_email,
  count(*) FILTER (WHERE {_RULE_SQL['bad_geo']}) AS n_bad_geo,
  count(*) FILTER (WHERE NOT ({' OR '.join(_RULE_SQL.values())})) AS n_good
FROM user_records GROUP BY run_id
"""


def approx_distinct_emails_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows per run and an estimate (HyperLogLog++) of distinct normalised
    e-mails; the sketch merges across tasks, so no run is counted in one place."""
    raw = raw_records(spark, root)
    e = email_normalized("email")
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.when(e != "", e), 0.01).alias("approx_emails"),
    )


def heavy_hitter_companies(spark: SparkSession, root: str, n: int = 20, share: float = 0.01) -> DataFrame:
    """Companies holding at least ``share`` of the keyed raw rows, the ``n``
    largest. Counts are exact: a partial aggregate keeps one counter per
    company per task, so hot companies never gather in one place."""
    raw = raw_records(spark, root).select(fold_key(F.col("company.name")).alias("company")).filter(F.col("company").isNotNull())
    counts = raw.groupBy("company").agg(F.count(F.lit(1)).alias("est_rows"))
    n_keyed = counts.agg(F.sum("est_rows")).scalar()
    return (
        counts.filter(F.col("est_rows") >= n_keyed * F.lit(share))
        .orderBy(F.desc("est_rows"), F.asc("company"))
        .limit(n)
    )


def sample_users_by_city(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A reproducible sample of current customers: each id is kept when a
    seeded hash of it falls below ``fraction``, so every city (stratum) is
    sampled at the same rate and the same seed gives the same sample."""
    cur = latest_users(spark, root, "address.city", "name", "email")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000))
    return cur.filter(draw < int(fraction * 1_000_000)).select("id", F.col("address_city").alias("city"), "name", "email")
