"""Comparison features of two customer ids, for matching duplicates.

Every feature is symmetric in the two ids, so swapping them never changes a
score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.contact import phone_national, valid_email_or_null, website_host
from recordflow.functions.text import strip

# Titles and suffixes dropped before names are compared.
NAME_NOISE = r"\b(mr|mrs|ms|miss|dr|prof|jr|sr|ii|iii|iv|md|dds|dvm|phd)\b\.?"

FEATURES = [
    "email_same",
    "email_local_same",
    "phone_same",
    "name_sim",
    "family_same",
    "first_same",
    "username_sim",
    "city_same",
    "company_same",
    "street_same",
    "host_same",
]


def clean_name(c) -> Column:
    """Lower-case name without titles, suffixes, initials or punctuation."""
    n = F.lower(strip(c))
    n = F.regexp_replace(n, NAME_NOISE, " ")
    n = F.regexp_replace(n, r"\b\p{L}\.?(?=\s|$)", " ")
    n = F.regexp_replace(n, r"[^\p{L}\p{N} ]", " ")
    return F.trim(F.regexp_replace(n, r"\s+", " "))


def profile_rows(rows: DataFrame) -> DataFrame:
    """Normalised comparison fields of customer rows (several rows per id
    allowed: the published row and the latest landed one)."""
    name = clean_name("name")
    return rows.select(
        "id",
        valid_email_or_null("email").alias("email"),
        F.substring_index(valid_email_or_null("email"), "@", 1).alias("email_local"),
        phone_national("phone").alias("phone"),
        name.alias("name"),
        F.substring_index(name, " ", -1).alias("family"),
        F.substring_index(name, " ", 1).alias("first"),
        F.lower(strip("username")).alias("username"),
        F.lower(strip(F.col("address.city"))).alias("city"),
        F.lower(strip(F.col("company.name"))).alias("company"),
        F.lower(strip(F.col("address.street"))).alias("street"),
        website_host("website").alias("host"),
    )


def _same(a: str, b: str) -> Column:
    return F.coalesce((F.col(a) == F.col(b)).cast("double"), F.lit(0.0))


def _sim(a: str, b: str) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.coalesce(1 - F.levenshtein(a, b) / F.when(longest > 0, longest), F.lit(0.0))


def pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Features of each ``pair_id`` (with ``left_id`` and ``right_id``): the
    best value over every combination of the two ids' profile rows."""
    a = profiles.select(*[F.col(c).alias(f"a_{c}") for c in profiles.columns])
    b = profiles.select(*[F.col(c).alias(f"b_{c}") for c in profiles.columns])
    j = pairs.join(a, pairs["left_id"] == a["a_id"], "left").join(b, pairs["right_id"] == b["b_id"], "left")
    feats = {
        "email_same": _same("a_email", "b_email"),
        "email_local_same": _same("a_email_local", "b_email_local"),
        "phone_same": _same("a_phone", "b_phone"),
        "name_sim": _sim("a_name", "b_name"),
        "family_same": _same("a_family", "b_family"),
        "first_same": _same("a_first", "b_first"),
        "username_sim": _sim("a_username", "b_username"),
        "city_same": _same("a_city", "b_city"),
        "company_same": _same("a_company", "b_company"),
        "street_same": _same("a_street", "b_street"),
        "host_same": _same("a_host", "b_host"),
    }
    return j.groupBy("pair_id").agg(*[F.max(v).alias(k) for k, v in feats.items()])
