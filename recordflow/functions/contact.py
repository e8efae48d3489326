"""Normalising and validating contact fields: e-mail, phone, website."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import col_of, strip

# A valid address: exactly one @, a non-empty local part, no white space, and
# a domain of at least two non-empty dot-separated labels.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"


def email_normalized(c) -> Column:
    """Trimmed, lower-cased e-mail text."""
    return F.lower(strip(c))


def email_valid(c) -> Column:
    """Whether the trimmed e-mail is well formed; null counts as invalid."""
    return F.coalesce(strip(c).rlike(EMAIL_PATTERN), F.lit(False))


def email_domain(c) -> Column:
    """Text after the @ of a normalised e-mail."""
    return F.substring_index(email_normalized(c), "@", -1)


def valid_email_or_null(c) -> Column:
    """The normalised e-mail when valid, else null."""
    return F.when(email_valid(c), email_normalized(c))


def phone_digits(c) -> Column:
    """All digits before the first letter x (either case), the extension marker."""
    before = F.regexp_extract(col_of(c), r"^([^xX]*)", 1)
    return F.when(col_of(c).isNotNull(), F.regexp_replace(before, r"[^0-9]", ""))


def phone_extension(c) -> Column:
    """Digits after the first letter x, null when there are none."""
    tail = F.regexp_extract(col_of(c), r"(?s)^[^xX]*[xX](.*)$", 1)
    digits = F.regexp_replace(tail, r"[^0-9]", "")
    return F.when(digits != "", digits)


def phone_national(c) -> Column:
    """Ten national digits: the digits as they are when ten, without a
    leading 1 when eleven, else null."""
    d = phone_digits(c)
    return (
        F.when(F.length(d) == 10, d)
        .when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10))
    )


def website_host(c) -> Column:
    """Bare lower-case host: scheme, a leading ``www.`` and trailing slashes
    removed; an empty result is null."""
    h = F.lower(strip(c))
    h = F.regexp_replace(h, r"^https?://", "")
    h = F.regexp_replace(h, r"^www\.", "")
    h = F.regexp_replace(h, r"/+$", "")
    return F.when(h != "", h)
