"""Reading the bullet points of model replies and finding contact data in them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import col_of

# A bullet line: optional leading spaces, then "- ", "* ", "• " or digits
# followed by ". ".
BULLET_PATTERN = r"^ *(- |\* |• |[0-9]+\. )"

# An e-mail address: a run of letters, digits and . _ % + - before an @, then
# at least two labels of letters, digits and - joined by single dots.
EMAIL_IN_TEXT = r"[\p{L}\p{Nd}._%+\-]+@[\p{L}\p{Nd}\-]+(?:\.[\p{L}\p{Nd}\-]+)+"

# A run of digits, spaces and ( ) - . + characters (a phone when it holds at
# least ten digits).
PHONE_RUN = r"[0-9 ().+\-]+"
PHONE_MIN_DIGITS = 10


def reply_lines(reply) -> Column:
    """Lines of a reply split on newlines; an empty array for null."""
    return F.coalesce(F.split(col_of(reply), "\n"), F.array().cast("array<string>"))


def is_bullet(line: Column) -> Column:
    return line.rlike(BULLET_PATTERN)


def bullet_text(line: Column) -> Column:
    """The line after its bullet marker, trimmed."""
    return F.trim(F.regexp_replace(line, BULLET_PATTERN, ""))


def emails_in(text) -> Column:
    """E-mail addresses in the text, in order of appearance."""
    return F.regexp_extract_all(col_of(text), F.lit(EMAIL_IN_TEXT), 0)


def phone_count(text) -> Column:
    """Number of maximal runs of phone characters holding at least ten digits."""
    runs = F.regexp_extract_all(col_of(text), F.lit(PHONE_RUN), 0)
    return F.size(F.filter(runs, lambda r: F.length(F.regexp_replace(r, "[^0-9]", "")) >= PHONE_MIN_DIGITS))
