"""Record rules that decide whether a raw row may go on to cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.contact import email_valid
from recordflow.functions.geo import geo_valid
from recordflow.functions.text import is_blank

# Rule names, in alphabetical order, and when a row breaks them.
RULES = {
    "bad_email": lambda: ~email_valid("email"),
    "bad_geo": lambda: ~geo_valid(F.col("address").getField("geo")),
    "null_id": lambda: F.col("id").isNull(),
    "null_name": lambda: is_blank("name"),
}


def broken_rules() -> Column:
    """Names of the rules a row breaks, alphabetical; empty when none."""
    flags = [F.when(check(), F.lit(name)) for name, check in sorted(RULES.items())]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
