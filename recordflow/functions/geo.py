"""Coordinates held as text: parsing, validity and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import col_of, strip

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def parse_decimal(c) -> Column:
    """The trimmed text as a double, null unless it is a decimal number."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def geo_valid(geo) -> Column:
    """Geo struct present, both parts decimal, lat within [-90, 90] and
    lng within [-180, 180]."""
    g = col_of(geo)
    lat = parse_decimal(g.getField("lat"))
    lng = parse_decimal(g.getField("lng"))
    ok = g.isNotNull() & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)
    return F.coalesce(ok, F.lit(False))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dphi = p2 - p1
    dl = F.radians(col_of(lng2)) - F.radians(col_of(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
