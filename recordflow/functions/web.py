"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import col_of, strip

# Host part of an absolute URL: after the scheme, before any port, path,
# query or fragment.
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)"


def url_host(c) -> Column:
    """Lower-case host name of a URL, null when there is none."""
    h = F.regexp_extract(strip(c), _HOST, 1)
    return F.when(h != "", F.lower(h))


def page_url(c) -> Column:
    """A page's identity: the url trimmed of white space and lower-cased."""
    return F.lower(strip(col_of(c)))


def hour_start(ts) -> Column:
    """Start of the UTC hour of a timestamp (independent of the session zone)."""
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / 3_600_000_000) * 3_600_000_000)
