"""Timestamp parsing for the ISO-8601 strings stored in listing documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS', an optional fraction, then 'Z'.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def parse_iso_utc(col, pattern: str = ISO_UTC) -> Column:
    """Parse an ISO-8601 UTC string; anything not matching the pattern is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.regexp_replace(c, "Z$", "")
    return F.when(c.rlike(pattern), F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]")))


def epoch_seconds(ts) -> Column:
    """Timestamp to double epoch seconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) / 1e6
