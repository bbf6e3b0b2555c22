"""Strict ISO 8601 parsing of landed time text into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no time".
NULL_TOKENS = ("", " ", "NA", "N/A", "null", "None")

# A date, optionally followed by 'T' or a space and a time with optional
# fraction, optionally followed by 'Z' or a +hh:mm / -hh:mm offset.
ISO_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
               r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?)?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})?$")


def utc_date(c) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))


def utc_instant(text: str) -> Column:
    """Timestamp literal for UTC text 'yyyy-MM-dd HH:mm:ss', whatever the session time zone."""
    return F.to_timestamp(F.lit(text.replace(" ", "T") + "+00:00"), "yyyy-MM-dd'T'HH:mm:ssXXX")


def null_tokens_to_null(c) -> Column:
    """Null for the text values that stand for a missing time."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*NULL_TOKENS), col)


def parse_iso_utc(c) -> Column:
    """UTC timestamp of ISO 8601 text; no offset means UTC; other text is null."""
    col = F.col(c) if isinstance(c, str) else c
    ok = col.rlike(ISO_PATTERN)
    date = F.regexp_extract(col, ISO_PATTERN, 1)
    time = F.regexp_extract(col, ISO_PATTERN, 2)
    frac = F.regexp_extract(col, ISO_PATTERN, 3)
    zone = F.regexp_extract(col, ISO_PATTERN, 4)
    text = F.concat(
        date, F.lit("T"),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))
