"""Departure-date normalisation and parsing as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month-first date at the start of the text, after optional white space, and
# followed by a non-digit or the end (so '6/28/2022 10:15' keeps its date while
# '6/28/22' and '2022-06-28' do not match).
DATE_PREFIX_PATTERN = r"^\s*(\d{1,2}/\d{1,2}/\d{4})(\D|$)"
DATE_FORMAT = "M/d/yyyy"


def normalize_date_separator(col: Column | str) -> Column:
    """Replace every '-' with '/'."""
    return F.translate(F.col(col) if isinstance(col, str) else col, "-", "/")


def parse_departure_date(col: Column | str) -> Column:
    """Parse a raw month/day/year text into a date; anything else gives null.

    The separator is normalised first. The match is taken from the start of the
    text, and impossible calendar days (2/30, month 13, year 0000) give null
    rather than an error, whatever the session's ANSI or parser settings.
    """
    text = normalize_date_separator(col)
    matched = F.regexp_extract(text, DATE_PREFIX_PATTERN, 1)
    # Year 0000 is no calendar year (1 BC precedes AD 1); Python cannot hold it either.
    usable = F.when(~matched.endswith("/0000"), F.nullif(matched, F.lit("")))
    return F.try_to_date(usable, DATE_FORMAT)
