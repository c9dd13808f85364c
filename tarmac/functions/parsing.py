"""Strict parsing expressions shared by the ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar dates as the feeds write them: four-digit year, two-digit month and day, nothing after them.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def iso_date(col: Column) -> Column:
    """The calendar date that a string names as ``yyyy-MM-dd``, else NULL.

    A cast reads it many times faster than a date format does; the pattern keeps out what else a cast takes.
    """
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def valid_iso_date(col: Column) -> Column:
    """True when a string is a real ``yyyy-MM-dd`` calendar date."""
    return iso_date(col).isNotNull()


def strict_iso_date(col: Column, what: str = "FlightDate") -> Column:
    """Parse ``yyyy-MM-dd``; NULL stays NULL and anything unparseable fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    unparseable = F.raise_error(F.concat(F.lit(f"unparseable {what}: "), col)).cast("date")
    return F.when(col.isNotNull(), F.coalesce(iso_date(col), unparseable))


def is_plain_decimal(col: Column) -> Column:
    """True when a (trimmed) string is a plain decimal number."""
    return F.coalesce(col.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
