"""Dates and timestamps that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock fields of ``value`` (its zone, if any, is ignored)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_date(timestamp: str) -> Column:
    """The date in UTC of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
