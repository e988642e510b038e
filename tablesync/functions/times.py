"""Time helpers that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock (``timestamp_ntz``) of an instant."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding an instant, as an instant."""
    return F.window(ts, "1 hour").start


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with the microsecond fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
