"""Donor eligibility: available, and rested for the full period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days a donor must rest after a donation; exactly this many days is enough.
REST_DAYS = 90

# Date standing in for "today" when none is given.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def is_rested(last_donation_date: Column, on: dt.date | str | Column) -> Column:
    """Never donated, or the last donation is at least REST_DAYS before `on`."""
    return last_donation_date.isNull() | (
        last_donation_date <= F.date_sub(as_date(on), REST_DAYS)
    )


def is_eligible(is_available: Column, last_donation_date: Column,
                on: dt.date | str | Column) -> Column:
    return (is_available == F.lit(True)) & is_rested(last_donation_date, on)


def next_eligible_date(last_donation_date: Column, as_of: dt.date | str | Column) -> Column:
    return F.coalesce(F.date_add(last_donation_date, REST_DAYS), as_date(as_of))
