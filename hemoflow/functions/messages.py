"""Notification kinds and their texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_CREATED = "request_created"
MATCH_SUGGESTED = "match_suggested"
DONATION_CONFIRMED = "donation_confirmed"

MATCH_MESSAGE = "You have been matched to a blood request."


def emergency_message(group_name: Column, units_needed: Column) -> Column:
    """'Emergency request created for O+ (3 unit(s)).'"""
    return F.concat(
        F.lit("Emergency request created for "),
        group_name,
        F.lit(" ("),
        units_needed.cast("bigint").cast("string"),
        F.lit(" unit(s))."),
    )


def donation_message(units_donated: Column) -> Column:
    """'Thank you for your donation of 2 unit(s).'"""
    return F.concat(
        F.lit("Thank you for your donation of "),
        units_donated.cast("bigint").cast("string"),
        F.lit(" unit(s)."),
    )
