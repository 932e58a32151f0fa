"""Blood-group compatibility, derived from the group names.

A group's antigens come from its name: A when it contains 'A', B when it
contains 'B', Rh when it ends in '+'; O carries neither A nor B. A donor group
may give to a recipient group when the recipient has every antigen the donor
has, which yields 27 of the 64 ordered pairs of the eight groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_a(name: Column) -> Column:
    return name.contains("A")


def has_b(name: Column) -> Column:
    return name.contains("B")


def has_rh(name: Column) -> Column:
    return name.endswith("+")


def can_give(donor_group: Column, recipient_group: Column) -> Column:
    """True when the recipient carries every antigen the donor carries."""
    return (
        (~has_a(donor_group) | has_a(recipient_group))
        & (~has_b(donor_group) | has_b(recipient_group))
        & (~has_rh(donor_group) | has_rh(recipient_group))
    )


def compatibility_matrix(blood_groups: DataFrame) -> DataFrame:
    """(donor_blood_group_id, recipient_blood_group_id, donor_group, recipient_group).

    The group table is a fixed lookup of eight rows, so pairing it with itself
    is 64 candidate rows at any data scale; the pairs are produced by an inner
    join on the antigen rule.
    """
    d = blood_groups.select(
        F.col("blood_group_id").alias("donor_blood_group_id"),
        F.col("group_name").alias("donor_group"),
    )
    r = blood_groups.select(
        F.col("blood_group_id").alias("recipient_blood_group_id"),
        F.col("group_name").alias("recipient_group"),
    )
    return d.join(
        F.broadcast(r), can_give(d["donor_group"], r["recipient_group"]), "inner"
    ).select(
        "donor_blood_group_id",
        "recipient_blood_group_id",
        "donor_group",
        "recipient_group",
    )
