"""Donor accounts that probably belong to one person.

Accounts are linked by what they share: an email address, or a birth date and
a name of the same words. Instead of pairs of accounts, which a common name would
make very many of, only (account, shared value) rows are kept, and the smallest id
known travels along them until no account learns of a smaller one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hemoflow.session import stored


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text with letters and their accents as single characters (NFC), for which Spark has no function."""
    return text.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def name_words(name: Column) -> Column:
    """A name's words in lower case and alphabetical order, joined by blanks; empty where it has none."""
    words = F.split(F.lower(composed(name)), r"(?U)[\s,]+")
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def connected(members: DataFrame) -> DataFrame:
    """(node, group) for rows (node, shared): nodes are in one group if they have a shared value, also through others.

    A group is named by its smallest node. Each round, nodes take the smallest name known to any node they
    share a value with, and then the name that one goes by, so long chains shorten quickly."""
    members = stored(members.distinct())
    names = stored(members.select("node", F.col("node").alias("group")).distinct())
    while True:
        lowest = members.join(names, "node").groupBy("shared").agg(F.min("group").alias("group"))
        heard = members.join(lowest, "shared").groupBy("node").agg(F.min("group").alias("low"))
        # A node's name is itself a node, whose own name may already be smaller.
        further = heard.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        step = stored(heard.join(further, "low").join(names, "node").select(
            "node", F.least("low", "lower").alias("new"), "group"))
        names = step.select("node", F.col("new").alias("group"))
        if step.where("new <> group").isEmpty():
            return names


def duplicate_donor_accounts(donors: DataFrame) -> DataFrame:
    """Donors with more than one account: donor_id, group_id (the group's smallest donor_id) and accounts (its size).

    Emails count as equal whatever their case and outer white space; names if they have the same words, in
    any order and case, and the birth dates are equal. Empty ones link nothing."""
    email = F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", "")
    words = name_words(F.col("full_name"))
    values = F.array(F.when(email != "", F.concat(F.lit("email "), email)),
                     F.when(words != "", F.concat(F.col("date_of_birth").cast("string"), F.lit(" "), words)))
    shared = donors.select(F.col("donor_id").alias("node"), F.explode(values).alias("shared")).where("shared IS NOT NULL")
    common = shared.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shared")
    groups = connected(shared.join(common, "shared", "left_semi"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("accounts")).where("accounts > 1")
    return groups.join(sizes, "group").select(F.col("node").alias("donor_id"), F.col("group").alias("group_id"), "accounts")
