"""Everything stored about given accounts, as a donor or hospital may ask for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.images import image_json
from hemoflow.sources.tables import Tables


def export_account_data(t: Tables, accounts: DataFrame) -> DataFrame:
    """The records of (role, account_id) accounts: role, account_id, table_name, record_id and data, a JSON object of
    the record without the credential.

    A donor's records are their own row, matches, donations and availability history; a hospital's its own
    row, its requests, and their matches and donations. Both get the notifications addressed to them and the audit rows of
    their own row. Records of an account whose own row is gone are still found."""
    accounts = accounts.select("role", F.col("account_id").cast("bigint").alias("account_id")).distinct()

    def records(table: str, owners: DataFrame, **on: str) -> DataFrame:
        """Rows of `table` whose columns equal the owners' columns they are named for."""
        rows = t.table(table)
        data = F.struct(*[F.col(f"row.{c}") for c in rows.columns if c != "password_hash"])
        linked = rows.select(F.struct("*").alias("row")).join(
            owners, reduce(lambda a, b: a & b, [F.col(f"row.{column}") == F.col(own) for column, own in on.items()]))
        return linked.select("role", "account_id", F.lit(table).alias("table_name"),
                             F.col(f"row.{rows.columns[0]}").alias("record_id"), image_json(data).alias("data"))

    donors, hospitals = (accounts.where(F.col("role") == role) for role in ("donor", "hospital"))
    requests = hospitals.join(t.blood_requests.select("hospital_id", "request_id"),
                              F.col("hospital_id") == F.col("account_id")).drop("hospital_id")
    own_table = F.when(F.col("role") == "donor", "donors").when(F.col("role") == "hospital", "hospitals")
    return reduce(DataFrame.unionByName, [
        *[records(name, donors, donor_id="account_id") for name in ("donors", "request_matches", "donations", "donor_availability")],
        *[records(name, hospitals, hospital_id="account_id") for name in ("hospitals", "blood_requests")],
        *[records(name, requests, request_id="request_id") for name in ("request_matches", "donations")],
        records("notifications", accounts, recipient_type="role", recipient_id="account_id"),
        records("audit_logs", accounts.withColumn("own_table", own_table), table_name="own_table", record_id="account_id"),
    ])
