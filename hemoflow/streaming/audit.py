"""The audit trail as a continuous job: before and after images of every change the feed's accepted calls make.

A change's images depend on every earlier change of the record, and calls
may arrive in any order. So the streaming queries append the accepted calls,
one folder per kind, each with its own checkpoint, and `read_audit_log`
derives the audit rows from all that have arrived, with the operators of the
batch jobs:

- new rows: of the calls that name one email or one (request, donor) pair,
  the lowest `seq` creates the row;
- donors change by profile patches and donations, requests by donations,
  matches by the first answer to one stored as suggested and by donations of
  a pair matched before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from hemoflow.functions import images as I
from hemoflow.operators import commands as C
from hemoflow.operators import logs as L
from hemoflow.operators import scans
from hemoflow.operators.state import patch_audit, request_audit
from hemoflow.sources import feed
from hemoflow.sources.tables import Tables
from hemoflow.streaming import jobs

AUDIT_COLUMNS = ["seq", "step", "table_name", "record_id", "action", "old_data", "new_data", "changed_at"]
ANSWERS = "seq bigint, match_id bigint, received_at timestamp_ntz, new_status string"


def _new_requests(calls: DataFrame, t: Tables) -> DataFrame:
    base = C.max_id(t.blood_requests, "request_id")  # new ids are the highest stored one plus seq
    return C.new_request_rows(C.request_creations(calls, t)).withColumn("seq", F.col("request_id") - base)


def _new_donations(calls: DataFrame, t: Tables) -> DataFrame:
    return C.new_donation_rows(C.donation_records(calls, t))


def _new_donors(calls: DataFrame, t: Tables) -> DataFrame:
    base = C.max_id(t.donors, "donor_id")
    return C.donor_signup_checks(calls, t).where("_valid").withColumns({
        "donor_id": F.lit(base) + F.col("seq"), "is_available": F.lit(True), "created_at": F.col("received_at")})


def _new_hospitals(calls: DataFrame, t: Tables) -> DataFrame:
    base = C.max_id(t.hospitals, "hospital_id")
    return C.hospital_signup_checks(calls, t).where("_valid").withColumns({
        "hospital_id": F.lit(base) + F.col("seq"), "created_at": F.col("received_at")})


def _new_matches(calls: DataFrame, t: Tables) -> DataFrame:
    return jobs.match_calls(calls, t).withColumn("match_status", F.lit("suggested")).withColumnRenamed(
        "created_at", "matched_at")


# Kind of accepted call -> the route it comes by.
ROUTES = {
    "blood_requests": feed.CREATE_REQUEST, "donations": feed.RECORD_DONATION, "donors": feed.SIGNUP_DONOR,
    "hospitals": feed.SIGNUP_HOSPITAL, "request_matches": feed.CREATE_MATCH, "patches": feed.PATCH_DONOR,
    "answers": feed.RESPOND_MATCH,
}
# Table -> (its new rows, the key of which only the first call creates a row, the place among a call's changes).
INSERTS = {
    "blood_requests": (_new_requests, [], 1),
    "donations": (_new_donations, [], 4),
    "donors": (_new_donors, ["email"], 1),
    "hospitals": (_new_hospitals, ["email"], 1),
    "request_matches": (_new_matches, ["request_id", "donor_id"], 1),
}


def _answers(calls: DataFrame, t: Tables) -> DataFrame:
    return C.match_responses_checks(calls, t).withColumnRenamed("_status", "new_status")


def _kinds(t: Tables) -> dict[str, tuple]:
    """Kind of accepted call -> (how to find it, its columns)."""
    inserts = {
        table: (find, StructType([StructField("seq", LongType()),
                                  *[t.table(table).schema[c] for c in I.IMAGE_COLUMNS[table]]]))
        for table, (find, _, _) in INSERTS.items()}
    return inserts | {"patches": (jobs.donor_patches, jobs.DONOR_PATCHES), "answers": (_answers, ANSWERS)}


def stream_audit_log(spark: SparkSession, source: str, t: Tables, out_dir: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    queries = []
    for kind, (find, schema) in _kinds(t).items():
        calls = jobs._calls(jobs.read_feed_stream(spark, source, max_files_per_trigger), ROUTES[kind])
        queries.append(jobs.append_rows(find(calls, t), schema, f"{out_dir}/{kind}", f"{checkpoint}/{kind}", available_now))
    return queries


def _donor_updates(patches: DataFrame, donations: DataFrame, t: Tables) -> DataFrame:
    kinds = {f.name: f.dataType for f in patches.schema}
    dates = donations.select(
        "seq", "donor_id", F.col("created_at").alias("received_at"), F.lit(True).alias("accepted"),
        *[F.lit(f == "last_donation_date").alias(f"set_{f}") for f in C.PATCH_FIELDS],
        *[(F.col("donation_date") if f == "last_donation_date" else F.lit(None)).cast(kinds[f]).alias(f)
          for f in C.PATCH_FIELDS])
    return patch_audit(patches.unionByName(dates), t.donors).withColumn("step", F.lit(1))


def _match_updates(answers: DataFrame, donations: DataFrame, created: DataFrame, t: Tables) -> DataFrame:
    """The first answer to each stored match that was still open, and every donation of a pair matched before it."""
    cols = I.IMAGE_COLUMNS["request_matches"]
    image_of = lambda rows, since: rows.select(since.cast("bigint").alias("m_since"), *[F.col(c).alias(f"m_{c}") for c in cols])
    stored = image_of(t.request_matches, F.lit(None))
    matches = stored.unionByName(image_of(created, F.col("seq")))
    given = donations.join(matches, (F.col("request_id") == F.col("m_request_id")) & (F.col("donor_id") == F.col("m_donor_id"))
                           & (F.col("m_since").isNull() | (F.col("m_since") < F.col("seq"))))
    applied = jobs.first_by_seq(answers, ["match_id"]).join(
        stored.where("m_match_status = 'suggested'"), F.col("match_id") == F.col("m_match_id")).select(
        "seq", "received_at", "new_status", F.lit(1).alias("step"), *stored.columns).unionByName(given.select(
            "seq", F.col("created_at").alias("received_at"), F.lit("completed").alias("new_status"),
            F.lit(3).alias("step"), *stored.columns))
    in_order = {"_b": scans.seq_bucket(F.col("seq"))}
    applied = scans.running_last(applied, ["m_match_id"], ["seq"], in_order, {"status": (F.lit(True), F.col("new_status"))})
    before = F.coalesce("status_before.v", "m_match_status")

    def image(status: Column) -> Column:
        return F.struct(*[(status if c == "match_status" else F.col(f"m_{c}")).alias(c) for c in cols])

    return applied.select("seq", "step", *L.update_audit(
        image(before), image(F.col("new_status")), "request_matches", F.col("m_match_id"), F.col("received_at")))


def read_audit_log(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """The audit rows of all calls that have arrived so far."""
    rows = {kind: spark.read.schema(schema).parquet(f"{out_dir}/{kind}") for kind, (_, schema) in _kinds(t).items()}
    new = {table: jobs.first_by_seq(rows[table], key) if key else rows[table] for table, (_, key, _) in INSERTS.items()}
    parts = [L.insert_audit(new[table], table, keep=["seq"]).withColumn("step", F.lit(step))
             for table, (_, _, step) in INSERTS.items()]
    patches = rows["patches"].withColumn("accepted", F.lit(True))
    parts += [_donor_updates(patches, rows["donations"], t), request_audit(rows["donations"], t),
              _match_updates(rows["answers"], rows["donations"], new["request_matches"], t)]
    return reduce(DataFrame.unionByName, [p.select(*AUDIT_COLUMNS) for p in parts])
