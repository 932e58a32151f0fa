"""Jobs that persist what a change produces: new table versions, log rows, rejects.

Each writer reads the stored tables and the feed under `tables_dir`,
decides the route's calls, and writes Parquet folders under `out_dir`
(which must not exist yet): the changed tables in full, the log rows the
change adds, and the rejected calls with their reason. The route's
decisions are checkpointed once, so the several outputs derived from them
do not each re-read and re-decide the feed. Log rows get ids
above the stored ones: `highest id + seq` for one row per call, and
`highest id + 4 * seq + step` for audit rows (a donation writes up to four).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.operators import commands as C
from hemoflow.operators import deletes
from hemoflow.operators import logs as L
from hemoflow.operators import state as S
from hemoflow.operators import validate as V
from hemoflow.operators.anonymize import COPIED_TABLES, anonymous_table
from hemoflow.operators.bulk_load import resolve_names
from hemoflow.operators.restore import restore_tables_as_of, restored_rows
from hemoflow.sources import feed, schemas
from hemoflow.session import materialize
from hemoflow.sources.tables import Tables, load_tables

AUDIT_COLUMNS = [f.name for f in schemas.AUDIT_LOGS.fields]
NOTIFICATION_COLUMNS = [f.name for f in schemas.NOTIFICATIONS.fields]
AVAILABILITY_COLUMNS = [f.name for f in schemas.DONOR_AVAILABILITY.fields]


def _save(frames: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")


def _audit_rows(t: Tables, rows: DataFrame, step: Column | int = 1) -> DataFrame:
    base = C.max_id(t.audit_logs, "audit_id")
    step_col = step if isinstance(step, Column) else F.lit(step)
    return rows.withColumn("audit_id", F.lit(base) + F.col("seq") * 4 + step_col).select(*AUDIT_COLUMNS)


def _notification_rows(t: Tables, rows: DataFrame) -> DataFrame:
    base = C.max_id(t.notifications, "notification_id")
    return rows.withColumn("notification_id", F.lit(base) + F.col("seq")).select(*NOTIFICATION_COLUMNS)


def _availability_rows(t: Tables, rows: DataFrame) -> DataFrame:
    base = C.max_id(t.donor_availability, "availability_id")
    return rows.withColumn("availability_id", F.lit(base) + F.col("seq")).select(*AVAILABILITY_COLUMNS)


def _rejected(decisions: DataFrame) -> DataFrame:
    return decisions.where(~F.col("accepted")).select("seq", "reason")


def _setup(spark: SparkSession, tables_dir: str, *routes: str) -> tuple[Tables, DataFrame]:
    t = load_tables(spark, tables_dir)
    return t, feed.calls_with_body(t.api_calls, routes or feed.WRITE_ROUTES)


def write_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Typed call table and quarantine of calls whose body is unusable."""
    feed.write_ingest(feed.ingest_api_calls(load_tables(spark, tables_dir).api_calls), out_dir)


def write_field_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write calls that break a field rule, with the fields, to `out_dir/quarantine`."""
    t, calls = _setup(spark, tables_dir)
    bad = V.check_call_fields(calls).groupBy("seq", "route").agg(F.sort_array(F.collect_set("field")).alias("fields"))
    _save({"quarantine": bad.join(calls.select("seq", "received_at", "body"), "seq", "inner")}, out_dir)


def write_register_donors(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    t, calls = _setup(spark, tables_dir, feed.SIGNUP_DONOR)
    d = materialize(C.donor_signups(calls, t))
    new = C.new_donor_rows(d)
    with_seq = d.where("accepted").select("seq", "donor_id")
    _save({
        "donors": t.donors.unionByName(new),
        "donor_availability_added": _availability_rows(t, S.registration_availability(d)),
        "audit_logs_added": _audit_rows(t, L.insert_audit(new.join(with_seq, "donor_id"), "donors", keep=["seq"])),
        "rejected": _rejected(d),
    }, out_dir)


def write_register_hospitals(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    t, calls = _setup(spark, tables_dir, feed.SIGNUP_HOSPITAL)
    d = materialize(C.hospital_signups(calls, t))
    new = C.new_hospital_rows(d)
    with_seq = d.where("accepted").select("seq", "hospital_id")
    _save({
        "hospitals": t.hospitals.unionByName(new),
        "audit_logs_added": _audit_rows(t, L.insert_audit(new.join(with_seq, "hospital_id"), "hospitals",
                                                          keep=["seq"])),
        "rejected": _rejected(d),
    }, out_dir)


def write_create_requests(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    t, calls = _setup(spark, tables_dir, feed.CREATE_REQUEST)
    d = materialize(C.request_creations(calls, t))
    new = C.new_request_rows(d).join(d.select("seq", "request_id"), "request_id")
    notices = L.emergency_notifications(new, t.blood_groups).join(new.select("seq", "request_id"), "request_id")
    _save({
        "blood_requests": t.blood_requests.unionByName(new.drop("seq")),
        "notifications_added": _notification_rows(t, notices),
        "audit_logs_added": _audit_rows(t, L.insert_audit(new, "blood_requests", keep=["seq"])),
        "rejected": _rejected(d),
    }, out_dir)


def write_patch_donors(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    t, calls = _setup(spark, tables_dir, feed.PATCH_DONOR)
    d = materialize(C.donor_patches(calls, t))
    _save({
        "donors": S.patched_donors_table(d, t.donors),
        "donor_availability_added": _availability_rows(t, S.availability_flips(d, t.donors)),
        "audit_logs_added": _audit_rows(t, S.patch_audit(d, t.donors)),
        "rejected": _rejected(d),
    }, out_dir)


def write_create_matches(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    t, calls = _setup(spark, tables_dir, feed.CREATE_MATCH)
    d = materialize(C.match_creations(calls, t))
    new = C.new_match_rows(d).join(d.where("created").select("seq", "match_id"), "match_id")
    notices = L.match_notifications(new).join(new.select("seq", "match_id"), "match_id")
    _save({
        "request_matches": t.request_matches.unionByName(new.drop("seq")),
        "notifications_added": _notification_rows(t, notices),
        "audit_logs_added": _audit_rows(t, L.insert_audit(new, "request_matches", keep=["seq"])),
        "rejected": _rejected(d),
    }, out_dir)


def write_respond_to_matches(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    from hemoflow.functions import images as I

    t, calls = _setup(spark, tables_dir, feed.RESPOND_MATCH)
    d = materialize(C.match_responses(calls, t))
    acc = d.where("accepted").select("seq", "match_id", F.col("match_status").alias("_new"), "received_at")
    m = t.request_matches
    joined = m.join(acc, "match_id", "inner")
    after = F.struct(*[(F.col("_new") if c == "match_status" else F.col(c)).alias(c)
                       for c in I.IMAGE_COLUMNS["request_matches"]])
    audit = joined.select("seq", *L.update_audit(I.row_struct("request_matches"), after, "request_matches",
                                                 F.col("match_id"), F.col("received_at")))
    updated = m.join(acc.select("match_id", "_new"), "match_id", "left").withColumn(
        "match_status", F.coalesce(F.col("_new"), F.col("match_status"))).select(*m.columns)
    _save({"request_matches": updated, "audit_logs_added": _audit_rows(t, audit), "rejected": _rejected(d)}, out_dir)


def write_record_donations(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    t, calls = _setup(spark, tables_dir, feed.RECORD_DONATION)
    d = materialize(C.donation_records(calls, t))
    new = C.new_donation_rows(d)
    notices = L.donation_notifications(new).join(new.select("seq", "donation_id"), "donation_id")
    _save({
        "donations": t.donations.unionByName(new.drop("seq")),
        "donors": S.donors_after_donations(t.donors, new),
        "blood_requests": S.requests_after_donations(t.blood_requests, new),
        "request_matches": S.matches_after_donations(t.request_matches, new),
        "notifications_added": _notification_rows(t, notices),
        "audit_logs_added": _audit_rows(t, S.donation_audit(new, t), F.col("step")),
        "rejected": _rejected(d),
    }, out_dir)


def _write_deletions(t: Tables, deletions: list[deletes.Deletion], out_dir: str, now: str) -> None:
    """The tables that deletions shortened, and a DELETE audit row for every removed row of an audited one."""
    moment = F.lit(now).cast("timestamp_ntz")
    audit = reduce(DataFrame.unionByName, [d.audit(moment) for d in deletions])
    # Ids from the record keys, interleaved by table, so no numbering step is needed.
    side = F.array_position(F.lit(list(L.AUDITED_TABLES)), F.col("table_name"))
    audit = audit.withColumn("audit_id", F.lit(C.max_id(t.audit_logs, "audit_id")) + F.col("record_id") * len(L.AUDITED_TABLES) + side)
    shortened = {name for d in deletions for name in d.removed}
    _save({**{name: deletions[-1].tables.table(name) for name in sorted(shortened)},
           "audit_logs_added": audit.select(*AUDIT_COLUMNS)}, out_dir)


def write_purge_cancelled_requests(spark: SparkSession, tables_dir: str, out_dir: str, now: str) -> None:
    t = load_tables(spark, tables_dir)
    _write_deletions(t, deletes.purge_cancelled_requests(t), out_dir, now)


def write_purge_matches_and_donors(spark: SparkSession, tables_dir: str, out_dir: str, now: str) -> None:
    t = load_tables(spark, tables_dir)
    _write_deletions(t, deletes.purge_matches_and_donors(t), out_dir, now)


def write_restored_tables(spark: SparkSession, tables_dir: str, out_dir: str, moment: dt.datetime) -> None:
    """The five audited tables as they stood at `moment`; records that can't be read back go to `quarantine`."""
    t = load_tables(spark, tables_dir)
    records = materialize(restore_tables_as_of(t, moment))
    restored = {name: restored_rows(records, t, name) for name in L.AUDITED_TABLES}
    _save({name: rows for name, (rows, _) in restored.items()}
          | {"quarantine": reduce(DataFrame.unionByName, [unusable for _, unusable in restored.values()])}, out_dir)


def write_anonymized_tables(spark: SparkSession, tables_dir: str, out_dir: str, secret: str) -> None:
    """A copy of every table and of the call feed without personal data, under the same names."""
    t = load_tables(spark, tables_dir)
    _save({f"{name}.parquet": anonymous_table(t, name, secret) for name in COPIED_TABLES}, out_dir)


def write_bulk_load(spark: SparkSession, rows: DataFrame, ids: list[str], tables_dir: str, out_dir: str) -> None:
    """Resolve the names in load rows to `ids`; rows whose names all resolve go to `resolved`, the others to `rejected`."""
    found = resolve_names(rows, load_tables(spark, tables_dir), *ids)
    _save({"resolved": found.where("resolved"), "rejected": found.where("NOT resolved")}, out_dir)


def write_resolve_natural_keys(spark: SparkSession, rows: DataFrame, tables_dir: str, out_dir: str) -> None:
    """Resolve load rows (request_id, hospital_name, group_name) against the stored tables;
    rows whose names resolve go to `resolved`, the others to `rejected`."""
    t = load_tables(spark, tables_dir)
    resolved = L.resolve_natural_keys(rows, t)
    _save({"resolved": resolved.where("resolved"), "rejected": resolved.where(~F.col("resolved"))}, out_dir)


def write_replay_call_feed(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Final tables and added logs after applying the whole feed in seq order."""
    from hemoflow.plans.replay import replay_decisions, replay_tables, with_log_ids
    from hemoflow.session import work_folder

    t = load_tables(spark, tables_dir)
    calls = feed.stage_calls(spark, t.api_calls, work_folder(spark, "calls-by-route"))
    decisions = {route: materialize(d) for route, d in replay_decisions(t, calls).items()}
    _save(with_log_ids(t, replay_tables(t, decisions)), out_dir)
