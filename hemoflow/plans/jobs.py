"""One job per query: (spark, tables_dir) -> DataFrame.

Each job reads the stored tables (and the raw call feed where it needs it)
under `tables_dir` with their declared schemas and returns the result as a
DataFrame. Building some of them runs small jobs first: the highest stored
ids, the size of the lookups, the feed staged by route, or a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.functions import eligibility as E
from hemoflow.functions.blood import compatibility_matrix as _compatibility_matrix
from hemoflow.operators import commands as C
from hemoflow.operators import deletes
from hemoflow.operators import logs as L
from hemoflow.operators import matching as M
from hemoflow.operators import reports as R
from hemoflow.operators import state as S
from hemoflow.operators import validate as V
from hemoflow.operators import call_lists
from hemoflow.operators.accounts import export_account_data as _export_account_data
from hemoflow.operators.assignment import assign_donors_to_requests as _assign_donors_to_requests
from hemoflow.operators.duplicates import duplicate_donor_accounts as _duplicate_donor_accounts
from hemoflow.operators.restore import restore_tables_as_of as _restore_tables_as_of
from hemoflow.plans import sql_names
from hemoflow.session import materialize
from hemoflow.sources import feed
from hemoflow.sources.tables import Tables, load_tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return load_tables(spark, tables_dir)


def _calls(t: Tables, *routes: str) -> DataFrame:
    """Deduplicated feed calls of the routes, with the parsed body and route template."""
    return feed.calls_with_body(t.api_calls, routes)


def _staged_calls(t: Tables, *routes: str) -> DataFrame:
    """The same calls, deduplicated once and written by route, for jobs spanning several routes."""
    from hemoflow.session import work_folder

    return feed.stage_calls(t.spark, t.api_calls, work_folder(t.spark, "calls-by-route"),
                            routes or feed.WRITE_ROUTES)


# ----------------------------------------------------------------- matching


def emergency_donor_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.emergency_donor_shortlist(_t(spark, tables_dir), k=5, as_of=E.DEFAULT_AS_OF)


def top_donors_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_donors_per_request(_t(spark, tables_dir), k=5, as_of=E.DEFAULT_AS_OF)


def eligible_donors(spark: SparkSession, tables_dir: str, request_id: int | None = None) -> DataFrame:
    """Pool of one request; by default the stored request with the lowest id."""
    t = _t(spark, tables_dir)
    if request_id is None:
        request_id = t.blood_requests.agg(F.min("request_id")).first()[0]  # null without requests: an empty pool
    return M.eligible_donors(t, request_id, as_of=E.DEFAULT_AS_OF)


def assign_donors_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assign_donors_to_requests(_t(spark, tables_dir))


def request_pool_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.request_pool_sizes(_t(spark, tables_dir))


def supply_demand_by_city_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.supply_demand_by_city_group(_t(spark, tables_dir))


def donor_next_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.donor_next_eligible(_t(spark, tables_dir))


def invalid_stored_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.invalid_stored_matches(_t(spark, tables_dir))


def compatibility_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compatibility_matrix(_t(spark, tables_dir).blood_groups)


def serve_eligible_donor_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return call_lists.serve_eligible_donor_calls(_calls(t, feed.ELIGIBLE_DONORS), t)


def donor_call_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_lists.donor_call_lists(_t(spark, tables_dir))


def recheck_open_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_lists.recheck_open_matches(_t(spark, tables_dir))


# ----------------------------------------------------------------- reports


def pending_emergency_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pending_emergency_requests(_t(spark, tables_dir))


def donation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.donation_history(_t(spark, tables_dir))


def request_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_fulfillment(_t(spark, tables_dir))


def request_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_response_times(_t(spark, tables_dir))


def hospital_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hospital_summary(_t(spark, tables_dir))


def hospital_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hospital_dashboard(_t(spark, tables_dir))


def donor_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.donor_dashboard(_t(spark, tables_dir))


def hospital_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hospital_requests(_t(spark, tables_dir))


def hospital_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hospital_matches(_t(spark, tables_dir))


def donor_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.donor_matches(_t(spark, tables_dir))


def accepted_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accepted_donors(_t(spark, tables_dir))


def donor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.donor_profiles(_t(spark, tables_dir))


def hospital_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hospital_profiles(_t(spark, tables_dir))


def list_blood_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.list_blood_groups(_t(spark, tables_dir))


def list_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.list_locations(_t(spark, tables_dir))


def unread_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unread_notifications(_t(spark, tables_dir))


def latest_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_notifications(_t(spark, tables_dir), n=50)


def record_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.record_audit_trail(_t(spark, tables_dir))


def recent_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recent_audit(_t(spark, tables_dir), n=50)


def availability_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.availability_as_of(_t(spark, tables_dir))


def donation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.donation_intervals(_t(spark, tables_dir))


def request_status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_status_drift(_t(spark, tables_dir))


def record_state_from_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.record_state_from_audit(_t(spark, tables_dir))


def audit_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.audit_field_changes(_t(spark, tables_dir))


def sql_example_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_names.sql_example_queries(_t(spark, tables_dir))


# ----------------------------------------------------------------- derived logs


def emergency_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return L.emergency_notifications(t.blood_requests, t.blood_groups)


def match_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.match_notifications(_t(spark, tables_dir).request_matches)


def donation_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.donation_notifications(_t(spark, tables_dir).donations)


def audit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.audit_changes(_t(spark, tables_dir))


def check_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.check_recipients(_t(spark, tables_dir))


def purge_cancelled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletes.outcome(deletes.purge_cancelled_requests(_t(spark, tables_dir)))


def purge_matches_and_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletes.outcome(deletes.purge_matches_and_donors(_t(spark, tables_dir)))


def reconcile_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reconcile_audit_log(_t(spark, tables_dir))


def restore_tables_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    return _restore_tables_as_of(_t(spark, tables_dir), moment)


def duplicate_donor_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _duplicate_donor_accounts(_t(spark, tables_dir).donors)


def export_account_data(spark: SparkSession, tables_dir: str,
                        accounts: tuple[tuple[str, int], ...] = (("donor", 1), ("hospital", 1))) -> DataFrame:
    """Everything stored about the (role, id) accounts; by default the first donor's and the first hospital's."""
    return _export_account_data(_t(spark, tables_dir), spark.createDataFrame(list(accounts), "role string, account_id bigint"))


# ----------------------------------------------------------------- feed: ingest and checks


def ingest_api_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_api_calls(_t(spark, tables_dir).api_calls)


def check_call_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.check_call_fields(_staged_calls(_t(spark, tables_dir)))


def check_unique_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.check_unique_emails(_staged_calls(t), t)


def check_call_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.check_call_references(_staged_calls(t, *feed.WRITE_ROUTES, feed.ELIGIBLE_DONORS), t)


def check_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.check_ownership(_calls(t, feed.CREATE_MATCH, feed.RECORD_DONATION, feed.ELIGIBLE_DONORS, feed.LIST_MATCHES), t)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.reject_summary(_staged_calls(t), t)


def lookup_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.lookup_accounts(_calls(t, feed.LOGIN), t)


# ----------------------------------------------------------------- feed: state changes


def register_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.donor_signups(_calls(t, feed.SIGNUP_DONOR), t).select("seq", "accepted", "reason", "email", "donor_id")


def register_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.hospital_signups(_calls(t, feed.SIGNUP_HOSPITAL), t).select("seq", "accepted", "reason", "email", "hospital_id")


def create_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.request_creations(_calls(t, feed.CREATE_REQUEST), t).select(
        "seq", "accepted", "reason", "request_id", "hospital_id", "blood_group_id", "units_needed",
        "urgency", "needed_by",
    )


def patch_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.patched_donor_state(C.donor_patches(_calls(t, feed.PATCH_DONOR), t), t.donors)


def create_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.match_creations(_calls(t, feed.CREATE_MATCH), t).select(
        "seq", "accepted", "created", "reason", "request_id", "donor_id", "match_id"
    )


def respond_to_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.match_responses(_calls(t, feed.RESPOND_MATCH), t).select("seq", "match_id", "accepted", "match_status", "reason")


def record_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.donation_records(_calls(t, feed.RECORD_DONATION), t).select(
        "seq", "accepted", "reason", "donation_id", "donor_id", "request_id", "units_donated",
        "donation_date",
    )


def _new_donations(t: Tables) -> DataFrame:
    return C.new_donation_rows(C.donation_records(_calls(t, feed.RECORD_DONATION), t))


def apply_last_donation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.apply_last_donation(_new_donations(t))


def apply_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.apply_fulfillment(_new_donations(t), t.blood_requests)


def complete_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.complete_matches(_new_donations(t), t.request_matches)


def fulfillment_after_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.fulfillment_report(S.requests_after_donations(t.blood_requests, _new_donations(t)), t)


def hospital_summary_after_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.summary_report(S.requests_after_donations(t.blood_requests, _new_donations(t)), t)


def audit_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    # Four kinds of audit rows follow from the accepted donations, which are decided once.
    return S.donation_audit(materialize(_new_donations(t)), t)


def availability_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    calls = _staged_calls(t)
    signups = S.registration_availability(C.donor_signups(calls, t))
    flips = S.availability_flips(C.donor_patches(calls, t), t.donors)
    return signups.unionByName(flips)


def audit_donor_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.patch_audit(C.donor_patches(_calls(t, feed.PATCH_DONOR), t), t.donors)


# ----------------------------------------------------------------- streaming (run to completion)


def _stream_run(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str, str]:
    from hemoflow.session import work_folder

    root = work_folder(spark, name)
    return f"{tables_dir}/api_calls*.parquet", f"{root}/out", f"{root}/checkpoint"


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_call_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemoflow.streaming import jobs as SJ

    source, out, cp = _stream_run(spark, "stream_call_ingest", tables_dir)
    _await(SJ.stream_call_ingest(spark, source, out, cp))
    return SJ.read_ingested(spark, out)


def stream_change_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemoflow.streaming import jobs as SJ

    source, out, cp = _stream_run(spark, "stream_change_logs", tables_dir)
    _await(SJ.stream_change_logs(spark, source, _t(spark, tables_dir), out, cp))
    return SJ.read_change_logs(spark, out).select(*SJ.NOTICE_COLUMNS)


def stream_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemoflow.streaming import jobs as SJ

    source, out, cp = _stream_run(spark, "stream_fulfillment", tables_dir)
    _await(SJ.stream_fulfillment(spark, source, _t(spark, tables_dir), out, cp))
    return SJ.read_fulfillment(spark, out)


def stream_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemoflow.streaming import jobs as SJ

    source, out, cp = _stream_run(spark, "stream_availability", tables_dir)
    t = _t(spark, tables_dir)
    _await(SJ.stream_availability(spark, source, t, out, cp))
    return SJ.read_availability(spark, t, out)


# ----------------------------------------------------------------- loads and exports


def export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the donation history report as JSON lines and read it back."""
    from hemoflow.session import work_folder
    from hemoflow.sources.export import export_table as write, read_export

    t = _t(spark, tables_dir)
    report = R.donation_history(t)
    path = work_folder(spark, "export_table")
    write(report, path, "json")
    return read_export(spark, path, report.schema, "json")


def replay_call_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision of every write call when the feed is applied in seq order (see `plans.replay`)."""
    from hemoflow.plans.replay import _decision_log, replay_decisions

    t = _t(spark, tables_dir)
    return _decision_log(replay_decisions(t, _staged_calls(t), ids=False))


def stream_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemoflow.streaming import audit as SA

    source, out, cp = _stream_run(spark, "stream_audit_log", tables_dir)
    t = _t(spark, tables_dir)
    _await(SA.stream_audit_log(spark, source, t, out, cp))
    return SA.read_audit_log(spark, t, out)


def stored_table_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity rules broken by the stored tables (required, length, domain, unique, foreign key)."""
    return V.stored_table_violations(_t(spark, tables_dir))
