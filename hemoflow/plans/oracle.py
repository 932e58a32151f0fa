"""Reference SQL (DuckDB) of the queries whose answer plain SQL can state.

Each text runs over the stored tables registered as views under their own
names and states the query's answer independently of the Spark plan; the
tests compare the two. Queries whose answer is not a plain relation of the
stored tables (the feed's sequential acceptance rules, JSON images) are
tested against brute-force models instead and have no entry here.
"""

from __future__ import annotations

from hemoflow.operators import deletes, logs, reports
from hemoflow.sources import feed


def reference_sql() -> dict[str, str]:
    return {
        "hospital_dashboard": reports.HOSPITAL_DASHBOARD_SQL,
        "donor_dashboard": reports.DONOR_DASHBOARD_SQL,
        "hospital_requests": reports.HOSPITAL_REQUESTS_SQL,
        "hospital_matches": reports.HOSPITAL_MATCHES_SQL,
        "donor_matches": reports.DONOR_MATCHES_SQL,
        "accepted_donors": reports.ACCEPTED_DONORS_SQL,
        "donor_profiles": reports.DONOR_PROFILES_SQL,
        "hospital_profiles": reports.HOSPITAL_PROFILES_SQL,
        "list_blood_groups": reports.LIST_BLOOD_GROUPS_SQL,
        "list_locations": reports.LIST_LOCATIONS_SQL,
        "unread_notifications": reports.UNREAD_NOTIFICATIONS_SQL,
        "latest_notifications": reports.LATEST_NOTIFICATIONS_SQL,
        "record_audit_trail": reports.RECORD_AUDIT_TRAIL_SQL,
        "recent_audit": reports.RECENT_AUDIT_SQL,
        "availability_as_of": reports.AVAILABILITY_AS_OF_SQL,
        "donation_intervals": reports.DONATION_INTERVALS_SQL,
        "request_status_drift": reports.REQUEST_STATUS_DRIFT_SQL,
        "record_state_from_audit": reports.RECORD_STATE_FROM_AUDIT_SQL,
        "emergency_notifications": logs.EMERGENCY_NOTIFICATIONS_SQL,
        "match_notifications": logs.MATCH_NOTIFICATIONS_SQL,
        "donation_notifications": logs.DONATION_NOTIFICATIONS_SQL,
        "check_recipients": logs.CHECK_RECIPIENTS_SQL,
        "purge_cancelled_requests": deletes.PURGE_CANCELLED_REQUESTS_SQL,
        "purge_matches_and_donors": deletes.PURGE_MATCHES_AND_DONORS_SQL,
        "request_response_times": reports.REQUEST_RESPONSE_TIMES_SQL,
        "ingest_api_calls": feed.INGEST_API_CALLS_SQL,
    }
