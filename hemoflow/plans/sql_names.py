"""The stored tables, the reports and the ranked donor pool under names that SQL text can use."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import eligibility as E
from hemoflow.functions.images import image_json
from hemoflow.operators import matching as M
from hemoflow.operators import reports as R
from hemoflow.sources import schemas
from hemoflow.sources.tables import Tables

REPORTS = {
    "v_pending_emergency_requests": R.pending_emergency_requests,
    "v_donation_history": R.donation_history,
    "v_hospital_summary": R.hospital_summary,
    "v_request_fulfillment": R.request_fulfillment,
}

# Joins a request to the donors of its group. Spark turns the call into a join, also when it is made for each row
# of another table, so the pools of many requests are found in one pass.
ELIGIBLE_DONORS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_eligible_donors(p_request_id BIGINT)
RETURNS TABLE (donor_id BIGINT, full_name STRING, phone STRING, blood_group STRING, city STRING, area STRING,
               last_donation_date DATE, same_location BOOLEAN, exact_blood_group BOOLEAN)
RETURN SELECT d.donor_id, d.full_name, d.phone, d.blood_group, d.city, d.area, d.last_donation_date,
              d.location_id = r.class_location_id AS same_location, d.exact_blood_group
       FROM request_places r JOIN eligible_donors_by_group d ON d.rg = r.rg
       WHERE r.request_id = p_request_id
       ORDER BY same_location DESC, exact_blood_group DESC, last_donation_date NULLS FIRST, donor_id
"""

# The example statements of the service's database, as analysts know them, each with the key of its result.
EXAMPLE_QUERIES = [
    ("donor_id", "SELECT * FROM fn_eligible_donors(1)"),
    ("request_id", "SELECT * FROM v_pending_emergency_requests"),
    ("donation_id", "SELECT * FROM v_donation_history"),
    ("hospital_id", "SELECT * FROM v_hospital_summary"),
    ("request_id", "SELECT * FROM v_request_fulfillment"),
    ("notification_id", """SELECT * FROM notifications
WHERE recipient_type = 'donor' AND recipient_id = 1 AND is_read = FALSE
ORDER BY created_at DESC"""),
    ("audit_id", """SELECT * FROM audit_logs
WHERE table_name = 'donors' AND record_id = 1
ORDER BY changed_at"""),
]


def register_names(t: Tables, as_of: dt.date | str = E.DEFAULT_AS_OF) -> None:
    """Make the tables, the reports (`v_...`) and `fn_eligible_donors(request_id)` known to `spark.sql`.

    The names hold for the session. The pool is that of `as_of`, ranked best donor first; called for each row of
    another table (`FROM blood_requests r, LATERAL fn_eligible_donors(r.request_id)`) it comes in no order."""
    for name in schemas.TABLES:
        if name != "api_calls":
            t.table(name).createOrReplaceTempView(name)
    for name, report in REPORTS.items():
        report(t).createOrReplaceTempView(name)
    donors = M.candidates(M.eligible_pool(t.donors, as_of, "full_name", "phone"), t)
    M.with_place_names(donors, t).createOrReplaceTempView("eligible_donors_by_group")
    M.request_classes(t.blood_requests.select("request_id", "hospital_id", "blood_group_id"),
                      t.hospitals).createOrReplaceTempView("request_places")
    t.spark.sql(ELIGIBLE_DONORS_FUNCTION)


def sql_example_queries(t: Tables, as_of: dt.date | str = E.DEFAULT_AS_OF) -> DataFrame:
    """The results of the example statements: query (its number), record_id and data, the result row as a JSON object."""
    register_names(t, as_of)
    results = []
    for number, (key, statement) in enumerate(EXAMPLE_QUERIES, 1):
        rows = t.spark.sql(statement)
        results.append(rows.select(F.lit(number).alias("query"), F.col(key).cast("bigint").alias("record_id"),
                                   image_json(F.struct(*rows.columns)).alias("data")))
    return reduce(DataFrame.unionByName, results)
