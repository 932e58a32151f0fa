"""Blood-supply analytics on Spark.

Donor matching, hospital and donor reports, validation of the raw API call
feed, set-based application of registrations, matches and donations, and the
logs those changes derive (availability history, notifications, a redacted
audit trail) -- all as DataFrame jobs over whole tables, plus Structured
Streaming versions of the continuous ones.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
