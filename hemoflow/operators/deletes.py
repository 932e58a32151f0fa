"""Deletes that follow the declared rules between tables.

A row may be deleted together with the rows that belong to it, such as a
request with its matches, but not while a record that must stay refers to it,
such as a donation. The rules are followed from table to table with joins on
keys, whatever the number of rows to delete.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.logs import AUDITED_TABLES, delete_audit
from hemoflow.sources import schemas
from hemoflow.sources.tables import Tables

CASCADE, BLOCK = "cascade", "block"

# Per table, who refers to its rows by which column, and what becomes of a deletion.
REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "hospitals": [("blood_requests", "hospital_id", BLOCK)],
    "blood_requests": [
        ("donations", "request_id", BLOCK),
        ("request_matches", "request_id", CASCADE),
        ("notifications", "request_id", CASCADE),
    ],
    "donors": [
        ("donations", "donor_id", BLOCK),
        ("request_matches", "donor_id", BLOCK),
        ("donor_availability", "donor_id", CASCADE),
    ],
    "request_matches": [("notifications", "match_id", CASCADE)],
}


def _key(table: str) -> str:
    return schemas.TABLES[table].fields[0].name


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


@dataclass
class Deletion:
    """What deleting some rows does: `outcome` (table_name, record_id, outcome 'deleted' or 'blocked'), the ids
    `removed` per table (one column, named as the table's key), and the `tables` as they are afterwards."""

    outcome: DataFrame
    removed: dict[str, DataFrame]
    tables: Tables
    before: Tables

    def audit(self, now: Column) -> DataFrame:
        """A DELETE audit row with the old image for every removed row of an audited table."""
        return _union([delete_audit(self.before.table(n).join(ids, _key(n), "left_semi"), n, now)
                       for n, ids in self.removed.items() if n in AUDITED_TABLES])


def delete(t: Tables, table: str, chosen: Column) -> Deletion:
    """Delete the rows of `table` for which `chosen` holds, as far as nothing that must stay refers to them.

    A row that is referred to, itself or through a row that would go with it, is blocked, and nothing of it goes."""
    wanted = t.table(table).where(chosen).select(F.col(_key(table)).alias("root"))
    reached: dict[str, list[DataFrame]] = {}
    blocked: list[DataFrame] = []

    def follow(parent: str, rows: DataFrame) -> None:
        """`rows` holds ids of `parent`, each with the `root` whose deletion leads to it."""
        for child, column, rule in REFERENCES.get(parent, []):
            referring = t.table(child).where(F.col(column).isNotNull()).select(
                F.col(column).alias("id"), F.col(_key(child)).alias("child")).join(rows, "id").select(
                F.col("child").alias("id"), "root")
            if rule == BLOCK:
                blocked.append(referring.select("root"))
            else:
                reached.setdefault(child, []).append(referring)
                follow(child, referring)

    follow(table, wanted.select(F.col("root").alias("id"), "root"))
    kept = _union(blocked).distinct() if blocked else wanted.limit(0)
    gone = wanted.join(kept, "root", "left_anti")
    removed = {table: gone.withColumnRenamed("root", _key(table))}
    for child, rows in reached.items():
        removed[child] = _union(rows).join(gone, "root", "left_semi").select(F.col("id").alias(_key(child))).distinct()
    label = lambda name, ids, outcome: ids.select(
        F.lit(name).alias("table_name"), F.col(ids.columns[0]).alias("record_id"), F.lit(outcome).alias("outcome"))
    outcome = _union([label(name, ids, "deleted") for name, ids in removed.items()]
                     + [label(table, wanted.join(kept, "root", "left_semi"), "blocked")])
    after = t.replace(**{name: t.table(name).join(ids, _key(name), "left_anti") for name, ids in removed.items()})
    return Deletion(outcome, removed, after, t)


def purge_cancelled_requests(t: Tables) -> list[Deletion]:
    """Cancelled requests go with their matches and notices, unless a donation refers to them."""
    return [delete(t, "blood_requests", F.col("status") == "cancelled")]


def purge_matches_and_donors(t: Tables) -> list[Deletion]:
    """Declined matches go with their notices, then unavailable donors with their availability history, unless a
    donation or one of the matches left refers to them."""
    matches = delete(t, "request_matches", F.col("match_status") == "declined")
    return [matches, delete(matches.tables, "donors", ~F.col("is_available"))]


def outcome(deletions: list[Deletion]) -> DataFrame:
    """(table_name, record_id, outcome) of deletions made one after the other."""
    return _union([d.outcome for d in deletions])


PURGE_CANCELLED_REQUESTS_SQL = """
WITH cancelled AS (SELECT request_id FROM blood_requests WHERE status = 'cancelled'),
blocked AS (
  SELECT request_id FROM cancelled
  WHERE request_id IN (SELECT request_id FROM donations WHERE request_id IS NOT NULL)
),
gone AS (SELECT request_id FROM cancelled EXCEPT SELECT request_id FROM blocked),
gone_matches AS (SELECT match_id FROM request_matches WHERE request_id IN (SELECT request_id FROM gone)),
gone_notes AS (
  SELECT notification_id FROM notifications
  WHERE request_id IN (SELECT request_id FROM gone) OR match_id IN (SELECT match_id FROM gone_matches)
)
SELECT 'blood_requests' AS table_name, request_id AS record_id, 'deleted' AS outcome FROM gone
UNION ALL SELECT 'blood_requests', request_id, 'blocked' FROM blocked
UNION ALL SELECT 'request_matches', match_id, 'deleted' FROM gone_matches
UNION ALL SELECT 'notifications', notification_id, 'deleted' FROM gone_notes
"""

PURGE_MATCHES_AND_DONORS_SQL = """
WITH matches AS (SELECT match_id FROM request_matches WHERE match_status = 'declined'),
donors_wanted AS (SELECT donor_id FROM donors WHERE NOT is_available),
blocked AS (
  SELECT donor_id FROM donors_wanted
  WHERE donor_id IN (SELECT donor_id FROM donations)
     OR donor_id IN (SELECT donor_id FROM request_matches WHERE match_status <> 'declined')
)
SELECT 'request_matches' AS table_name, match_id AS record_id, 'deleted' AS outcome FROM matches
UNION ALL SELECT 'notifications', notification_id, 'deleted' FROM notifications WHERE match_id IN (SELECT match_id FROM matches)
UNION ALL SELECT 'donors', donor_id, CASE WHEN donor_id IN (SELECT donor_id FROM blocked) THEN 'blocked' ELSE 'deleted' END
FROM donors_wanted
UNION ALL SELECT 'donor_availability', availability_id, 'deleted' FROM donor_availability
WHERE donor_id IN (SELECT donor_id FROM donors_wanted EXCEPT SELECT donor_id FROM blocked)
"""
