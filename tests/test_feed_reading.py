"""How the feed is read: one JSON value per body, whole numbers only, and one route at a time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.plans import jobs
from hemoflow.sources import feed

# Bodies made up for the test.
BODIES = {
    '{"a": 1}': True, ' {"a": {"b": []}} ': True, "{}": True,
    '{"a":1} junk': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1},"c":{}': False,
    '{"a":1}} x': False, '{"a":1}] x': False, '{"a":': False, "": False, "[1]": False, "null": False, "7": False,
}


def test_a_body_is_exactly_one_object(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    found = {r.body: r.ok for r in rows.select("body", B.is_object(B.parse_body(F.col("body"))).alias("ok")).collect()}
    assert found == BODIES


def test_numbers_and_dates_have_no_line_feed(spark):
    rows = spark.createDataFrame([('{"n": "1\\n", "d": "2026-01-02\\n"}',), ('{"n": "1", "d": "2026-01-02"}',)], "body string")
    out = B.with_fields(rows.withColumn("v", B.parse_body(F.col("body"))), ["n", "d"]).select("_i_n", "_d_d").collect()
    assert [r._i_n for r in out] == [None, 1] and [r._d_d is None for r in out] == [True, False]


@pytest.mark.parametrize("job, route, body", [
    (jobs.create_requests, "/api/blood-requests", '{"blood_group_id": 1, "units_needed": 3000000000}'),
    (jobs.record_donations, "/api/donations", '{"donor_id": 1, "units_donated": 3000000000}'),
])
def test_a_count_beyond_range_is_rejected_with_a_reason(spark, data_root, tmp_path, job, route, body):
    stored = os.path.join(data_root, "sf0.001")
    for name in os.listdir(stored):
        if name != "api_calls.parquet":
            os.symlink(os.path.join(stored, name), tmp_path / name)
    raw = spark.read.parquet(f"{stored}/api_calls.parquet").limit(1)
    raw.select(F.lit(1).cast("bigint").alias("seq"), "received_at", F.lit("POST").alias("method"), F.lit(route).alias("path"),
               F.lit("hospital").alias("actor_role"), F.lit(1).cast("bigint").alias("actor_id"), F.lit(body).alias("body")
               ).write.parquet(str(tmp_path / "api_calls.parquet"))
    row, = job(spark, str(tmp_path)).collect()
    assert not row.accepted and "units" in row.reason


@pytest.mark.parametrize("name", ["lookup_accounts", "register_donors", "create_requests", "patch_donors", "create_matches",
                                  "respond_to_matches", "record_donations", "check_ownership"])
def test_routes_are_filtered_at_the_scan(spark, data_root, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "api_calls" in line]
    assert scans and all("method" in line.split("PushedFilters")[1] for line in scans)


def test_staging_makes_no_folder_for_unknown_paths(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "api_calls.parquet"))
    odd = raw.limit(300).withColumn("path", F.concat(F.lit("/x/"), F.hex("seq"), F.lit("z")))
    feed.stage_calls(spark, raw.unionByName(odd), str(tmp_path / "staged"))
    assert sum(n.startswith("endpoint=") for n in os.listdir(tmp_path / "staged")) == len(feed.WRITE_ROUTES)
