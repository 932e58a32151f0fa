"""Plan shape: batch jobs stay in the JVM and never build a product of growing tables."""

from __future__ import annotations

import os
import re

import pytest

from hemoflow.plans import jobs

BATCH_JOBS = [
    "emergency_donor_shortlist", "top_donors_per_request", "request_pool_sizes", "supply_demand_by_city_group",
    "serve_eligible_donor_calls", "hospital_summary", "donation_history", "availability_as_of",
    "record_audit_trail", "audit_field_changes", "check_call_fields", "check_call_references",
    "create_matches", "record_donations", "patch_donors", "availability_history", "audit_donor_patches",
    "audit_donations", "replay_call_feed", "stored_table_violations",
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nested_loop_inputs(plan: str) -> list[set[str]]:
    """Tables scanned under each nested-loop join of the plan (by indentation)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "BroadcastNestedLoopJoin" in line or "CartesianProduct" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            tables = set()
            for below in lines[i + 1:]:
                if len(below) - len(below.lstrip(" :+-")) <= depth:
                    break
                tables.update(re.findall(r"/([a-z_]+)\.parquet", below))
            found.append(tables)
    return found


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_is_jvm_only_without_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    for tables in _nested_loop_inputs(plan):
        assert tables <= {"blood_groups"}, tables
