"""Each streaming job equals its batch form, though the newest calls arrive first and the job restarts half-way."""

from __future__ import annotations

import itertools
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from hemoflow.plans import jobs
from hemoflow.sources.tables import load_tables
from hemoflow.streaming import jobs as SJ
from tests.compare import assert_same_rows

PARTS = 4
_CLOCK = itertools.count(int(time.time()))


def _deliver(src, dest):
    """Copy a feed file into the source folder with a later modification time than any before,
    as files of a feed arrive one after another."""
    shutil.copy(src, dest)
    stamp = next(_CLOCK)
    os.utime(dest, (stamp, stamp))


@pytest.fixture(scope="module")
def feed_parts(data_root, tmp_path_factory):
    """The feed of sf0.001 cut into files by seq."""
    folder = os.path.join(data_root, "sf0.001")
    raw = pq.read_table(os.path.join(folder, "api_calls.parquet"))
    root = tmp_path_factory.mktemp("feed")
    later = root / "later"
    later.mkdir()
    n = raw.num_rows
    for i in range(PARTS):
        lo, hi = i * n // PARTS, (i + 1) * n // PARTS
        pq.write_table(raw.slice(lo, hi - lo), later / f"part-{i}.parquet")
    return folder, root


def _run_twice(spark, feed_parts, start, tmp_path):
    """Run on the newer half of the files, then on all of them from the same checkpoint, newest first."""
    folder, root = feed_parts
    source = tmp_path / "source"
    source.mkdir()
    files = sorted((root / "later").iterdir(), reverse=True)
    for f in files[: PARTS // 2]:
        _deliver(f, source / f.name)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    t = load_tables(spark, folder)
    for run in range(2):
        queries = start(spark, str(source), t, out, cp)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
        if run == 0:
            for f in files[PARTS // 2:]:
                _deliver(f, source / f.name)
            # Redeliver one earlier file: every call in it was already seen.
            _deliver(files[0], source / "again.parquet")
    return folder, out


def test_stream_call_ingest(spark, feed_parts, tmp_path):
    folder, out = _run_twice(
        spark, feed_parts,
        lambda s, src, t, o, c: SJ.stream_call_ingest(s, src, o, c, max_files_per_trigger=1), tmp_path)
    got = SJ.read_ingested(spark, out).toPandas()
    want = jobs.ingest_api_calls(spark, folder).toPandas()
    assert got.seq.is_unique
    assert_same_rows(got, want)


def test_stream_fulfillment(spark, feed_parts, tmp_path):
    folder, out = _run_twice(
        spark, feed_parts,
        lambda s, src, t, o, c: SJ.stream_fulfillment(s, src, t, o, c, max_files_per_trigger=1), tmp_path)
    got = SJ.read_fulfillment(spark, out).toPandas()
    want = jobs.apply_fulfillment(spark, folder).toPandas()
    assert_same_rows(got, want)


def test_stream_availability(spark, feed_parts, tmp_path):
    folder, out = _run_twice(
        spark, feed_parts,
        lambda s, src, t, o, c: SJ.stream_availability(s, src, t, o, c, max_files_per_trigger=1), tmp_path)
    got = SJ.read_availability(spark, load_tables(spark, folder), out).toPandas()
    hist = jobs.availability_history(spark, folder).toPandas()
    want = hist[hist.note == "status changed"]
    assert_same_rows(got, want)


def test_stream_change_logs(spark, feed_parts, tmp_path):
    folder, out = _run_twice(
        spark, feed_parts,
        lambda s, src, t, o, c: SJ.stream_change_logs(s, src, t, o, c, max_files_per_trigger=1), tmp_path)
    got = SJ.read_change_logs(spark, out).toPandas()
    requests = jobs.create_requests(spark, folder).toPandas()
    matches = jobs.create_matches(spark, folder).toPandas()
    donations = jobs.record_donations(spark, folder).toPandas()
    assert set(got[got.notification_type == "request_created"].seq) == set(
        requests[requests.accepted & (requests.urgency == "emergency")].seq)
    assert set(got[got.notification_type == "match_suggested"].seq) == set(matches[matches.created].seq)
    assert set(got[got.notification_type == "donation_confirmed"].seq) == set(donations[donations.accepted].seq)
    created = matches[matches.created].set_index("seq").match_id
    notices = got[got.notification_type == "match_suggested"].set_index("seq").match_id
    assert (notices.sort_index() == created.sort_index()).all()
    assert got.seq.is_unique


def test_stream_audit_log(spark, feed_parts, tmp_path):
    import json

    from hemoflow.streaming import audit as SA

    folder, out = _run_twice(
        spark, feed_parts,
        lambda s, src, t, o, c: SA.stream_audit_log(s, src, t, o, c, max_files_per_trigger=1), tmp_path)
    # Each query remembers the calls of its own route only, so all together hold no call twice.
    kept = [r.key.seq for kind in SA.ROUTES for r in spark.read.format("statestore").load(str(tmp_path / "cp" / kind)).collect()]
    assert kept and len(kept) == len(set(kept))
    got = SA.read_audit_log(spark, load_tables(spark, folder), out).toPandas()
    assert not got.duplicated(["seq", "table_name", "record_id", "step"]).any()

    def seqs(table, action):
        return set(got[(got.table_name == table) & (got.action == action)].seq)

    requests = jobs.create_requests(spark, folder).toPandas()
    donations = jobs.record_donations(spark, folder).toPandas()
    donors = jobs.register_donors(spark, folder).toPandas()
    matches = jobs.create_matches(spark, folder).toPandas()
    accepted_patches = jobs.audit_donor_patches(spark, folder).toPandas()
    assert seqs("blood_requests", "INSERT") == set(requests[requests.accepted].seq)
    assert seqs("donations", "INSERT") == set(donations[donations.accepted].seq)
    assert seqs("donors", "INSERT") == set(donors[donors.accepted].seq)
    assert seqs("request_matches", "INSERT") == set(matches[matches.created].seq)
    assert seqs("donors", "UPDATE") == set(accepted_patches.seq) | set(donations[donations.accepted].seq)
    # Each record's changes chain: the image before a change is the image after the previous one.
    updates = got[got.action == "UPDATE"].sort_values(["table_name", "record_id", "seq"])
    for _, trail in updates.groupby(["table_name", "record_id"]):
        images = list(zip(trail.old_data, trail.new_data))
        for (_, prev_new), (next_old, _) in zip(images, images[1:]):
            assert json.loads(prev_new) == json.loads(next_old)
