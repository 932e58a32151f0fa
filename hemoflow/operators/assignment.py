"""Donors assigned to all open requests at once, each donor to one request.

Requests are served by urgency, then age, and each takes the best donors no
earlier one took. Every missing unit is a place, numbered in the order of service.

Donors of one blood group and location form a queue, in which whoever gave longest ago
comes first. All requests agree on that order and differ only in the queues they
turn to, so every queue is emptied from its front, and what earlier
places took is told by one number a queue. Places are served stretch by
stretch. A stretch only needs the fronts of the queues, as far as its places could reach,
so no task ever holds more than a bounded part of the places and donors.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import eligibility as E
from hemoflow.functions.blood import compatibility_matrix
from hemoflow.operators import matching, scans
from hemoflow.session import stored, work_folder
from hemoflow.sources.tables import Tables

URGENCIES = ["emergency", "high", "medium", "low"]
# Places served together.
STRETCH = 1 << 16
# Stands for a missing location in the key of a queue. No place is local to it.
NOWHERE = -1

_SERVED = pa.schema([
    ("donor_id", pa.int64()), ("request_id", pa.int64()), ("same_location", pa.bool_()), ("exact_blood_group", pa.bool_()),
    ("blood_group_id", pa.int64()), ("queue_location", pa.int64()), ("at", pa.int64())])
_SERVED_SQL = ("donor_id bigint, request_id bigint, same_location boolean, exact_blood_group boolean, blood_group_id bigint, "
               "queue_location bigint, at bigint")


def open_places(t: Tables) -> DataFrame:
    """One row per missing unit of an open request: place (1 is served first), request_id, rg, class_location_id."""
    missing = F.col("units_needed") - F.col("units_fulfilled")
    requests = t.blood_requests.where(F.col("status").isin("pending", "partially_fulfilled") & (missing > 0)).select(
        "request_id", "hospital_id", "blood_group_id", "created_at", missing.cast("bigint").alias("missing"),
        F.coalesce(F.array_position(F.lit(URGENCIES), F.col("urgency")), F.lit(0)).alias("_listed")).withColumn(
        "_turn", F.when(F.col("_listed") > 0, F.col("_listed")).otherwise(len(URGENCIES) + 1))
    ordered = scans.running_sum(matching.request_classes(requests, t.hospitals), [], ["_turn", "created_at", "request_id"],
                                {"_b_turn": F.col("_turn"), "_b_day": scans.day_bucket(F.col("created_at"))},
                                F.col("missing"), "last")
    return ordered.select("request_id", "rg", "class_location_id",
                          F.explode(F.sequence(F.col("last") - F.col("missing") + 1, F.col("last"))).alias("place"))


def donor_queues(t: Tables, as_of: dt.date | str) -> DataFrame:
    """The eligible donors with their place `at` in the queue of their group and location, and `nth` in their group."""
    buckets = {k: c for k, c in matching.rank_buckets().items() if k in ("_b_date", "_b_id")}
    order = [F.col("last_donation_date").asc_nulls_first(), F.col("donor_id")]
    donors = matching.eligible_pool(t.donors, as_of).distinct().withColumn(
        "queue_location", F.coalesce("location_id", F.lit(NOWHERE)).cast("bigint"))
    in_group = scans.row_number(donors, ["blood_group_id"], order, buckets, "nth", "bigint")
    return scans.row_number(in_group, ["blood_group_id", "queue_location"], order, buckets, "at", "bigint").select(
        F.col("donor_id").cast("bigint"), F.col("blood_group_id").cast("bigint"), "queue_location", "nth", "at",
        F.coalesce(scans.day_bucket(F.col("last_donation_date")), F.lit(-(10**9))).alias("last_day"))


def _serve(gives: dict[int, list[int]]):
    """Serves a stretch of places in order from the fronts of the queues; `gives` lists the groups each group may receive."""

    def serve(places: pa.Table, donors: pa.Table) -> pa.Table:
        donors = donors.sort_by([("last_day", "ascending"), ("donor_id", "ascending")])
        ids, groups, locations, at = (donors.column(c).to_pylist() for c in ("donor_id", "blood_group_id", "queue_location", "at"))
        local, anywhere = defaultdict(list), defaultdict(list)
        for i in reversed(range(len(ids))):
            local[groups[i], locations[i]].append(i)
            anywhere[groups[i]].append(i)
        gone, nobody = set(), len(ids)

        def first(queue: list[int]) -> int:
            while queue and ids[queue[-1]] in gone:
                queue.pop()
            return queue[-1] if queue else nobody

        rows = []
        wanted = places.sort_by("place").select(["request_id", "rg", "class_location_id"])
        for request, group, location in zip(*[c.to_pylist() for c in wanted.columns]):
            exact = [g for g in gives.get(group, []) if g == group]
            others = [g for g in gives.get(group, []) if g != group]
            near = () if location is None else ([local[g, location] for g in exact], [local[g, location] for g in others])
            for queues in (*near, [anywhere[g] for g in exact], [anywhere[g] for g in others]):
                i = min(map(first, queues), default=nobody)
                if i < nobody:
                    gone.add(ids[i])
                    same = None if location is None or locations[i] == NOWHERE else locations[i] == location
                    rows.append((ids[i], request, same, groups[i] == group, groups[i], locations[i], at[i]))
                    break
        columns = zip(*rows) if rows else [[] for _ in _SERVED]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SERVED)], schema=_SERVED)

    return serve


def _within_reach(waiting: DataFrame, places: DataFrame, repeats: int) -> DataFrame:
    """Of the `waiting` donors, those a stretch of places could take.

    From anywhere it takes at most as many of a group as it has places, the first ones. Locally it takes further ones
    of a queue, at most as many as it has places there. Where a `donor_id` has several rows, each taken donor may use up
    that many, in any queue."""
    reach = STRETCH * repeats
    stretches = waiting.groupBy("blood_group_id", F.floor(F.col("nth") / STRETCH).alias("stretch")).count().collect()
    ends, counted = {}, defaultdict(int)
    for r in sorted(stretches):
        if counted[r.blood_group_id] < reach:
            ends[r.blood_group_id] = (r.stretch + 1) * STRETCH
        counted[r.blood_group_id] += r["count"]
    spark = waiting.sparkSession
    # Both tables are bounded by the lookups of groups and locations.
    waiting = waiting.join(F.broadcast(spark.createDataFrame(list(ends.items()), "blood_group_id bigint, end bigint")), "blood_group_id")
    queue = ["blood_group_id", "queue_location"]
    fronts = waiting.groupBy(*queue).agg(F.min("at").alias("front"), F.max(F.when(F.col("nth") < F.col("end"), F.col("at"))).alias("met"))
    asked = places.groupBy(F.col("class_location_id").cast("bigint").alias("queue_location")).agg(F.count(F.lit(1)).alias("asked"))
    more = F.coalesce("asked", F.lit(0)) if repeats == 1 else F.lit(reach)
    last = fronts.join(asked, "queue_location", "left").select(*queue, (F.coalesce("met", F.col("front") - 1) + more).alias("last"))
    return waiting.join(F.broadcast(last), queue).where(F.col("at") <= F.col("last"))


def assign_donors_to_requests(t: Tables, as_of: dt.date | str = E.DEFAULT_AS_OF) -> DataFrame:
    """The donors each open request gets: donor_id, request_id, same_location, exact_blood_group.

    No request would rather have a donor who is free or went to a later request than one of its own donors or an
    unfilled place."""
    spark = t.blood_requests.sparkSession
    places, donors = stored(open_places(t)), stored(donor_queues(t, as_of))
    gives = defaultdict(list)
    for r in compatibility_matrix(t.blood_groups).select("donor_blood_group_id", "recipient_blood_group_id").distinct().collect():
        gives[r.recipient_blood_group_id].append(r.donor_blood_group_id)
    repeats = donors.groupBy("donor_id").count().agg(F.max("count")).first()[0] or 1
    folder = work_folder(spark, "assigned-donors")
    served = lambda path: spark.read.schema(_SERVED_SQL).parquet(path)
    spark.createDataFrame([], _SERVED_SQL).write.parquet(f"{folder}/stretch=0")
    taken: dict[tuple[int, int], int] = {}  # by queue: so many of its donors are gone
    queue = ["blood_group_id", "queue_location"]
    sizes = {(r.blood_group_id, r.queue_location): r.size for r in donors.groupBy(*queue).agg(F.max("at").alias("size")).collect()}
    end = places.agg(F.max("place")).first()[0] or 0
    for number, start in enumerate(range(1, end + 1, STRETCH), 1):
        left = {group for (group, location), size in sizes.items() if taken.get((group, location), 0) < size}
        served_groups = [group for group, givers in gives.items() if left.intersection(givers)]
        if not served_groups:
            break
        present = places.where(F.col("place").between(start, start + STRETCH - 1) & F.col("rg").isin(served_groups))
        gone = spark.createDataFrame([(*q, n) for q, n in taken.items()], "blood_group_id bigint, queue_location bigint, gone bigint")
        waiting = donors.join(F.broadcast(gone), queue, "left").where(F.col("at") > F.coalesce("gone", F.lit(0))).drop("gone")
        if repeats > 1:
            waiting = waiting.join(served(folder).select("donor_id"), "donor_id", "left_anti")
        near = _within_reach(waiting, present, repeats).select("donor_id", *queue, "at", "last_day")
        path = f"{folder}/stretch={number}"
        present.groupBy(F.lit(number).alias("stretch")).cogroup(near.groupBy(F.lit(number).alias("stretch"))).applyInArrow(
            _serve(dict(gives)), _SERVED_SQL).write.parquet(path)
        taken |= {(r.blood_group_id, r.queue_location): r.last for r in served(path).groupBy(*queue).agg(F.max("at").alias("last")).collect()}
    return served(folder).select("donor_id", "request_id", "same_location", "exact_blood_group")
