"""Continuous jobs over the call feed, read as a stream of files.

Every job reads the feed with its declared schema, keeps its progress and
state in a checkpoint folder, and writes a sink that stays exactly-once
across stops and restarts:

- appends go to a Parquet file sink, whose commit log ties each file to a
  micro-batch;
- running values go through `foreachBatch`, appended with their batch id;
  a replayed batch writes the same totals again, and readers take the
  latest batch per key, so a replay cannot double-count.

Redelivered calls (same `seq`) are dropped by streaming deduplication on
`seq`. There is no watermark, so no call is dropped for being late; the
state grows with the calls of the routes a job reads and belongs on disk
(the RocksDB state store).

Results don't depend on the order in which calls arrive: what only follows
from earlier calls is decided by the readers, over all calls so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from hemoflow.functions import messages as MSG
from hemoflow.operators import commands as C
from hemoflow.operators.state import availability_flips, fulfilled_status
from hemoflow.sources import feed, schemas
from hemoflow.sources.tables import Tables


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The call feed as a stream: every Parquet file appearing under `source` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.API_CALLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _dedupe(calls: DataFrame) -> DataFrame:
    """Drop redelivered calls (same seq), however late: the state keeps every seq seen."""
    return calls.dropDuplicates(["seq"])


def _calls(stream: DataFrame, route: str) -> DataFrame:
    """The calls of the one route a query acts on. Others are left out before the deduplication, which would shuffle
    their bodies and keep their `seq` in every query's state."""
    return feed.calls_with_body(_dedupe(feed.split_calls(feed.on_routes(stream, (route,)))))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def append_rows(rows: DataFrame, schema: StructType | str, path: str, checkpoint: str,
                available_now: bool) -> StreamingQuery:
    """Append the columns of `schema` to a Parquet folder, exactly once."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    return _run(typed.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, available_now)


# ----------------------------------------------------------------- ingest


def stream_call_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One typed row per `seq`, appended to `out_dir`, partitioned by `body_ok`
    (the `body_ok=false` folder is the quarantine)."""
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    calls = _dedupe(feed.split_calls(stream)).select(*feed.CALL_COLUMNS)
    writer = calls.writeStream.format("parquet").option("path", out_dir).partitionBy("body_ok").outputMode("append")
    return _run(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(out_dir).withColumn("body_ok", F.col("body_ok").cast("boolean"))
    return rows.select(*feed.CALL_COLUMNS)


# ----------------------------------------------------------------- change logs

NOTICE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("notification_type", StringType()),
    StructField("recipient_type", StringType()),
    StructField("recipient_id", LongType()),
    StructField("request_id", LongType()),
    StructField("match_id", LongType()),
    StructField("message", StringType()),
    StructField("is_read", BooleanType()),
    StructField("created_at", TimestampNTZType()),
])

NOTICE_COLUMNS = ["seq", "notification_type", "recipient_type", "recipient_id", "message", "is_read", "created_at"]


def _request_notices(calls: DataFrame, t: Tables) -> DataFrame:
    d = C.request_creations(calls, t).where(F.col("accepted") & (F.col("urgency") == "emergency"))
    g = F.broadcast(t.blood_groups.select("blood_group_id", "group_name"))
    return d.join(g, "blood_group_id", "inner").select(
        "seq", F.lit(MSG.REQUEST_CREATED).alias("notification_type"), F.lit("hospital").alias("recipient_type"),
        F.col("hospital_id").alias("recipient_id"), "request_id", F.lit(None).cast("bigint").alias("match_id"),
        MSG.emergency_message(F.col("group_name"), F.col("units_needed")).alias("message"),
        F.lit(False).alias("is_read"), F.col("received_at").alias("created_at"),
    )


def _donation_notices(calls: DataFrame, t: Tables) -> DataFrame:
    d = C.donation_records(calls, t).where("accepted")
    return d.select(
        "seq", F.lit(MSG.DONATION_CONFIRMED).alias("notification_type"), F.lit("donor").alias("recipient_type"),
        F.col("donor_id").alias("recipient_id"), "request_id", F.lit(None).cast("bigint").alias("match_id"),
        MSG.donation_message(F.col("units_donated")).alias("message"),
        F.lit(False).alias("is_read"), F.col("received_at").alias("created_at"),
    )


def match_calls(calls: DataFrame, t: Tables) -> DataFrame:
    """Accepted calls that name a pair without a stored match, each with the id it would give the match."""
    a = C.match_acceptance(calls, t).where(F.col("accepted") & F.col("_stored_match_id").isNull())
    base = C.max_id(t.request_matches, "match_id")
    return a.select("seq", "request_id", "donor_id", (F.lit(base) + F.col("seq")).alias("match_id"),
                    F.col("received_at").alias("created_at"))


MATCH_CALLS = "seq bigint, request_id bigint, donor_id bigint, match_id bigint, created_at timestamp_ntz"


def first_by_seq(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the lowest `seq` of each key."""
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min_by(F.struct(*rows.columns), "seq").alias("row")).select("row.*")


def stream_change_logs(spark: SparkSession, source: str, t: Tables, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Notifications caused by accepted request, match and donation calls.

    Three queries, one per kind, each appending to `out_dir/<kind>`. Request
    and donation notices need only the stored tables. A match notice is due
    only for the lowest `seq` that names a pair, and that call may arrive
    last, so the calls are kept and the reader picks the first of each pair."""
    queries = []
    for kind, route, build, schema in (
        ("request_created", feed.CREATE_REQUEST, _request_notices, NOTICE_SCHEMA),
        ("donation_confirmed", feed.RECORD_DONATION, _donation_notices, NOTICE_SCHEMA),
        ("match_calls", feed.CREATE_MATCH, match_calls, MATCH_CALLS),
    ):
        calls = _calls(read_feed_stream(spark, source, max_files_per_trigger), route)
        queries.append(append_rows(build(calls, t), schema, f"{out_dir}/{kind}", f"{checkpoint}/{kind}", available_now))
    return queries


def read_change_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The notices due by the calls that have arrived so far."""
    first = first_by_seq(spark.read.schema(MATCH_CALLS).parquet(f"{out_dir}/match_calls"), ["request_id", "donor_id"])
    matches = first.select(
        "seq", F.lit(MSG.MATCH_SUGGESTED).alias("notification_type"), F.lit("donor").alias("recipient_type"),
        F.col("donor_id").alias("recipient_id"), "request_id", "match_id", F.lit(MSG.MATCH_MESSAGE).alias("message"),
        F.lit(False).alias("is_read"), "created_at",
    )
    others = spark.read.schema(NOTICE_SCHEMA).parquet(f"{out_dir}/request_created", f"{out_dir}/donation_confirmed")
    return others.unionByName(matches)


# ----------------------------------------------------------------- fulfillment


def stream_fulfillment(spark: SparkSession, source: str, t: Tables, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running units and status of every stored request named by accepted donation calls.

    A streaming sum per request (update mode); each micro-batch's changed
    totals are joined to the stored requests and appended to `out_dir` under
    their batch id. A replayed batch recomputes the same totals, so the
    latest row per request is right however often a batch was written."""
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    d = C.donation_records(_calls(stream, feed.RECORD_DONATION), t).where(F.col("accepted") & F.col("request_id").isNotNull())
    totals = d.groupBy("request_id").agg(F.sum("units_donated").alias("added"))
    requests = t.blood_requests.select("request_id", "units_needed", "units_fulfilled")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        units = (F.col("units_fulfilled") + F.col("added")).cast("int")
        rows = batch.join(requests, "request_id", "inner").select(
            "request_id", units.alias("units_fulfilled"),
            fulfilled_status(units, F.col("units_needed")).alias("status"),
        )
        rows.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(out_dir)

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now)


def read_fulfillment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest state per request: the row of the highest batch that touched it."""
    rows = spark.read.parquet(out_dir)
    latest = rows.groupBy("request_id").agg(F.max_by(F.struct("units_fulfilled", "status"), "batch").alias("s"))
    return latest.select("request_id", "s.units_fulfilled", "s.status")


# ----------------------------------------------------------------- availability

DONOR_PATCHES = "seq bigint, donor_id bigint, received_at timestamp_ntz, " + ", ".join(
    f"set_{name} boolean, {name} {kind}" for name, kind in zip(C.PATCH_FIELDS, ("bigint", "string", "boolean", "date")))


def donor_patches(calls: DataFrame, t: Tables) -> DataFrame:
    """Accepted profile patches."""
    return C.donor_patches(calls, t).where("accepted")


def read_patches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DONOR_PATCHES).parquet(path).withColumn("accepted", F.lit(True))


def stream_availability(spark: SparkSession, source: str, t: Tables, out_dir: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Accepted patch calls that set a donor's availability, for `read_availability`.

    Whether a call flips the value depends on the call before it in `seq`
    order, which may arrive later, so that is decided over all calls when read."""
    calls = _calls(read_feed_stream(spark, source, max_files_per_trigger), feed.PATCH_DONOR)
    patches = donor_patches(calls, t).where("set_is_available")
    return append_rows(patches, DONOR_PATCHES, out_dir, checkpoint, available_now)


def read_availability(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """'status changed' rows for the calls that flip a donor's availability, as far as calls have arrived."""
    return availability_flips(read_patches(spark, out_dir), t.donors)
