"""The raw API call feed: typed read, one row per call, path and body split.

The feed is the largest input and is redelivered in part (the same `seq`
twice, identical). It is shuffled exactly once, by `seq`, to drop the copies;
everything after that is row-local projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.sources import schemas

# Route templates: method, a blank, and the path with numeric segments as {id}.
SIGNUP_DONOR = "POST /api/auth/signup/donor"
SIGNUP_HOSPITAL = "POST /api/auth/signup/hospital"
LOGIN = "POST /api/auth/login"
PATCH_DONOR = "PATCH /api/donors/me"
CREATE_REQUEST = "POST /api/blood-requests"
CREATE_MATCH = "POST /api/matches"
RESPOND_MATCH = "PATCH /api/matches/{id}/respond"
RECORD_DONATION = "POST /api/donations"
ELIGIBLE_DONORS = "GET /api/blood-requests/{id}/eligible-donors"
LIST_MATCHES = "GET /api/matches"

WRITE_ROUTES = (
    SIGNUP_DONOR,
    SIGNUP_HOSPITAL,
    CREATE_REQUEST,
    PATCH_DONOR,
    CREATE_MATCH,
    RESPOND_MATCH,
    RECORD_DONATION,
)

CALL_COLUMNS = [
    "seq", "received_at", "method", "route", "path_id", "query_request_id",
    "actor_role", "actor_id", "body", "body_ok",
]

_NUMERIC_SEGMENT = r"/[0-9]+(?=/|$)"


def read_api_calls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schemas.API_CALLS).format(fmt).load(path)


def _path_only(path: Column) -> Column:
    return F.regexp_replace(path, r"\?.*$", "")


def route_of(method: Column, path: Column) -> Column:
    return F.concat(method, F.lit(" "), F.regexp_replace(_path_only(path), _NUMERIC_SEGMENT, "/{id}"))


def path_id_of(path: Column) -> Column:
    seg = F.regexp_extract(_path_only(path), r"/([0-9]+)(?:/|$)", 1)
    return F.when(seg != "", seg.try_cast("bigint"))


def query_request_id_of(path: Column) -> Column:
    query = F.regexp_extract(path, r"\?(.*)$", 1)
    value = F.regexp_extract(query, r"(?:^|&)request_id=([^&]*)", 1)
    return F.when(value.rlike(B.DIGITS), value.try_cast("bigint"))


def endpoint_of(method: Column, path: Column, route: Column) -> Column:
    """The route template, also for a path whose id segment is not numeric."""
    p = _path_only(path)
    return (
        F.when((method == "PATCH") & p.rlike(r"^/api/matches/[^/]+/respond$"), F.lit(RESPOND_MATCH))
        .when((method == "GET") & p.rlike(r"^/api/blood-requests/[^/]+/eligible-donors$"),
              F.lit(ELIGIBLE_DONORS))
        .otherwise(route)
    )


def on_routes(raw: DataFrame, routes: tuple[str, ...]) -> DataFrame:
    """The raw calls of some routes. Method and start of the path are plain comparisons, which reach the scan."""
    near = F.lit(False)
    for route in routes:
        method, path = route.split(" ")
        near |= (F.col("method") == method) & F.col("path").startswith(path.split("{")[0])
    route = route_of(F.col("method"), F.col("path"))
    return raw.where(near).where(endpoint_of(F.col("method"), F.col("path"), route).isin(*routes))


def split_calls(raw: DataFrame) -> DataFrame:
    """Row-local split of raw feed rows into the typed call columns (no dedupe)."""
    v = B.parse_body(F.col("body"))
    return raw.select(
        "seq",
        "received_at",
        "method",
        route_of(F.col("method"), F.col("path")).alias("route"),
        path_id_of(F.col("path")).alias("path_id"),
        query_request_id_of(F.col("path")).alias("query_request_id"),
        "actor_role",
        "actor_id",
        "body",
        (F.col("body").isNull() | B.is_object(v)).alias("body_ok"),
        "path",
    )


def ingest_api_calls(raw: DataFrame) -> DataFrame:
    """One row per `seq` with route, path id, query request id and body check.

    Copies share their `seq` and are identical, so any one of them is kept.
    """
    return split_calls(raw.dropDuplicates(["seq"])).select(*CALL_COLUMNS)


def calls_with_body(calls_or_raw: DataFrame, routes: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated calls with the parsed body (`v`) and the route template (`endpoint`).

    With `routes`, only their calls are shuffled to drop the copies: copies are identical, so all or
    none of them pass."""
    if routes:
        calls_or_raw = on_routes(calls_or_raw, routes)
    cols = calls_or_raw.columns
    calls = calls_or_raw if "route" in cols else split_calls(calls_or_raw.dropDuplicates(["seq"]))
    if "path" not in calls.columns:
        raise ValueError("calls need their raw path")
    return calls.withColumn("v", B.parse_body(F.col("body"))).withColumn(
        "endpoint", endpoint_of(F.col("method"), F.col("path"), F.col("route"))
    )


def stage_calls(spark: SparkSession, raw: DataFrame, folder: str,
                routes: tuple[str, ...] = WRITE_ROUTES) -> DataFrame:
    """Deduplicate and split the calls of `routes` once, written under `folder` partitioned by route template.

    Jobs that look at several routes read this table instead of the raw
    feed: its calls are shuffled once, and each route's branch reads only its
    own partition (the route filter prunes partitions at the scan). Calls to
    other paths are left out, so there are at most as many partitions as routes."""
    calls = split_calls(on_routes(raw, routes).dropDuplicates(["seq"]))
    calls = calls.withColumn("endpoint", endpoint_of(F.col("method"), F.col("path"), F.col("route")))
    calls.write.partitionBy("endpoint").parquet(folder)
    staged = spark.read.schema(calls.schema).parquet(folder)
    return staged.withColumn("v", B.parse_body(F.col("body")))


def quarantine(calls: DataFrame) -> DataFrame:
    """Calls whose body is present but is not one JSON object."""
    return calls.where(~F.col("body_ok"))


def write_ingest(calls: DataFrame, out_dir: str) -> None:
    """Typed call table and quarantine, as Parquet under `out_dir`."""
    calls.cache()
    try:
        calls.where(F.col("body_ok")).select(*CALL_COLUMNS).write.parquet(f"{out_dir}/calls")
        quarantine(calls).select(*CALL_COLUMNS).write.parquet(f"{out_dir}/quarantine")
    finally:
        calls.unpersist()


# Reference SQL (DuckDB) of the ingest over the raw feed registered as the
# view `api_calls`, for testing.
INGEST_API_CALLS_SQL = r"""
SELECT seq, received_at, method,
       method || ' ' || regexp_replace(regexp_replace(path, '\?.*$', ''), '/[0-9]+(/|$)', '/{id}\1', 'g')
         AS route,
       TRY_CAST(nullif(regexp_extract(regexp_replace(path, '\?.*$', ''), '/([0-9]+)(/|$)', 1), '') AS BIGINT)
         AS path_id,
       CASE WHEN regexp_matches(regexp_extract(path, '[?&]request_id=([^&]*)', 1), '^[0-9]+$')
            THEN TRY_CAST(regexp_extract(path, '[?&]request_id=([^&]*)', 1) AS BIGINT) END
         AS query_request_id,
       actor_role, actor_id, body,
       body IS NULL OR CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS body_ok
FROM (SELECT DISTINCT ON (seq) * FROM api_calls ORDER BY seq)
"""
