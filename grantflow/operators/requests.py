"""The API request log and the rule change feed, read against desired access.

Both logs are append-only event tables with redelivered copies (rows equal in their
id) and late rows. Counts are of distinct ids; aggregations are pre-combined map-side
before any shuffle, and per-group rankings are computed in two stages so that a busy
endpoint or caller never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.operators.desired import authorized_users, service_role_names
from grantflow.operators.drift import unauthorized_users
from grantflow.sources.tables import Snapshot

VERDICT_ALLOWED = "allowed"
VERDICT_NOT_ENTITLED = "not_entitled"
VERDICT_UNKNOWN_AUDIENCE = "unknown_audience"
# Distinct endpoint URIs of the desired state are broadcast up to this many.
MAX_BROADCAST_URIS = 1_000_000
# Rows of the request log that one task aggregates, where nearly every row is a group.
REQUESTS_PER_TASK = 500_000


def deal_requests(snap: Snapshot, *columns: str) -> DataFrame:
    """``request_id`` and other columns of the log, dealt by id over so many tasks that the memory
    of one doesn't grow with the log. All copies of a request meet in one task."""
    tasks = max(16, -(-snap.rows("api_requests") // REQUESTS_PER_TASK))
    return snap.api_requests.select("request_id", *columns).repartition(tasks, "request_id")


def entitled_endpoints(
    snap: Snapshot, authorized: DataFrame | None = None, store: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The endpoint URIs of desired access, and the (uri, username) pairs it allows.

    The URI set is broadcast after its size is checked; it is compared with every
    request, so it must not trigger a shuffle of the request log. With ``store``,
    desired access and the pairs are checkpointed first, so the rule tables are read
    once for the size check and the join, and a stream joins every micro-batch with
    the stored pairs instead of re-deriving them.
    """
    au = authorized if authorized is not None else authorized_users(snap)
    if store:
        au = au.checkpoint()
    uris = au.select(F.col("service_endpoint_uri").alias("audience")).where(
        F.col("audience").isNotNull()
    ).distinct()
    if uris.count() <= MAX_BROADCAST_URIS:
        uris = F.broadcast(uris)
    pairs = (
        au.where(F.col("assumable_username").isNotNull())
        .select(F.col("service_endpoint_uri").alias("audience"), F.col("assumable_username").alias("username"))
        .distinct()
    )
    if store:
        pairs = pairs.checkpoint()
    return uris, pairs


def label_requests(requests: DataFrame, uris: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``verdict`` to request rows: unknown_audience, not_entitled or allowed."""
    known = uris.withColumn("_known", F.lit(True))
    allowed = pairs.withColumn("_allowed", F.lit(True))
    return (
        requests.join(known, "audience", "left")
        .join(allowed, ["audience", "username"], "left")
        .withColumn(
            "verdict",
            F.when(F.col("_known").isNull(), F.lit(VERDICT_UNKNOWN_AUDIENCE))
            .when(F.col("_allowed").isNull(), F.lit(VERDICT_NOT_ENTITLED))
            .otherwise(F.lit(VERDICT_ALLOWED)),
        )
        .drop("_known", "_allowed")
    )


def audit_requests(snap: Snapshot) -> DataFrame:
    """One verdict per distinct request_id (redelivered copies are identical)."""
    uris, pairs = entitled_endpoints(snap, store=True)
    reqs = snap.api_requests.select("request_id", "audience", "username").distinct()
    return label_requests(reqs, uris, pairs).select("request_id", "verdict")


def dormant_entitlements(snap: Snapshot) -> DataFrame:
    """Entitled (service, endpoint, name) never used: no request by that name to that URI."""
    used = (
        snap.api_requests.where(F.col("audience").isNotNull() & F.col("username").isNotNull())
        .select(F.col("audience").alias("service_endpoint_uri"), F.col("username").alias("assumable_username"))
        .distinct()
    )
    return (
        authorized_users(snap)
        .where(F.col("assumable_username").isNotNull())
        .select("service_id", "service_endpoint_uri", "assumable_username")
        .distinct()
        .join(used, ["service_endpoint_uri", "assumable_username"], "left_anti")
        .select("service_id", "service_endpoint_uri", "assumable_username")
    )


def unknown_callers(snap: Snapshot) -> DataFrame:
    """Request usernames no catalog role carries, with their distinct request counts."""
    counts = (
        snap.api_requests.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    roles = snap.db_roles.select(F.col("rolname").alias("username"))
    return counts.join(roles, "username", "left_anti")


def approx_distinct_callers(snap: Snapshot, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL callers per audience (HyperLogLog++, ``rsd`` relative
    standard deviation, so estimates lie well within 5%)."""
    return (
        snap.api_requests.where(F.col("audience").isNotNull())
        .groupBy("audience")
        .agg(F.approx_count_distinct("username", rsd).cast("double").alias("distinct_callers"))
    )


def approx_top_callers(snap: Snapshot, share: float = 0.01) -> DataFrame:
    """Callers with at least ``share`` of all attributed requests, with their counts.

    Pass 1 counts rows per caller with map-side partial counts and estimates the number
    N of distinct attributed requests with HyperLogLog; a caller's row count bounds its
    distinct count from above, so every heavy hitter has at least ``0.9 * share * N``
    rows. Those candidates are at most ``1 / (0.9 * share)`` callers; pass 2 counts their
    distinct requests exactly, and callers with at least ``0.75 * share * N`` are
    returned, which keeps every caller at ``share`` and none below half of it. The
    thresholds leave room for a few percent of error in the estimate of N (about 1% here).
    """
    attributed = snap.api_requests.where(F.col("username").isNotNull()).select("username", "request_id")
    n_est = attributed.agg(F.approx_count_distinct("request_id", 0.01)).scalar()
    candidates = (
        attributed.groupBy("username")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= F.lit(0.9 * share) * n_est)
        .select("username")
    )
    exact = (
        attributed.join(F.broadcast(candidates), "username", "left_semi")
        .groupBy("username")
        .agg(F.count_distinct("request_id").alias("n"))
    )
    return exact.where(F.col("n") >= F.lit(0.75 * share) * n_est).select(
        "username", F.col("n").cast("double").alias("requests_estimate")
    )


def top_callers_per_audience(snap: Snapshot, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` busiest callers of each audience by distinct requests, ties by name.

    Ranking is two-stage: callers are spread over ``salt_buckets`` buckets per audience
    (by a hash of the name), the top ``k`` of each bucket are kept, and the final rank is
    taken over at most ``k * salt_buckets`` candidates per audience.
    """
    counts = (
        snap.api_requests.where(F.col("audience").isNotNull() & F.col("username").isNotNull())
        .groupBy("audience", "username")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    order = [F.col("requests").desc(), F.col("username").asc()]
    salted = counts.withColumn("_b", F.pmod(F.xxhash64("username"), F.lit(salt_buckets)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("audience", "_b").orderBy(*order))).where(
        F.col("_r") <= k
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("audience").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "audience", F.col("rank").cast("int").alias("rank"), "username", "requests"
    )


def caller_first_last_seen(snap: Snapshot) -> DataFrame:
    """Per caller: first and last request time (event time), requests and audiences.

    Requests and audiences are counted apart: counting both distinct at once would hold each
    request of a task several times.
    """
    attributed = snap.api_requests.where(F.col("username").isNotNull())
    seen = (
        attributed.groupBy("username", "audience").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy("username")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.count("audience").alias("audiences"))
    )
    requests = attributed.select("username", "request_id").distinct().groupBy("username").agg(
        F.count("request_id").alias("requests")
    )
    return seen.join(requests, "username").select("username", "first_ts", "last_ts", "requests", "audiences")


def revoke_impact(snap: Snapshot) -> DataFrame:
    """For each planned user-role revocation, the user's requests to that service's endpoints."""
    revokes = unauthorized_users(snap).where(F.col("service_user_role").isNotNull()).select(
        "assumable_username", "service_user_role"
    )
    endpoints = snap.small(
        service_role_names(snap)
        .join(snap.service_endpoints.select("service_id", "service_endpoint_uri"), "service_id")
        .select("service_user_role", F.col("service_endpoint_uri").alias("audience"))
        .distinct(),
        "service_endpoints",
    )
    revoked = revokes.select(F.col("assumable_username").alias("username")).distinct()
    usage = (
        snap.api_requests.where(F.col("audience").isNotNull())
        .join(revoked, "username", "left_semi")
        .groupBy("audience", "username")
        .agg(F.count_distinct("request_id").alias("n"), F.max("ts").alias("last_ts"))
        .select("audience", F.col("username").alias("assumable_username"), "n", "last_ts")
    )
    per_endpoint = revokes.join(endpoints, "service_user_role", "left").join(
        usage, ["audience", "assumable_username"], "left"
    )
    return per_endpoint.groupBy("assumable_username", "service_user_role").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("requests"),
        F.max("last_ts").alias("last_ts"),
    )


def feed_duplicate_report(snap: Snapshot) -> DataFrame:
    """Ids delivered more than once in the change feed and in the request log."""
    changes = snap.entitlement_changes.groupBy(F.col("change_id").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
    requests = snap.api_requests.groupBy(F.col("request_id").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        changes.where(F.col("copies") >= 2)
        .select(F.lit("entitlement_changes").alias("source"), "id", "copies")
        .unionByName(requests.where(F.col("copies") >= 2).select(F.lit("api_requests").alias("source"), "id", "copies"))
    )


def late_change_report(snap: Snapshot, rows_per_bucket: int = 1_000_000, min_buckets: int = 64) -> DataFrame:
    """Changes whose ts is earlier than the greatest ts of any change with a smaller id.

    The running maximum over arrival order is computed without a global window: Spark
    cuts the ids into contiguous ranges of about equal numbers of changes, each range's
    maximum is combined into a prefix maximum over the ranges, and a window inside each
    range finishes it. The number of ranges grows with the feed. The ranges are stored,
    since a repeated task could cut them elsewhere.
    """
    changes = (
        snap.entitlement_changes.where(F.col("ts").isNotNull())
        .select("change_id", "ts")
        .dropDuplicates(["change_id"])
    )
    buckets = max(min_buckets, -(-changes.count() // rows_per_bucket))
    bucketed = (
        changes.repartitionByRange(buckets, "change_id")
        .withColumn("_b", F.spark_partition_id())
        .checkpoint()
    )
    per_bucket = bucketed.groupBy("_b").agg(F.max("ts").alias("_bmax"))
    prefix = per_bucket.select(
        "_b",
        F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_b").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` rows, a bound fixed before the join.
    running = bucketed.join(F.broadcast(prefix), "_b").withColumn(
        "_prev", F.greatest(F.col("_before"), F.max("ts").over(within))
    )
    return running.where(F.col("ts") < F.col("_prev")).select(
        "change_id",
        "ts",
        (F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("ts"))).alias("lateness_us"),
    )


def entitlement_churn_by_service(snap: Snapshot) -> DataFrame:
    """Distinct rule additions and removals per service in the change feed."""
    return snap.entitlement_changes.groupBy("service_id").agg(
        F.count_distinct(F.when(F.col("op") == "add", F.col("change_id"))).alias("adds"),
        F.count_distinct(F.when(F.col("op") == "remove", F.col("change_id"))).alias("removes"),
    )
