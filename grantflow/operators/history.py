"""Access over time: when each login rule was in force, and what that says of past requests.

The rule table is the state at the outset and the change feed what happened since. At any
time the latest change (by ts, then change_id) decides; changes without a time count from
the outset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.sources.tables import Snapshot

RULE_KEY = ["service_id", "service_endpoint_uri", "login", "translated_login"]


def entitlement_periods(snap: Snapshot) -> DataFrame:
    """Each login rule with its longest unbroken periods in force, ``valid_from`` to
    ``valid_to`` (exclusive); NULL means from the outset, or without an end."""
    outset = snap.authentication_rules.select(
        *RULE_KEY,
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("add").alias("op"),
    )
    changes = snap.entitlement_changes.where(F.col("op").isin("add", "remove"))
    # The last change of an instant decides; NULL ids, the stored rules, come first.
    states = (
        outset.unionByName(changes.select(*outset.columns))
        .groupBy(*RULE_KEY, "ts")
        .agg((F.max(F.struct("change_id", "op"))["op"] == "add").alias("in_force"))
    )
    order = Window.partitionBy(*RULE_KEY).orderBy(F.col("ts").asc_nulls_first())
    turns = states.withColumn("before", F.lag("in_force", 1, False).over(order)).where("in_force <> before")
    return (
        turns.withColumn("valid_to", F.lead("ts").over(order))
        .where("in_force")
        .select(*RULE_KEY, F.col("ts").alias("valid_from"), "valid_to")
    )


def _access_steps(snap: Snapshot) -> DataFrame:
    """For each endpoint and role name, consecutive stretches of time ``since`` to ``until``
    with ``active`` (rules in force) and ``ended`` (latest end of a rule's period so far)."""
    known = snap.small(snap.services.select("service_id").distinct())
    target = [F.col("service_endpoint_uri").alias("audience")]
    periods = entitlement_periods(snap).join(known, "service_id", "left_semi").select(
        *target, F.col("translated_login").alias("username"), "valid_from", "valid_to"
    )
    always = (
        snap.impersonation_rules.select("service_id", *target, F.col("translated_actas").alias("username"))
        .unionByName(snap.device_rules.select("service_id", *target, F.col("device_role").alias("username")))
        .join(known, "service_id", "left_semi")
        .select("audience", "username", F.lit(None).cast("timestamp").alias("at"), F.lit(1).alias("by"))
    )
    starts = periods.select("audience", "username", F.col("valid_from").alias("at"), F.lit(1).alias("by"))
    ends = periods.where("valid_to is not null").select(
        "audience", "username", F.col("valid_to").alias("at"), F.lit(-1).alias("by")
    )
    turns = (
        starts.unionByName(always).unionByName(ends)
        .where("audience is not null and username is not null")
        .groupBy("audience", "username", "at")
        .agg(F.sum("by").alias("by"), F.bool_or(F.col("by") < 0).alias("ends"))
    )
    order = Window.partitionBy("audience", "username").orderBy(F.col("at").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.select(
        "audience",
        "username",
        F.col("at").alias("since"),
        F.lead("at").over(order).alias("until"),
        F.sum("by").over(so_far).alias("active"),
        F.max(F.when(F.col("ends"), F.col("at"))).over(so_far).alias("ended"),
    )


def judged_requests(snap: Snapshot) -> DataFrame:
    """Each request with ``allowed`` and ``ended_ts``: was its caller entitled when it was made, and if not, when had
    that access ended (NULL if it never existed)?

    Rules that let the same name into the same endpoint are merged into one timeline, whose
    stretches don't overlap, so a request meets at most one of them. Requests without a
    time have no verdict.
    """
    requests = snap.api_requests.select("request_id", "ts", "audience", "username").distinct()
    during = (F.col("since").isNull() | (F.col("since") <= F.col("ts"))) & (
        F.col("until").isNull() | (F.col("ts") < F.col("until"))
    )
    steps = _access_steps(snap).withColumnsRenamed({"audience": "uri", "username": "name"})
    allowed = F.when(F.col("ts").isNotNull(), F.coalesce(F.col("active") > 0, F.lit(False)))
    return (
        requests.join(steps, (F.col("audience") == F.col("uri")) & (F.col("username") == F.col("name")) & during, "left")
        .select(*requests.columns, allowed.alias("allowed"), F.when(~allowed, F.col("ended")).alias("ended_ts"))
    )


def point_in_time_verdicts(snap: Snapshot) -> DataFrame:
    """One row per request: request_id, allowed, ended_ts (see ``judged_requests``)."""
    return judged_requests(snap).select("request_id", "allowed", "ended_ts")
