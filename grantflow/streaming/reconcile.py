"""Folding the rule change feed into the login rule table, as a stream.

A rule is a distinct (service_id, service_endpoint_uri, login, translated_login), NULLs
equal. Every rule of the stored login-rule table starts present; for each rule the feed
names, its change with the greatest (ts, change_id) decides: 'add' makes it present,
'remove' absent. Other or NULL ops are ignored.

The latest change per rule is kept by a streaming aggregation (``max`` of the struct
``(ts, change_id, op)``) in Spark's state store, so arrival order, batching, late rows
and redelivered copies make no difference, and removals are kept as tombstones: a late,
older 'add' can never restore a later removal. No watermark is set, because one could
discard a late removal.

Each micro-batch writes the rules it updated and its sync change set under its batch id,
both by overwrite, so a replayed batch rewrites the same outputs and changes nothing. Its
change set starts from the catalog that the change sets of earlier batches leave behind:
applied in batch order, they never repeat each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators.catalog import membership_edges
from grantflow.operators.desired import service_role_names
from grantflow.operators.history import RULE_KEY
from grantflow.operators.sync import AppliedCatalog, catalog_snapshot, sync_change_set
from grantflow.session import stream_run_dir
from grantflow.sources.tables import Snapshot, load_snapshot
from grantflow.streaming.access_state import AccessState
from grantflow.streaming.sources import read_table_stream

STATE_SCHEMA = (
    "service_id bigint, service_endpoint_uri string, login string, translated_login string, "
    "ts timestamp, change_id bigint, op string, batch_id bigint"
)
# What a change set depends on besides the feed.
SYNC_TABLES = (
    "authentication_rules", "impersonation_rules", "device_rules", "services", "db_roles", "role_members", "name_patterns",
)
CHANGE_SCHEMA = "step int, action string, target string, grantee string, batch_id bigint"


def latest_change_per_rule(feed: DataFrame) -> DataFrame:
    """Per rule, the change with the greatest (ts, change_id); works on a stream or a table."""
    return (
        feed.where(F.col("op").isin("add", "remove"))
        .groupBy(*RULE_KEY)
        .agg(F.max(F.struct("ts", "change_id", "op")).alias("latest"))
        .select(*RULE_KEY, "latest.ts", "latest.change_id", "latest.op")
    )


def rules_after(base_rules: DataFrame, state: DataFrame) -> DataFrame:
    """The login rule table: stored rules not decided by the feed, plus rules whose
    latest change is an 'add'.

    Both sides meet in one grouping, so each rule is moved once.
    """
    stored = base_rules.select(*RULE_KEY, F.lit(False).alias("decided"), F.lit(False).alias("added"))
    decided = state.select(*RULE_KEY, F.lit(True).alias("decided"), (F.col("op") == "add").alias("added"))
    return (
        stored.unionByName(decided).groupBy(*RULE_KEY)
        .agg(F.bool_or("decided").alias("decided"), F.bool_or("added").alias("added"))
        .where("added or not decided").select(*RULE_KEY)
    )


def fold_feed(base_rules: DataFrame, feed: DataFrame) -> DataFrame:
    """The same fold over a stored feed, in one batch."""
    return rules_after(base_rules, latest_change_per_rule(feed))


@dataclass
class ReconcileStreamRun:
    """Where one run of the streaming fold keeps its state and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def rule_updates(self) -> str:
        return f"{self.root}/rule_updates"

    @property
    def access(self) -> str:
        return f"{self.root}/access"

    @property
    def change_sets(self) -> str:
        return f"{self.root}/change_sets"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches have written under a folder; no rows before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def catalog_after(snap: Snapshot, changes: DataFrame) -> AppliedCatalog:
    """The snapshot's catalog after the change sets of several batches, in batch order.

    A role or grant is there when the last change that names it, in any batch, adds it; a
    grant also goes with either of its roles, unless a later batch grants it again.
    """
    at = F.struct("batch_id", "step")
    start = [F.lit(-1).cast("bigint").alias("batch_id"), F.lit(0).alias("step")]
    names = changes.where(F.col("action").isin("CREATE_ROLE", "DROP_ROLE"))
    roles = (
        snap.db_roles.select("rolname", F.lit("CREATE_ROLE").alias("action"), *start)
        .unionByName(names.select(F.col("target").alias("rolname"), "action", "batch_id", "step"))
        .groupBy("rolname").agg(F.max_by("action", at).alias("action"))
        .where(F.col("action") == "CREATE_ROLE").select("rolname")
    )
    grants = changes.where(F.col("action").isin("GRANT", "REVOKE"))
    edges = (
        membership_edges(snap).select("role_name", "member_name", F.lit("GRANT").alias("action"), *start)
        .unionByName(grants.select(
            F.col("target").alias("role_name"), F.col("grantee").alias("member_name"), "action", "batch_id", "step"
        ))
        .groupBy("role_name", "member_name")
        .agg(F.max_by("action", at).alias("action"), F.max("batch_id").alias("batch_id"))
        .where(F.col("action") == "GRANT")
    )
    drops = changes.where(F.col("action") == "DROP_ROLE").groupBy("target").agg(F.max("batch_id").alias("dropped"))
    for end in ("role_name", "member_name"):
        edges = edges.join(drops.withColumnRenamed("target", end), end, "left").where(
            F.col("dropped").isNull() | (F.col("dropped") < F.col("batch_id"))
        ).drop("dropped")
    return AppliedCatalog(roles=roles, edges=edges.select("role_name", "member_name"))


def full_change_set(snap: Snapshot, run: ReconcileStreamRun, batch_id: int) -> tuple[Snapshot, DataFrame]:
    """The rules after a batch with the catalog before it, and the sync of all their users."""
    current = snap.replace(authentication_rules=final_rules(snap, run, batch_id))
    if batch_id > 0:
        earlier = _written(snap.spark, run.change_sets, CHANGE_SCHEMA).where(F.col("batch_id") < batch_id)
        current = catalog_snapshot(current, catalog_after(snap, earlier).checkpointed())
    return current, sync_change_set(current)


def _own_roles(snap: Snapshot, run: ReconcileStreamRun, batch_id: int) -> DataFrame:
    """The services' own roles that exist before a batch."""
    services = service_role_names(snap)
    own = services.select(F.explode(F.array("service_user_role", "service_assumable_role")).alias("rolname")).distinct()
    turns = _written(snap.spark, run.change_sets, CHANGE_SCHEMA).where(
        (F.col("batch_id") < batch_id) & F.col("action").isin("CREATE_ROLE", "DROP_ROLE")
    ).select(F.col("target").alias("rolname"), F.struct("batch_id", "step").alias("at"), "action")
    never = F.lit(None).cast("struct<batch_id:bigint,step:int>").alias("at")
    return (
        snap.db_roles.select("rolname", never, F.lit("CREATE_ROLE").alias("action")).unionByName(turns)
        .join(snap.small(own), "rolname", "left_semi")
        .groupBy("rolname").agg(F.max(F.struct("at", "action"))["action"].alias("action"))
        .where("action = 'CREATE_ROLE'").select("rolname")
    )


def process_batch(snap: Snapshot, run: ReconcileStreamRun, updates: DataFrame, batch_id: int) -> None:
    """Write a batch's updated rules and the change set that they call for.

    The first two batches sync all users, later ones those that they touch: the second also
    stores what that takes (``access_state``), so a feed read in one go doesn't pay for it.
    """
    spark, state = snap.spark, AccessState(snap, run.access)
    updates.write.mode("overwrite").parquet(f"{run.rule_updates}/batch_id={batch_id}")
    stored, out = spark.read.parquet(f"{run.rule_updates}/batch_id={batch_id}"), f"{run.change_sets}/batch_id={batch_id}"
    touched = None
    if batch_id > 1:
        last = _written(spark, run.change_sets, CHANGE_SCHEMA).where(F.col("batch_id") == batch_id - 1)
        if not state.reaches_beyond(last):
            touched = state.advance(_own_roles(snap, run, batch_id).checkpoint(), stored, last, batch_id)
    if touched is None:
        current, changes = full_change_set(snap, run, batch_id)
        changes.write.mode("overwrite").parquet(out)
        if batch_id > 0:
            state.start(current, spark.read.parquet(out), batch_id)
    else:
        touched.change_set().write.mode("overwrite").parquet(out)
        touched.store(spark.read.parquet(out), batch_id)


def run_reconcile_stream(
    snap: Snapshot,
    feed_base: str,
    run: ReconcileStreamRun,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process all of the feed available now, resuming from the run's checkpoint."""
    spark = snap.spark
    feed = read_table_stream(spark, feed_base, "entitlement_changes", max_files_per_trigger)
    query = (
        latest_change_per_rule(feed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(lambda df, batch_id: process_batch(snap, run, df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def final_rules(snap: Snapshot, run: ReconcileStreamRun, batch_id: int | None = None) -> DataFrame:
    """The login rule table after the given batch, or after the last one."""
    updates = _written(snap.spark, run.rule_updates, STATE_SCHEMA)
    if batch_id is not None:
        updates = updates.where(F.col("batch_id") <= batch_id)
    return rules_after(snap.authentication_rules, latest_change_per_rule(updates))


def batch_change_sets(spark: SparkSession, run: ReconcileStreamRun) -> DataFrame:
    """Every batch's change set: batch_id, step, action, target, grantee."""
    changes = _written(spark, run.change_sets, CHANGE_SCHEMA)
    return changes.select("batch_id", "step", "action", "target", "grantee")


def stream_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Fold the stored feed as a stream into the login rule table; return the final table."""
    snap = load_snapshot(spark, base)
    run = ReconcileStreamRun(stream_run_dir(spark, "stream-reconcile", base, "entitlement_changes", SYNC_TABLES))
    run_reconcile_stream(snap, base, run)
    return final_rules(snap, run)


def stream_batch_change_sets(spark: SparkSession, base: str) -> DataFrame:
    """The change set emitted for each micro-batch of the folded feed."""
    snap = load_snapshot(spark, base)
    run = ReconcileStreamRun(stream_run_dir(spark, "stream-reconcile", base, "entitlement_changes", SYNC_TABLES))
    run_reconcile_stream(snap, base, run)
    return batch_change_sets(spark, run)
