"""Jobs that write their results: apply a sync, reconcile, provision, publish, ingest.

Each job writes under a folder it is given (``out``) and, when called as a query with
``(spark, base)``, under a fresh folder below the session's output root. Outputs that
belong together are published as one version of a store (see
:mod:`grantflow.sources.store`); inputs are never modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators import history, provision, requests, rules, sync
from grantflow.plans import batch
from grantflow.session import input_run_dir, new_run_dir
from grantflow.sources.store import (
    ConflictError,
    last_number,
    latest_version,
    new_version,
    publish,
    read_published,
)
from grantflow.sources.tables import (
    SNAPSHOT_TABLES,
    Snapshot,
    load_snapshot,
    read_table_checked,
    table_path,
)


def publish_applied_catalog(snap: Snapshot, out: str) -> sync.AppliedCatalog:
    """Apply the snapshot's change set and publish it with the resulting roles and
    grants as one new version.

    The change set is written once and both tables are derived from the stored copy;
    the published catalog is returned as read back, so later plans start from the
    written tables instead of re-deriving the sync.
    """
    spark = snap.spark
    staged = f"{out}/_staging/changes"
    sync.sync_change_set(snap).write.mode("overwrite").parquet(staged)
    changes = spark.read.parquet(staged)
    applied = sync.apply_change_set(snap, changes)
    version = publish(spark, out, {"changes": changes, "roles": applied.roles, "edges": applied.edges})
    return sync.AppliedCatalog(
        roles=read_published(snap.spark, out, "roles", version),
        edges=read_published(snap.spark, out, "edges", version),
    )


def apply_change_set(spark: SparkSession, base: str) -> DataFrame:
    """Roles and grants after applying the snapshot's change set, as a published version."""
    snap = load_snapshot(spark, base)
    return publish_applied_catalog(snap, new_run_dir(spark, "catalog")).tagged()


def sync_convergence_check(spark: SparkSession, base: str) -> DataFrame:
    """The change set of the published post-sync catalog; empty when one sync converges."""
    snap = load_snapshot(spark, base)
    applied = publish_applied_catalog(snap, new_run_dir(spark, "catalog"))
    return sync.sync_convergence_check(snap, applied, stored=True)


def sync_undo(spark: SparkSession, base: str) -> DataFrame:
    """The changes that take back the published sync of the snapshot."""
    snap = load_snapshot(spark, base)
    return sync.undo_changes(snap, publish_applied_catalog(snap, new_run_dir(spark, "catalog")))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table by overwrite and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_reconciliation(snap: Snapshot, out: str) -> DataFrame:
    """Compute one snapshot's change set and write it with its side outputs.

    Writes ``changes``, ``skipped`` (with reasons), ``audit_log`` and ``statements``
    under ``out`` by overwrite, so a rerun on the same snapshot replaces its own
    outputs. Returns the number of changes per step 1 to 6 (0 when none).
    """
    spark = snap.spark
    inputs = sync.sync_inputs(snap, checkpoint=True)
    changes = write_table(sync.sync_change_set(snap, inputs), f"{out}/changes")
    skipped = write_table(sync.sync_skipped(snap, inputs.missing), f"{out}/skipped")
    write_table(sync.audit_messages(skipped, changes), f"{out}/audit_log")
    write_table(sync.render_statements(changes), f"{out}/statements")
    steps = spark.createDataFrame(sorted(sync.STEP_ACTIONS.items()), "step int, action string")
    per_step = changes.groupBy("step").agg(F.count(F.lit(1)).alias("changes"))
    return steps.join(per_step, "step", "left").select(
        "step", "action", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes")
    )


def reconcile_run(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled reconciliation: write one snapshot's change set and report per step."""
    out = input_run_dir(spark, "reconcile", base)
    return write_reconciliation(load_snapshot(spark, base), out)


def write_provisioning(snap: Snapshot, out: str) -> DataFrame:
    """Check every request, write statuses, changes and statements; count per status."""
    statuses = write_table(provision.provision_checks(snap), f"{out}/statuses")
    changes = write_table(provision.provision_changes(snap, statuses), f"{out}/changes")
    write_table(sync.render_statements(changes, keys=["service_id"]), f"{out}/statements")
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def provisioning_run(spark: SparkSession, base: str) -> DataFrame:
    """Bulk provisioning: write accepted services' changes and report requests per status."""
    out = input_run_dir(spark, "provisioning", base)
    return write_provisioning(load_snapshot(spark, base), out)


DRIFT_VIEWS = ("authorized_users", "missing_users", "unauthorized_users", "unused_mapped_users")


def publish_drift_views(snap: Snapshot) -> DataFrame:
    """Register the four drift relations as temporary views and report their sizes."""
    inputs = sync.sync_inputs(snap, checkpoint=True)
    relations = {
        "authorized_users": inputs.authorized,
        "missing_users": inputs.missing,
        "unauthorized_users": inputs.unauthorized,
        "unused_mapped_users": inputs.unused,
    }
    sizes = None
    for name in DRIFT_VIEWS:
        relations[name].createOrReplaceTempView(name)
        size = snap.spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), "rows"
        )
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


def drift_views_publish(spark: SparkSession, base: str) -> DataFrame:
    return publish_drift_views(load_snapshot(spark, base))


def ingest_snapshot(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Copy the snapshot tables, checked against their declared schemas, into one new
    published version of a store; report rows read and written per table.

    Rows are copied exactly, repeats and NULLs included. A table whose stored schema
    differs from the declared one fails the job before anything is published.
    """
    frames = {name: read_table_checked(spark, table_path(base, name), name) for name in SNAPSHOT_TABLES}
    read_counts = {name: df.count() for name, df in frames.items()}
    version = publish(spark, out, frames)
    written = {name: read_published(spark, out, name, version).count() for name in SNAPSHOT_TABLES}
    return spark.createDataFrame(
        [(name, read_counts[name], written[name]) for name in SNAPSHOT_TABLES],
        "table_name string, rows_read bigint, rows_written bigint",
    )


def snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest_snapshot(spark, base, new_run_dir(spark, "snapshot"))


def publish_derived_login_rules(snap: Snapshot, out: str) -> DataFrame:
    """Derive login rules from rule properties and publish them as a new version of the
    login rule table; returns the published rows."""
    version = publish(snap.spark, out, {"authentication_rules": rules.derive_login_rules(snap)})
    return read_published(snap.spark, out, "authentication_rules", version)


def derive_login_rules(spark: SparkSession, base: str) -> DataFrame:
    return publish_derived_login_rules(load_snapshot(spark, base), new_run_dir(spark, "login-rules"))


def write_request_verdicts(snap: Snapshot, out: str) -> DataFrame:
    """Write one verdict per request_id by overwrite (a rerun replaces, never duplicates)."""
    return write_table(requests.audit_requests(snap), out)


def audit_requests(spark: SparkSession, base: str) -> DataFrame:
    out = input_run_dir(spark, "request-verdicts", base)
    return write_request_verdicts(load_snapshot(spark, base), out)


def point_in_time_audit(spark: SparkSession, base: str) -> DataFrame:
    """Write each request's verdict as of its own time, by overwrite."""
    out = input_run_dir(spark, "past-verdicts", base)
    return write_table(history.point_in_time_verdicts(load_snapshot(spark, base)), out)


def publish_registered_rules(snap: Snapshot, new_rows: DataFrame, out: str, after: int | None = None) -> DataFrame:
    """Publish a version of the properties table with new rows appended, each with a fresh
    property_id; returns the new rows.

    Ids are the current maximum plus one plus a per-row unique offset, so they never
    collide with existing ids; the new rows are stored before they are appended, so their
    ids do not change if a task is retried. ``after`` is the number of the store's version
    that the snapshot's properties are (see ``store.publish``).
    """
    spark = snap.spark
    top = snap.properties.agg(F.coalesce(F.max("property_id"), F.lit(0))).scalar()
    staged = f"{out}/_staging/{new_version()}"
    new_rows.select(
        (top + F.lit(1) + F.monotonically_increasing_id()).alias("property_id"), *rules.PROPERTY_COLUMNS
    ).write.parquet(staged)
    fresh = spark.read.parquet(staged)
    publish(spark, out, {"properties": snap.properties.unionByName(fresh)}, after=after)
    return fresh.select(*rules.PROPERTY_COLUMNS)


def append_registered_rules(snap: Snapshot, register: Callable[[Snapshot], DataFrame], store: str) -> DataFrame:
    """Register rules in a store of properties that other jobs append to as well.

    ``register`` gives the new rows for the properties as they are: the store's latest
    version, or the snapshot's own table while the store is empty. When another writer
    publishes first, the rows are worked out again on its version, so no row is lost, none
    registered twice, and no id used twice.
    """
    while True:
        number = last_number(snap.spark, store)
        current = snap
        if number:
            version = latest_version(snap.spark, store, number)
            current = snap.replace(properties=read_published(snap.spark, store, "properties", version))
        try:
            return publish_registered_rules(current, register(current), store, after=number)
        except ConflictError:
            continue


def register_login_rules(spark: SparkSession, base: str) -> DataFrame:
    """Register login rules for the departments and publish the longer properties table."""
    out = new_run_dir(spark, "properties")
    return publish_registered_rules(load_snapshot(spark, base), batch.register_login_rules(spark, base), out)


def register_device_rules(spark: SparkSession, base: str) -> DataFrame:
    """Register device rules for the example collections and publish the properties table."""
    out = new_run_dir(spark, "properties")
    return publish_registered_rules(load_snapshot(spark, base), batch.register_device_rules(spark, base), out)
