"""Jobs that change rules, services and users together and write each part they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.functions.names import unusable_name
from grantflow.operators import provision, rules, sync
from grantflow.operators.desired import authorized_users
from grantflow.plans.batch import EXAMPLE_LOGIN_RULE_JSON
from grantflow.plans.runs import publish_registered_rules, write_reconciliation, write_table
from grantflow.session import input_run_dir
from grantflow.sources.store import publish, read_published
from grantflow.sources.tables import Snapshot, load_snapshot


def _numbered(rows: DataFrame, order: list[str], staged: str) -> DataFrame:
    """Number rows from 1 in the given order as ``line``, without moving them to one task:
    each sorted partition starts after the rows of those before it."""
    at = F.monotonically_increasing_id()
    stored = write_table(rows.orderBy(*order).withColumn("at", at), staged)
    block = F.shiftright("at", 33)
    sizes = stored.groupBy(block.alias("block")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the sort.
    firsts = sizes.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.col("at") - F.shiftleft("block", 33)
    return (
        stored.withColumn("block", block)
        .join(F.broadcast(firsts), "block")
        .withColumn("line", F.col("first") + within + 1)
        .drop("block", "first", "at")
    )


def write_access_rollout(snap: Snapshot, out: str) -> DataFrame:
    """Write one script that completes every entitled service's own roles and grants and
    then synchronizes all users, and the rows it still skips.

    The second part is computed on the catalog as the first leaves it, so users of services
    that were half set up are included. Lines run in order: each names only roles that exist
    by then, given the two default roles.
    """
    services = write_table(
        provision.completing_changes(snap, authorized_users(snap)), f"{out}/_staging/services"
    )
    completed = sync.catalog_snapshot(snap, sync.apply_change_set(snap, services).checkpointed())
    inputs = sync.sync_inputs(completed, checkpoint=True)
    changes = services.withColumn("part", F.lit(1)).unionByName(
        sync.sync_change_set(completed, inputs).withColumn("part", F.lit(2))
    )
    order = ["part", "step", "target", "grantee"]
    lines = _numbered(
        sync.render_statements(changes, keys=["part", "target", "grantee"]), order, f"{out}/_staging/lines"
    )
    write_table(sync.sync_skipped(completed, inputs.missing), f"{out}/skipped")
    return write_table(lines.orderBy("line").select("line", "statement"), f"{out}/script")


def access_rollout(spark: SparkSession, base: str) -> DataFrame:
    return write_access_rollout(load_snapshot(spark, base), input_run_dir(spark, "access-rollout", base))


def write_config_driven_sync(snap: Snapshot, out: str) -> DataFrame:
    """Derive all login and device rules from the configured properties and collections,
    publish them as one version, and write the reconciliation under these rules.

    The stored login and device rules play no part; impersonation rules stay. Returns the
    change set.
    """
    version = publish(snap.spark, f"{out}/rules", {
        "authentication_rules": rules.derive_login_rules(snap),
        "device_rules": rules.derive_device_rules(snap),
    }, version="configured")
    configured = snap.replace(**{
        name: read_published(snap.spark, f"{out}/rules", name, version)
        for name in ("authentication_rules", "device_rules")
    })
    write_reconciliation(configured, out)
    return snap.spark.read.parquet(f"{out}/changes")


def config_driven_sync(spark: SparkSession, base: str) -> DataFrame:
    return write_config_driven_sync(load_snapshot(spark, base), input_run_dir(spark, "config-sync", base))


def write_onboarding(
    snap: Snapshot, service_id: int | None, collection_type: str, rule_json: str, out: str
) -> DataFrame:
    """Open a service to all account collections of a type and list who gets in.

    Publishes the properties with the service's login rules registered and the login rules
    with those derived from all properties added (each rule once), and writes the changes
    that provision the service (``provisioning``) and give its users their role and grants
    (``user_changes``). Returns each endpoint's role names with their status:
    ``invalid_name`` (gets nothing), ``existing_role`` or ``new_role``.
    """
    spark, this = snap.spark, F.col("service_id") == F.lit(service_id)
    registered = rules.register_login_rules(snap, collection_type, service_id, rule_json)
    publish_registered_rules(snap, registered, f"{out}/properties")
    extended = snap.replace(properties=read_published(spark, f"{out}/properties", "properties"))
    login_rules = snap.authentication_rules.unionByName(rules.derive_login_rules(extended)).distinct()
    version = publish(spark, f"{out}/login_rules", {"authentication_rules": login_rules}, version="extended")
    opened = extended.replace(
        authentication_rules=read_published(spark, f"{out}/login_rules", "authentication_rules", version)
    )
    write_table(provision.provision_changes(snap, provision.provision_checks(snap).where(this)), f"{out}/provisioning")

    name = F.col("assumable_username")
    existing = snap.db_roles.select(F.col("rolname").alias("assumable_username")).distinct().withColumn("there", F.lit(True))
    status = (
        F.when(unusable_name(name, snap.settings.max_name_bytes), "invalid_name")
        .when(F.col("there"), "existing_role")
        .otherwise("new_role")
    )
    users = write_table(
        authorized_users(opened).where(this)
        .select("service_endpoint_uri", "assumable_username", "service_user_role", "service_assumable_role")
        .distinct()
        .join(existing, "assumable_username", "left")
        .withColumn("status", status),
        f"{out}/_staging/users",
    )
    none = F.lit(None).cast("string")
    steps = F.array(
        F.when(F.col("status") == "new_role", provision.change(1, "CREATE_ROLE", name, none)),
        provision.change(2, "GRANT", F.col("service_user_role"), name),
        provision.change(3, "GRANT", name, F.col("service_assumable_role")),
    )
    changes = users.where("status <> 'invalid_name'").select(F.inline(F.filter(steps, lambda c: c.isNotNull())))
    write_table(changes.distinct(), f"{out}/user_changes")
    return users.select("service_endpoint_uri", "assumable_username", "status")


def onboard_service(spark: SparkSession, base: str) -> DataFrame:
    """Open the first service that can be provisioned to all departments."""
    snap = load_snapshot(spark, base)
    ready = provision.provision_checks(snap).where("status = 'ok'").agg(F.min("service_id")).first()[0]
    out = input_run_dir(spark, "onboarding", base)
    return write_onboarding(snap, ready, "department", EXAMPLE_LOGIN_RULE_JSON, out)
