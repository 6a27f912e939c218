"""Jobs that take services or API versions out of use and write what remains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators.catalog import membership_edges
from grantflow.operators.desired import authorized_users, service_role_names
from grantflow.operators.drift import unused_mapped_users
from grantflow.operators.provision import change
from grantflow.plans.runs import write_table
from grantflow.session import input_run_dir
from grantflow.sources.store import publish, read_published
from grantflow.sources.tables import Snapshot, load_snapshot

RULE_TABLES = ("authentication_rules", "impersonation_rules", "device_rules")
EXAMPLE_RETIRED_SERVICES = (1, 4)


def write_retirement(snap: Snapshot, service_ids: list[int], out: str) -> DataFrame:
    """Shut services down: publish the rule tables and properties without them, and write the
    changes, in order of step, that end their grants and drop their roles and the managed
    users whom no other service entitles.

    Roles that a remaining service shares stay, and lose only the users it doesn't entitle.
    """
    retired = F.coalesce(F.col("service_id").isin(*service_ids), F.lit(False))
    ended = snap.service_endpoints.where(retired).select("service_version_collection_id").distinct()
    remaining = {name: snap.table(name).where(~retired) for name in RULE_TABLES}
    remaining["properties"] = snap.properties.join(
        snap.small(ended, "service_endpoints"), "service_version_collection_id", "left_anti"
    ).select(snap.properties.columns)
    version = publish(snap.spark, f"{out}/rules", remaining)
    after = snap.replace(
        services=snap.services.where(~retired),
        **{name: read_published(snap.spark, f"{out}/rules", name, version) for name in remaining},
    )
    entitled_after = authorized_users(after).checkpoint()

    u, a, none = F.col("service_user_role"), F.col("service_assumable_role"), F.lit(None).cast("string")
    others = service_role_names(after).select("service_user_role").distinct().withColumn("shared", F.lit(True))
    roles = (
        service_role_names(snap).where(retired).select("service_user_role", "service_assumable_role").distinct()
        .join(others, "service_user_role", "left").withColumn("shared", F.coalesce("shared", F.lit(False))).checkpoint()
    )
    small = snap.small(roles)
    edges = membership_edges(snap).checkpoint()
    own = small.where("not shared").select(F.explode(F.array(u, a)).alias("own")).distinct()
    lost = edges.join(snap.small(own), (F.col("role_name") == F.col("own")) | (F.col("member_name") == F.col("own")), "left_semi")
    shared = small.where("shared")
    users = edges.join(shared, F.col("role_name") == u).select("role_name", "member_name", u, F.col("member_name").alias("user")).union(
        edges.join(shared, F.col("member_name") == a).select("role_name", "member_name", u, F.col("role_name").alias("user"))
    )
    kept = entitled_after.select("service_user_role", F.col("assumable_username").alias("user")).distinct()
    revoked = lost.union(users.join(kept, ["service_user_role", "user"], "left_anti").select("role_name", "member_name"))

    there = snap.db_roles.select(F.col("rolname").alias("name"))
    schema = F.concat(F.left(u, F.length(u) - len(snap.settings.user_role_suffix)), F.lit("_v1"))
    schemas = small.where("not shared").join(there, u == F.col("name"), "left_semi")
    before = authorized_users(snap).where(retired).select(F.col("assumable_username").alias("rolname")).distinct()
    orphans = unused_mapped_users(after, entitled_after).join(before, "rolname", "left_semi")
    staying = shared.select(F.explode(F.array(u, a)).alias("rolname"))
    dropped = there.join(snap.small(own), F.col("name") == F.col("own"), "left_semi").union(
        orphans.join(staying, "rolname", "left_anti")
    )
    changes = (
        revoked.select(change(1, "REVOKE", F.col("role_name"), F.col("member_name")).alias("c"))
        .union(schemas.select(change(2, "REVOKE_USAGE", schema, u)))
        .union(dropped.select(change(3, "DROP_ROLE", F.col("name"), none)))
        .select("c.*").distinct()
    )
    return write_table(changes.orderBy("step"), f"{out}/changes")


def retire_services(spark: SparkSession, base: str) -> DataFrame:
    out = input_run_dir(spark, "retirement", base)
    return write_retirement(load_snapshot(spark, base), list(EXAMPLE_RETIRED_SERVICES), out)


def version_moves(snap: Snapshot) -> DataFrame:
    """Each service's retired endpoint URIs with its current ones, or NULL if it has none:
    service_id, old_uri, new_uri (as many rows as the endpoint table allows)."""
    of_type = snap.service_endpoints.where("service_id is not null and service_endpoint_uri is not null").groupBy(
        "service_id", F.col("service_endpoint_uri").alias("uri")
    ).agg(
        F.coalesce(F.bool_or(F.col("service_version_collection_type") == "current-services"), F.lit(False)).alias("current"),
        F.coalesce(F.bool_or(F.col("service_version_collection_type") == "retired-services"), F.lit(False)).alias("retired"),
    )
    current = of_type.where("current").select("service_id", F.col("uri").alias("new_uri"))
    return of_type.where("retired and not current").select("service_id", F.col("uri").alias("old_uri")).join(
        current, "service_id", "left"
    )


def write_version_migration(snap: Snapshot, out: str) -> DataFrame:
    """Publish the rule tables with all rules on retired API versions moved to the service's
    current ones, and list who was entitled to an old version and how much they still call it.

    Rules of a service without a current version stay. Moved rules name no retired version,
    so a second run on the published tables moves nothing.
    """
    moves = version_moves(snap).checkpoint()
    known = snap.small(moves.where("new_uri is not null"), "service_endpoints")
    tables = {}
    for name in RULE_TABLES:
        rules = snap.table(name)
        moved = rules.join(
            known.withColumnRenamed("service_id", "of"),
            (F.col("service_id") == F.col("of")) & (F.col("service_endpoint_uri") == F.col("old_uri")), "left",
        )
        tables[name] = moved.withColumn("service_endpoint_uri", F.coalesce("new_uri", "service_endpoint_uri")).select(rules.columns)
    publish(snap.spark, f"{out}/rules", tables)

    old = snap.small(moves.select("old_uri").distinct(), "service_endpoints")
    calls = (
        snap.api_requests.join(old, F.col("audience") == F.col("old_uri"))
        .select("request_id", "ts", "old_uri", F.col("username").alias("assumable_username")).distinct()
        .groupBy("old_uri", "assumable_username").agg(F.count("*").alias("requests"), F.max("ts").alias("last_ts"))
    )
    callers = (
        authorized_users(snap).select("service_id", "assumable_username", F.col("service_endpoint_uri").alias("old_uri")).distinct()
        .join(snap.small(moves, "service_endpoints"), ["service_id", "old_uri"])
        .join(calls, ["old_uri", "assumable_username"], "left")
        .select(
            "service_id", "assumable_username", "old_uri", "new_uri",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "last_ts",
        )
    )
    return write_table(callers, f"{out}/callers")


def migrate_retired_versions(spark: SparkSession, base: str) -> DataFrame:
    return write_version_migration(load_snapshot(spark, base), input_run_dir(spark, "version-migration", base))
