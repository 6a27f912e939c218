"""Reports on the catalog, the rules and the drift, for reviewers and operators.

They explain what the sync will and will not do: which services pool their users,
which names cannot become roles, which patterns cannot be applied, which grants the
sync never revokes, and how much drift each service has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.posix_regex import checked_patterns
from grantflow.operators.catalog import (
    grants_of_user_roles,
    grants_to_assumable_roles,
    managed_assumable_grants,
    managed_user_grants,
    membership_edges,
    service_role_presence,
)
from grantflow.operators.desired import (
    _device_rows,
    _impersonation_rows,
    _login_rows,
    authorized_users,
    service_role_names,
)
from grantflow.operators.drift import missing_users, unauthorized_users
from grantflow.operators.graph import shortest_paths
from grantflow.operators.sync import sync_skipped
from grantflow.sources.tables import Snapshot


def role_name_collisions(snap: Snapshot) -> DataFrame:
    """Services that share their role names with another service (users are pooled).

    Group sizes come from a partial aggregate per role name joined back to the
    services, so even one role name shared by very many services is never gathered
    into a single task.
    """
    names = service_role_names(snap).select("service_id", "service_user_role")
    groups = (
        names.groupBy("service_user_role")
        .agg(F.min("service_id").alias("first_service_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return names.join(groups, "service_user_role").select(
        "service_id", "service_user_role", "first_service_id", "group_size"
    )


def invalid_usernames(snap: Snapshot) -> DataFrame:
    """Entitled names that cannot or should not become role names, with the first problem."""
    name = F.col("assumable_username")
    problem = (
        F.when(name.isNull(), F.lit("null"))
        .when(F.length(name) == 0, F.lit("empty"))
        .when(F.octet_length(name) > snap.settings.max_name_bytes, F.lit("too_long"))
        .when(name.rlike(r"(?U)^\s|\s$"), F.lit("outer_space"))
        .when(F.lower(name) != name, F.lit("upper_case"))
    )
    return (
        authorized_users(snap)
        .groupBy("assumable_username")
        .agg(F.count_distinct("service_id").alias("services"))
        .select("assumable_username", problem.alias("problem"), "services")
        .where(F.col("problem").isNotNull())
    )


def pattern_dialect_check(snap: Snapshot) -> DataFrame:
    """Each distinct name pattern: can it be applied with its POSIX meaning?"""
    return checked_patterns(snap.name_patterns).select(
        "r", F.col("reason").isNull().alias("usable"), "reason"
    )


def dangling_rules(snap: Snapshot) -> DataFrame:
    """Rule rows naming no known service, counted per source and service_id."""
    rows = (
        _login_rows(snap).select(F.lit("login").alias("source"), "service_id")
        .unionByName(_impersonation_rows(snap).select(F.lit("impersonation").alias("source"), "service_id"))
        .unionByName(_device_rows(snap).select(F.lit("device").alias("source"), "service_id"))
    )
    known = snap.small(snap.services.select("service_id"))
    return (
        rows.join(known, "service_id", "left_anti")
        .groupBy("source", "service_id")
        .agg(F.count(F.lit(1)).alias("rule_rows"))
    )


def stale_service_grants(snap: Snapshot) -> DataFrame:
    """Grants on the roles of services with no entitlement at all (never revoked by a sync)."""
    au = authorized_users(snap)
    names = service_role_names(snap)
    stale_user = names.select("service_user_role").join(
        au.select("service_user_role"), "service_user_role", "left_anti"
    )
    stale_assumable = names.select("service_assumable_role").join(
        au.select("service_assumable_role"), "service_assumable_role", "left_anti"
    )
    user = grants_of_user_roles(snap, stale_user).select(
        "assumable_username", "service_user_role", F.lit(None).cast("string").alias("service_assumable_role")
    )
    assumable = grants_to_assumable_roles(snap, stale_assumable).select(
        "assumable_username", F.lit(None).cast("string").alias("service_user_role"), "service_assumable_role"
    )
    return user.unionByName(assumable)


def revoke_blockers(snap: Snapshot) -> DataFrame:
    """Services whose entitlements include a NULL username, which hides their excess
    grants from the sync; any row here also means no role is dropped."""
    return (
        authorized_users(snap)
        .where(F.col("assumable_username").isNull())
        .groupBy("service_id", "service_user_role", "service_assumable_role")
        .agg(F.count(F.lit(1)).alias("null_entitlements"))
    )


def half_provisioned_services(snap: Snapshot) -> DataFrame:
    """Services lacking one or both roles, and whether anyone is entitled to them."""
    entitled = authorized_users(snap).select("service_id").distinct().withColumn("_e", F.lit(True))
    return (
        service_role_presence(snap)
        .where(~(F.col("user_role_exists") & F.col("assumable_role_exists")))
        .join(entitled, "service_id", "left")
        .select(
            "service_id",
            "service_user_role",
            "service_assumable_role",
            "user_role_exists",
            "assumable_role_exists",
            F.col("_e").isNotNull().alias("entitled"),
        )
    )


def login_translation_conflicts(snap: Snapshot) -> DataFrame:
    """Logins that one service's rules translate to more than one role name."""
    triples = (
        snap.authentication_rules.where(
            F.col("service_id").isNotNull() & F.col("login").isNotNull() & F.col("translated_login").isNotNull()
        )
        .select("service_id", "login", "translated_login")
        .distinct()
    )
    return (
        triples.groupBy("service_id", "login")
        .agg(
            F.count(F.lit(1)).alias("translations"),
            F.array_sort(F.collect_list("translated_login")).alias("names"),
        )
        .where(F.col("translations") >= 2)
    )


def entitlement_source_overlap(snap: Snapshot) -> DataFrame:
    """Per entitled (service, name): which of the three rule sources entitle it."""
    tagged = (
        _login_rows(snap).select("service_id", "assumable_username", F.lit(1).alias("s"))
        .unionByName(_impersonation_rows(snap).select("service_id", "assumable_username", F.lit(2).alias("s")))
        .unionByName(_device_rows(snap).select("service_id", "assumable_username", F.lit(3).alias("s")))
        .where(F.col("assumable_username").isNotNull())
        .join(snap.small(snap.services.select("service_id")), "service_id", "left_semi")
    )
    flags = tagged.groupBy("service_id", "assumable_username").agg(
        F.max(F.col("s") == 1).alias("via_login"),
        F.max(F.col("s") == 2).alias("via_impersonation"),
        F.max(F.col("s") == 3).alias("via_device"),
    )
    return flags.withColumn(
        "sources",
        (
            F.col("via_login").cast("int") + F.col("via_impersonation").cast("int") + F.col("via_device").cast("int")
        ).cast("int"),
    )


def orphan_memberships(snap: Snapshot) -> DataFrame:
    """Grant rows whose role or member (or both) is missing from the catalog."""
    oids = snap.db_roles.select("oid")
    pairs = snap.role_members.select("roleid", "member").distinct()
    known_role = oids.select(F.col("oid").alias("roleid"), F.lit(True).alias("_r"))
    known_member = oids.select(F.col("oid").alias("member"), F.lit(True).alias("_m"))
    return (
        pairs.join(known_role, "roleid", "left")
        .join(known_member, "member", "left")
        .where(F.col("_r").isNull() | F.col("_m").isNull())
        .select(
            "roleid",
            "member",
            F.when(F.col("_r").isNull() & F.col("_m").isNull(), F.lit("both"))
            .when(F.col("_r").isNull(), F.lit("role"))
            .otherwise(F.lit("member"))
            .alias("missing_end"),
        )
    )


def account_endpoint_access(snap: Snapshot) -> DataFrame:
    """Per entitled (service, endpoint, name): is the role there with both grants?"""
    au = authorized_users(snap)
    rows = (
        au.where(F.col("assumable_username").isNotNull())
        .select("service_id", "service_endpoint_uri", "assumable_username", "service_user_role", "service_assumable_role")
        .distinct()
    )
    has_role = snap.db_roles.select(F.col("rolname").alias("assumable_username")).distinct()
    has_role = has_role.withColumn("_role", F.lit(True))
    ug = managed_user_grants(snap).withColumn("_ug", F.lit(True))
    ag = managed_assumable_grants(snap).withColumn("_ag", F.lit(True))
    return (
        rows.join(has_role, "assumable_username", "left")
        .join(ug, ["assumable_username", "service_user_role"], "left")
        .join(ag, ["assumable_username", "service_assumable_role"], "left")
        .select(
            "service_id",
            "service_endpoint_uri",
            "assumable_username",
            (F.col("_role").isNotNull() & F.col("_ug").isNotNull() & F.col("_ag").isNotNull()).alias("ready"),
        )
    )


def access_certification(snap: Snapshot) -> DataFrame:
    """Role-level review: per (user role, name) that is entitled or granted, whether it is
    entitled and which of the two grants exist. Services sharing role names are pooled."""
    au = authorized_users(snap)
    entitled = au.where(F.col("assumable_username").isNotNull()).select(
        "service_user_role", "assumable_username", F.lit(True).alias("_e"), F.lit(False).alias("_g")
    )
    granted = managed_user_grants(snap).select(
        "service_user_role", "assumable_username", F.lit(False).alias("_e"), F.lit(True).alias("_g")
    )
    pairs = entitled.unionByName(granted).groupBy("service_user_role", "assumable_username").agg(
        F.max("_e").alias("entitled"), F.max("_g").alias("has_user_grant")
    )
    role_map = snap.small(au.select("service_user_role", "service_assumable_role").distinct())
    ag = managed_assumable_grants(snap).withColumn("_ag", F.lit(True))
    return (
        pairs.join(role_map, "service_user_role")
        .join(ag, ["assumable_username", "service_assumable_role"], "left")
        .select(
            "service_user_role",
            "assumable_username",
            "service_assumable_role",
            "entitled",
            "has_user_grant",
            F.col("_ag").isNotNull().alias("has_assumable_grant"),
        )
    )


def drift_summary_by_service(snap: Snapshot) -> DataFrame:
    """Per entitled service: entitled names, names lacking access, names with excess grants."""
    au = authorized_users(snap)
    entitled = au.groupBy("service_id").agg(F.count_distinct("assumable_username").alias("entitled"))
    missing = (
        missing_users(snap, au).groupBy("service_id").agg(F.count_distinct("assumable_username").alias("missing"))
    )
    roles = snap.small(au.select("service_id", "service_user_role", "service_assumable_role").distinct())
    ua = unauthorized_users(snap)
    by_user_role = ua.where(F.col("service_user_role").isNotNull()).join(
        roles.select("service_id", "service_user_role"), "service_user_role"
    )
    by_assumable = ua.where(F.col("service_assumable_role").isNotNull()).join(
        roles.select("service_id", "service_assumable_role"), "service_assumable_role"
    )
    excess = (
        by_user_role.select("service_id", "assumable_username")
        .unionByName(by_assumable.select("service_id", "assumable_username"))
        .groupBy("service_id")
        .agg(F.count_distinct("assumable_username").alias("excess"))
    )
    return (
        entitled.join(missing, "service_id", "left")
        .join(excess, "service_id", "left")
        .select(
            "service_id",
            "entitled",
            F.coalesce("missing", F.lit(0)).alias("missing"),
            F.coalesce("excess", F.lit(0)).alias("excess"),
        )
    )


def skipped_by_reason(snap: Snapshot) -> DataFrame:
    """Per (service, skip reason): skipped rows and distinct non-NULL usernames."""
    return sync_skipped(snap).groupBy("service_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("assumable_username").alias("users")
    )


def role_membership_closure(snap: Snapshot) -> DataFrame:
    """Effective membership: (role_name, member_name) joined by a chain of grants, with
    the shortest chain length; a role is its own member only on a cycle."""
    paths = shortest_paths(membership_edges(snap), src="role_name", dst="member_name")
    return paths.select(F.col("src").alias("role_name"), F.col("dst").alias("member_name"), "depth")
