"""Actual state: the role catalog and its grants, resolved to names.

A grant row says role ``roleid`` is granted to role ``member``. For a service with user
role U and assumable role A, an entitled user u is in place when U is granted to u and
u is granted to A; the two edges point opposite ways. Only direct grants count.

The managed grants are found in oid space first: the oids of the entitled services'
roles are a small set (a few per service) that is broadcast, so the grant table is
filtered map-side and only the surviving grants are joined to the catalog by the other
end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.desired import entitled_service_ids, service_role_names
from grantflow.sources.tables import Snapshot


def membership_edges(snap: Snapshot) -> DataFrame:
    """Every grant as (role_name, member_name); grants with an unknown end drop out."""
    granted = snap.db_roles.select(F.col("oid").alias("roleid"), F.col("rolname").alias("role_name"))
    members = snap.db_roles.select(F.col("oid").alias("member"), F.col("rolname").alias("member_name"))
    return (
        snap.role_members.select("roleid", "member")
        .join(granted, "roleid")
        .join(members, "member")
        .select("role_name", "member_name")
        .distinct()
    )


def entitled_service_roles(snap: Snapshot, entitlements: DataFrame | None = None) -> DataFrame:
    """Role names of the services that have at least one entitlement (small).

    ``entitlements`` is any relation carrying the entitled services' role names
    (``authorized_users`` or its undeduplicated form); by default it is derived here.
    """
    if entitlements is None:
        return service_role_names(snap).join(entitled_service_ids(snap), "service_id", "left_semi")
    return entitlements.select("service_id", "service_user_role", "service_assumable_role").distinct()


def _role_oids(snap: Snapshot, names: DataFrame, name_col: str, oid_col: str) -> DataFrame:
    """Oids of the catalog roles carrying the given (small, broadcast) names."""
    wanted = snap.small(names.select(F.col(name_col).alias("rolname")).distinct())
    return snap.db_roles.join(wanted, "rolname").select(
        F.col("oid").alias(oid_col), F.col("rolname").alias(name_col)
    )


def grants_of_user_roles(snap: Snapshot, user_roles: DataFrame) -> DataFrame:
    """Grants of the given (small set of) user roles to members:
    (assumable_username, service_user_role)."""
    oids = snap.small(_role_oids(snap, user_roles, "service_user_role", "roleid"))
    members = snap.db_roles.select(F.col("oid").alias("member"), F.col("rolname").alias("assumable_username"))
    return (
        snap.role_members.select("roleid", "member")
        .join(oids, "roleid")
        .join(members, "member")
        .select("assumable_username", "service_user_role")
        .distinct()
    )


def grants_to_assumable_roles(snap: Snapshot, assumable_roles: DataFrame) -> DataFrame:
    """Grants of users to the given (small set of) assumable roles:
    (assumable_username, service_assumable_role)."""
    oids = snap.small(_role_oids(snap, assumable_roles, "service_assumable_role", "member"))
    users = snap.db_roles.select(F.col("oid").alias("roleid"), F.col("rolname").alias("assumable_username"))
    return (
        snap.role_members.select("roleid", "member")
        .join(oids, "member")
        .join(users, "roleid")
        .select("assumable_username", "service_assumable_role")
        .distinct()
    )


def managed_user_grants(snap: Snapshot, entitlements: DataFrame | None = None) -> DataFrame:
    """Grants of an entitled service's user role to a member: (assumable_username, service_user_role)."""
    return grants_of_user_roles(snap, entitled_service_roles(snap, entitlements))


def managed_assumable_grants(snap: Snapshot, entitlements: DataFrame | None = None) -> DataFrame:
    """Grants of a user to an entitled service's assumable role: (assumable_username, service_assumable_role)."""
    return grants_to_assumable_roles(snap, entitled_service_roles(snap, entitlements))


def service_role_presence(snap: Snapshot) -> DataFrame:
    """Per service: its role names and whether each exists in the catalog (small)."""
    services = service_role_names(snap)
    names = services.select(F.col("service_user_role").alias("rolname")).unionByName(
        services.select(F.col("service_assumable_role").alias("rolname"))
    )
    present = snap.db_roles.select("rolname").distinct().join(snap.small(names.distinct()), "rolname", "left_semi")
    present = snap.small(present)
    user = present.select(F.col("rolname").alias("service_user_role"), F.lit(True).alias("_u"))
    assumable = present.select(F.col("rolname").alias("service_assumable_role"), F.lit(True).alias("_a"))
    return (
        services.join(user, "service_user_role", "left")
        .join(assumable, "service_assumable_role", "left")
        .select(
            "service_id",
            "service_name",
            "service_user_role",
            "service_assumable_role",
            F.col("_u").isNotNull().alias("user_role_exists"),
            F.col("_a").isNotNull().alias("assumable_role_exists"),
        )
    )
