"""Drift between desired and actual access.

* ``missing_users``: entitlements whose role, user-role grant or assumable-role grant is
  absent, with whether the service's own two roles exist.
* ``excess_*_grants`` / ``unauthorized_users``: managed grants that no entitlement
  justifies.
* ``mapped_roles`` / ``unused_mapped_users``: catalog roles that a name pattern marks
  as managed and that no service entitles any more.

The excess and unused relations keep SQL ``NOT IN`` semantics: an entitlement with a
NULL username makes the test unknown, which hides every excess grant of that service's
roles and empties the unused set. Spark would plan ``NOT IN`` as a null-aware anti join
that broadcasts the whole subquery or loops over all pairs, so both are rewritten: an
anti join on the key, plus an anti join against the (small) set of roles whose
services carry a NULL username, or a scalar count of NULL usernames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.posix_regex import checked_patterns
from grantflow.operators.catalog import (
    managed_assumable_grants,
    managed_user_grants,
    service_role_presence,
)
from grantflow.operators.desired import AUTHORIZED_COLUMNS, authorized_users, known_entitlements
from grantflow.sources.tables import Snapshot

MISSING_COLUMNS = AUTHORIZED_COLUMNS + [
    "needs_role",
    "needs_assumable_role",
    "needs_service_user_role",
    "service_user_role_exists",
    "service_assumable_role_exists",
]


def _authorized(snap: Snapshot, authorized: DataFrame | None) -> DataFrame:
    return authorized if authorized is not None else authorized_users(snap)


def missing_users(
    snap: Snapshot,
    authorized: DataFrame | None = None,
    user_grants: DataFrame | None = None,
    assumable_grants: DataFrame | None = None,
) -> DataFrame:
    """Entitlements lacking their role or either grant; one row per authorized_users row.

    The managed grants may be passed in when other relations of the same run read
    them too (see ``sync.sync_inputs``).
    """
    au = _authorized(snap, authorized)
    has_role = snap.db_roles.select(F.col("rolname").alias("assumable_username")).distinct()
    has_role = has_role.withColumn("_role", F.lit(True))
    if user_grants is None:
        user_grants = managed_user_grants(snap, au)
    if assumable_grants is None:
        assumable_grants = managed_assumable_grants(snap, au)
    user_grants = user_grants.withColumn("_user_grant", F.lit(True))
    assumable_grants = assumable_grants.withColumn("_assumable_grant", F.lit(True))
    presence = snap.small(
        service_role_presence(snap).select(
            "service_id",
            F.col("user_role_exists").alias("service_user_role_exists"),
            F.col("assumable_role_exists").alias("service_assumable_role_exists"),
        )
    )
    needs = (
        au.join(has_role, "assumable_username", "left")
        .join(user_grants, ["assumable_username", "service_user_role"], "left")
        .join(assumable_grants, ["assumable_username", "service_assumable_role"], "left")
        .select(
            *AUTHORIZED_COLUMNS,
            F.col("_role").isNull().alias("needs_role"),
            F.col("_assumable_grant").isNull().alias("needs_assumable_role"),
            F.col("_user_grant").isNull().alias("needs_service_user_role"),
        )
        .where(F.col("needs_role") | F.col("needs_assumable_role") | F.col("needs_service_user_role"))
    )
    return needs.join(presence, "service_id", "left").select(*MISSING_COLUMNS)


def _entitlements(snap: Snapshot, entitlements: DataFrame | None) -> DataFrame:
    """Membership tests read either authorized_users (when a run already holds it) or
    the undeduplicated entitlement rows; both give the same answers."""
    return entitlements if entitlements is not None else known_entitlements(snap)


def excess_assumable_grants(
    snap: Snapshot, entitlements: DataFrame | None = None, grants: DataFrame | None = None
) -> DataFrame:
    """Managed user-to-assumable-role grants with no entitlement (NOT IN semantics)."""
    ent = _entitlements(snap, entitlements)
    entitled = ent.select("service_assumable_role", "assumable_username").distinct()
    hidden = snap.small(
        ent.where(F.col("assumable_username").isNull()).select("service_assumable_role").distinct()
    )
    managed = grants if grants is not None else managed_assumable_grants(snap, ent)
    return (
        managed.join(entitled, ["service_assumable_role", "assumable_username"], "left_anti")
        .join(hidden, "service_assumable_role", "left_anti")
        .select("assumable_username", "service_assumable_role")
    )


def excess_user_grants(
    snap: Snapshot, entitlements: DataFrame | None = None, grants: DataFrame | None = None
) -> DataFrame:
    """Managed user-role grants with no entitlement (NOT IN semantics)."""
    ent = _entitlements(snap, entitlements)
    entitled = ent.select("service_user_role", "assumable_username").distinct()
    hidden = snap.small(
        ent.where(F.col("assumable_username").isNull()).select("service_user_role").distinct()
    )
    managed = grants if grants is not None else managed_user_grants(snap, ent)
    return (
        managed.join(entitled, ["service_user_role", "assumable_username"], "left_anti")
        .join(hidden, "service_user_role", "left_anti")
        .select("assumable_username", "service_user_role")
    )


def unauthorized_users(
    snap: Snapshot,
    entitlements: DataFrame | None = None,
    user_grants: DataFrame | None = None,
    assumable_grants: DataFrame | None = None,
) -> DataFrame:
    """All excess managed grants; exactly one of the two role columns is set per row.

    The two parts are disjoint (their NULL column differs) and each is distinct, so
    the union needs no further de-duplication.
    """
    ent = _entitlements(snap, entitlements)
    assumable = excess_assumable_grants(snap, ent, assumable_grants).select(
        "assumable_username",
        F.lit(None).cast("string").alias("service_user_role"),
        "service_assumable_role",
    )
    user = excess_user_grants(snap, ent, user_grants).select(
        "assumable_username",
        "service_user_role",
        F.lit(None).cast("string").alias("service_assumable_role"),
    )
    return assumable.unionByName(user)


def usable_pattern_regexes(snap: Snapshot) -> DataFrame:
    """The Java form of every name pattern; an unusable pattern fails the job."""
    checked = checked_patterns(snap.name_patterns)
    return checked.select(
        F.when(F.col("reason").isNull(), F.col("java_regex"))
        .otherwise(
            F.raise_error(F.concat(F.lit("name pattern cannot keep its POSIX meaning ("),
                                   F.col("reason"), F.lit("): "), F.col("r")))
        )
        .alias("regex")
    )


def mapped_roles(snap: Snapshot) -> DataFrame:
    """Catalog role names that match at least one pattern (unanchored, case-sensitive).

    The patterns are joined into one alternation, so each name is tested once.
    """
    either = usable_pattern_regexes(snap).distinct().agg(
        F.array_join(F.collect_list(F.concat(F.lit("(?:"), "regex", F.lit(")"))), "|").alias("regex")
    )
    names = snap.db_roles.select("rolname").distinct()
    return names.where(F.regexp_like("rolname", F.nullif(either.scalar(), F.lit(""))))


def unused_mapped_users(snap: Snapshot, entitlements: DataFrame | None = None) -> DataFrame:
    """Mapped roles entitled to no service at all (NOT IN semantics).

    Any entitlement with a NULL username empties the result; with no entitlements,
    every mapped role is returned, service roles included.
    """
    ent = _entitlements(snap, entitlements)
    entitled = ent.select(F.col("assumable_username").alias("rolname")).distinct()
    null_names = ent.where(F.col("assumable_username").isNull()).agg(F.count(F.lit(1))).scalar()
    return (
        mapped_roles(snap)
        .join(entitled, "rolname", "left_anti")
        .where(null_names == 0)
    )
