"""Synchronization: the ordered change set that makes actual access match desired.

A change is ``(step, action, target, grantee)``; a grant means "grant target to
grantee", and grantee is NULL for creates and drops. Changes are distinct and apply in
ascending step:

1. ``CREATE_ROLE`` each absent entitled user, once;
2. ``GRANT`` the service user role to the user;
3. ``GRANT`` the user to the service assumable role;
4. ``REVOKE`` an excess user from an assumable role;
5. ``REVOKE`` an excess service user role from a user;
6. ``DROP_ROLE`` each orphaned managed role.

Missing rows whose service lacks either role (``unprovisioned``) or whose username
cannot be a role name (``invalid_name``: NULL, empty or too long) are set aside in
``sync_skipped`` and produce no change; revokes and drops are not gated. Every step is
computed from one snapshot, so the plan shares one ``authorized_users`` relation.

Only services with at least one entitlement are checked: when the last entitlement of
a service goes, its remaining grants are not revoked unless the user is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.names import quote_ident, unusable_name
from grantflow.operators.catalog import (
    managed_assumable_grants,
    managed_user_grants,
    membership_edges,
)
from grantflow.operators.desired import authorized_users
from grantflow.operators.drift import (
    MISSING_COLUMNS,
    missing_users,
    unauthorized_users,
    unused_mapped_users,
)
from grantflow.sources.tables import Snapshot

CHANGE_COLUMNS = ["step", "action", "target", "grantee"]
STEP_ACTIONS = {
    1: "CREATE_ROLE",
    2: "GRANT",
    3: "GRANT",
    4: "REVOKE",
    5: "REVOKE",
    6: "DROP_ROLE",
}


def _change(step: int, target, grantee) -> F.Column:
    return F.struct(
        F.lit(step).cast("int").alias("step"),
        F.lit(STEP_ACTIONS[step]).alias("action"),
        target.cast("string").alias("target"),
        (grantee if grantee is not None else F.lit(None)).cast("string").alias("grantee"),
    )


def _inline_changes(df: DataFrame, options: list[tuple[F.Column, F.Column]]) -> DataFrame:
    """One change per satisfied condition, from a single pass over ``df``."""
    arr = F.array(*[F.when(cond, change) for cond, change in options])
    return df.select(F.inline(F.filter(arr, lambda c: c.isNotNull())))


@dataclass
class SyncInputs:
    """The three drift relations of one snapshot, built on one authorized_users plan."""

    authorized: DataFrame
    missing: DataFrame
    unauthorized: DataFrame
    unused: DataFrame


def sync_inputs(snap: Snapshot, checkpoint: bool = False, store_missing: bool = True) -> SyncInputs:
    """Build the drift relations of one snapshot on shared parts.

    ``authorized_users`` and the two managed-grant relations feed every drift
    relation. With ``checkpoint`` they, and ``missing_users`` unless ``store_missing``
    is off (a run that reads it once), are stored in the session's checkpoint folder
    first: the rule tables and the grant table are then scanned once per run, and
    later plans start from the stored rows.
    """
    au = authorized_users(snap)
    if checkpoint:
        au = au.checkpoint()
    user_grants = managed_user_grants(snap, au)
    assumable_grants = managed_assumable_grants(snap, au)
    if checkpoint:
        user_grants = user_grants.checkpoint()
        assumable_grants = assumable_grants.checkpoint()
    missing = missing_users(snap, au, user_grants, assumable_grants)
    if checkpoint and store_missing:
        missing = missing.checkpoint()
    return SyncInputs(
        authorized=au,
        missing=missing,
        unauthorized=unauthorized_users(snap, au, user_grants, assumable_grants),
        unused=unused_mapped_users(snap, au),
    )


def _skip_reason(snap: Snapshot) -> F.Column:
    return F.when(
        ~F.col("service_user_role_exists") | ~F.col("service_assumable_role_exists"),
        F.lit("unprovisioned"),
    ).when(
        unusable_name(F.col("assumable_username"), snap.settings.max_name_bytes),
        F.lit("invalid_name"),
    )


def sync_skipped(snap: Snapshot, missing: DataFrame | None = None) -> DataFrame:
    """Missing rows the sync must not act on, with the first reason that applies."""
    m = missing if missing is not None else sync_inputs(snap).missing
    return m.withColumn("reason", _skip_reason(snap)).where(F.col("reason").isNotNull())


def eligible_missing(snap: Snapshot, missing: DataFrame) -> DataFrame:
    return missing.where(_skip_reason(snap).isNull())


def sync_create_roles(snap: Snapshot, missing: DataFrame | None = None) -> DataFrame:
    """Step 1: one CREATE_ROLE per distinct absent username among eligible rows."""
    m = missing if missing is not None else sync_inputs(snap).missing
    return (
        eligible_missing(snap, m)
        .where(F.col("needs_role"))
        .select(F.col("assumable_username").alias("target"))
        .distinct()
        .select(_change(1, F.col("target"), None).alias("c"))
        .select("c.*")
    )


def sync_grants(snap: Snapshot, missing: DataFrame | None = None) -> DataFrame:
    """Steps 2 and 3: grant U to the user, and the user to A; repeats collapse."""
    m = missing if missing is not None else sync_inputs(snap).missing
    return _inline_changes(
        eligible_missing(snap, m),
        [
            (
                F.col("needs_service_user_role"),
                _change(2, F.col("service_user_role"), F.col("assumable_username")),
            ),
            (
                F.col("needs_assumable_role"),
                _change(3, F.col("assumable_username"), F.col("service_assumable_role")),
            ),
        ],
    ).distinct()


def sync_revokes(snap: Snapshot, unauthorized: DataFrame | None = None) -> DataFrame:
    """Steps 4 and 5: revoke each excess managed grant (never gated on role existence)."""
    u = unauthorized if unauthorized is not None else sync_inputs(snap).unauthorized
    return _inline_changes(
        u,
        [
            (
                F.col("service_assumable_role").isNotNull(),
                _change(4, F.col("assumable_username"), F.col("service_assumable_role")),
            ),
            (
                F.col("service_user_role").isNotNull(),
                _change(5, F.col("service_user_role"), F.col("assumable_username")),
            ),
        ],
    ).distinct()


def sync_drop_roles(snap: Snapshot, unused: DataFrame | None = None) -> DataFrame:
    """Step 6: drop each orphaned managed role."""
    u = unused if unused is not None else sync_inputs(snap).unused
    return u.select(_change(6, F.col("rolname"), None).alias("c")).select("c.*")


def _missing_changes(snap: Snapshot, missing: DataFrame) -> DataFrame:
    """Steps 1 to 3 in one pass over the missing rows; repeats collapse."""
    user = F.col("assumable_username")
    return _inline_changes(
        eligible_missing(snap, missing),
        [
            (F.col("needs_role"), _change(1, user, None)),
            (F.col("needs_service_user_role"), _change(2, F.col("service_user_role"), user)),
            (F.col("needs_assumable_role"), _change(3, user, F.col("service_assumable_role"))),
        ],
    ).distinct()


def sync_change_set(snap: Snapshot, inputs: SyncInputs | None = None) -> DataFrame:
    """All six steps from one snapshot. The parts differ in step, so their union is distinct.

    Steps 1 to 3 come from one pass over the missing rows and steps 4 and 5 from one
    pass over the excess grants. Without ``inputs``, the shared drift parts are
    checkpointed (see ``sync_inputs``).
    """
    i = inputs if inputs is not None else sync_inputs(snap, checkpoint=True, store_missing=False)
    return (
        _missing_changes(snap, i.missing)
        .unionByName(sync_revokes(snap, i.unauthorized))
        .unionByName(sync_drop_roles(snap, i.unused))
    )


@dataclass
class AppliedCatalog:
    """Role names and grant edges (role_name granted to member_name) after a change set."""

    roles: DataFrame
    edges: DataFrame

    def tagged(self) -> DataFrame:
        """One relation: ('role', name, NULL) rows and ('edge', role, member) rows."""
        roles = self.roles.select(
            F.lit("role").alias("kind"),
            F.col("rolname").alias("role_name"),
            F.lit(None).cast("string").alias("member_name"),
        )
        edges = self.edges.select(F.lit("edge").alias("kind"), "role_name", "member_name")
        return roles.unionByName(edges)

    def checkpointed(self) -> AppliedCatalog:
        """Both tables stored in the session's checkpoint folder and read back.

        A second sync reads the catalog in several places; from stored rows each read
        is a scan instead of a re-derivation of the first sync's whole plan.
        """
        return AppliedCatalog(roles=self.roles.checkpoint(), edges=self.edges.checkpoint())


def apply_change_set(
    snap: Snapshot, changes: DataFrame | None = None, edges: DataFrame | None = None
) -> AppliedCatalog:
    """Merge a change set into the catalog's role names and grant edges.

    CREATE_ROLE adds a role; GRANT adds (target, grantee); REVOKE removes it; DROP_ROLE
    removes the role and every edge where it is either end. Adds and removes are a
    union and anti joins, so nothing is collected.
    """
    cs = changes if changes is not None else sync_change_set(snap).checkpoint()
    e0 = edges if edges is not None else membership_edges(snap)
    created = cs.where(F.col("action").isin("CREATE_ROLE", "CREATE_ROLE_NOINHERIT")).select(F.col("target").alias("rolname"))
    dropped = cs.where(F.col("action") == "DROP_ROLE").select(F.col("target").alias("rolname"))
    granted = cs.where(F.col("action") == "GRANT").select(
        F.col("target").alias("role_name"), F.col("grantee").alias("member_name")
    )
    revoked = cs.where(F.col("action") == "REVOKE").select(
        F.col("target").alias("role_name"), F.col("grantee").alias("member_name")
    )
    roles = (
        snap.db_roles.select("rolname")
        .unionByName(created)
        .distinct()
        .join(dropped, "rolname", "left_anti")
    )
    new_edges = (
        e0.unionByName(granted)
        .distinct()
        .join(revoked, ["role_name", "member_name"], "left_anti")
        .join(dropped.select(F.col("rolname").alias("role_name")), "role_name", "left_anti")
        .join(dropped.select(F.col("rolname").alias("member_name")), "member_name", "left_anti")
        .select("role_name", "member_name")
    )
    return AppliedCatalog(roles=roles, edges=new_edges)


def catalog_snapshot(snap: Snapshot, applied: AppliedCatalog) -> Snapshot:
    """The snapshot with its role catalog replaced by an applied one.

    Catalog operators only join role keys with role keys, so after applying changes
    the role names themselves serve as the keys (``oid`` = ``rolname``).
    """
    roles = applied.roles.select(F.col("rolname").alias("oid"), "rolname")
    members = applied.edges.select(
        F.col("role_name").alias("roleid"),
        F.col("member_name").alias("member"),
        F.lit(None).cast("bigint").alias("grantor"),
        F.lit(False).alias("admin_option"),
    )
    return snap.replace(db_roles=roles, role_members=members)


def sync_convergence_check(
    snap: Snapshot, applied: AppliedCatalog | None = None, stored: bool = False
) -> DataFrame:
    """The change set computed again after applying one: empty when the sync converges.

    Expected empty except when a username is itself a service role name; skipped rows
    stay missing and produce no change. The applied catalog is checkpointed first
    unless ``stored`` says it was already read back from written tables (as a published
    version is), so the second sync never re-derives the first.
    """
    after = applied if applied is not None else apply_change_set(snap)
    if not stored:
        after = after.checkpointed()
    return sync_change_set(catalog_snapshot(snap, after))


def undo_changes(snap: Snapshot, applied: AppliedCatalog | None = None) -> DataFrame:
    """The changes that turn the catalog after a sync back into the one before it.

    Steps: 1 create lost roles, 2 grant lost edges (``admin_option`` says whether any grant
    behind the edge had it; NULL in the other steps), 3 revoke new edges, 4 drop new roles.
    Both catalogs are compared in one shuffle.
    """
    after = (applied if applied is not None else apply_change_set(snap)).tagged()
    names = snap.db_roles
    edges = (
        snap.role_members.select("roleid", "member", "admin_option")
        .join(names.select(F.col("oid").alias("roleid"), F.col("rolname").alias("role_name")), "roleid")
        .join(names.select(F.col("oid").alias("member"), F.col("rolname").alias("member_name")), "member")
        .select(F.lit("edge").alias("kind"), "role_name", "member_name", "admin_option")
    )
    roles = names.select(F.lit("role").alias("kind"), F.col("rolname").alias("role_name"))
    before = edges.unionByName(roles, allowMissingColumns=True).withColumn("before", F.lit(True))
    differing = (
        before.unionByName(after.withColumn("before", F.lit(False)), allowMissingColumns=True)
        .groupBy("kind", "role_name", "member_name")
        .agg(
            F.bool_or("before").alias("before"),
            F.bool_and("before").alias("only_before"),
            F.coalesce(F.bool_or("admin_option"), F.lit(False)).alias("admin_option"),
        )
        .where(F.col("only_before") | ~F.col("before"))
    )
    is_role, lost = F.col("kind") == "role", F.col("before")
    step = F.when(is_role & lost, 1).when(lost, 2).when(~is_role, 3).otherwise(4)
    action = F.element_at(F.array(*map(F.lit, ("CREATE_ROLE", "GRANT", "REVOKE", "DROP_ROLE"))), step)
    return differing.select(
        step.cast("int").alias("step"),
        action.alias("action"),
        F.col("role_name").alias("target"),
        F.col("member_name").alias("grantee"),
        F.when(step == 2, F.col("admin_option")).alias("admin_option"),
    )


def render_statements(changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each change as DDL text with quoted identifiers: (step, statement), after any
    ``keys`` columns carried over from the changes."""
    t = quote_ident(F.col("target"))
    g = quote_ident(F.col("grantee"))
    statement = (
        F.when(F.col("action") == "CREATE_ROLE", F.concat(F.lit("CREATE ROLE "), t, F.lit(" NOLOGIN")))
        .when(
            F.col("action") == "CREATE_ROLE_NOINHERIT",
            F.concat(F.lit("CREATE ROLE "), t, F.lit(" NOINHERIT NOLOGIN")),
        )
        .when(F.col("action") == "GRANT", F.concat(F.lit("GRANT "), t, F.lit(" TO "), g))
        .when(
            F.col("action") == "GRANT_USAGE",
            F.concat(F.lit("GRANT USAGE ON SCHEMA "), t, F.lit(" TO "), g),
        )
        .when(
            F.col("action") == "REVOKE_USAGE",
            F.concat(F.lit("REVOKE USAGE ON SCHEMA "), t, F.lit(" FROM "), g),
        )
        .when(F.col("action") == "REVOKE", F.concat(F.lit("REVOKE "), t, F.lit(" FROM "), g))
        .when(F.col("action") == "DROP_ROLE", F.concat(F.lit("DROP ROLE "), t))
    )
    return changes.select(*(keys or []), "step", statement.alias("statement"))


def audit_messages(skipped: DataFrame, changes: DataFrame) -> DataFrame:
    """Log lines of a sync run: one per skipped row (step 0, the missing row as compact
    JSON with nulls kept) and one per change (names unquoted)."""
    skip_lines = skipped.select(
        F.lit(0).cast("int").alias("step"),
        F.concat(
            F.lit("Skipping "),
            F.to_json(F.struct(*MISSING_COLUMNS), {"ignoreNullFields": "false"}),
        ).alias("message"),
    )
    t, g = F.col("target"), F.col("grantee")
    message = (
        F.when(F.col("step") == 1, F.concat(F.lit("Creating user "), t))
        .when(F.col("step").isin(2, 3), F.concat(F.lit("Granting "), t, F.lit(" to "), g, F.lit(" ")))
        .when(F.col("step").isin(4, 5), F.concat(F.lit("Revoking "), t, F.lit(" from "), g))
        .when(F.col("step") == 6, F.concat(F.lit("Dropping user "), t))
    )
    change_lines = changes.select("step", message.alias("message"))
    return skip_lines.unionByName(change_lines).distinct()


def sync_audit_log(snap: Snapshot, inputs: SyncInputs | None = None) -> DataFrame:
    """One message per skipped row and per change of a sync run."""
    i = inputs if inputs is not None else sync_inputs(snap, checkpoint=True)
    return audit_messages(sync_skipped(snap, i.missing), sync_change_set(snap, i))
