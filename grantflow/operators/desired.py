"""Desired state: who should be able to act as which role on which service.

Three rule sources entitle a role name on a service endpoint:

* login rules let a login act under its translated name;
* impersonation rules entitle the account being acted as (never the actor);
* device rules entitle a shared device role.

A name is *mapped* when the rule translated it to something other than the login
itself. The distinct union of the three, restricted to known services and extended with
the service's two role names, is ``authorized_users``: the access that should exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.names import role_name
from grantflow.sources.tables import Snapshot

ENTITLEMENT_COLUMNS = ["service_id", "service_endpoint_uri", "assumable_username", "mapped_user"]
AUTHORIZED_COLUMNS = [
    "service_id",
    "service_name",
    "service_endpoint_uri",
    "assumable_username",
    "service_user_role",
    "service_assumable_role",
    "mapped_user",
]


def service_role_names(snap: Snapshot) -> DataFrame:
    """Each service with its user role and assumable role names.

    The role base is the service name with '-' replaced by '_' (a NULL name gives an
    empty base), so the role names are never NULL and services whose names differ only
    by '-' versus '_' share their roles.
    """
    s = snap.settings
    return snap.services.select(
        "service_id",
        "service_name",
        role_name(F.col("service_name"), s.user_role_suffix).alias("service_user_role"),
        role_name(F.col("service_name"), s.assumable_role_suffix).alias("service_assumable_role"),
    )


def _login_rows(snap: Snapshot) -> DataFrame:
    return snap.authentication_rules.select(
        "service_id",
        "service_endpoint_uri",
        F.col("translated_login").alias("assumable_username"),
        (F.col("translated_login") != F.col("login")).alias("mapped_user"),
    )


def _impersonation_rows(snap: Snapshot) -> DataFrame:
    return snap.impersonation_rules.select(
        "service_id",
        "service_endpoint_uri",
        F.col("translated_actas").alias("assumable_username"),
        (F.col("translated_actas") != F.col("actas")).alias("mapped_user"),
    )


def _device_rows(snap: Snapshot) -> DataFrame:
    return snap.device_rules.select(
        "service_id",
        "service_endpoint_uri",
        F.col("device_role").alias("assumable_username"),
        F.lit(True).alias("mapped_user"),
    )


def login_entitlements(snap: Snapshot) -> DataFrame:
    """Login rules as entitlements; ``mapped_user`` is NULL when either name is NULL."""
    return _login_rows(snap).distinct()


def impersonation_entitlements(snap: Snapshot) -> DataFrame:
    """Impersonation rules as entitlements of the account acted as."""
    return _impersonation_rows(snap).distinct()


def device_entitlements(snap: Snapshot) -> DataFrame:
    """Device rules as entitlements of the shared device role, always mapped."""
    return _device_rows(snap).distinct()


def entitlement_rows(snap: Snapshot) -> DataFrame:
    """All three sources, undeduplicated; each source is aggregated map-side later."""
    return _login_rows(snap).unionByName(_impersonation_rows(snap)).unionByName(_device_rows(snap))


def known_entitlements(snap: Snapshot) -> DataFrame:
    """Entitlement rows of known services with their role names, not de-duplicated.

    Rules whose service_id is NULL or unknown drop out in the inner join with the
    (broadcast) service dimension; no shuffle. Membership tests (semi and anti joins,
    existence of a NULL name) give the same answer on this relation as on
    ``authorized_users`` and skip its de-duplication.
    """
    services = snap.small(service_role_names(snap))
    return entitlement_rows(snap).join(services, "service_id").select(*AUTHORIZED_COLUMNS)


def authorized_users(snap: Snapshot) -> DataFrame:
    """Desired access: distinct entitlements of known services with their role names.

    One shuffle: the distinct over the full row, with a partial aggregate on each
    source before the exchange.
    """
    return known_entitlements(snap).distinct()


def entitled_service_ids(snap: Snapshot) -> DataFrame:
    """Ids of services with at least one entitlement (a small relation)."""
    return known_entitlements(snap).select("service_id").distinct()
