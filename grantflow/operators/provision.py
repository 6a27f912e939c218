"""Provisioning services and validating the module's configuration.

Provisioning a service creates its user role (NOLOGIN) and assumable role (NOINHERIT
NOLOGIN), grants the all-users role to the user role, grants usage on the service's
schema to the user role, and grants the assumable role to the gateway's authenticator
login. Requests are checked per row and reported by status, so one bad request never
stops the others:

* ``unknown_service``: no service has the id;
* ``roles_exist``: either role is already in the catalog;
* ``name_collision``: a request with a lower service id, still in play, yields the same
  role names (services 'a-b' and 'a_b');
* ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.json_fields import as_text, object_keys, parse_fields, variant_type
from grantflow.functions.names import role_base
from grantflow.operators.catalog import membership_edges, service_role_presence
from grantflow.sources.tables import Snapshot

_DEFAULT_KEYS = ["default_authenticator", "default_all_users_role"]


def settings_documents(snap: Snapshot) -> DataFrame:
    s = snap.settings
    return snap.properties.where(
        (F.col("property_type") == s.settings_type) & (F.col("property_name") == s.settings_name)
    )


def config_defaults(snap: Snapshot) -> DataFrame:
    """Exactly one row: the default authenticator and all-users role names.

    Read from the settings property; a field that is absent or JSON null, a NULL or
    malformed document, or no settings row at all gives the built-in fallback. A
    repeated key counts with its last value; a non-string value is taken as its JSON
    text. With several settings rows, the one with the lowest id and a document wins.
    """
    s = snap.settings
    doc = settings_documents(snap).agg(
        F.min_by(
            "property_value_json",
            F.struct(F.col("property_value_json").isNull(), F.col("property_id")),
        ).alias("doc")
    )
    fields = parse_fields(F.col("doc"), _DEFAULT_KEYS)
    return doc.select(
        F.coalesce(as_text(fields["default_authenticator"]), F.lit(s.default_authenticator)).alias(
            "default_authenticator"
        ),
        F.coalesce(as_text(fields["default_all_users_role"]), F.lit(s.default_all_users_role)).alias(
            "default_all_users_role"
        ),
    )


def endpoint_provision_requests(snap: Snapshot) -> DataFrame:
    """One request per distinct service id of the endpoint table, schema ``<base>_v1``."""
    names = snap.services.select("service_id", "service_name")
    return (
        snap.service_endpoints.select("service_id")
        .distinct()
        .join(snap.small(names), "service_id", "left")
        .select("service_id", F.concat(role_base(F.col("service_name")), F.lit("_v1")).alias("schema_name"))
    )


def provision_checks(snap: Snapshot, requests: DataFrame | None = None) -> DataFrame:
    """Status of each request (service_id, schema_name); see the module docstring."""
    reqs = requests if requests is not None else endpoint_provision_requests(snap)
    presence = snap.small(service_role_presence(snap))
    r = reqs.join(presence.drop("service_name"), "service_id", "left")
    unknown = F.col("service_user_role").isNull()
    exists = F.col("user_role_exists") | F.col("assumable_role_exists")
    in_play = ~unknown & ~exists
    firsts = (
        r.where(in_play)
        .groupBy("service_user_role")
        .agg(F.min("service_id").alias("_first_in_play"))
    )
    r = r.join(firsts, "service_user_role", "left")
    first_in_play = F.col("_first_in_play")
    status = (
        F.when(unknown, F.lit("unknown_service"))
        .when(exists, F.lit("roles_exist"))
        .when(first_in_play < F.col("service_id"), F.lit("name_collision"))
        .otherwise(F.lit("ok"))
    )
    return r.select("service_id", "schema_name", status.alias("status"))


def change(step: int, action: str, target: Column, grantee: Column) -> Column:
    return F.struct(
        F.lit(step).cast("int").alias("step"),
        F.lit(action).alias("action"),
        target.alias("target"),
        grantee.alias("grantee"),
    )


def provision_changes(snap: Snapshot, checks: DataFrame | None = None) -> DataFrame:
    """Five ordered changes per accepted request (status 'ok')."""
    c = checks if checks is not None else provision_checks(snap)
    roles = snap.small(service_role_presence(snap).select("service_id", "service_user_role", "service_assumable_role"))
    defaults = config_defaults(snap)
    authenticator = defaults.select("default_authenticator").scalar()
    all_users = defaults.select("default_all_users_role").scalar()
    u, a = F.col("service_user_role"), F.col("service_assumable_role")
    none = F.lit(None).cast("string")
    return (
        c.where(F.col("status") == "ok")
        .join(roles, "service_id")
        .select(
            "service_id",
            F.inline(
                F.array(
                    change(1, "CREATE_ROLE", u, none),
                    change(2, "CREATE_ROLE_NOINHERIT", a, none),
                    change(3, "GRANT", all_users, u),
                    change(4, "GRANT_USAGE", F.col("schema_name"), u),
                    change(5, "GRANT", a, authenticator),
                )
            ),
        )
    )


def _marked_lacking(needed: DataFrame, column: str, there: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: whether the column's value is missing from the distinct names ``there``."""
    found = there.toDF(column).withColumn(mark, F.lit(True))
    return needed.join(found, column, "left").withColumn(mark, F.col(mark).isNull())


def completing_changes(snap: Snapshot, authorized: DataFrame) -> DataFrame:
    """The changes that complete the own roles and grants of the services in
    ``authorized``, whatever part of them exists: the steps of ``provision_changes``, each
    only where the catalog lacks its result, schema usage only for new user roles."""
    defaults = config_defaults(snap).first()
    authenticator, all_users = map(F.lit, defaults)
    u, a = F.col("service_user_role"), F.col("service_assumable_role")
    roles, edges = snap.db_roles.select("rolname").distinct(), membership_edges(snap)

    needed = authorized.select("service_user_role", "service_assumable_role").distinct()
    needed = _marked_lacking(needed, "service_user_role", roles, "no_user_role")
    needed = _marked_lacking(needed, "service_assumable_role", roles, "no_assumable_role")
    privileged = edges.where(F.col("role_name") == all_users).select("member_name")
    needed = _marked_lacking(needed, "service_user_role", privileged, "no_privileges")
    reachable = edges.where(F.col("member_name") == authenticator).select("role_name")
    needed = _marked_lacking(needed, "service_assumable_role", reachable, "no_gateway")
    schema = F.concat(F.left(u, F.length(u) - len(snap.settings.user_role_suffix)), F.lit("_v1"))
    none = F.lit(None).cast("string")
    steps = F.array(
        F.when(F.col("no_user_role"), change(1, "CREATE_ROLE", u, none)),
        F.when(F.col("no_assumable_role"), change(2, "CREATE_ROLE_NOINHERIT", a, none)),
        F.when(F.col("no_privileges"), change(3, "GRANT", all_users, u)),
        F.when(F.col("no_user_role"), change(4, "GRANT_USAGE", schema, u)),
        F.when(F.col("no_gateway"), change(5, "GRANT", a, authenticator)),
    )
    return needed.select(F.inline(F.filter(steps, lambda c: c.isNotNull())))


def validate_config(snap: Snapshot) -> DataFrame:
    """Check every settings document (any property_type) against the config schema.

    The first failing rule is the reason: ``not_an_object`` (NULL, not JSON, or not an
    object), ``missing_required`` (a required key absent; present with null counts as
    present), ``wrong_type`` (a default role name present but not a JSON string).
    """
    s = snap.settings
    doc = F.col("property_value_json")
    keys = object_keys(doc)
    fields = parse_fields(doc, _DEFAULT_KEYS)
    missing = F.lit(False)
    for key in s.required_keys:
        missing = missing | ~F.array_contains(keys, key)
    wrong = F.lit(False)
    for key in _DEFAULT_KEYS:
        wrong = wrong | (
            F.array_contains(keys, key) & F.coalesce(variant_type(fields[key]) != "STRING", F.lit(True))
        )
    reason = (
        F.when(keys.isNull(), F.lit("not_an_object"))
        .when(missing, F.lit("missing_required"))
        .when(wrong, F.lit("wrong_type"))
    )
    return (
        snap.properties.where(F.col("property_name") == s.settings_name)
        .select(F.col("property_id").alias("doc_id"), reason.alias("reason"))
        .select("doc_id", F.col("reason").isNull().alias("valid"), "reason")
    )
