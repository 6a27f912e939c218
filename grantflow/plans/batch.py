"""Batch queries over a snapshot folder of ``<table>.parquet`` datasets.

Each function takes ``(spark, base)`` and returns a lazy DataFrame with the columns
documented on the operator it calls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantflow.operators import catalog, desired, drift, history, provision, reports, requests, reviews, rules, sync
from grantflow.sources.tables import Snapshot, load_snapshot


def over_snapshot(operator: Callable[[Snapshot], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The query that loads a snapshot folder and applies an operator to it."""

    def query(spark: SparkSession, base: str) -> DataFrame:
        return operator(load_snapshot(spark, base))

    query.__name__, query.__doc__ = operator.__name__, operator.__doc__
    return query


# Desired state

service_role_names = over_snapshot(desired.service_role_names)
login_entitlements = over_snapshot(desired.login_entitlements)
impersonation_entitlements = over_snapshot(desired.impersonation_entitlements)
device_entitlements = over_snapshot(desired.device_entitlements)
authorized_users = over_snapshot(desired.authorized_users)

# Actual state

membership_edges = over_snapshot(catalog.membership_edges)
managed_assumable_grants = over_snapshot(catalog.managed_assumable_grants)
managed_user_grants = over_snapshot(catalog.managed_user_grants)

# Drift

missing_users = over_snapshot(drift.missing_users)
excess_assumable_grants = over_snapshot(drift.excess_assumable_grants)
excess_user_grants = over_snapshot(drift.excess_user_grants)
unauthorized_users = over_snapshot(drift.unauthorized_users)
mapped_roles = over_snapshot(drift.mapped_roles)
unused_mapped_users = over_snapshot(drift.unused_mapped_users)

# Synchronization

sync_skipped = over_snapshot(sync.sync_skipped)
sync_create_roles = over_snapshot(sync.sync_create_roles)
sync_grants = over_snapshot(sync.sync_grants)
sync_revokes = over_snapshot(sync.sync_revokes)
sync_drop_roles = over_snapshot(sync.sync_drop_roles)
sync_change_set = over_snapshot(sync.sync_change_set)
sync_audit_log = over_snapshot(sync.sync_audit_log)


def render_statements(spark: SparkSession, base: str) -> DataFrame:
    return sync.render_statements(sync.sync_change_set(load_snapshot(spark, base)))


# Provisioning and configuration

config_defaults = over_snapshot(provision.config_defaults)
provision_checks = over_snapshot(provision.provision_checks)
provision_changes = over_snapshot(provision.provision_changes)
validate_config = over_snapshot(provision.validate_config)

# Rule ingestion

# Example registrations: department collections, and device collections 1 to 20, on
# the busiest service's current version collections.
EXAMPLE_SERVICE_ID = 1
EXAMPLE_LOGIN_RULE_JSON = '{"method":"negotiate","prefix":"p_","max_token_lifetime":43200}'
EXAMPLE_DEVICE_RULE_JSON = '{"role":"api_device_role","max_token_lifetime":900}'


def register_login_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules.register_login_rules(
        load_snapshot(spark, base), "department", EXAMPLE_SERVICE_ID, EXAMPLE_LOGIN_RULE_JSON
    )


def register_device_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules.register_device_rules(
        load_snapshot(spark, base), list(range(1, 21)), EXAMPLE_SERVICE_ID, EXAMPLE_DEVICE_RULE_JSON
    )


rule_properties = over_snapshot(rules.rule_properties)
expand_collections = over_snapshot(rules.expand_collections)
collection_cycles = over_snapshot(rules.collection_cycles)
uncovered_accounts = over_snapshot(rules.uncovered_accounts)

# Reports

role_name_collisions = over_snapshot(reports.role_name_collisions)
invalid_usernames = over_snapshot(reports.invalid_usernames)
pattern_dialect_check = over_snapshot(reports.pattern_dialect_check)
dangling_rules = over_snapshot(reports.dangling_rules)
stale_service_grants = over_snapshot(reports.stale_service_grants)
revoke_blockers = over_snapshot(reports.revoke_blockers)
half_provisioned_services = over_snapshot(reports.half_provisioned_services)
login_translation_conflicts = over_snapshot(reports.login_translation_conflicts)
entitlement_source_overlap = over_snapshot(reports.entitlement_source_overlap)
orphan_memberships = over_snapshot(reports.orphan_memberships)
account_endpoint_access = over_snapshot(reports.account_endpoint_access)
access_certification = over_snapshot(reports.access_certification)
drift_summary_by_service = over_snapshot(reports.drift_summary_by_service)
skipped_by_reason = over_snapshot(reports.skipped_by_reason)
role_membership_closure = over_snapshot(reports.role_membership_closure)

# Request log and change feed

audit_requests = over_snapshot(requests.audit_requests)
dormant_entitlements = over_snapshot(requests.dormant_entitlements)
unknown_callers = over_snapshot(requests.unknown_callers)
approx_distinct_callers = over_snapshot(requests.approx_distinct_callers)
approx_top_callers = over_snapshot(requests.approx_top_callers)
top_callers_per_audience = over_snapshot(requests.top_callers_per_audience)
caller_first_last_seen = over_snapshot(requests.caller_first_last_seen)
revoke_impact = over_snapshot(requests.revoke_impact)
feed_duplicate_report = over_snapshot(requests.feed_duplicate_report)
entitlement_history = over_snapshot(history.entitlement_periods)
late_change_report = over_snapshot(requests.late_change_report)
entitlement_churn_by_service = over_snapshot(requests.entitlement_churn_by_service)

# Access reviews

explain_access = over_snapshot(reviews.explain_access)
department_usage = over_snapshot(reviews.department_usage)
peer_access_review = over_snapshot(reviews.peer_access_review)
revocation_lag = over_snapshot(reviews.revocation_lag)
