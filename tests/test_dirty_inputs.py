"""Repeated role names, very many patterns, malformed documents and idle services."""

from __future__ import annotations

import pytest
from grantflow.operators import drift, reports, requests, sync
from tests import fixture


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query", [
    drift.missing_users, drift.mapped_roles, drift.unused_mapped_users, sync.sync_change_set,
    reports.account_endpoint_access, reports.half_provisioned_services,
])
def test_repeated_role_names_change_nothing(spark, query):
    again = [(oid + 1000, name) for oid, name in fixture.ROLES]
    assert rows(query(fixture.snapshot(spark, db_roles=fixture.ROLES + again))) == rows(query(fixture.snapshot(spark)))


def test_very_many_patterns(spark):
    many = [(f"^never{i}$",) for i in range(10_000)] + [("_imp$",)]
    got = drift.mapped_roles(fixture.snapshot(spark, name_patterns=many))
    assert sorted(r[0] for r in got.collect()) == ["fay_imp", "p_old_imp"]
    assert drift.mapped_roles(fixture.snapshot(spark, name_patterns=[])).count() == 0


def test_revocations_of_services_without_endpoints_are_kept(spark):
    snap = fixture.snapshot(spark, service_endpoints=[], api_requests=[])
    planned = drift.unauthorized_users(snap).where("service_user_role is not null").count()
    got = requests.revoke_impact(snap).collect()
    assert planned > 0 and len(got) == planned
    assert {(r["requests"], r["last_ts"]) for r in got} == {(0, None)}
