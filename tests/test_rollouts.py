"""Access over time, undoing a sync, and the jobs that change rules and roles together."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from grantflow.operators import sync
from grantflow.plans import batch, rollouts
from grantflow.sources.tables import load_snapshot
from tests import fixture


def _run_script(lines: list[str], roles: set[str], edges: set[tuple[str, str]]) -> None:
    """Apply statements in order; each must name roles that exist."""
    for line in lines:
        names = [n.replace('""', '"') for n in re.findall(r'"((?:[^"]|"")*)"', line)]
        if line.startswith("CREATE ROLE"):
            assert names[0] not in roles
            roles.add(names[0])
            continue
        assert names[-1] in roles and (names[0] in roles or "ON SCHEMA" in line), line
        if line.startswith("DROP"):
            roles.remove(names[0])
            edges -= {e for e in edges if names[0] in e}
        elif line.startswith("REVOKE"):
            edges.discard(tuple(names))
        elif "ON SCHEMA" not in line:
            edges.add(tuple(names))


def test_rollout_script_runs_from_top_to_bottom(spark, data_root):
    for snap in (fixture.snapshot(spark), load_snapshot(spark, os.path.join(data_root, "sf0.001"))):
        out = tempfile.mkdtemp(prefix="grantflow-rollout-")
        lines = sorted(map(tuple, rollouts.write_access_rollout(snap, out).collect()))
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1)) and lines
        roles = {r["rolname"] for r in snap.db_roles.collect()} | {"pgr_atr", "all_api_users"}
        edges = set()
        _run_script([text for _, text in lines], roles, edges)
        entitled = {
            (r["service_user_role"], r["assumable_username"]) for r in batch.desired.authorized_users(snap).collect()
        }
        assert {u for u, _ in entitled} <= roles
        reasons = {r["reason"] for r in spark.read.parquet(f"{out}/skipped").select("reason").distinct().collect()}
        assert reasons <= {"invalid_name"}


def test_half_set_up_service_is_completed(spark):
    out = tempfile.mkdtemp(prefix="grantflow-rollout-")
    script = rollouts.write_access_rollout(fixture.snapshot(spark), out).orderBy("line").collect()
    # half-api has its user role, but neither the other role nor any grant of its own
    assert [r["statement"] for r in script[:4]] == [
        'CREATE ROLE "half_api_gateway_assumable_role" NOINHERIT NOLOGIN',
        'GRANT "all_gateway_users" TO "half_api_gateway_users"',
        'GRANT "half_api_gateway_assumable_role" TO "pgr_atr"',
        'CREATE ROLE "device" NOLOGIN',
    ]
    assert 'GRANT "half_api_gateway_users" TO "p_dan"' in {r["statement"] for r in script}


def test_undo_restores_the_catalog(spark):
    snap = fixture.snapshot(spark)
    applied = sync.apply_change_set(snap).checkpointed()
    undone = sync.apply_change_set(
        sync.catalog_snapshot(snap, applied), sync.undo_changes(snap, applied).drop("admin_option").checkpoint()
    )
    assert {r[0] for r in undone.roles.collect()} == {name for _, name in fixture.ROLES}
    names = dict(fixture.ROLES)
    assert {tuple(r) for r in undone.edges.collect()} == {(names[r], names[m]) for r, m in fixture.MEMBERS}


def test_onboarding_lets_departments_in(spark):
    snap = fixture.snapshot(
        spark,
        authentication_rules=[(4, "/new/v1", "old", "p_ann")],
        service_endpoints=[(7, "new v1", "current-services", 4, "/new/v1")],
        properties=[],
        collection_members=[(1, "dep", "department", None, "kim"), (1, "dep", "department", None, "x" * 70), (2, "team", "team", None, "lee")],
    )
    for _ in range(2):  # a repeated run gives the same outputs
        out = tempfile.mkdtemp(prefix="grantflow-onboarding-")
        users = rollouts.write_onboarding(snap, 4, "department", '{"prefix":"p_"}', out)
        assert sorted((r["assumable_username"], r["status"]) for r in users.collect()) == [
            ("p_ann", "existing_role"), ("p_kim", "new_role"), ("p_" + "x" * 70, "invalid_name")]
        assert spark.read.parquet(f"{out}/provisioning").count() == 5
        assert spark.read.parquet(f"{out}/user_changes").count() == 5
    assert rollouts.write_onboarding(snap, None, "department", "{}", out).count() == 0
