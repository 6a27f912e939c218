"""Plan checks: the NOT IN rewrites never become nested-loop joins, and no row-at-a-time
or vectorized Python function runs over the data tables."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from grantflow.plans import batch


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


NOT_IN_QUERIES = [
    "excess_assumable_grants",
    "excess_user_grants",
    "unauthorized_users",
    "missing_users",
    "stale_service_grants",
    "revoke_blockers",
]


@pytest.mark.parametrize("name", NOT_IN_QUERIES)
def test_no_nested_loop_join(spark, data_root, name):
    plan = plan_text(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


PYTHON_FREE_QUERIES = NOT_IN_QUERIES + [
    "authorized_users",
    "membership_edges",
    "sync_skipped",
    "sync_create_roles",
    "sync_grants",
    "sync_revokes",
    "audit_requests",
    "top_callers_per_audience",
    "late_change_report",
    "expand_collections",
    "rule_properties",
    "validate_config",
    "provision_checks",
]


@pytest.mark.parametrize("name", PYTHON_FREE_QUERIES)
def test_no_python_function_in_plan(spark, data_root, name):
    plan = plan_text(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} runs {node}"


def test_pattern_check_is_the_only_python_step_of_drops(spark, data_root):
    """Dropping orphaned roles checks the (small) pattern table in Python; the role
    catalog itself is matched by the JVM's regex engine."""
    plan = plan_text(batch.sync_drop_roles(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
