"""Access reviews and retirements against SQL, and what the jobs write."""

from __future__ import annotations

import os
import re

import pytest

from grantflow.operators import reviews, sync
from grantflow.plans import batch, retirements
from grantflow.sources.store import read_published
from grantflow.sources.tables import load_snapshot
from tests import fixture
from tests.compare import plan_text


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_migration_leaves_the_sync_as_it_was_and_moves_once(spark, data_root, tmp_path):
    snap = load_snapshot(spark, os.path.join(data_root, "odd"))

    def migrated(snap, out):
        retirements.write_version_migration(snap, out)
        return snap.replace(**{n: read_published(spark, f"{out}/rules", n) for n in retirements.RULE_TABLES})

    once = migrated(snap, str(tmp_path / "once"))
    twice = migrated(once, str(tmp_path / "twice"))
    moved = [n for n in retirements.RULE_TABLES if rows(snap.table(n)) != rows(once.table(n))]
    assert moved and all(rows(once.table(n)) == rows(twice.table(n)) for n in retirements.RULE_TABLES)
    assert rows(sync.sync_change_set(once)) == rows(sync.sync_change_set(snap))


def test_peers_in_several_teams_count_once(spark):
    # Invented teams: ann and bob share two, cy is in both of them, dee is alone.
    team = [(t, None, "team", None, login) for t, login in
            ((1, "ann"), (2, "ann"), (1, "bob"), (2, "bob"), (2, "bob"), (1, "cy"), (2, "cy"), (3, "dee"), (1, "eve"))]
    access = [(7, "/v1", "ann", "x"), (7, "/v2", "ann", "x"), (7, "/v1", "cy", "y"), (7, "/v1", "dee", "z"), (8, "/v1", "zoe", "q")]
    snap = fixture.snapshot(spark, collection_members=team, authentication_rules=access)
    assert rows(reviews.peer_access_review(snap)) == [(7, "ann", 3, 1), (7, "cy", 3, 1), (7, "dee", 0, 0), (8, "zoe", 0, 0)]


def test_department_usage_of_a_caller_in_every_department(spark):
    # Invented log: "all" stands for every account, p_ann only for ann; request 1 was delivered twice.
    members = [(d, None, "department", None, login) for d, login in ((1, "ann"), (2, "ann"), (2, "bob"), (3, "cy"))]
    access = [(7, "/v1", login, "all") for login in ("ann", "bob", "cy")] + [(7, "/v1", "ann", "p_ann")]
    calls = [(1, "all", "/v1"), (1, "all", "/v1"), (2, "all", "/v1"), (3, "p_ann", "/v1"), (4, None, "/v1"), (5, "eve", None)]
    log = [(i, None, name, audience, "GET", "/") for i, name, audience in calls]
    usage = reviews.department_usage(fixture.snapshot(spark, collection_members=members, authentication_rules=access, api_requests=log))
    assert rows(usage) == [(1, "/v1", 3, 2), (2, "/v1", 3, 2), (3, "/v1", 2, 1), (None, "/v1", 1, 0), (None, None, 1, 1)]
    # No task groups callers by department: one caller would fill it with all departments.
    assert not re.search(r"keys=\[account_collection_id[^\]]*username", plan_text(usage))
