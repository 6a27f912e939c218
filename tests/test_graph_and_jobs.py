"""Graph closure, approximate reports, write-side jobs and laws of the change set."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import deque

import pytest
from pyspark.sql import functions as F
from grantflow.operators import desired, drift, reports, requests, sync
from grantflow.operators.graph import edges_between_cycles, shortest_paths
from grantflow.plans import runs
from grantflow.sources.tables import SchemaMismatchError, Snapshot, load_snapshot, read_table_checked
from tests import fixture
from tests.compare import duckdb_rows


def bfs_closure(edges: set[tuple]) -> dict[tuple, int]:
    """Shortest chain length for every pair joined by one or more edges (plain BFS)."""
    out: dict[str, list] = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    result = {}
    for start in out:
        seen = {}
        queue = deque((b, 1) for b in out[start])
        while queue:
            node, depth = queue.popleft()
            if node in seen:
                continue
            seen[node] = depth
            for nxt in out.get(node, []):
                if nxt not in seen:
                    queue.append((nxt, depth + 1))
        for node, depth in seen.items():
            result[(start, node)] = depth
    return result


def test_shortest_paths_on_a_cyclic_graph(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("e", None), (None, "a"), ("a", "b")],
        "src string, dst string",
    )
    got = {(r["src"], r["dst"]): r["depth"] for r in shortest_paths(edges).collect()}
    expected = bfs_closure({("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d")})
    assert got == expected
    assert got[("a", "a")] == 3 and got[("d", "d")] == 1 and ("b", "b") in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_role_membership_closure_matches_bfs(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    _, edge_rows = duckdb_rows(base, """
        SELECT DISTINCT r.rolname, m.rolname FROM role_members p
        JOIN db_roles r ON p.roleid = r.oid JOIN db_roles m ON p.member = m.oid""")
    got = {(r[0], r[1]): r[2] for r in reports.role_membership_closure(load_snapshot(spark, base)).collect()}
    assert got == bfs_closure(set(edge_rows))


def test_approx_distinct_callers_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    _, exact = duckdb_rows(base, """
        SELECT audience, count(DISTINCT username) FROM api_requests
        WHERE audience IS NOT NULL GROUP BY audience""")
    got = {r[0]: r[1] for r in requests.approx_distinct_callers(load_snapshot(spark, base)).collect()}
    assert set(got) == {a for a, _ in exact}
    for audience, n in exact:
        assert abs(got[audience] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_callers_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    _, counts = duckdb_rows(base, """
        SELECT username, count(DISTINCT request_id) FROM api_requests
        WHERE username IS NOT NULL GROUP BY username""")
    _, total = duckdb_rows(base, "SELECT count(DISTINCT request_id) FROM api_requests WHERE username IS NOT NULL")
    n = total[0][0]
    exact = dict(counts)
    got = {r[0]: r[1] for r in requests.approx_top_callers(load_snapshot(spark, base)).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_pattern_dialect_check_rows(spark):
    snap = fixture.snapshot(spark, name_patterns=[("^p_",), ("^p_",), ("[[:alpha:]",), (r"\mx",)])
    got = {r["r"]: (r["usable"], r["reason"]) for r in reports.pattern_dialect_check(snap).collect()}
    assert got == {"^p_": (True, None), "[[:alpha:]": (False, "malformed"), r"\mx": (False, "word_boundary")}


def test_posix_dollar_and_dot_keep_their_meaning(spark):
    # made-up role names: one with a trailing newline, one with an inner newline
    snap = fixture.snapshot(spark, name_patterns=[("_imp$",), ("^a.b$",)],
                            db_roles=[(1, "x_imp\n"), (2, "x_imp"), (3, "a\nb")])
    assert {r["rolname"] for r in drift.mapped_roles(snap).collect()} == {"x_imp", "a\nb"}


def test_invalid_usernames(spark):
    long_name = "é" * 32  # 64 bytes in UTF-8
    snap = fixture.snapshot(
        spark,
        authentication_rules=[
            (1, "/shop/v1", "a", None), (2, "/half/v1", "b", None), (1, "/shop/v1", "c", ""),
            (1, "/shop/v1", "d", long_name), (1, "/shop/v1", "e", " lead"), (1, "/shop/v1", "f", "Upper"),
            (1, "/shop/v1", "g", "fine_name"), (9, "/gone/v1", "h", "Unknown"),
        ],
        impersonation_rules=[], device_rules=[],
    )
    got = {r["assumable_username"]: (r["problem"], r["services"]) for r in reports.invalid_usernames(snap).collect()}
    assert got == {None: ("null", 2), "": ("empty", 1), long_name: ("too_long", 1),
                   " lead": ("outer_space", 1), "Upper": ("upper_case", 1)}


def _copy_tables(data_root: str, folder: str) -> str:
    dest = tempfile.mkdtemp(prefix="grantflow-copy-")
    src = os.path.join(data_root, folder)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.makedirs(os.path.join(dest, name))
            shutil.copy(os.path.join(src, name), os.path.join(dest, name, "part-0.parquet"))
    return dest


def test_snapshot_ingest_counts_and_schema_check(spark, data_root):
    base = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="grantflow-ingest-")
    report = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in runs.ingest_snapshot(spark, base, out).collect()}
    _, services = duckdb_rows(base, "SELECT count(*) FROM services")
    assert report["services"] == (services[0][0], services[0][0])
    assert all(a == b for a, b in report.values()) and len(report) == 10
    bad = _copy_tables(data_root, "sf0.001")
    bad_services = os.path.join(bad, "services_bad")
    spark.createDataFrame([("1", "x", "y")], "service_id string, service_name string, service_type string") \
        .write.parquet(bad_services)
    with pytest.raises(SchemaMismatchError):
        read_table_checked(spark, bad_services, "services")
    wide = os.path.join(bad, "services_wide")
    spark.createDataFrame([(1, "x", "y", 2)], "service_id long, service_name string, service_type string, more int") \
        .write.parquet(wide)
    with pytest.raises(SchemaMismatchError, match="undeclared column more"):
        read_table_checked(spark, wide, "services")


def test_reconcile_run_is_repeatable(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="grantflow-reconcile-")
    first = sorted(tuple(r) for r in runs.write_reconciliation(load_snapshot(spark, base), out).collect())
    second = sorted(tuple(r) for r in runs.write_reconciliation(load_snapshot(spark, base), out).collect())
    assert first == second and [r[0] for r in first] == [1, 2, 3, 4, 5, 6]
    changes = spark.read.parquet(f"{out}/changes")
    assert sum(r[2] for r in first) == changes.count()
    assert spark.read.parquet(f"{out}/statements").count() == changes.count()
    skipped = spark.read.parquet(f"{out}/skipped").count()
    assert spark.read.parquet(f"{out}/audit_log").count() == changes.count() + skipped


def test_provisioning_run_and_published_views(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="grantflow-provision-")
    statuses = {r["status"]: r["requests"] for r in runs.write_provisioning(load_snapshot(spark, base), out).collect()}
    ok = statuses.get("ok", 0)
    assert spark.read.parquet(f"{out}/changes").count() == 5 * ok
    sizes = {r["view_name"]: r["rows"] for r in runs.publish_drift_views(load_snapshot(spark, base)).collect()}
    assert sizes["missing_users"] == spark.sql("SELECT count(*) FROM missing_users").first()[0]
    assert set(sizes) == set(runs.DRIFT_VIEWS)


def test_change_set_laws(spark, data_root):
    snap = load_snapshot(spark, os.path.join(data_root, "sf0.01"))
    changes = sync.sync_change_set(snap)
    grants = changes.where("action = 'GRANT'").select("target", "grantee")
    revokes = changes.where("action = 'REVOKE'").select("target", "grantee")
    names = desired.service_role_names(snap)
    service_roles = {r[0] for r in names.select("service_user_role").collect()} | {
        r[0] for r in names.select("service_assumable_role").collect()
    }
    # a pair is both granted and revoked only when a username is itself a service role
    for target, grantee in grants.intersect(revokes).collect():
        assert target in service_roles and grantee in service_roles
    dropped = changes.where("action = 'DROP_ROLE'").select(F.col("target").alias("assumable_username"))
    entitled = desired.authorized_users(snap).select("assumable_username")
    assert dropped.join(entitled, "assumable_username").count() == 0


def test_repeated_rows_and_order_do_not_change_the_change_set(spark, data_root):
    snap = load_snapshot(spark, os.path.join(data_root, "odd"))
    doubled = Snapshot(
        spark,
        lambda name: snap.table(name).unionByName(snap.table(name)).orderBy(F.rand(7))
        if name in ("authentication_rules", "impersonation_rules", "device_rules", "name_patterns")
        else snap.table(name),
        snap.settings,
    )
    a = sorted(tuple(r) for r in sync.sync_change_set(snap).collect())
    b = sorted(tuple(r) for r in sync.sync_change_set(doubled).collect())
    assert a == b


def test_long_chain_and_cycle_search(spark):
    chain = [(i, i + 1) for i in range(25)]
    edges = spark.createDataFrame(chain + [(100, 101), (101, 102), (102, 100), (102, 0)], "src long, dst long")
    paths = {(r["src"], r["dst"]): r["depth"] for r in shortest_paths(edges).collect()}
    assert paths[0, 25] == 25 and paths[100, 100] == 3 and (25, 0) not in paths
    assert sum(1 for a, b in paths if a < 100) == 25 * 26 // 2
    assert {tuple(r) for r in edges_between_cycles(edges).collect()} == {(100, 101), (101, 102), (102, 100)}
