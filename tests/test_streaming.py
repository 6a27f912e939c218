"""Streaming jobs against batch computations of the same result.

The feed and the request log are split into several files, written in a shuffled
order, so that the stream sees them in several micro-batches and out of arrival order.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from grantflow.operators import requests as batch_requests
from grantflow.operators import sync
from grantflow.session import stream_run_dir
from grantflow.sources.tables import load_snapshot, table_schema
from grantflow.streaming import reconcile
from grantflow.streaming import requests as stream_requests
from grantflow.streaming.sources import read_table_stream
from tests import fixture
from tests.compare import plan_text


def _split_copy(spark, src_base: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files, written in reverse order of their ids."""
    dest = tempfile.mkdtemp(prefix="grantflow-feed-")
    df = spark.read.schema(table_schema(name)).parquet(os.path.join(src_base, f"{name}.parquet"))
    key = df.columns[0]
    bucketed = df.withColumn("_p", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in reversed(range(parts)):
        bucketed.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(
            os.path.join(dest, f"{name}.parquet")
        )
    return dest


def _stored_split_copy(src_base: str, name: str, parts: int) -> str:
    """Copy a log into ``parts`` files that keep its stored order, late rows included."""
    dest = tempfile.mkdtemp(prefix="grantflow-log-")
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    os.makedirs(os.path.join(dest, f"{name}.parquet"))
    for p in range(parts):
        pq.write_table(table.slice(p * size, size), os.path.join(dest, f"{name}.parquet", f"part-{p}.parquet"))
    return dest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_stream_fold_equals_batch_fold_and_replay(spark, data_root):
    base = os.path.join(data_root, "odd")
    snap = load_snapshot(spark, base)
    feed_base = _split_copy(spark, base, "entitlement_changes", 4)
    run = reconcile.ReconcileStreamRun(tempfile.mkdtemp(prefix="grantflow-run-"))
    snap_feed = load_snapshot(spark, feed_base)
    # one file per micro-batch: four batches in an order unrelated to ts or change_id
    reconcile.run_reconcile_stream(snap, feed_base, run, max_files_per_trigger=1)
    streamed = reconcile.final_rules(snap, run)
    expected = reconcile.fold_feed(snap.authentication_rules, snap_feed.entitlement_changes)
    assert _rows(streamed) == _rows(expected)
    # applied in batch order, the change sets end where one sync of the final rules would
    changes = reconcile.batch_change_sets(spark, run).collect()
    batches = sorted({c["batch_id"] for c in changes})
    assert len(batches) >= 2
    roles = {r[0] for r in snap.db_roles.select("rolname").collect()}
    for batch in batches:
        for change in sorted((c for c in changes if c["batch_id"] == batch), key=lambda c: c["step"]):
            if change["action"] == "CREATE_ROLE":
                assert change["target"] not in roles
                roles.add(change["target"])
            elif change["action"] == "DROP_ROLE":
                roles.remove(change["target"])
    after = reconcile.catalog_after(snap, reconcile.batch_change_sets(spark, run))
    assert {r[0] for r in after.roles.collect()} == roles
    left = sync.sync_change_set(sync.catalog_snapshot(snap.replace(authentication_rules=expected), after.checkpointed()))
    assert left.count() == 0
    # replaying the last batch rewrites the same rules and change set
    last = max(batches)
    before = _rows(reconcile.final_rules(snap, run))
    # the replayed rows are checkpointed first: the batch overwrites the folder they come from
    state = spark.read.parquet(f"{run.rule_updates}/batch_id={last}").checkpoint()
    reconcile.process_batch(snap, run, state, last)
    assert _rows(reconcile.final_rules(snap, run)) == before
    assert sorted(map(str, reconcile.batch_change_sets(spark, run).collect())) == sorted(map(str, changes))
    # a restart from the checkpoint finds nothing new and changes nothing
    reconcile.run_reconcile_stream(snap, feed_base, run, max_files_per_trigger=1)
    assert _rows(reconcile.final_rules(snap, run)) == before


def test_each_batch_equals_a_full_sync(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "odd")
    snap = load_snapshot(spark, base)
    run = reconcile.ReconcileStreamRun(tempfile.mkdtemp(prefix="grantflow-run-"))
    synced, full = [], reconcile.full_change_set

    def counted(snap, run, batch_id):
        synced.append(batch_id)
        return full(snap, run, batch_id)

    monkeypatch.setattr(reconcile, "full_change_set", counted)
    feed = _split_copy(spark, base, "entitlement_changes", 4)
    reconcile.run_reconcile_stream(snap, feed, run, max_files_per_trigger=1)
    assert synced == [0, 1]  # later batches look at the users that they touch
    for batch_id in (2, 3):
        changes = spark.read.parquet(f"{run.change_sets}/batch_id={batch_id}")
        assert _rows(changes) == _rows(full(snap, run, batch_id)[1]) and changes.count()


# Invented rules: service b loses its last user and gets its first unnamed one, cy becomes the
# first user of service c, and a user carries the name of a service's own role.
TURNS = [
    [("add", 1, "ann", "ann")],
    [("add", 1, "bob", "bob"), ("add", 2, "ann", "p_ann")],
    [("remove", 2, "ann", "p_ann")],
    [("add", 3, "cy", "cy"), ("remove", 1, "bob", "bob")],
    [("add", 2, "x", None), ("add", 2, "dee", "p_dee")],
    [("remove", 2, "x", None)],
    [("add", 1, "c", "c_gateway_users")],
    [("add", 3, "eve", "eve"), ("remove", 1, "c", "c_gateway_users")],
    [("remove", 3, "eve", "eve"), ("remove", 2, "dee", "p_dee")],
]


def test_turns_of_a_service_reach_all_its_users(spark):
    names = [f"{s}_gateway_{r}" for s in "abc" for r in ("users", "assumable_role")] + ["p_old", "ann", "zoe"]
    oid = {name: i for i, name in enumerate(names, 1)}
    snap = fixture.snapshot(
        spark,
        services=[(1, "a", None), (2, "b", None), (3, "c", None)],
        db_roles=[(i, name) for name, i in oid.items()],
        role_members=[(oid[r], oid[m], 1, False) for r, m in (
            ("c_gateway_users", "zoe"), ("zoe", "c_gateway_assumable_role"), ("b_gateway_users", "zoe"), ("a_gateway_users", "zoe"),
        )],
        name_patterns=[("^p_",)],
        impersonation_rules=[],
        device_rules=[],
    )
    run = reconcile.ReconcileStreamRun(tempfile.mkdtemp(prefix="grantflow-run-"))
    found = []
    schema = "op string, service_id bigint, login string, translated_login string"
    for batch_id, turns in enumerate(TURNS):
        updates = spark.createDataFrame(turns, schema).select(
            "service_id", F.lit("/v1").alias("service_endpoint_uri"), "login", "translated_login",
            F.timestamp_seconds(F.lit(batch_id)).alias("ts"), F.lit(batch_id).cast("bigint").alias("change_id"), "op",
        )
        reconcile.process_batch(snap, run, updates, batch_id)
        changes = spark.read.parquet(f"{run.change_sets}/batch_id={batch_id}")
        found.append(_rows(changes))
        assert found[-1] == _rows(reconcile.full_change_set(snap, run, batch_id)[1]), batch_id
    # cy opens service c, where zoe has grants that nobody gave a rule for
    assert (5, "REVOKE", "c_gateway_users", "zoe") in found[3] and (4, "REVOKE", "zoe", "c_gateway_assumable_role") in found[3]


def test_changed_rules_start_streams_anew(spark, data_root, tmp_path):
    for name in os.listdir(os.path.join(data_root, "sf0.001")):
        os.symlink(os.path.join(data_root, "sf0.001", name), tmp_path / name)
    before = stream_requests.streaming_request_audit(spark, str(tmp_path)).where("verdict = 'allowed'").count()
    sets = reconcile.stream_batch_change_sets(spark, str(tmp_path)).where("action = 'GRANT'").count()
    for name in ("authentication_rules", "impersonation_rules", "device_rules"):
        (tmp_path / f"{name}.parquet").unlink()
        spark.createDataFrame([], table_schema(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert before and stream_requests.streaming_request_audit(spark, str(tmp_path)).where("verdict = 'allowed'").count() == 0
    left = reconcile.stream_batch_change_sets(spark, str(tmp_path)).where("action = 'GRANT'").count()
    assert 0 < left < sets  # only the feed's own rules grant now


def test_late_older_add_never_restores_a_removal(spark):
    rule = (1, "/a/v1", "ann", "p_ann")
    base_rules = spark.createDataFrame([rule], table_schema("authentication_rules"))
    feed = spark.createDataFrame(
        [
            (2, "2026-06-02 00:00:00", "remove", *rule),
            (3, "2026-06-01 00:00:00", "add", *rule),  # arrives later, but is older
            (2, "2026-06-02 00:00:00", "remove", *rule),  # redelivered copy
            (4, "2026-06-03 00:00:00", None, *rule),  # no op: ignored
        ],
        "change_id bigint, ts string, op string, service_id bigint, service_endpoint_uri string, "
        "login string, translated_login string",
    ).withColumn("ts", F.col("ts").cast("timestamp"))
    assert reconcile.fold_feed(base_rules, feed).count() == 0


def test_fold_moves_each_rule_once(spark):
    # Invented rules: a is removed, b untouched, c added, and a rule of NULLs is stored twice.
    stored = [(1, "/v1", "a", "a"), (1, "/v1", "b", "b"), (None, None, None, None), (None, None, None, None)]
    changes = [(1, "/v1", "a", "a", None, 1, "remove", 0), (1, "/v1", "c", "c", None, 2, "add", 0)]
    state = spark.createDataFrame(changes, reconcile.STATE_SCHEMA)
    rules = reconcile.rules_after(fixture.frame(spark, "authentication_rules", stored), state)
    assert plan_text(rules).count("Exchange") == 1
    assert _rows(rules) == [(1, "/v1", "b", "b"), (1, "/v1", "c", "c"), (None, None, None, None)]


def test_request_streams_equal_batch_counts(spark, data_root):
    base = os.path.join(data_root, "odd")
    snap = load_snapshot(spark, base)
    log_base = _stored_split_copy(base, "api_requests", 3)
    out = tempfile.mkdtemp(prefix="grantflow-req-")
    audit = stream_requests.run_request_audit_stream(snap, log_base, out, max_files_per_trigger=1)
    expected = (
        batch_requests.audit_requests(snap)
        .join(snap.api_requests.dropDuplicates(["request_id"]).select("request_id", "audience"), "request_id")
        .groupBy("audience", "verdict")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert _rows(audit) == _rows(expected.select("audience", "verdict", "requests"))
    assert audit.agg(F.sum("requests")).first()[0] == snap.api_requests.select("request_id").distinct().count()
    again = stream_requests.run_request_audit_stream(snap, log_base, out, max_files_per_trigger=1)
    assert _rows(again) == _rows(audit)  # a restart finds nothing new
    volume = stream_requests.run_request_volume_stream(snap, log_base, out, max_files_per_trigger=1)
    expected_volume = (
        snap.api_requests.dropDuplicates(["request_id"])
        .where(F.col("ts").isNotNull())
        .groupBy("audience", F.date_trunc("hour", "ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert _rows(volume) == _rows(expected_volume)


def test_replaced_log_is_read_anew(spark, tmp_path):
    stored = tmp_path / "api_requests.parquet"
    for n in (2, 5):
        pq.write_table(pa.table({"n": list(range(n))}), stored)
        out = stream_run_dir(spark, "replaced-log", str(tmp_path), "api_requests")
        assert out == stream_run_dir(spark, "replaced-log", str(tmp_path), "api_requests")
        query = (
            read_table_stream(spark, str(tmp_path), "api_requests").writeStream.format("parquet")
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/rows")
        )
        query.awaitTermination()
        assert spark.read.parquet(f"{out}/rows").count() == n
