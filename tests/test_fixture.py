"""Exact results on the hand-built snapshot and its variants."""

from __future__ import annotations

from collections import Counter

from grantflow.operators import desired, drift, provision, sync
from tests import fixture

SHOP_U = "shop_api_gateway_users"
SHOP_A = "shop_api_gateway_assumable_role"
HALF_U = "half_api_gateway_users"


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_authorized_users(spark):
    au = desired.authorized_users(fixture.snapshot(spark))
    assert rows(au, "service_id", "assumable_username", "mapped_user") == Counter({
        (1, "p_ann", True): 1, (1, "p_bob", True): 2, (1, "cat", False): 1,
        (1, "fay_imp", True): 1, (1, "device", True): 1, (2, "p_dan", True): 1,
    })
    shop = [r for r in au.collect() if r["service_id"] == 1][0]
    assert (shop["service_user_role"], shop["service_assumable_role"]) == (SHOP_U, SHOP_A)


def test_missing_users(spark):
    got = rows(
        drift.missing_users(fixture.snapshot(spark)),
        "assumable_username", "needs_role", "needs_assumable_role", "needs_service_user_role",
        "service_user_role_exists", "service_assumable_role_exists",
    )
    assert got == Counter({
        ("p_bob", True, True, True, True, True): 2,
        ("cat", False, True, False, True, True): 1,
        ("fay_imp", False, False, True, True, True): 1,
        ("device", True, True, True, True, True): 1,
        ("p_dan", True, True, True, True, False): 1,
    })


def test_unauthorized_and_unused(spark):
    snap = fixture.snapshot(spark)
    assert rows(drift.unauthorized_users(snap), "assumable_username", "service_user_role",
                "service_assumable_role") == Counter({
        ("p_eve", None, SHOP_A): 1, ("p_eve", SHOP_U, None): 1, ("gus", HALF_U, None): 1,
    })
    assert rows(drift.unused_mapped_users(snap), "rolname") == Counter({("p_eve",): 1, ("p_old_imp",): 1})


def test_change_set_apply_and_second_sync(spark):
    snap = fixture.snapshot(spark)
    changes = sync.sync_change_set(snap)
    by_step = Counter(r["step"] for r in changes.collect())
    assert by_step == Counter({1: 2, 2: 3, 3: 3, 4: 1, 5: 2, 6: 2})
    assert rows(changes.where("step = 1"), "target") == Counter({("p_bob",): 1, ("device",): 1})
    assert rows(changes.where("step = 5"), "target", "grantee") == Counter({(SHOP_U, "p_eve"): 1, (HALF_U, "gus"): 1})
    skipped = sync.sync_skipped(snap)
    assert rows(skipped, "assumable_username", "reason") == Counter({("p_dan", "unprovisioned"): 1})
    applied = sync.apply_change_set(snap, changes)
    assert applied.roles.count() == 14
    assert applied.edges.count() == 13
    assert sync.sync_convergence_check(snap, applied).count() == 0


def test_render_and_audit(spark):
    snap = fixture.snapshot(spark)
    statements = {r["statement"] for r in sync.render_statements(sync.sync_change_set(snap)).collect()}
    assert 'CREATE ROLE "p_bob" NOLOGIN' in statements
    assert f'GRANT "{SHOP_U}" TO "fay_imp"' in statements
    assert f'REVOKE "p_eve" FROM "{SHOP_A}"' in statements
    assert 'DROP ROLE "p_old_imp"' in statements
    log = {r["message"] for r in sync.sync_audit_log(snap).collect()}
    assert f"Granting {SHOP_U} to fay_imp " in log
    assert "Dropping user p_eve" in log
    skip = [m for m in log if m.startswith("Skipping ")]
    assert skip == [
        'Skipping {"service_id":2,"service_name":"half-api","service_endpoint_uri":"/half/v1",'
        '"assumable_username":"p_dan","service_user_role":"half_api_gateway_users",'
        '"service_assumable_role":"half_api_gateway_assumable_role","mapped_user":true,'
        '"needs_role":true,"needs_assumable_role":true,"needs_service_user_role":true,'
        '"service_user_role_exists":true,"service_assumable_role_exists":false}'
    ]


def test_quoting_keeps_odd_names(spark):
    changes = spark.createDataFrame(
        [(1, "CREATE_ROLE", 'we"ird Ñame', None), (2, "GRANT", "a", "B c")],
        "step int, action string, target string, grantee string",
    )
    got = {r["statement"] for r in sync.render_statements(changes).collect()}
    assert got == {'CREATE ROLE "we""ird Ñame" NOLOGIN', 'GRANT "a" TO "B c"'}


def test_null_username_hides_excess_and_blocks_drops(spark):
    snap = fixture.snapshot(spark, authentication_rules=fixture.LOGIN_RULES + [(1, "/shop/v1", "x", None)])
    assert rows(drift.unauthorized_users(snap), "assumable_username") == Counter({("gus",): 1})
    assert drift.unused_mapped_users(snap).count() == 0
    assert drift.missing_users(snap).count() == 7
    reasons = rows(sync.sync_skipped(snap), "assumable_username", "reason")
    assert reasons[(None, "invalid_name")] == 1


def test_no_entitlements_drops_every_mapped_role(spark):
    snap = fixture.snapshot(spark, authentication_rules=[], impersonation_rules=[], device_rules=[])
    assert drift.missing_users(snap).count() == 0
    assert drift.unauthorized_users(snap).count() == 0
    assert rows(drift.unused_mapped_users(snap), "rolname") == Counter(
        {("p_ann",): 1, ("fay_imp",): 1, ("p_eve",): 1, ("p_old_imp",): 1}
    )


def test_null_service_name_gives_bare_suffixes(spark):
    snap = fixture.snapshot(spark, services=[(1, None, "network")])
    r = desired.service_role_names(snap).collect()[0]
    assert (r["service_user_role"], r["service_assumable_role"]) == (
        "_gateway_users", "_gateway_assumable_role")


def test_posix_bracket_class(spark):
    snap = fixture.snapshot(spark, name_patterns=[("[[:digit:]]",)], db_roles=[(1, "u7"), (2, "dog")])
    assert rows(drift.mapped_roles(snap), "rolname") == Counter({("u7",): 1})


def test_unusable_pattern_fails_the_job(spark):
    import pytest

    snap = fixture.snapshot(spark, name_patterns=[("\\bp_",)])
    with pytest.raises(Exception, match="POSIX"):
        drift.mapped_roles(snap).collect()


def test_provision_statuses_and_changes(spark):
    snap = fixture.snapshot(spark)
    requests = spark.createDataFrame(
        [(1, "shop_v1"), (2, "half_v1"), (4, "new_api_v1"), (5, "new_api_v1b"), (9, "gone_v1")],
        "service_id bigint, schema_name string",
    )
    checks = provision.provision_checks(snap, requests)
    assert rows(checks, "service_id", "status") == Counter({
        (1, "roles_exist"): 1, (2, "roles_exist"): 1, (4, "ok"): 1, (5, "name_collision"): 1,
        (9, "unknown_service"): 1,
    })
    changes = provision.provision_changes(snap, checks)
    assert rows(changes, "step", "action", "target", "grantee") == Counter({
        (1, "CREATE_ROLE", "new_api_gateway_users", None): 1,
        (2, "CREATE_ROLE_NOINHERIT", "new_api_gateway_assumable_role", None): 1,
        (3, "GRANT", "all_gateway_users", "new_api_gateway_users"): 1,
        (4, "GRANT_USAGE", "new_api_v1", "new_api_gateway_users"): 1,
        (5, "GRANT", "new_api_gateway_assumable_role", "pgr_atr"): 1,
    })


def _properties(spark, docs):
    return fixture.frame(
        spark, "properties",
        [(i, "Defaults", "gateway_sync", None, None, None, d) for i, d in enumerate(docs, start=1)],
    )


def test_validate_config(spark):
    docs = [
        '{"default_authenticator": "a"}',
        '{"method":"password","default_authenticator":"gateway"}',
        '{"method":null}',
        '{"method":"password","default_authenticator":7}',
        '{"method":"password","default_all_users_role":null}',
        "[1]",
        "{broken",
        None,
        '{"method":"x","extra":{"nested":true}}',
    ]
    snap = fixture.snapshot(spark).replace(properties=_properties(spark, docs))
    got = {r["doc_id"]: (r["valid"], r["reason"]) for r in provision.validate_config(snap).collect()}
    assert got == {
        1: (False, "missing_required"), 2: (True, None), 3: (True, None), 4: (False, "wrong_type"),
        5: (False, "wrong_type"), 6: (False, "not_an_object"), 7: (False, "not_an_object"),
        8: (False, "not_an_object"), 9: (True, None),
    }


def test_config_defaults_fallbacks(spark):
    base = fixture.snapshot(spark)
    none = provision.config_defaults(base).collect()
    assert [tuple(r) for r in none] == [("pgr_atr", "all_gateway_users")]
    snap = base.replace(properties=_properties(spark, ['{"default_authenticator":"gw","default_authenticator":"gw2"}']))
    assert [tuple(r) for r in provision.config_defaults(snap).collect()] == [("gw2", "all_gateway_users")]
    snap = base.replace(properties=_properties(spark, ['{"default_all_users_role":7,"default_authenticator":null}']))
    assert [tuple(r) for r in provision.config_defaults(snap).collect()] == [("pgr_atr", "7")]
