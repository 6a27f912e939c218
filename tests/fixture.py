"""A small hand-built snapshot whose expected results are worked out by hand.

Service 1 (shop-api) has both roles and several entitlements, service 2 (half-api) lacks
its assumable role, service 3 (empty-api) has roles but no entitlements, services 4 and
5 ('new-api', 'new_api') share role names, and a rule names an unknown service 9.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantflow.settings import Settings
from grantflow.sources.tables import Snapshot, table_schema

SETTINGS = Settings(
    user_role_suffix="_gateway_users",
    assumable_role_suffix="_gateway_assumable_role",
    settings_name="gateway_sync",
    default_all_users_role="all_gateway_users",
)

SERVICES = [(1, "shop-api", "network"), (2, "half-api", "network"), (3, "empty-api", "network"),
            (4, "new-api", "network"), (5, "new_api", "batch")]
LOGIN_RULES = [(1, "/shop/v1", "ann", "p_ann"), (1, "/shop/v1", "ann", "p_ann"),
               (1, "/shop/v1", "bob", "p_bob"), (1, "/shop/v2", "bob", "p_bob"),
               (1, "/shop/v1", "cat", "cat"), (2, "/half/v1", "dan", "p_dan"), (9, "/gone/v1", "eve", "p_eve")]
IMPERSONATION_RULES = [(1, "/shop/v1", "ann", "p_ann"), (1, "/shop/v1", "fay", "fay_imp")]
DEVICE_RULES = [(1, "/shop/v1", "device"), (1, "/shop/v1", "device")]
PATTERNS = [("^p_",), ("_imp$",)]
ROLES = [(1, "pgr_atr"), (2, "all_gateway_users"),
         (10, "shop_api_gateway_users"), (11, "shop_api_gateway_assumable_role"),
         (20, "half_api_gateway_users"),
         (30, "empty_api_gateway_users"), (31, "empty_api_gateway_assumable_role"),
         (100, "p_ann"), (101, "cat"), (102, "fay_imp"), (103, "p_eve"), (104, "gus"),
         (105, "p_old_imp"), (106, "hal")]
MEMBERS = [(2, 10), (11, 1), (10, 100), (100, 11), (10, 101), (102, 11),
           (10, 103), (103, 11), (20, 104), (30, 105), (30, 106)]


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, table_schema(table))


def snapshot(spark: SparkSession, **overrides: list[tuple]) -> Snapshot:
    tables = {
        "services": SERVICES,
        "authentication_rules": LOGIN_RULES,
        "impersonation_rules": IMPERSONATION_RULES,
        "device_rules": DEVICE_RULES,
        "name_patterns": PATTERNS,
        "db_roles": ROLES,
        "role_members": [(r, m, 1, False) for r, m in MEMBERS],
    }
    tables.update(overrides)
    return Snapshot.from_frames(spark, {t: frame(spark, t, rows) for t, rows in tables.items()}, SETTINGS)
