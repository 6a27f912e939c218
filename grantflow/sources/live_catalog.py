"""Reading a live role catalog over JDBC instead of a stored snapshot.

The catalog views of a PostgreSQL server (``pg_roles``, ``pg_auth_members``) are read
into the ``db_roles`` and ``role_members`` shapes, so the reconciliation can compare
desired access with the catalog as it is now. Changes are not executed here: the
change set and its rendered statements are the output, to be applied by the database's
own tooling. The JDBC driver must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROLES_QUERY = "SELECT oid::bigint AS oid, rolname::text AS rolname FROM pg_catalog.pg_roles"
MEMBERS_QUERY = (
    "SELECT roleid::bigint AS roleid, member::bigint AS member, grantor::bigint AS grantor, "
    "admin_option FROM pg_catalog.pg_auth_members"
)


def live_catalog_frames(spark: SparkSession, url: str, properties: dict[str, str]) -> dict[str, DataFrame]:
    """``db_roles`` and ``role_members`` read from a live server, for ``Snapshot.replace``."""

    def read(query: str) -> DataFrame:
        return spark.read.jdbc(url, f"({query}) AS catalog", properties=properties)

    return {"db_roles": read(ROLES_QUERY), "role_members": read(MEMBERS_QUERY)}
