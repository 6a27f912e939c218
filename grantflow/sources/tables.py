"""Declared schemas of the input tables and the snapshot that bundles them.

A snapshot is the set of inputs one reconciliation reads: the rule tables, the service
dimension, the role catalog and its grants, properties, collections, the change feed
and the request log. Tables are read lazily with their declared schema, so a query
that needs two tables lists and scans only those two.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantflow.settings import DEFAULT_SETTINGS, Settings

# Declared schema of every table the library reads, one Parquet dataset per table.
TABLE_SCHEMAS: dict[str, str] = {
    "services": "service_id bigint, service_name string, service_type string",
    "service_endpoints": (
        "service_version_collection_id bigint, service_version_collection_name string, "
        "service_version_collection_type string, service_id bigint, service_endpoint_uri string"
    ),
    "name_patterns": "r string",
    "authentication_rules": (
        "service_id bigint, service_endpoint_uri string, login string, translated_login string"
    ),
    "impersonation_rules": (
        "service_id bigint, service_endpoint_uri string, actas string, translated_actas string"
    ),
    "device_rules": "service_id bigint, service_endpoint_uri string, device_role string",
    "db_roles": "oid bigint, rolname string",
    "role_members": "roleid bigint, member bigint, grantor bigint, admin_option boolean",
    "properties": (
        "property_id bigint, property_type string, property_name string, "
        "service_version_collection_id bigint, account_collection_id bigint, "
        "device_collection_id bigint, property_value_json string"
    ),
    "collection_members": (
        "account_collection_id bigint, account_collection_name string, "
        "account_collection_type string, child_account_collection_id bigint, login string"
    ),
    "entitlement_changes": (
        "change_id bigint, ts timestamp, op string, service_id bigint, "
        "service_endpoint_uri string, login string, translated_login string"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp, username string, audience string, "
        "http_method string, path string"
    ),
}

# The tables a reconciliation snapshot is made of (the change feed and request log are
# event data and are read where they are needed).
SNAPSHOT_TABLES: tuple[str, ...] = (
    "services",
    "service_endpoints",
    "name_patterns",
    "authentication_rules",
    "impersonation_rules",
    "device_rules",
    "db_roles",
    "role_members",
    "properties",
    "collection_members",
)


class SchemaMismatchError(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    """Location of a table under a snapshot folder: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference pass over the files)."""
    return spark.read.schema(table_schema(name)).parquet(table_path(base, name))


def read_table_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table and fail unless its stored schema has the declared names and types.

    Extra stored columns are dropped; a missing column or a different type raises
    :class:`SchemaMismatchError` instead of being coerced.
    """
    declared = table_schema(name)
    stored = spark.read.parquet(path)
    found = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    problems += [f"undeclared column {name}" for name in found if name not in declared.fieldNames()]
    if problems:
        raise SchemaMismatchError(f"{name} at {path}: " + "; ".join(problems))
    return stored.select([F.col(f.name) for f in declared.fields])


class Snapshot:
    """The input tables of one reconciliation, loaded on first use.

    ``loader(name)`` returns the DataFrame of a table. Use :func:`load_snapshot` for a
    folder of Parquet tables or :meth:`from_frames` for DataFrames built in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Snapshot:
        """A snapshot over given DataFrames; tables not given are empty."""

        def load(name: str) -> DataFrame:
            if name in frames:
                return frames[name]
            return spark.createDataFrame([], table_schema(name))

        return cls(spark, load, settings)

    def replace(self, **frames: DataFrame) -> Snapshot:
        """The same snapshot with some tables swapped for other DataFrames."""
        parent = self

        def load(name: str) -> DataFrame:
            return frames[name] if name in frames else parent.table(name)

        other = Snapshot(self.spark, load, self.settings)
        other._counts = {name: rows for name, rows in self._counts.items() if name not in frames}
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def rows(self, name: str) -> int:
        """Row count of a table, counted once per snapshot."""
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def small(self, df: DataFrame, bounded_by: str = "services") -> DataFrame:
        """Broadcast a relation whose size is bounded by a dimension table.

        Relations such as the role names of entitled services, or the oids of those
        roles, have at most a few rows per row of the service dimension (or of the
        service endpoint dimension). They are broadcast while that dimension is within
        ``settings.broadcast_service_rows``; beyond that the join is left to the
        planner (shuffle join, or a runtime broadcast by AQE).
        """
        if self.rows(bounded_by) <= self.settings.broadcast_service_rows:
            return F.broadcast(df)
        return df


def load_snapshot(
    spark: SparkSession, base: str, settings: Settings = DEFAULT_SETTINGS
) -> Snapshot:
    """The snapshot stored as ``<base>/<table>.parquet`` datasets."""
    return Snapshot(spark, lambda name: read_table(spark, base, name), settings)
