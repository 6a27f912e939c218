"""Versioned table sets: write every table of a version, then publish it.

Parquet has no multi-table transaction, so a set of tables that belong together (the
roles and grants after a sync, the tables of an ingested snapshot) is written under a
new version folder and only then recorded in the store's log. Readers resolve the
latest *published* version, so they never see roles without their grants, and the
previous version stays untouched.

Layout: ``<root>/versions/<version>/<table>`` and ``<root>/_log/<number>``, one small file for
each published version, numbered from 1. A number is taken by creating its file, which fails
if the file exists. So a writer that builds on a version can ask to be the next one after it,
and learns when another writer came first. This relies on storage that creates a file only
once, as HDFS does.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class ConflictError(RuntimeError):
    """Another writer published a version after the one that this writer built on."""


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def _log(spark: SparkSession, root: str):
    """The store's log folder and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_log")
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def last_number(spark: SparkSession, root: str) -> int:
    """The number of the latest published version; 0 for an empty store."""
    path, files = _log(spark, root)
    if not files.exists(path):
        return 0
    return max((int(f.getPath().getName()) for f in files.listStatus(path) if f.getPath().getName().isdigit()), default=0)


def _take(spark: SparkSession, root: str, number: int, version: str) -> bool:
    """Record a version under a number; False if the number is taken."""
    path, files = _log(spark, root)
    try:
        out = files.create(spark._jvm.org.apache.hadoop.fs.Path(path, str(number)), False)
    except Py4JJavaError as err:
        if "FileAlreadyExists" in err.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(version.encode()))
    out.close()
    return True


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    version: str | None = None,
    after: int | None = None,
) -> str:
    """Write all tables under one version, then record the version in the log.

    With ``after``, the tables build on the version of that number (0: on none), and
    :class:`ConflictError` is raised if it isn't the latest any more.
    """
    version = version or new_version()
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(version_path(root, version, name))
    number = (last_number(spark, root) if after is None else after) + 1
    while not _take(spark, root, number, version):
        if after is not None:
            raise ConflictError(f"version {number} of {root} was published meanwhile")
        number += 1
    return version


def latest_version(spark: SparkSession, root: str, number: int | None = None) -> str:
    """The most recently published version of a store, or the latest up to a given number."""
    number = last_number(spark, root) if number is None else number
    while number > 0:
        entry = spark.read.text(f"{root.rstrip('/')}/_log/{number}").first()
        if entry is not None:
            return entry[0]
        number -= 1  # its writer was lost before it could name the version
    raise FileNotFoundError(f"no published version under {root}")


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """A table of the given version, or of the latest published one."""
    return spark.read.parquet(version_path(root, version or latest_version(spark, root), table))
