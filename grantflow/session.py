"""Session settings the library expects, and where it keeps its own outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Session configuration for reconciliation jobs: AQE re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions (a few service roles own
# most grants); timestamps are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

OUTPUT_DIR_CONF = "spark.grantflow.outputDir"


def build_session(master: str | None = None, app_name: str = "grantflow", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as the session names it."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write results when no folder is given: the configured output folder,
    else a folder under the checkpoint root."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/grantflow-output"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, never reused."""
    return f"{output_root(spark)}/{kind}/{uuid.uuid4().hex}"


def input_run_dir(spark: SparkSession, kind: str, base: str) -> str:
    """The folder of a job over one snapshot folder: the same on every run, so a repeated
    run replaces its outputs and a stopped stream resumes."""
    return f"{output_root(spark)}/{kind}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def stream_run_dir(spark: SparkSession, kind: str, base: str, table: str, reads: tuple[str, ...] = ()) -> str:
    """The folder of a stream over one table of a snapshot folder that also ``reads`` others.

    A stream never rereads a file it has seen, and what it stored holds for the other tables
    as they were. So the run starts anew when one of those changes, or the streamed table
    itself when it is a single file; files added to a folder are read by the same run.
    """
    root, conf = base.rstrip("/"), spark._jsc.hadoopConfiguration()
    seen = [root]
    for name in (table, *reads):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
        files = path.getFileSystem(conf)
        status = files.getFileStatus(path)
        if status.isFile():
            seen.append(f"{name}|{status.getLen()}|{status.getModificationTime()}")
        elif name != table:
            parts = files.listStatus(path)
            seen += sorted(f"{name}/{p.getPath().getName()}|{p.getLen()}|{p.getModificationTime()}" for p in parts)
    return input_run_dir(spark, kind, "\n".join(seen))
