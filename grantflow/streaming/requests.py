"""The API request log read as a stream: verdict counts and hourly volumes.

Each micro-batch is labelled without state and written under its batch id by overwrite, so
a replayed batch changes nothing and a restart resumes from the checkpoint. Results count
distinct request ids over what is written: redelivered copies count once and late rows
like any other, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators.requests import entitled_endpoints, label_requests
from grantflow.session import stream_run_dir
from grantflow.sources.tables import Snapshot, load_snapshot
from grantflow.streaming.sources import read_table_stream

# Desired access, which decides verdicts.
RULE_TABLES = ("authentication_rules", "impersonation_rules", "device_rules", "services", "service_endpoints")


def _written_batches(stream: DataFrame, out: str, per_batch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write each micro-batch's rows under its batch id and return all that are written."""

    def write(df: DataFrame, batch_id: int) -> None:
        per_batch(df).write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.sparkSession.read.option("basePath", f"{out}/rows").parquet(f"{out}/rows/batch_id=*")


def run_request_audit_stream(
    snap: Snapshot, log_base: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the request log, label each request, and count per (audience, verdict)."""
    uris, pairs = entitled_endpoints(snap, store=True)
    stream = read_table_stream(snap.spark, log_base, "api_requests", max_files_per_trigger)
    rows = _written_batches(
        stream.select("request_id", "audience", "username"),
        f"{out}/verdicts",
        lambda df: label_requests(df.distinct(), uris, pairs).select("request_id", "audience", "verdict"),
    )
    return (
        rows.select("request_id", "audience", "verdict").distinct()
        .groupBy("audience", "verdict").agg(F.count(F.lit(1)).alias("requests"))
    )


def _utc_hour(time: str) -> Column:
    """The start of a time's UTC hour, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def run_request_volume_stream(
    snap: Snapshot, log_base: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the request log and count requests per audience and UTC hour of event time;
    requests without a time belong to no hour."""
    stream = read_table_stream(snap.spark, log_base, "api_requests", max_files_per_trigger)
    rows = _written_batches(
        stream.where(F.col("ts").isNotNull()).select(
            "request_id", "audience", _utc_hour("ts").alias("window_start")
        ),
        f"{out}/hours",
        lambda df: df.distinct(),
    )
    return (
        rows.select("request_id", "audience", "window_start").distinct()
        .groupBy("audience", "window_start").agg(F.count(F.lit(1)).alias("requests"))
    )


def streaming_request_audit(spark: SparkSession, base: str) -> DataFrame:
    out = stream_run_dir(spark, "request-audit", base, "api_requests", RULE_TABLES)
    return run_request_audit_stream(load_snapshot(spark, base), base, out)


def request_volume_windows(spark: SparkSession, base: str) -> DataFrame:
    return run_request_volume_stream(load_snapshot(spark, base), base, stream_run_dir(spark, "request-volume", base, "api_requests"))
