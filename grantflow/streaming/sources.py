"""Reading a stored table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantflow.sources.tables import table_path, table_schema


def read_table_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of ``<base>/<name>.parquet`` (one file or a folder of files).

    The schema is declared, never inferred. The path is given as a glob so that a
    dataset stored as a single file streams as well as a folder does.
    """
    reader = spark.readStream.schema(table_schema(name)).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
