"""Readers for the stored input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    read is a plain declarative scan.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream: every Parquet file or folder named ``<name>*.parquet``.

    A data folder that receives new files with that name prefix feeds the stream
    incrementally; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, f"{name}*"))
