"""Parquet tables in a data folder: batch reads, folder views and replayable file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``, a file or a folder of files, with the table's declared
    schema; Catalyst prunes columns and pushes filters."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def parquet_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a temporary view over Parquet files (partition folders are discovered)."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes: int = 1 << 30) -> DataFrame:
    """A replayable file stream of a table with a declared schema. The table may be one file or a folder of
    files; new files in the folder arrive as new micro-batches.

    A micro-batch takes files of up to ``max_bytes`` together, since each one costs seconds however little it holds."""
    # a file stream takes a plain path for a folder; a pattern may match a file as well
    pattern = table_path(data_dir, name).removesuffix("t") + "[t]"
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes).parquet(pattern)


def stream_folder(spark: SparkSession, folder: str, schema, max_files: int = 1) -> DataFrame:
    """A replayable file stream over every Parquet file of ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)
