"""Text files: one row per line, in batch and as a watched-folder stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``line``) per line of the UTF-8 text files under ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column frame as UTF-8 text files, one line per row."""
    df.toDF("value").write.mode(mode).text(path)


def stream_lines(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """An unbounded line stream over a watched folder (a replayable stand-in for a socket)."""
    return (spark.readStream.format("text").option("maxFilesPerTrigger", max_files).load(path)
            .withColumnRenamed("value", "line"))
