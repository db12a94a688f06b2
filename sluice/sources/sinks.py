"""Sinks: labelled console output, hour-bucketed files and per-partition custom writers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows rendered as printed lines: ``label:task> json``, where task is the 1-based partition."""
    task = (F.spark_partition_id() + 1).cast("string")
    prefix = F.concat(F.lit(f"{label}:") if label else F.lit(""), task, F.lit("> "))
    return df.select(F.concat(prefix, F.to_json(F.struct(*[F.col(c) for c in df.columns]))).alias("line"))


def write_console(df: DataFrame, label: str | None = None, rows: int = 20):
    """Print rows (batch) or start a console sink (stream)."""
    lines = console_lines(df, label)
    if df.isStreaming:
        return lines.writeStream.format("console").option("truncate", "false").start()
    lines.show(rows, truncate=False)
    return None


def write_bucketed(df: DataFrame, path: str, time_col: str, max_rows: int = 20_000,
                   fmt: str = "yyyy-MM-dd HH") -> None:
    """One folder per wall-clock hour of ``time_col``; files roll every ``max_rows`` rows."""
    (df.withColumn("bucket", F.date_format(time_col, fmt)).write.mode("append").partitionBy("bucket")
     .option("maxRecordsPerFile", max_rows).parquet(path))


def write_custom(df: DataFrame, open_fn: Callable[[int], object], write_fn: Callable[[object, object], None],
                 close_fn: Callable[[object], None]) -> None:
    """A user sink: ``open_fn(partition_id)`` once per task, ``write_fn(handle, row)`` per row and
    ``close_fn(handle)`` at the end, also on failure."""

    def run(rows: Iterable) -> None:
        from pyspark import TaskContext

        handle = open_fn(TaskContext.get().partitionId())
        try:
            for row in rows:
                write_fn(handle, row)
        finally:
            close_fn(handle)

    df.foreachPartition(run)
