"""Structured Streaming jobs with checkpointed progress.

Each job reads a replayable file stream, keeps its progress and state under a checkpoint
folder and writes to a sink whose commits are tied to that progress, so a stop, a failure or
a restart neither loses nor duplicates rows. ``run_until_caught_up`` processes whatever input
is available and stops; calling it again with the same checkpoint resumes where it left off.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sluice.operators import cdc as C
from sluice.operators import enrich as E
from sluice.streaming.tables import upsert


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream writer with ``availableNow`` and wait until it has drained its input."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def exactly_once_copy(stream: DataFrame, sink: str, checkpoint: str):
    """Copy a stream unchanged into a Parquet sink. The file sink records each micro-batch in
    its commit log, so a replayed batch never lands twice and readers only see committed files."""
    return run_until_caught_up(stream.writeStream.format("parquet").option("path", sink), checkpoint)


def append_to_table(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
                    max_records_per_file: int | None = None):
    """Continuously append a stream to a Parquet table (INSERT INTO ... SELECT)."""
    w = stream.writeStream.format("parquet").option("path", sink)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    return run_until_caught_up(w, checkpoint)


def keep_table(result: DataFrame, target: str, checkpoint: str, keys: list[str]):
    """Keep the table at ``target`` equal to a stateful aggregation by ``keys``, continuously.

    Each micro-batch brings the keys whose results changed, and they replace their old rows. A stop at any moment
    loses no key and repeats none; :func:`~sluice.streaming.tables.read_upserted` reads the table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(target, batch, keys, checkpoint, batch_id)

    return run_until_caught_up(result.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def keyed_totals(readings: DataFrame) -> DataFrame:
    """Readings and value total per sensor id."""
    return readings.groupBy("id").agg(F.count("*").alias("readings"), F.sum("vc").alias("total_vc"))


def cdc_mirror(changes: DataFrame) -> DataFrame:
    """Latest change per (table, id) by log position, delete markers included, as streaming state."""
    return C.latest_changes(changes)


def mirror_rows(latest: DataFrame) -> DataFrame:
    """Mirror tables from the latest changes: upserted rows, deleted keys absent."""
    return latest.where(F.col("_last.op") != "d").select(
        "table", "id", F.col("_last.after.name").alias("name"), F.col("_last.after.age").alias("age"))


def write_batch(rows: DataFrame, target: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of a micro-batch under its own ``batch_id``: a repeated batch replaces what it wrote before."""
    out = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partition_by)
     .parquet(target))


def batch_partitioned_writer(target: str, transform: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing each micro-batch into its own ``batch_id`` partition with
    dynamic overwrite: a replayed batch replaces exactly its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a transform may look at the batch before it joins it
        write_batch(transform(batch, batch_id), target, batch_id)
        batch.unpersist()

    return write


def fresh_lookup(load_dim: Callable[[], DataFrame], on: str, columns):
    """Per micro-batch, re-read the dimension as it stands now and left-join it."""

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        return E.enrich_static(batch, load_dim(), on, columns)

    return transform


class CachedDimension:
    """Dimension rows of the keys that batches use, each reloaded once older than ``ttl_seconds``.

    At most ``max_entries`` keys are remembered, the last loaded ones first; keys beyond them are read from
    the dimension with every batch, so every row is enriched whatever the bound. A key without a
    dimension row is remembered as such.
    """

    def __init__(self, load_dim: Callable[[], DataFrame], on: str, ttl_seconds: float = 100.0,
                 max_entries: int = 1000, clock: Callable[[], float] = time.monotonic):
        self.load_dim, self.on, self.ttl, self.max_entries, self.clock = load_dim, on, ttl_seconds, max_entries, clock
        self.entries: dict[str, tuple[float, Row]] = {}
        self.loads = 0

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """The dimension's rows for the keys of ``batch``, from the cache where it has them."""
        now = self.clock()
        self.entries = {key: entry for key, entry in self.entries.items() if now - entry[0] <= self.ttl}
        dim = self.load_dim()
        known = batch.sparkSession.createDataFrame([row for _, row in self.entries.values()], dim.schema)
        wanted = batch.select(self.on).where(F.col(self.on).isNotNull()).distinct()
        missing = wanted.join(known.select(self.on), self.on, "left_anti")
        fresh = missing.join(dim, self.on, "left").select(dim.columns)
        found = fresh.limit(self.max_entries).collect()
        if not found:
            return known
        self.loads += 1
        loaded = {row[self.on]: (now, row) for row in found}
        kept = list((loaded | {k: v for k, v in self.entries.items() if k not in loaded}).items())
        self.entries = dict(kept[:self.max_entries])
        return known.unionByName(fresh)

    def lookup(self, columns):
        def transform(batch: DataFrame, batch_id: int) -> DataFrame:
            return E.enrich_static(batch, self.rows_for(batch), self.on, columns)
        return transform
