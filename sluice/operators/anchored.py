"""Spans of fixed length that the first row outside any open span starts, per key.

Which row starts a span depends on the one before it, back to the key's first row. To spread a busy key over tasks,
its rows are cut into blocks. Each block tells, for every row that could start the first span in it, where the
last span in it would start. A look at these rows, block by block, settles the real ones, and then all blocks fill in
their spans at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluice.operators import scan
from sluice.session import stage


class _Blocks:
    """The sorted rows of a task: ``group`` numbers each key and block, ``follow`` is the first row of the same group
    at least a span later (the row itself if there is none), ``outer`` marks the first and last group of a block."""

    def __init__(self, rows: pa.Table, key: str, span: int):
        keys, blocks, self.times = (rows[c].to_numpy() for c in (key, "_block", "_t"))
        n = len(keys)
        opens = np.ones(n, dtype=bool)
        opens[1:] = (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])
        self.group, self.first = np.cumsum(opens) - 1, np.flatnonzero(opens)
        self.end = np.append(self.first[1:], n)
        # microseconds are exact as floats until the year 2255, and complex numbers sort by group first
        later = np.searchsorted(self.group + 1j * self.times, self.group + 1j * (self.times + span))
        mine = blocks[self.first]
        self.outer = (self.first == np.searchsorted(blocks, mine)) | (self.end == np.searchsorted(blocks, mine, "right"))
        self.follow = np.where(later < self.end[self.group], later, np.arange(n))


def _in_blocks(rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = list(batches)  # a range of about equal size, whatever the keys
        if sum(map(len, some)):
            yield from work(pa.Table.from_batches(some)).to_batches()

    return rows.repartition("_block").sortWithinPartitions("_block", key, "_t").mapInArrow(run, schema)


def anchored_spans(df: DataFrame, key: str, time: str, tiebreak: str, span_us: int) -> DataFrame:
    """Add ``_span``, the start (epoch microseconds) of the span that each row falls in.

    A span starts at the ``time`` of a row outside any open span and lasts ``span_us``; later rows do not extend it.
    Keys are numbers or texts and, like times, not null.
    """
    rows = scan.in_blocks(df.withColumn("_t", F.unix_micros(time)), [key], ["_t", tiebreak])
    kind, columns = rows.schema[key].dataType.simpleString(), df.columns

    def starts(table: pa.Table) -> pa.Table:
        """The rows that could start a group's first span, each with the start of the last span that follows.
        Only a block's outer keys can go on in other blocks; the first row is enough for the others."""
        b = _Blocks(table, key, span_us)
        last = b.follow
        while (last != last[last]).any():
            last = last[last]
        reach = np.where(b.follow[b.first] > b.first, b.follow[b.first], b.end - 1)
        picked = np.flatnonzero(np.arange(len(last)) <= np.where(b.outer, reach, b.first)[b.group])
        return table.take(picked).select([key, "_block", "_t"]).append_column("last", pa.array(b.times[last[picked]]))

    def settle(blocks: pd.DataFrame) -> pd.DataFrame:
        """Where the first span of each block of one key starts, and which span was open before."""
        out, before = [], None
        for block, options in blocks.sort_values(["_block", "_t"]).groupby("_block"):
            at = 0 if before is None else int(options["_t"].searchsorted(before + span_us))
            entry = options["_t"].iloc[at] if at < len(options) else None
            out.append((options[key].iloc[0], block, entry, before))
            before = before if entry is None else int(options["last"].iloc[at])
        return pd.DataFrame(out, columns=[key, "_block", "entry", "before"]).astype({"entry": "Int64", "before": "Int64"})

    def fill(table: pa.Table) -> pa.Table:
        b = _Blocks(table, key, span_us)
        entry = table["entry"].take(b.first)
        known = entry.is_valid().to_numpy()
        group = np.flatnonzero(known)
        at = np.searchsorted(b.group + 1j * b.times, group + 1j * entry.drop_null().to_numpy())
        opens = np.zeros(len(table), dtype=np.int64) - 1
        while len(at):
            opens[at] = at
            at = at[b.follow[at] > at]
            at = b.follow[at]
        opened = np.maximum.accumulate(opens)
        inside = opened >= b.first[b.group]
        before = table["before"].fill_null(0).to_numpy()
        return table.select(columns).append_column("_span", pa.array(np.where(inside, b.times[opened], before)))

    options = stage(df.sparkSession, _in_blocks(rows.select(key, "_block", "_t"), key, starts,
                                                f"{key} {kind}, _block int, _t bigint, last bigint"), "span-starts")
    reach = options.groupBy(key).agg(F.min("_block").alias("low"), F.max("_block").alias("high"), F.min("_t").alias("entry"))
    whole = reach.where("low = high").select(key, F.col("low").alias("_block"), "entry", F.lit(None).cast("bigint").alias("before"))
    split = options.join(reach.where("low < high").select(key), key).groupBy(key).applyInPandas(
        settle, f"{key} {kind}, _block int, entry bigint, before bigint")
    known = rows.join(whole.unionByName(split), [key, "_block"])
    return _in_blocks(known, key, fill, StructType([*df.schema, StructField("_span", LongType())]))
