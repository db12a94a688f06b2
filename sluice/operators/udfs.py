"""Escape hatches for user logic, all vectorised through Arrow (no row-at-a-time UDFs)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A 1 -> 1 function over column batches (scalar pandas UDF) for ``select``, ``where`` or keys."""
    return F.pandas_udf(fn, return_type)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A 1 -> many function applied batch by batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)


def map_with_resource(df: DataFrame, open_fn: Callable[[], object], fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_fn: Callable[[object], None], schema: str) -> DataFrame:
    """A function with per-task setup and teardown (opened once per task, closed even on failure)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        res = open_fn()
        try:
            for b in batches:
                yield fn(res, b)
        finally:
            close_fn(res)

    return df.mapInPandas(run, schema)


def aggregate_custom(df: DataFrame, keys: Sequence[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                     partial_schema: str, merge: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                     salts: int = 16) -> DataFrame:
    """A mergeable accumulator: ``partial`` folds a group of rows into one accumulator row and
    ``merge`` folds accumulator rows into the result. Rows are first split per key over ``salts``
    sub-groups, so no task folds all rows of a hot key."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    parts = df.withColumn("_salt", salt).groupBy(*keys, "_salt").applyInPandas(partial, partial_schema)
    return parts.groupBy(*keys).applyInPandas(merge, schema)


def apply_window(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A function over all rows of one key and one tumbling window (it sees ``window_start`` and
    ``window_end`` as columns)."""
    w = F.window(time_col, size)
    staged = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return staged.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)
