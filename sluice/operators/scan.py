"""Ordered per-key scans that stay balanced when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task. Here
each key is split into *blocks*: a column that never decreases along the order (for example
``seq div 65536``, or the ranges of :func:`in_blocks`). A scan then runs in two levels:

1. an aggregate per (key, block), which Spark pre-aggregates before the shuffle;
2. a prefix over the small per-block table (one row per block), and a window inside each
   (key, block), joined together on (key, block).

No task sees more than one block of one key, whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stage

BLOCK = "_blk"
STRETCH = 1 << 16
"""Positions of a key that are looked at together."""

_AGGS = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "count": F.count,
}


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join on keys. A plain equality keeps the join on the (key, block) hash
    partitioning the rows already have, so the rows are not shuffled again."""
    return left.join(right, list(keys), "left")


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if how == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(carry, local)
    if how == "min":
        return F.least(carry, local)
    raise ValueError(how)


def running_many(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], block: Column,
                 specs: Sequence[tuple[Column, str, str, bool]]) -> DataFrame:
    """Several running aggregates over one ordering in a single two-level pass.

    ``specs`` lists ``(value, how, name, inclusive)``; ``how`` is sum, max, min or count. Each adds
    ``name`` = that aggregate of ``value`` over the key's rows up to this row (``inclusive``) or
    strictly before it. NULL values are skipped; a sum, max or min over no values is NULL and a
    count is 0. ``block`` must be non-decreasing along ``order`` within a key, and keys must not
    be NULL.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*_cols(order))
    data = df.withColumn(BLOCK, block)
    for i, (value, how, _, inclusive) in enumerate(specs):
        end = 0 if inclusive else -1
        data = (data.withColumn(f"_v{i}", value)
                .withColumn(f"_l{i}", _AGGS[how](f"_v{i}").over(inside.rowsBetween(Window.unboundedPreceding, end))))
    per_block = data.groupBy(*keys, BLOCK).agg(
        *[_AGGS[how](f"_v{i}").alias(f"_b{i}") for i, (_, how, _, _) in enumerate(specs)])
    # one row per block: the prefix over blocks is small even for a key with most of the rows
    before = _window(keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, BLOCK, *[
        (F.sum(f"_b{i}") if how == "count" else _AGGS[how](f"_b{i}")).over(before).alias(f"_c{i}")
        for i, (_, how, _, _) in enumerate(specs)])
    joined = _key_join(data, carry, keys + [BLOCK])
    for i, (_, how, name, _) in enumerate(specs):
        result = _combine(how, F.col(f"_c{i}"), F.col(f"_l{i}"))
        if how == "count":
            result = result.cast("bigint")
        joined = joined.withColumn(name, result)
    drop = [BLOCK] + [f"_{p}{i}" for i in range(len(specs)) for p in ("v", "l", "c")]
    return joined.drop(*drop)


def in_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` staged with a column ``_block`` for the scans of this module: ranges of (keys, order) with about
    equally many rows each, however many of them one key or one hour holds."""
    ranges = df.repartitionByRange(*keys, *order)
    # written once, because another evaluation could draw the ranges elsewhere
    return stage(df.sparkSession, ranges.withColumn("_block", F.spark_partition_id()), "blocks")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], block: Column,
            value: Column, how: str, name: str, inclusive: bool = True) -> DataFrame:
    """One running aggregate (see :func:`running_many`)."""
    return running_many(df, keys, order, block, [(value, how, name, inclusive)])


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], block: Column,
            name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of the row within its key, in ``order``."""
    return running(df, keys, order, block, F.lit(1), "count", name)


def neighbours(df: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str], offsets: Sequence[int],
               prefix=lambda off: f"n{off}_" if off >= 0 else f"m{-off}_") -> DataFrame:
    """Add the ``columns`` of the rows at positions ``pos + offset`` of the same key, named
    ``prefix(offset) + column``; NULL where there is no such row.

    This is ``lag``/``lead`` without ordering a key in one task: its positions are cut into stretches, and
    only the few rows that are read across a border are sent to both sides of it.
    """
    def stretch(by: int) -> Column:
        # no border is near the first positions, which all keys have
        return F.floor((F.col(pos) + F.lit(by + STRETCH // 2)) / F.lit(STRETCH))

    readers = F.sequence(stretch(-max(0, *offsets)), stretch(-min(0, *offsets)))
    sent = df.withColumn("_stretch", F.explode(readers))
    along = Window.partitionBy(*keys, "_stretch").orderBy(pos)
    read = sent.select("*", *[F.first(F.struct(*columns)).over(along.rangeBetween(off, off)).alias(f"_v{i}")
                              for i, off in enumerate(offsets)]).where(F.col("_stretch") == stretch(0))
    return read.select(*df.columns, *[F.col(f"_v{i}")[c].alias(prefix(off) + c)
                                      for i, off in enumerate(offsets) for c in columns])


def neighbour(df: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str], offset: int,
              prefix: str) -> DataFrame:
    """Add the ``columns`` of the row at position ``pos + offset`` of the same key, named
    ``prefix + column``; NULL where there is no such row (see :func:`neighbours`)."""
    return neighbours(df, keys, pos, columns, [offset], prefix=lambda off: prefix)
