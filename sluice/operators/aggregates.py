"""Keyed aggregations: sums, folds, extremes, skew-safe counts and exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_sum(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Total of ``col`` per key."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"sum_{col}"))


def keyed_reduce(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Any associative fold per key, expressed as built-in aggregates (combined per task first)."""
    return df.groupBy(*keys).agg(*aggs)


def skew_safe_count(df: DataFrame, keys: Sequence[str], salts: int = 0, name: str = "count") -> DataFrame:
    """Rows per key, robust to a key holding a large share of rows.

    Spark already combines counts per task before the shuffle. With ``salts > 0`` a first
    aggregate also splits each key over ``salts`` groups by a hash of the row, so even the
    merge of a hot key's partial counts is spread before the final, tiny, per-key sum.
    """
    if salts <= 0:
        return df.groupBy(*keys).agg(F.count("*").alias(name))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    partial = df.groupBy(*keys, salt.alias("_salt")).agg(F.count("*").alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").alias(name))


def distinct_count(df: DataFrame, keys: Sequence[str], col: str, buckets: int = 0, name: str = "distinct") -> DataFrame:
    """Exact distinct count of ``col`` per key; with ``buckets`` the values are split by hash into
    that many sub-groups first and the per-bucket counts summed."""
    if buckets <= 0:
        return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))
    b = F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))
    partial = df.groupBy(*keys, b.alias("_b")).agg(F.count_distinct(col).alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").alias(name))


def extremes(df: DataFrame, keys: Sequence[str], col: str, order: Sequence[str]) -> DataFrame:
    """Minimum and maximum of ``col`` per key and the row (``order`` columns) holding each; the
    smallest ``order`` wins ties for both."""
    lo = F.min(F.struct(F.col(col), *[F.col(c) for c in order]))
    hi = F.max(F.struct(F.col(col), *[(-F.col(c)).alias(c) for c in order]))
    g = df.groupBy(*keys).agg(lo.alias("_lo"), hi.alias("_hi"))
    return g.select(*keys, F.col(f"_lo.{col}").alias(f"min_{col}"), F.col(f"_hi.{col}").alias(f"max_{col}"),
                    *[F.col(f"_lo.{c}").alias(f"min_{c}") for c in order],
                    *[(-F.col(f"_hi.{c}")).alias(f"max_{c}") for c in order])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a per-task top-k merged once)."""
    return df.orderBy(*order).limit(k)
