"""Dimension enrichment and rule matching.

Dimensions are reduced to their current version per key before any join. Every join is a plain
equi-join: Spark broadcasts a side whose measured size allows it and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def latest_version(dim: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the greatest version (the last duplicate wins)."""
    others = [c for c in dim.columns if c not in (key,)]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return dim.groupBy(key).agg(best.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def enrich_static(df: DataFrame, dim: DataFrame, on: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Left lookup of ``columns`` (dimension column, output name) in a dimension loaded once;
    a miss gives NULLs. Row count equals that of ``df`` (the dimension is unique on ``on``)."""
    d = dim.select(F.col(on).alias("_dim_key"), *[F.col(c).alias(a) for c, a in columns])
    return df.join(d, df[on] == d["_dim_key"], "left").drop("_dim_key")


def rule_versions(rules: DataFrame, name: str, start: str) -> DataFrame:
    """Add ``valid_to`` to versioned rules: the next distinct ``start`` of the same rule name."""
    starts = rules.select(name, start).distinct()
    w = Window.partitionBy(name).orderBy(start)
    nxt = starts.withColumn("valid_to", F.lead(start).over(w))
    return rules.join(nxt, [name, start])


#: Characters of a keyword's beginning that events are matched on before the whole keyword is.
PREFIX = 3


def match_rules(events: DataFrame, rules: DataFrame, text: str, ts: str, keyword: str = "keyword",
                name: str = "rule", start: str = "valid_from") -> DataFrame:
    """One row per (event, rule version in force at the event's time) whose keyword occurs in the
    event's ``text`` (case-sensitive). Each event offers its distinct substrings of up to three characters,
    which are joined with the beginnings of the keywords; the few matches are then tested in full."""
    versions = rule_versions(rules, name, start).where(F.col(keyword).isNotNull())
    versions = versions.withColumn("_begin", F.substring(keyword, 1, PREFIX))
    live = events.where(F.col(text).isNotNull() & F.col(ts).isNotNull())
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    parts = [F.transform(starts, _part(text, size)) for size in range(PREFIX + 1)]
    offered = live.withColumn("_begin", F.explode(F.array_distinct(F.concat(*parts))))
    in_force = (F.col(ts) >= F.col(start)) & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    return (offered.join(versions, "_begin").where(F.col(text).contains(F.col(keyword)) & in_force).drop("_begin"))


def _part(text: str, size: int):
    return lambda i: F.substring(F.col(text), i, F.lit(size))


def lookup_with_default(df: DataFrame, value: Column, default) -> Column:
    return F.coalesce(value, F.lit(default))
