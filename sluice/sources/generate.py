"""Generated tables: sequences and seeded pseudo-random columns, computed inside Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, lo: int, hi: int, name: str = "id") -> DataFrame:
    """Longs from ``lo`` to ``hi`` inclusive."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)


def bounded_random(index: Column, seed: int, salt: int, lo: int, hi: int) -> Column:
    """A pseudo-random integer in ``[lo, hi]``, a pure function of (index, seed, salt)."""
    return (F.lit(lo) + F.pmod(F.xxhash64(index, F.lit(seed), F.lit(salt)), F.lit(hi - lo + 1))).cast("int")


def generate_readings(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` readings: ``ts`` runs 1..n, ``id`` in [1, 10] and ``vc`` in [1, 100] are seeded
    pseudo-random functions of ``ts``, so the same seed gives the same table."""
    base = sequence(spark, 1, n, "ts")
    return base.select("ts", bounded_random(F.col("ts"), seed, 1, 1, 10).alias("id"),
                       bounded_random(F.col("ts"), seed, 2, 1, 100).alias("vc"))


def generate_rate(spark: SparkSession, rows_per_second: int, partitions: int | None = None) -> DataFrame:
    """An unbounded generated stream (``rate`` source) with ``timestamp`` and ``value`` columns."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load()
