"""Bronze, silver and gold tables for sensor readings.

Bronze holds raw readings partitioned by ``load_id`` and is idempotent per load: writing a
load again replaces its partition (dynamic partition overwrite). Silver keeps plausible
readings labelled HIGH, LOW or NORMAL, partitioned by status. Gold holds per-sensor,
per-bucket statistics, and the report rolls gold up per sensor. History, as-of reads and
file statistics are queries over the ``load_id`` partitions and the files' metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.records import union_all

SILVER_COLUMNS = ["seq", "id", "ts", "vc", "status"]
GOLD_COLUMNS = ["sensor_id", "time_bucket", "record_count", "min_vc", "max_vc", "avg_vc", "high_count", "low_count"]
REPORT_COLUMNS = ["sensor_id", "record_count", "min_vc", "max_vc", "avg_vc", "weighted_avg_vc", "high_count",
                  "low_count"]


def load_id(ts: Column) -> Column:
    """The load a reading belongs to: its UTC ingest hour as the number yyyyMMddHH."""
    return F.date_format(ts, "yyyyMMddHH").cast("bigint")


def half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half-up (away from zero) with exact decimal arithmetic."""
    q = numerator.cast("decimal(28,0)") / denominator.cast("decimal(20,0)")
    return F.round(q, places).cast(f"decimal(30,{places})")


def clean_readings(df: DataFrame, low: int = 5, high: int = 50, ceiling: int = 120) -> DataFrame:
    """Silver: keep readings with a value of at most ``ceiling`` and label them."""
    status = (F.when(F.col("vc") >= high, "HIGH").when(F.col("vc") <= low, "LOW").otherwise("NORMAL"))
    return df.where(F.col("vc").isNotNull() & (F.col("vc") <= ceiling)).select(
        "seq", "id", "ts", "vc", status.alias("status"))


def bucket_stats(silver: DataFrame, bucket_ms: int = 1000) -> DataFrame:
    """Gold: per sensor and ``floor(ts / bucket_ms)`` the count, min, max, mean (half-up, two
    places), HIGH and LOW counts, plus the exact ``sum_vc`` so that roll-ups stay exact."""
    g = (silver.groupBy(F.col("id").alias("sensor_id"),
                        F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint").alias("time_bucket"))
         .agg(F.count("*").alias("record_count"),
              F.min("vc").alias("min_vc"),
              F.max("vc").alias("max_vc"),
              F.sum("vc").alias("sum_vc"),
              F.count_if(F.col("status") == "HIGH").alias("high_count"),
              F.count_if(F.col("status") == "LOW").alias("low_count")))
    return g.select("sensor_id", "time_bucket", "record_count", "min_vc", "max_vc",
                    half_up(F.col("sum_vc"), F.col("record_count")).alias("avg_dec"),
                    "high_count", "low_count", "sum_vc")


def gold_view(gold: DataFrame) -> DataFrame:
    """Gold as published: the mean as a double."""
    return gold.select("sensor_id", "time_bucket", "record_count", "min_vc", "max_vc",
                       F.col("avg_dec").cast("double").alias("avg_vc"), "high_count", "low_count")


def sensor_report(gold: DataFrame) -> DataFrame:
    """Roll gold buckets up per sensor.

    ``avg_vc`` reproduces the truncating roll-up: each bucket contributes
    ``trunc(bucket mean x bucket count)``; ``weighted_avg_vc`` is the exact mean of the readings.
    """
    contrib = F.when(F.col("avg_dec") >= 0, F.floor(F.col("avg_dec") * F.col("record_count"))) \
        .otherwise(F.ceil(F.col("avg_dec") * F.col("record_count")))
    r = (gold.groupBy("sensor_id")
         .agg(F.sum("record_count").alias("record_count"),
              F.min("min_vc").alias("min_vc"),
              F.max("max_vc").alias("max_vc"),
              F.sum(contrib.cast("bigint")).alias("_trunc_sum"),
              F.sum("sum_vc").alias("_sum_vc"),
              F.sum("high_count").alias("high_count"),
              F.sum("low_count").alias("low_count")))
    return r.select("sensor_id", "record_count", "min_vc", "max_vc",
                    half_up(F.col("_trunc_sum"), F.col("record_count")).cast("double").alias("avg_vc"),
                    half_up(F.col("_sum_vc"), F.col("record_count")).cast("double").alias("weighted_avg_vc"),
                    "high_count", "low_count")


def sensor_alerts(report: DataFrame) -> DataFrame:
    """Sensors with any HIGH or LOW reading (a filter after aggregation)."""
    return report.where(F.col("high_count") + F.col("low_count") > 0).select("sensor_id", "high_count", "low_count")


def join_group_max(silver: DataFrame, status: str = "HIGH", default: int = -1) -> DataFrame:
    """Readings of one status with their sensor's overall maximum (``default`` on a miss)."""
    maxima = silver.groupBy(F.col("id").alias("sensor_id")).agg(F.max("vc").alias("_max"))
    picked = silver.where(F.col("status") == status)
    j = picked.join(maxima, picked["id"] == maxima["sensor_id"], "left")
    return j.select("seq", picked["id"].alias("sensor_id"), "ts", "vc", "status",
                    F.coalesce(F.col("_max"), F.lit(default)).cast("int").alias("max_vc"))


def join_layers(silver: DataFrame, gold: DataFrame, bucket_ms: int = 1000, status: str = "HIGH") -> DataFrame:
    """Each reading of one status with the gold bucket that holds it (same sensor and bucket)."""
    picked = silver.where(F.col("status") == status).withColumn(
        "_bucket", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint"))
    g = gold_view(gold)
    j = picked.join(g, (picked["id"] == g["sensor_id"]) & (picked["_bucket"] == g["time_bucket"]), "inner")
    return j.select("seq", "sensor_id", "ts", "vc", "status", "time_bucket", "record_count", "min_vc", "max_vc",
                    "avg_vc", "high_count", "low_count")


def group_profile(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Count and maximum per sensor over all readings, and count and maximum per silver status."""
    per_sensor = raw.groupBy(F.col("id").alias("name")).agg(F.count("*").alias("rows"), F.max("vc").alias("max_vc"))
    per_status = silver.groupBy(F.col("status").alias("name")).agg(F.count("*").alias("rows"),
                                                                  F.max("vc").alias("max_vc"))
    return (per_sensor.select(F.lit("sensor").alias("kind"), "name", "rows", "max_vc")
            .unionByName(per_status.select(F.lit("status").alias("kind"), "name", "rows", "max_vc")))


def layer_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """A labelled row count for each table, stacked with UNION ALL."""
    return union_all(*[df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
                       for name, df in tables])


# --- bronze table ------------------------------------------------------------------------

def with_load_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn("load_id", load_id(F.col("ingest_ts")))


def append_load(df: DataFrame, path: str) -> None:
    """Write readings (carrying ``load_id``) to bronze, replacing only the loads they hold.

    The rows are rebalanced by ``load_id`` (the ``REBALANCE`` hint): each load lands in few files,
    and adaptive execution splits a load holding a large share of the readings over several
    tasks and merges small ones.
    """
    (df.hint("rebalance", "load_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(path))


BRONZE_SCHEMA = "seq bigint, ingest_ts timestamp, id string, ts bigint, vc int, load_id bigint"


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The bronze table with its declared types; ``load_id`` is BIGINT although it comes from folder names."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def load_history(bronze: DataFrame) -> DataFrame:
    """Per load: rows and data files it added."""
    return (bronze.select("load_id", F.col("_metadata.file_path").alias("_file"))
            .groupBy("load_id").agg(F.count("*").alias("rows_added"), F.count_distinct("_file").alias("files_added")))


def file_stats(bronze: DataFrame) -> DataFrame:
    """Rows per data file, with a subtotal per load and a grand total (``rollup``).

    ``level`` is ``file``, ``load`` or ``total``; ``files`` counts the data files in the row.
    """
    staged = bronze.select("load_id", F.col("_metadata.file_name").alias("file_name"))
    g = (staged.rollup("load_id", "file_name")
         .agg(F.count("*").alias("rows"), F.count_distinct("file_name").alias("files"),
              F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "file").when(F.col("_gid") == 1, "load").otherwise("total")
    return g.select(level.alias("level"), "load_id", "file_name", "rows", "files")


def read_as_of(bronze: DataFrame, as_of: int) -> DataFrame:
    """Bronze as it stood after load ``as_of``: a partition filter on the append-only table."""
    return bronze.where(F.col("load_id") <= as_of)


def scan_pruned(bronze: DataFrame, columns: Sequence[str], predicate: Column) -> DataFrame:
    """Filtered, projected scan; the predicate and column list reach the Parquet reader."""
    return bronze.where(predicate).select(*columns)


def create_layers(spark: SparkSession, root: str, names: dict[str, str]) -> None:
    """Create the three namespaces and their tables if absent.

    ``names`` maps ``bronze``, ``silver`` and ``gold`` to database names. Tables are external
    Parquet tables under ``root``: bronze partitioned by ``load_id``, silver by ``status``.
    """
    for layer, db in names.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` COMMENT '{layer} layer' LOCATION '{root}/{layer}'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS `{names['bronze']}`.readings
        (seq BIGINT, ingest_ts TIMESTAMP, id STRING, ts BIGINT, vc INT, load_id BIGINT)
        USING parquet PARTITIONED BY (load_id) LOCATION '{root}/bronze/readings'
        COMMENT 'raw readings, one partition per load'""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS `{names['silver']}`.readings
        (seq BIGINT, id STRING, ts BIGINT, vc INT, status STRING)
        USING parquet PARTITIONED BY (status) LOCATION '{root}/silver/readings'
        COMMENT 'plausible readings labelled HIGH, LOW or NORMAL'""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS `{names['gold']}`.buckets
        (sensor_id STRING, time_bucket BIGINT, record_count BIGINT, min_vc INT, max_vc INT,
         avg_dec DECIMAL(30,2), high_count BIGINT, low_count BIGINT, sum_vc BIGINT)
        USING parquet LOCATION '{root}/gold/buckets' COMMENT 'per sensor and bucket statistics'""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS `{names['gold']}`.report
        (sensor_id STRING, record_count BIGINT, min_vc INT, max_vc INT, avg_vc DOUBLE,
         weighted_avg_vc DOUBLE, high_count BIGINT, low_count BIGINT)
        USING parquet LOCATION '{root}/gold/report' COMMENT 'per sensor report'""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS `{names['gold']}`.alerts
        (sensor_id STRING, high_count BIGINT, low_count BIGINT)
        USING parquet LOCATION '{root}/gold/alerts' COMMENT 'sensors with HIGH or LOW readings'""")
