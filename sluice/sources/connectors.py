"""Database and topic connectors, written against Spark's built-in JDBC and Kafka options.

The drivers (a JDBC driver jar, ``spark-sql-kafka``) must be on the classpath of the cluster;
nothing here bundles them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.records import decode_json


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Bounded database scan, split into ``partitions`` range queries on ``partition_column``.
    Later ``where``/``select`` calls are pushed into the SQL sent to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               column_types: str | None = None) -> None:
    """Append rows to a database table; the database may assign ids."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The last row per key by ``order`` (the row an upsert leaves behind)."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def upsert_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, keys: Sequence[str], order: str,
                staging: str, merge_sql: str, properties: dict | None = None) -> None:
    """Upsert into a keyed table: the last row per key goes to a staging table (a parallel JDBC
    write), then one ``MERGE`` statement, supplied for the target database's dialect, applies it."""
    last_per_key(df, keys, order).write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    jvm = spark.sparkContext._jvm
    login = jvm.java.util.Properties()
    for name, value in (properties or {}).items():
        login.setProperty(name, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_sql)
        stmt.close()
    finally:
        conn.close()


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """Topic messages as text (``value``), from the ``start`` offsets."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", start).load()
            .select(F.col("value").cast("string").alias("value"), "timestamp", "partition", "offset"))


def typed_json_stream(messages: DataFrame, fields: Sequence[tuple[str, Sequence[str], str]], required: Sequence[str] = (),
                      time_col: str | None = None, delay: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns over JSON messages (``value``), with a ``valid`` flag and an optional event-time watermark.

    Quoted numbers and other spellings of a key are taken as :func:`~sluice.operators.records.decode_json` does.
    """
    out = decode_json(messages, "value", fields, required, keep)
    return out.withWatermark(time_col, delay) if time_col and delay else out


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, as_json: bool = True):
    """Write rows to a topic as JSON text (or an existing ``value`` column). At-least-once; readers
    deduplicate with ``dropDuplicatesWithinWatermark`` on a message id."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns])) if as_json else F.col("value")
    return (df.select(value.alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
