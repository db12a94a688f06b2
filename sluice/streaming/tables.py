"""Keyed tables that streams keep up to date, safe against a stop at any moment.

A table is a list of Parquet parts. Each micro-batch writes one new part and then publishes, in a small file that is
replaced at once, the list that readers use. Until then they see the table as it was; a batch that is
repeated after a stop writes its part again, and one that was published is left out.

A part holds the newest rows of its keys, and a row hides older ones of the same key. A new part takes in the parts
before it that are not much larger, so there are few parts, and each row is written again only a few times.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ORDER = "_version"


def _file(spark: SparkSession, path: str):
    """A small file's store and full path, as Spark itself reaches them."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store, store.makeQualified(target)


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file at once: readers find the old text or the new one."""
    (store, draft), (_, target) = _file(spark, f"{path}-{uuid.uuid4().hex[:12]}"), _file(spark, path)
    out = store.create(draft, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    context = spark.sparkContext
    rename = context._jvm.org.apache.hadoop.fs.Options.Rename
    replace = context._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration())
    files.rename(draft, target, replace)


def published(spark: SparkSession, path: str) -> str | None:
    """The text of a published file, None if there is none yet."""
    store, target = _file(spark, path)
    if not store.exists(target):
        return None
    stream = store.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _listing(spark: SparkSession, target: str) -> dict | None:
    text = published(spark, f"{target}/listing.json")
    return json.loads(text) if text else None


def _rows(spark: SparkSession, parts: list[dict], schema: StructType) -> DataFrame:
    """All rows of the parts, those hidden by newer ones included."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[part["path"] for part in parts])


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key; null is a key like others."""
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(_ORDER)).alias("_newest"))
    return newest.select(*keys, *[F.col("_newest")[c].alias(c) for c in values]).select(rows.columns)


def upsert(target: str, changes: DataFrame, keys: list[str], source: str, batch_id: int) -> None:
    """Insert or replace the rows of ``changes``, one per key, in the table at ``target``.

    ``source`` names the stream that numbers its batches: a batch that it has published before changes nothing. A
    table has one writer at a time.
    """
    spark = changes.sparkSession
    listing = _listing(spark, target) or {"version": 0, "batches": {}, "parts": []}
    if listing["batches"].get(source, -1) >= batch_id:
        return
    version = listing["version"] + 1
    new = changes.withColumn(_ORDER, F.lit(version).cast("bigint")).persist()
    rows, kept = new.count(), list(listing["parts"])
    taken: list[dict] = []
    while kept and kept[-1]["rows"] <= 2 * rows:
        taken.append(kept.pop())
        rows += taken[-1]["rows"]
    if rows:
        path = f"{target}/part-{version:09d}-{uuid.uuid4().hex[:12]}"
        merged = _newest(_rows(spark, taken, new.schema).unionByName(new), keys) if taken else new
        merged.write.parquet(path)
        if taken:  # rows that newer ones hid are gone
            rows = spark.read.schema(new.schema).parquet(path).count()
        kept.append({"path": path, "rows": rows})
    new.unpersist()
    publish(spark, f"{target}/listing.json", json.dumps(
        {"version": version, "batches": listing["batches"] | {source: batch_id}, "parts": kept, "keys": keys,
         "schema": new.schema.jsonValue()}))


def read_upserted(spark: SparkSession, target: str, empty: str | None = None) -> DataFrame:
    """The current rows of a table that :func:`upsert` keeps. Before its first batch it is an error to read it, unless
    ``empty`` gives the columns of an empty table."""
    listing = _listing(spark, target)
    if listing is None:
        if empty is None:
            raise ValueError(f"no batch has been published to {target}")
        return spark.createDataFrame([], empty)
    rows = _rows(spark, listing["parts"], StructType.fromJson(listing["schema"]))
    # a single part has one row per key already
    return (_newest(rows, listing["keys"]) if len(listing["parts"]) > 1 else rows).drop(_ORDER)
