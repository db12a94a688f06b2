"""Exact duplicates: immutable snapshots with binary-fuse filters screen new batches of documents."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import fuse_filter
from sluice.session import stage

#: Mean number of digests that share one filter.
BUCKET_KEYS = 1 << 14


def _normal(text: Column) -> Column:
    """The text without its space, tab, line feed, vertical tab, form feed and return characters."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def digest_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the normalised text) and ``chars`` of the original text."""
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(_normal(text), 256)).alias("digest"),
                       F.coalesce(F.char_length(text), F.lit(0)).alias("chars"))


def distinct_digests(rows: DataFrame) -> DataFrame:
    """One entry per digest: ``copies``, and ``best``, the longest text's length and smallest id."""
    return rows.groupBy("digest").agg(F.count("*").alias("copies"),
                                      F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"))


def _bucketed(entries: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return entries.select("digest", key.alias("key"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"))


def _build(table: pa.Table) -> pa.Table:
    return pa.table({"bucket": table["bucket"][:1], "filter": pa.array(
        [fuse_filter.build(table["key"].to_numpy())], pa.binary())})


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows or not incoming.num_rows:
        return incoming.slice(0, 0).select(["digest"])
    known = fuse_filter.contains(filters["filter"][0].as_py(), incoming["key"].to_numpy())
    return incoming.select(["digest"]).filter(pa.array(known))


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """The filter of every bucket of a snapshot's digests. A snapshot never changes, nor do they."""
    return _bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        _build, "bucket bigint, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests that the snapshot may hold; each bucket meets only its own filter."""
    return _bucketed(incoming, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(
        _screen, "digest binary")


def _same_bytes(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Of the digests in ``found`` (``digest``, ``doc_id``), those whose documents have the same normalised
    text, byte by byte. Each side of a match sends one document, so a group's size does not matter. The texts
    move to the ids by one plan at every size."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.join(found.hint("shuffle_hash"), "doc_id").select("digest", _normal(F.col("text")).alias("text"))
    return (texts.where(F.col("digest") == F.unhex(F.sha2("text", 256))).groupBy("digest", "text").count()
            .groupBy("digest").count().where("count = 1").select("digest"))


def duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without white space (null counts as empty). The row with
    the most code points stays, of several the one with the smallest id. Half of the documents, chosen
    by a hash of the id, form the immutable snapshot; the other half arrives as a batch:

    1. duplicates inside the batch are grouped among themselves;
    2. binary-fuse filters of the snapshot screen the batch's digests, each bucket on its own;
    3. positives are joined with the snapshot exactly, and their texts are compared byte by byte.

    Rows that repeat an id count separately in ``group_size`` and share its decision. A row without id
    stays only if its whole group has none, and is compared by digest alone. An empty table gives an empty result.
    """
    rows = stage(spark, digest_rows(docs, id_col, text_col).withColumn(
        "old", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0), "digests")
    snapshot = stage(spark, distinct_digests(rows.where("old")), "snapshot")
    batch = stage(spark, distinct_digests(rows.where("not old")), "batch")
    buckets = 1 + snapshot.count() // BUCKET_KEYS
    positives = screen(batch, build_filters(snapshot, buckets), buckets)
    matches = batch.join(positives, "digest", "left_semi").join(snapshot.select("digest", F.col("best").alias("old")), "digest")
    matches = matches.select("digest", F.explode(F.array(-F.col("best.minus_id"), -F.col("old.minus_id"))).alias("doc_id"))
    shared = stage(spark, _same_bytes(docs, stage(spark, matches, "matches"), id_col, text_col), "shared")
    known = batch.join(shared, "digest", "left_semi").select(
        "digest", F.col("copies").alias("more"), F.col("best").alias("other"))
    merged = snapshot.join(known, "digest", "left").select(
        "digest", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"),
        F.greatest("best", "other").alias("best"))
    groups = merged.unionByName(batch.join(shared, "digest", "left_anti")).where("copies > 1")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(-F.col("best.minus_id"))
    return rows.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents of ``data_dir``."""
    return duplicate_groups(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
