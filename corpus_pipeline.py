"""From raw documents to packed training sequences, one stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exact_duplicates import duplicate_groups
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.packing import packed_sequences, place_pieces, read_definition, token_pieces
from sluice.llm.private_data import redact
from sluice.llm.quality_classifier import good_documents
from sluice.llm.selection import kept_documents
from sluice.session import stage


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the labels in ``sf_dir``."""
    return good_documents(spark, docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return kept_documents(docs, duplicate_groups(spark, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from a similarity of 80 % on."""
    return kept_documents(docs, near_duplicate_groups(spark, docs, percent=80))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by marks; ``n_chars`` follows the new text."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: token ids (16 bits each) of whole documents, or of pieces of long ones, and the
    documents' ids."""
    return packed_sequences(place_pieces(spark, token_pieces(docs, read_definition(), bits=16)))


STAGES = [
    ("quality_classifier", drop_bad_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("private_data", redact_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences from the documents of ``sf_dir``, after all stages.

    Each result is written under the checkpoint folder and read again, so a lost executor repeats the work of one
    stage at most. Null texts count as empty. Rows that repeat an id are judged each, and of rows equal in id and text
    one stays; further columns of ``documents`` pass through to the last stage. Empty tables give no sequences.
    """
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name)
    return docs
