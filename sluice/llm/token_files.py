"""Flat token files: writing a corpus as one stream of ids, and counting tokens by scanning for separators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.bpe import encoder
from sluice.llm.packing import read_definition
from sluice.llm.words import slices
from sluice.session import work_dir

#: The 16-bit id that ends every document: <|endoftext|> of byte-level BPE vocabularies.
SEPARATOR = 50256
#: Stands in the files for a separator that is spelled out in a text. No token has this id.
SPELLED = 65535
#: Ids per block of the scan.
BLOCK = 4 << 20
#: A document may open with its own id in this many digits to base 32768, which no separator equals.
HEADER = 5
_NONE = [32767] * HEADER


def _header(doc_id: int | None) -> list[int]:
    return _NONE if doc_id is None else [(doc_id % 2**64 >> 15 * i) & 32767 for i in range(HEADER)]


def write_token_files(docs: DataFrame, path: str, definition: str) -> None:
    """Write ``doc_id`` (as header) and the ids of ``text`` of every document as flat little-endian 16-bit
    files under ``path``, each document closed by the separator. Null text is empty. A separator that a text
    spells out is written as ``SPELLED``, so that it ends no document. Spark's text writer puts the separator
    behind each row, so the ids are neither shuffled nor indexed."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition)
        for batch in batches:
            for start, end, data, offsets in slices(batch.column(1)):
                ids, at = bpe.encode(data, offsets)
                ids = np.where(ids == SEPARATOR, SPELLED, ids)
                names = batch.column(0).slice(start, end - start).to_pylist()
                rows = [np.concatenate([_header(name), ids[a:b]]).astype("<u2").tobytes()
                        for name, a, b in zip(names, at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["ids"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    mark = SEPARATOR.to_bytes(2, "little").decode("latin-1")
    (texts.mapInArrow(encode, "ids binary").select(F.col("ids").cast("string")).write
     .option("lineSep", mark).option("encoding", "ISO-8859-1").text(path))


def count_tokens(spark: SparkSession, path: str, separator: int = SEPARATOR, header: int = 0,
                 block: int = BLOCK) -> DataFrame:
    """One row per document of the flat 16-bit token files under ``path``: ``file``, ``ordinal``, ``start`` (in
    ids), ``n_tokens`` (without header and separator) and ``header`` (its first ``header`` ids).

    Files are read in blocks of equal size, whatever the documents' lengths. Every block lists the documents
    that open in it. One that does not end there ends at the first separator of a later block, which a scan
    over one row per block finds; another gives the number of documents before a block. Ids after the last
    separator of a file form a last document. Empty files and folders have none.
    """
    files = spark.read.format("binaryFile").load(path).select("path", (F.col("length") / 2).cast("bigint").alias("size"))
    blocks = files.where("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("size") - 1) / block))).alias("block"))
    blocks = blocks.repartition(F.col("path"), F.col("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # the same places as Spark and as Arrow write them
                store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3a:", "s3:", row["path"])))
                first, size = row["block"] * block, row["size"]
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(2 * min(block + header, size - first), 2 * first), "<u2")
                marks = np.flatnonzero(ids[:block] == separator) + first
                starts = np.concatenate(([0] if first == 0 else [], marks + 1)).astype(np.int64)
                ends = np.concatenate((marks if first == 0 else marks[1:], [-1] if len(starts) else [])).astype(np.int64)
                keep = starts < size
                starts, ends = starts[keep], ends[keep]
                heads = [ids[s - first:s - first + header].tolist() for s in starts.tolist()] if header else [[]] * len(starts)
                # the block's own row comes first: its number of separators, and where the first one is
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * (len(starts) + 1)), pa.array([row["block"]] * (len(starts) + 1)),
                     pa.array([None, *starts.tolist()], pa.int64()),
                     pa.array([int(marks[0]) if len(marks) else None, *(None if e < 0 else e for e in ends.tolist())], pa.int64()),
                     pa.array([len(marks), *range(len(starts))], pa.int64()), pa.array([None, *heads], pa.list_(pa.int32())),
                     pa.array([size] * (len(starts) + 1))],
                    names=["file", "block", "start", "finish", "number", "header", "size"])

    found = blocks.mapInArrow(scan, "file string, block bigint, start bigint, finish bigint, number bigint, "
                                    "header array<int>, size bigint")
    order = Window.partitionBy("file").orderBy("block")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    edges = found.where("start is null").select(
        "file", "block", F.first("finish", ignorenulls=True).over(later).alias("next"),
        F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    ordinal = F.col("before") + F.col("number") + F.when(F.col("block") > 0, 1).otherwise(0)
    end = F.coalesce("finish", "next", "size")
    # documents are as many as the corpus has, so they are never sent to every task
    return found.where("start is not null").hint("merge").join(edges, ["file", "block"]).select(
        "file", ordinal.alias("ordinal"), "start", (end - F.col("start") - header).alias("n_tokens"), "header")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents of ``data_dir``, from flat token files written for them. A null text has none, a
    null id stays null, and rows that repeat an id are counted each."""
    path = f"{work_dir(spark, 'tokens')}/flat"
    write_token_files(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), path, read_definition())
    counts = count_tokens(spark, path, header=HEADER)
    digits = [F.shiftleft(F.get("header", F.lit(i)).cast("bigint"), 15 * i) for i in range(HEADER)]
    doc_id = F.when(F.array_min("header") < 32767, digits[0] + digits[1] + digits[2] + digits[3] + digits[4])
    return counts.select(doc_id.alias("doc_id"), "n_tokens", F.element_at(F.split("file", "/"), -1).alias("file"), "ordinal")
