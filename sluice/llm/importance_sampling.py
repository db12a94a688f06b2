"""Drawing documents that resemble a target corpus, by importance weights of hashed word features.

The features of a text are its single words and its pairs of adjacent words, repeats included. Each falls into
one of a fixed number of buckets by its CRC-32. A bucket's gain is the logarithm of its share in the target over its
share in the documents; a document's weight is the mean gain of its features. Adding Gumbel noise to the weights
and taking the greatest sums draws without replacement, in proportion to the weights.

CRC-32 is linear: the checksum of a span is the XOR of one contribution per byte, which depends only on the byte and
its distance from the span's end, and of a constant for the span's length. All features of a batch are therefore
hashed at once from a table by position, without a loop over features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import PUNCTUATION, find_words, slices
from sluice.operators import scan
from sluice.session import stage

BUCKETS = 10_000
#: Bytes that one row of the position table reaches back; longer spans are folded in blocks of this size.
REACH = 64
#: Bytes of text hashed together: the arrays of a slice stay in the processor's cache.
SLICE_BYTES = 1 << 18
_ONES = np.uint32(0xFFFFFFFF)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _position_table() -> np.ndarray:
    """``table[d, b]``: what byte ``b`` with ``d`` bytes after it adds to a CRC-32."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> np.uint32(1)) ^ np.where(last & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    table = np.empty((REACH + 4, 256), dtype=np.uint32)
    table[0] = last
    for d in range(1, len(table)):
        table[d] = (table[d - 1] >> np.uint32(8)) ^ last[table[d - 1] & np.uint32(255)]
    return table


_TABLE = _position_table()


def _advance(state: np.ndarray, count: int) -> np.ndarray:
    """Checksum states after ``count`` (at least 4, at most ``REACH``) more zero bytes."""
    parts = [_TABLE[count - 1 - i][(state >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def _length_constants() -> np.ndarray:
    """The state after 0 .. ``REACH`` zero bytes, from the initial state of all ones."""
    states = np.full(REACH + 1, _ONES, dtype=np.uint32)
    for n in range(1, REACH + 1):
        states[n] = (states[n - 1] >> np.uint32(8)) ^ _TABLE[0][states[n - 1] & np.uint32(255)]
    return states


_LENGTHS = _length_constants()


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each span; spans may overlap but not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = (ends - starts - 1) // REACH + 1
    head = ends - starts - (blocks - 1) * REACH  # the first block takes what the whole ones leave
    if (blocks == 1).all():
        return _LENGTHS[head] ^ _block_sums(data, starts, head) ^ _ONES
    first = np.cumsum(blocks) - blocks
    number = np.arange(first[-1] + blocks[-1]) - np.repeat(first, blocks)
    sizes = np.where(number == 0, np.repeat(head, blocks), REACH)
    begins = np.where(number == 0, np.repeat(starts, blocks), np.repeat(starts + head, blocks) + (number - 1) * REACH)
    sums = _block_sums(data, begins, sizes)
    state = _LENGTHS[head] ^ sums[first]
    left = np.flatnonzero(blocks > 1)
    step = 1
    while len(left):
        state[left] = _advance(state[left], REACH) ^ sums[first[left] + step]
        step += 1
        left = left[blocks[left] > step]
    return state ^ _ONES


def _block_sums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The XOR of all byte contributions of each block of 1 to ``REACH`` bytes."""
    first = np.cumsum(sizes) - sizes
    after = np.repeat((first + sizes - 1).astype(np.int32), sizes)
    place = np.arange(len(after), dtype=np.int32)
    after -= place
    place += np.repeat((starts - first).astype(np.int32), sizes)
    after <<= 8
    after += data[place]
    return np.bitwise_xor.reduceat(_TABLE.ravel()[after], first)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of whole texts: the words' buckets, the buckets of the pairs they begin, which words begin a pair
    and the first word of each text (and the end)."""
    for _, _, data, offsets in slices(texts, SLICE_BYTES):
        words = find_words(data, offsets, gap=PUNCTUATION)
        sizes = words.ends - words.starts
        # the words in lower case, one space after each
        ends = np.cumsum(sizes + 1) - 1
        joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, dtype=np.uint8)
        gaps = np.zeros(len(joined), dtype=bool)
        gaps[ends] = True
        joined[~gaps] = _LOWER[data[~PUNCTUATION[data]]]
        begins = np.flatnonzero(words.left() > 1)
        pairs = span_checksums(joined, (ends - sizes)[begins], ends[begins + 1])
        yield span_checksums(joined, ends - sizes, ends) % BUCKETS, pairs % BUCKETS, begins, words.first


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task returns one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for words, pairs, _, _ in _features(batch.column(0)):
                total += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():  # one row per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in the target over that in the documents, rounded down;
    one is added to every count."""
    s, t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(documents.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain of the features, rounded down) per row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], [], []
            for words, pairs, begins, first in _features(batch.column(1)):
                gain = gains[words]
                gain[begins] += gains[pairs]
                total = np.concatenate(([0], np.cumsum(gain)))
                n_words = np.diff(first)
                n_features = np.maximum(2 * n_words - 1, 0)
                for column, values in zip(columns, (n_words, n_features, np.diff(total[first]) // np.maximum(n_features, 1)),
                                          strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64)) for c in columns)],
                names=["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` with a greater chance.

    Returns for every document ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3 and so on from
    the greatest score, null for those not drawn. The noise in a score follows from the seed and the id, so a repeated
    run draws the same documents. Equal scores rank by id; rows with the same id are ranked each, and a null id
    counts as an empty one. Null and empty texts have no features and weight 0. Both tables may be empty.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = importance_weights(docs, gains, id_col, text_col).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # ranks come from ranges of the whole order, so that no task sorts all documents
    order = ["out", "down", "doc_id", "n_features", "weight"]
    ranges = scan.in_blocks(scored.select("*", (F.col("n_words") < min_words).alias("out"), (-F.col("score")).alias("down")),
                            [], order)
    drawn = ranges.where("not out").count() * percent // 100
    ranked = scan.ordinal(ranges, [], order, F.col("_block"), "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("out") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` drawn towards the texts of its benchmark."""
    return resample(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                    spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
