"""Packing documents into training sequences with length patterns fitted to the length histogram."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.bpe import encoder
from sluice.llm.words import slices
from sluice.session import stage

CAPACITY = 2048
#: The id that ends every document.
END = 0
#: Patterns among which repeats are fitted, and the steps of the fit.
PATTERNS = 8192
STEPS = 400
#: Parts of the fitted repeats that are tried; the plan with the fewest sequences is taken. What is not laid
#: down keeps short pieces for the best-fit step, which fills the gaps with them.
LAID = (0.6, 0.4, 0.2, 0.1)


def read_definition(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text", bits: int = 32) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids`` (little-endian, 32 or 16 ``bits`` each; an id that does not fit is an error).

    A document is the ids of its whole text (null: empty) and a closing 0. Only a longer one is cut,
    into full pieces behind a first one that takes the remainder.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition)
        for batch in batches:
            for first, _, data, offsets in slices(batch.column(1)):
                ids, at = bpe.encode(data, offsets)
                if len(ids) and ids.max() >> bits:
                    raise ValueError(f"the vocabulary needs more than {bits} bits")
                ids = np.insert(ids, at[1:], END).astype(f"<u{bits // 8}")
                at = at + np.arange(len(at))
                size = np.diff(at)
                count = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                head = size - (count - 1) * capacity
                start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[row])
                begin = np.append(at[row] + start, len(ids)).astype(np.int64) * (bits // 8)
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(begin), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(piece.astype(np.int32)),
                     pa.array(start.astype(np.int64)), pa.array(length.astype(np.int64)), values.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def length_patterns(histogram: np.ndarray, limit: int = PATTERNS) -> np.ndarray:
    """Up to ``limit`` patterns of two to four present lengths that fill a sequence exactly; rows are
    padded with 0. Lengths are drawn by their counts, so that frequent ones occur in many patterns."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    lengths = lengths[(lengths > 0) & (lengths < capacity)]
    if not len(lengths):
        return np.zeros((0, 4), np.int64)
    draw = np.random.default_rng(5)
    share = histogram[lengths] / histogram[lengths].sum()
    found = []
    for parts in (2, 3, 4):
        some = np.zeros((16 * limit, 4), np.int64)
        some[:, :parts - 1] = draw.choice(lengths, (len(some), parts - 1), p=share)
        rest = capacity - some.sum(axis=1)
        fits = (rest > 0) & (histogram[rest.clip(0)] > 0)
        some[:, parts - 1] = rest
        found.append(np.unique(np.sort(some[fits], axis=1)[:, ::-1], axis=0))
    more = np.concatenate(found[1:])  # all pairs that were drawn, and as many of the longer patterns as fit
    return np.concatenate([found[0], more[draw.permutation(len(more))]])[:limit]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeats whose lengths come nearest to the histogram in squares, by
    multiplicative steps."""
    target = histogram.astype(float).copy()
    target[0] = 0
    wanted = target[patterns].sum(axis=1)
    repeats = np.full(len(patterns), target.sum() / (3 * max(len(patterns), 1)))
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram))
        made[0] = 0
        repeats *= wanted / np.maximum(made[patterns].sum(axis=1), 1e-9)
    return repeats


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, repeats) that use every piece of the histogram exactly once.

    Patterns are fitted to the histogram once; a part of their repeats is rounded and laid down, and the
    residuals are packed best-fit. The work depends on the capacity alone.
    """
    open_lengths = histogram.copy()
    open_lengths[-1] = 0
    patterns = length_patterns(open_lengths)
    repeats = fit_repeats(patterns, open_lengths)
    return min((_lay(histogram, patterns, part * repeats) for part in LAID), key=lambda made: sum(n for _, n in made))


def _lay(histogram: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lay the rounded repeats down as far as the counts last, and pack the rest best-fit, longest first, whole
    runs of equal pieces at a time."""
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    made = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    for at in np.argsort(-repeats, kind="stable").tolist():
        lengths = tuple(x for x in patterns[at].tolist() if x)
        count = min([round(float(repeats[at])), *(int(left[x]) // lengths.count(x) for x in lengths)])
        if count > 0:
            made.append((lengths, count))
            for x in lengths:
                left[x] -= count
    open_rooms: list[int] = []  # sorted; for each, the half-filled sequences
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], count: int) -> None:
        room = capacity - sum(lengths)
        if room == 0:
            made.append((lengths, count))
            return
        if room not in rooms:
            rooms[room] = []
            insort(open_rooms, room)
        rooms[room].append((lengths, count))

    for length in range(capacity - 1, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                each = min(capacity // length, count)
                put((length,) * each, count // each)
                count -= count // each * each
                continue
            room = open_rooms[at]
            lengths, there = rooms[room].pop()
            if not rooms[room]:
                del rooms[room], open_rooms[at]
            each = min(room // length, count)
            used = min(there, count // each)
            if there > used:
                put(lengths, there - used)
            put(lengths + (length,) * each, used)
            count -= used * each
    return made + [x for some in rooms.values() for x in some]


def _places(made: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of ranks of each length: (length and first rank in one key), sequence, offset."""
    rows, used, sequence = [], {}, 0
    for lengths, count in made:
        for length, offset in zip(lengths, np.cumsum((0,) + lengths[:-1]).tolist(), strict=True):
            rank = used.get(length, 0)
            rows.append(((length << 48) + rank, sequence, offset))
            used[length] = rank + count
        sequence += count
    rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 1], rows[:, 2]


def place_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences of at most
    ``capacity`` ids as the fitted patterns and best fit find.

    ``pieces`` needs ``length`` (1 to ``capacity``); its other columns pass through, whatever their
    names. Only the histogram of at most ``capacity`` lengths reaches the driver, and only the plan made
    from it returns. A piece's rank among those of its length comes from counts per task and length, so
    no length is gathered in one task. An empty table gives an empty result.
    """
    rows = stage(spark, pieces.select(F.struct("*").alias("piece"), F.col("length").alias("size"),
                                      F.spark_partition_id().alias("block"),
                                      F.monotonically_increasing_id().alias("row")), "pieces")
    counts = rows.groupBy("size", "block").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in counts.groupBy("size").agg(F.sum("count")).collect():
        histogram[size] = count
    keys, sequences, offsets = _places(plan(histogram))
    before = counts.select("size", "block", F.coalesce(F.sum("count").over(
        Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("size", "block").orderBy("row")) - 1)
    ranked = ranked.join(before, ["size", "block"]).select(
        "piece", (F.shiftleft(F.col("size").cast("bigint"), 48) + F.col("base") + F.col("rank")).alias("key"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(1).to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                names=["piece", "sequence_id", "offset"])

    kind = rows.schema["piece"].dataType.simpleString()
    placed = ranked.mapInArrow(look_up, f"piece {kind}, sequence_id bigint, offset bigint")
    return placed.select("piece.*", "sequence_id", "offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``n_ids``, the joined ``ids`` of its pieces,
    and their ``doc_ids`` in the same order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_ids"), parts.alias("parts")).select(
        "sequence_id", "n_ids", F.expr("aggregate(parts, X'', (all, part) -> concat(all, part.ids))").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, definition: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with the CRC-32 of its ids in place of the ids."""
    pieces = token_pieces(docs, definition or read_definition())
    return place_pieces(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents of ``data_dir`` in training sequences."""
    return pack_documents(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
