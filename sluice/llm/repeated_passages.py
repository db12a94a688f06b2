"""Passages that occur in several documents, by a sparse suffix array over minimiser positions."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.words import Words, find_words, grams, mix, slices
from sluice.session import stage

#: Shortest passage that is reported, in words.
MIN_WORDS = 50
#: Words that choose a position. Every MIN_WORDS words hold MIN_WORDS - GRAM + 1 such grams, and the
#: smallest hash among them is retained, so equal passages always share a retained position.
GRAM = 8
_BEFORE, _AFTER = MIN_WORDS - GRAM, MIN_WORDS
#: Suffixes that are compared at a time.
_ROWS = 1 << 15
#: Suffixes in a range, on average: a task holds one range in memory.
RANGE_ROWS = 1 << 16
_FACTORS = np.random.default_rng(3).integers(0, 2**63, _BEFORE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOUND = ["doc_id", "start_word", "end_word", "other_id", "window"]
_SUFFIX = "key bigint, after binary, before binary, doc_id bigint, at int"


def retained(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The positions whose suffixes are retained, and the hashes of the grams there."""
    hashes, left = grams(words, GRAM)
    width = MIN_WORDS - GRAM + 1
    if len(hashes) < MIN_WORDS:
        return np.zeros(0, np.int64), hashes[:0]
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    inside = np.flatnonzero(left[:len(windows)] >= MIN_WORDS)
    at = [part + windows[part].argmin(axis=1) for part in np.array_split(inside, len(inside) // 65536 + 1)]
    at = np.unique(np.concatenate(at))
    return at, hashes[at]


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in slices(batch.column(1)):
            words = find_words(data, offsets)
            at, keys = retained(words)
            row = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column(0).slice(start, end - start).take(pa.array(row)),
                 pa.array((at - words.first[row]).astype(np.int32))], names=["key", "doc_id", "at"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each wanted position the codes of the words from it on, and of those before it, nearest first.
    Codes are never 0; 0 stands beyond the text's ends."""
    for batch in batches:
        for start, end, data, offsets in slices(batch.column(1)):
            words = find_words(data, offsets)
            wanted = batch.column(2).slice(start, end - start)
            row = np.repeat(np.arange(end - start), np.diff(wanted.offsets.to_numpy()))
            at = wanted.flatten().to_numpy()
            fits = at < np.diff(words.first)[row]  # rows that repeat an id may differ in length
            row, at = row[fits], at[fits]
            keys = grams(words, GRAM)[0][words.first[row] + at]
            codes = np.append((words.hashes >> np.uint64(32)).astype(">u4") | np.uint32(1), np.zeros(1, ">u4"))
            place = (words.first[row] + at)[:, None]
            after, before = place + np.arange(_AFTER), place - 1 - np.arange(_BEFORE)
            after = np.where(after < words.first[row + 1][:, None], after, len(codes) - 1)
            before = np.where(before >= words.first[row][:, None], before, len(codes) - 1)

            def packed(index: np.ndarray, codes: np.ndarray = codes) -> pa.Array:
                size = index.shape[1] * 4
                return pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(size), len(index), [None, pa.py_buffer(codes[index].astype(">u4").tobytes())]).cast(pa.binary())

            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), packed(after), packed(before),
                 batch.column(0).slice(start, end - start).take(pa.array(row)), pa.array(at.astype(np.int32))],
                names=["key", "after", "before", "doc_id", "at"])


def _common(codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading words two rows of codes share."""
    shared = np.zeros(len(left), np.int64)
    for at in range(0, len(left), _ROWS):
        part = slice(at, at + _ROWS)
        mine = codes[left[part]]
        same = (mine == codes[right[part]]) & (mine != 0)
        shared[part] = np.where(same.all(axis=1), codes.shape[1], same.argmin(axis=1))
    return shared


def _codes(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """The word codes of a column whose values hold ``size`` of them each, copied once."""
    codes, at = np.empty((len(column), size), np.uint32), 0
    for chunk in filter(len, column.chunks):
        values = np.frombuffer(chunk.buffers()[2], ">u4", size * (chunk.offset + len(chunk)))
        codes[at:at + len(chunk)] = values[size * chunk.offset:].reshape(-1, size)
        at += len(chunk)
    return codes


def _windows(rows: np.ndarray, key: np.ndarray, after: np.ndarray,
             before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The passages of exactly MIN_WORDS words around the positions in ``rows``, by the number of their words from the
    position on: that number, the places in ``rows`` that have such a passage, and its hashes."""
    ahead, back = key[rows].view(np.uint64), np.zeros(len(rows), np.uint64)
    for i in range(_BEFORE):
        back += before[rows, i] * _FACTORS[i]
    for size in range(1, _AFTER + 1):
        last, rest = after[rows, size - 1], MIN_WORDS - size
        ahead = mix(ahead + last)
        if rest > _BEFORE:
            continue
        if rest < _BEFORE:  # the window moves on by a word
            back -= before[rows, rest] * _FACTORS[rest]
        whole = np.flatnonzero((last != 0) & (before[rows, rest - 1] != 0) if rest else last)
        if len(whole):
            yield size, whole, mix(ahead[whole]) + mix(back[whole])


def _repeated_windows(rows: np.ndarray, key: np.ndarray, doc: np.ndarray, after: np.ndarray,
                      before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which passages of exactly MIN_WORDS words around each position in ``rows`` also occur in another document: the fewest and
    the most words from the position on in such a passage (0: none), and a document that shares the first one."""
    doc = doc[rows]
    fewest, most, other = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for size, whole, window in _windows(rows, key, after, before):
        order = np.argsort(window)
        new = np.concatenate(([True], window[order][1:] != window[order][:-1]))
        row, group, first = whole[order], np.cumsum(new) - 1, np.flatnonzero(new)
        low, high = (pick.reduceat(doc[row], first)[group] for pick in (np.minimum, np.maximum))
        row, low, high = (x[low != high] for x in (row, low, high))
        fresh = most[row] == 0
        fewest[row[fresh]] = size
        other[row[fresh]] = np.where(doc[row] == low, high, low)[fresh]
        most[row] = size
    return fewest, most, other


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the sorted suffixes: each is compared with the nearest three of other documents on either side, in the
    order of what follows and in that of what precedes, and the match is extended both ways. Where a gram has more
    than two suffixes, the nearest ones may hide a match further off, so its windows are compared as well. The first and
    the last gram may go on in another range: the hashes of their windows are given for a comparison over all ranges."""
    table = pa.Table.from_batches(list(batches)) if batches else None
    if not table or not table.num_rows:
        return
    key, doc, at = (table[name].to_numpy() for name in ("key", "doc_id", "at"))
    after, before = _codes(table["after"], _AFTER), _codes(table["before"], _BEFORE)
    del table
    by_before = np.lexsort((doc, *(before[:, i] for i in range(15, -1, -1)), key))
    for order in (np.arange(len(key)), by_before):
        run = np.concatenate(([True], (doc[order][1:] != doc[order][:-1]) | (key[order][1:] != key[order][:-1])))
        first = np.flatnonzero(run)
        which = np.cumsum(run) - 1
        last = np.append(first[1:], len(order)) - 1
        for step in (-3, -2, -1, 1, 2, 3):
            other = which + step
            there = (other >= 0) & (other < len(first))
            mine = order[there]
            near = order[(last if step < 0 else first)[other[there]]]
            same = (key[mine] == key[near]) & (doc[mine] != doc[near])
            mine, near = mine[same], near[same]
            back, ahead = _common(before, mine, near), _common(after, mine, near)
            long = back + ahead >= MIN_WORDS
            mine, near, back, ahead = mine[long], near[long], back[long], ahead[long]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[mine]), pa.array((at[mine] - back).astype(np.int32)),
                 pa.array((at[mine] + ahead).astype(np.int32)), pa.array(doc[near]), pa.nulls(len(mine), pa.int64())],
                names=_FOUND)
    edge = np.flatnonzero((key == key[0]) | (key == key[-1]))
    for size, whole, window in _windows(edge, key, after, before):
        order = np.lexsort((doc[edge[whole]], window))
        row, window = edge[whole[order]], window[order]
        first = np.concatenate(([True], window[1:] != window[:-1]))
        last, group = np.append(first[1:], True), np.cumsum(first) - 1
        # what several documents of this range share is found within it, and two of them, without place, stand for it in others
        alone = (doc[row[first]] == doc[row[last]])[group]
        row, window, alone = (x[alone | first | last] for x in (row, window, alone))
        ends = (at[row] + size).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(ends - np.int32(MIN_WORDS), mask=~alone), pa.array(ends, mask=~alone),
             pa.nulls(len(row), pa.int64()), pa.array(window.view(np.int64))], names=_FOUND)
    begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(begins, len(key)))
    many = np.flatnonzero(np.repeat(sizes, sizes) > 2)
    fewest, most, other = _repeated_windows(many, key, doc, after, before)
    there = most > 0
    at = at[many][there]
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[many][there]), pa.array((at + fewest[there] - MIN_WORDS).astype(np.int32)),
         pa.array((at + most[there]).astype(np.int32)), pa.array(other[there]), pa.nulls(len(at), pa.int64())], names=_FOUND)


def repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every stretch of at least 50 words that also occurs in another document: ``doc_id``, ``start_word``,
    ``end_word`` (exclusive), ``n_words`` and ``other_id``, one document that shares its first passage.

    Words are runs of characters other than white space, compared as written. Overlapping and adjoining
    passages of a document are one stretch.

    1. Of every 43 successive eight-word grams the position with the smallest hash is retained.
    2. Positions whose gram occurs in several documents get the words around them.
    3. These suffixes are sorted by gram and following words, dealt out by range, so that a passage in very
       many documents is spread over tasks; neighbours are compared and extended left and right. Windows of 50
       words, grouped by hash, find the matches between suffixes of one gram that are no neighbours, also
       where they are in different ranges.

    Null and empty texts have no passages. Rows without id are left out, and rows that share an id count as
    one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("doc_id is not null")
    positions = stage(spark, texts.mapInArrow(_positions, "key bigint, doc_id bigint, at int"), "positions")
    shared = positions.groupBy("key").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a <> b")
    shared = stage(spark, shared.select("key", "n"), "grams")  # read anew, so that Spark can split a frequent key's join
    # a given number of ranges stays: Spark would merge ranges by their compressed size, which is tiny for repetitive text
    ranges = (shared.agg(F.sum("n")).first()[0] or 0) // RANGE_ROWS + 1
    wanted = (positions.join(shared, "key", "left_semi")
              .groupBy("doc_id").agg(F.collect_set("at").alias("wanted")))
    # one way at every size: the texts move to the positions, and only those are held in memory
    suffixes = texts.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(_suffixes, _SUFFIX)
    ordered = suffixes.repartitionByRange(ranges, "key", "after", "doc_id").sortWithinPartitions("key", "after", "doc_id")
    found = stage(spark, ordered.mapInArrow(
        _matches, "doc_id bigint, start_word int, end_word int, other_id bigint, window bigint"), "matches")
    edges = found.where("window is not null").drop("other_id")
    owners = stage(spark, edges.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .where("low <> high"), "windows")  # read anew, so that Spark can split a frequent window's join
    across = edges.where("start_word is not null").join(owners, "window").select(
        "doc_id", "start_word", "end_word", F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
        .alias("other_id"))
    found = found.where("window is null").drop("window").unionByName(across)
    found = found.groupBy("doc_id", "start_word", "end_word").agg(F.min("other_id").alias("other_id"))
    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start_word") <= reach, 0).otherwise(1)
    return (found.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(order))
            .groupBy("doc_id", "stretch").agg(
                F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
                F.min(F.struct("start_word", "other_id")).alias("first"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"),
                    F.col("first.other_id").alias("other_id")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents of ``data_dir``."""
    return repeated_passages(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
