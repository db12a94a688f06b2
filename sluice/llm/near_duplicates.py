"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full sets."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.words import find_words, mix, shingle_sets, slices
from sluice.session import stage

SHINGLE_WORDS = 5
TREES = 24
#: Hash values in a tree's label; neighbours must agree on the first MAX_SHARED of them, or on fewer
#: if pairs at the wanted similarity would else share them in no tree with a probability above MISSED.
DEPTH = 8
MAX_SHARED = 6
MISSED = 1e-4
#: A region of at most this many documents is compared in full; a larger one is split by its next value.
FULL_REGION = 9

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 2**31, (TREES * DEPTH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RNG.integers(0, 2**32, (TREES * DEPTH, 1), dtype=np.uint32)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the set, as 16-bit values."""
    low, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(low), 4096):
        part = ((low[at:at + 4096] ^ _MASKS) * _FACTORS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    least = least ^ (least >> np.uint32(15))
    return ((least * np.uint32(0x2C1B3C6D)) >> np.uint32(16)).astype(">u2")


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in slices(batch.column(1)):
            sizes, keys, labels = [], [], []
            for found in shingle_sets(find_words(data, offsets, lower=True), SHINGLE_WORDS):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                labels.append(_signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(labels, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "labels"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in slices(batch.column(1)):
            sets = list(shingle_sets(find_words(data, offsets, lower=True), SHINGLE_WORDS))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.ListArray.from_arrays(ends, pa.array(values))],
                names=["doc_id", "shingles"])


def _names(labels: np.ndarray, values: int) -> np.ndarray:
    """One number for each label's tree and leading hash values, the same in every task."""
    text = labels[:, 1:].copy()
    text[:, 2 * values:] = 0
    name = mix(labels[:, 0].astype(np.uint64))
    for part in text.view("<u8").T:
        name = mix(name + part)
    return name.view(np.int64)


def _shared_values(percent: int) -> int:
    """How many leading values neighbours must share, so that hardly any pair of ``percent`` % is missed."""
    return max(n for n in range(1, MAX_SHARED + 1) if n == 1 or (1 - (percent / 100) ** n) ** TREES <= MISSED)


def _sizes(new: np.ndarray) -> np.ndarray:
    """For each row the length of its run, where ``new`` marks the first row of every run."""
    return np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new) - 1]


def _split_regions(labels: np.ndarray, new: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """First rows of the parts of sorted regions, and how many values the rows of a part share: a region goes one
    value deeper until it can be compared in full."""
    values = np.full(len(labels), shared)
    for depth in range(shared, DEPTH):
        large = _sizes(new) > FULL_REGION
        if not large.any():
            break
        at = 1 + 2 * depth
        other = (labels[1:, at:at + 2] != labels[:-1, at:at + 2]).any(axis=1)
        new = new | np.concatenate(([True], other & large[1:]))
        values[large] = depth + 1
    return new, values


def _candidate_batches(batches: Iterator[pa.RecordBatch], shared: int) -> Iterator[pa.RecordBatch]:
    """One range of the sorted orders: pairs (a, b) that share ``shared`` leading values and are neighbours or in
    one part of a region, and the members (a, region, label) of regions that are large or may go on in another range,
    with the number of values (full) that a member shares with all it was compared with, null if its part was too
    large for that or may go on."""
    table = pa.Table.from_batches(list(batches)) if batches else None
    if not table or not table.num_rows:
        return
    ids = table["doc_id"].to_numpy()
    width = 1 + 2 * DEPTH
    labels = np.frombuffer(b"".join(table["label"].to_pylist()), np.uint8).reshape(-1, width)
    new_region = np.concatenate(([True], (labels[1:, :1 + 2 * shared] != labels[:-1, :1 + 2 * shared]).any(axis=1)))
    region = np.cumsum(new_region) - 1
    large = _sizes(new_region) > FULL_REGION
    new_part, values = _split_regions(labels, new_region, shared)
    part, too_large = np.cumsum(new_part), _sizes(new_part) > FULL_REGION
    partly = too_large | (part == 1) | (part == part[-1])
    part = np.where(too_large, -1 - np.arange(len(ids)), part)
    left, right = [], []
    for step in range(1, FULL_REGION):
        group = region if step == 1 else part
        near = np.flatnonzero(group[step:] == group[:-step])
        left.append(ids[near])
        right.append(ids[near + step])
    a, b = np.concatenate(left), np.concatenate(right)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.nulls(len(a), pa.int64()),
         pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64())], names=["a", "b", "region", "label", "full"])
    rows = np.flatnonzero(large | (region == 0) | (region == region[-1]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[rows]), pa.nulls(len(rows), pa.int64()), pa.array(_names(labels[rows], shared)),
         pa.array(_names(labels[rows], DEPTH)), pa.array(values[rows], pa.int64(), mask=partly[rows])],
        names=["a", "b", "region", "label", "full"])


def _values(column: pa.Array) -> np.ndarray:
    """One row of hash values for each document."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, TREES * DEPTH)


def _common_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hub with many members (hub, labels) in a batch their number and the most frequent value of every hash
    function, or 0 where less than a third of them share one."""
    for batch in batches:
        hubs, group, size = np.unique(batch["hub"].to_numpy(), return_inverse=True, return_counts=True)
        common = np.zeros((len(hubs), TREES * DEPTH), "<u2")
        for at, column in enumerate(_values(batch["labels"]).T):
            found, times = np.unique(group << 16 | column, return_counts=True)
            order = np.lexsort((times, found >> 16))
            top = order[np.searchsorted(found[order] >> 16, np.arange(len(hubs)), "right") - 1]
            common[:, at] = np.where(3 * times[top] >= size, found[top] & 0xFFFF, 0)
        many = np.flatnonzero(size > FULL_REGION)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hubs[many]), pa.array(size[many]), pa.array([common[i].tobytes() for i in many], pa.binary())],
            names=["hub", "n", "common"])


def _own_label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A label from each hash value on that a document (doc_id, labels) shares neither with its hub (hub_labels) nor
    with most of the hub's members (common)."""
    for batch in batches:
        mine, hub, common = (_values(batch[name]) for name in ("labels", "hub_labels", "common"))
        row, at = np.nonzero((mine != hub) & (mine != common))
        values = np.lib.stride_tricks.sliding_window_view(np.hstack((mine, mine[:, :DEPTH - 1])), DEPTH, axis=1)[row, at]
        labels = np.hstack((at.astype(np.uint8)[:, None], np.ascontiguousarray(values).view(np.uint8)))
        ends = np.arange(len(row) + 1, dtype=np.int32) * labels.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row)), pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(labels.tobytes())])],
            names=["doc_id", "label"])


def _uncertain(members: DataFrame, percent: int) -> DataFrame:
    """Documents (a) that a neighbour at ``percent`` % may have missed with a probability above MISSED.

    A tree finds such a neighbour when it shares the values (full) down to which the document was compared with all
    others; a document without a row for a tree was compared in full at the least number of values.
    """
    similar, shared = min(percent, 99) / 100, _shared_values(percent)
    least = math.log1p(-similar ** shared)
    missed = F.coalesce(F.log1p(-F.pow(F.lit(similar), F.col("full"))), F.lit(0.0))
    return (members.groupBy("a").agg(F.sum(missed - F.lit(least)).alias("more"))
            .where(F.col("more") > math.log(MISSED) - TREES * least).select("a"))


def _unsettled(with_hub: DataFrame, known: DataFrame) -> DataFrame:
    """The members (a, hub) of those hubs whose members are not all in one component (node, component) yet."""
    hubs = (with_hub.join(known.select(F.col("node").alias("a"), "component"), "a", "left")
            .groupBy("hub").agg(F.min(F.coalesce("component", "a")).alias("first"),
                                F.max(F.coalesce("component", "a")).alias("last")))
    return with_hub.join(hubs.where("first < last").select("hub"), "hub", "left_semi").select("a", "hub")


def _own_value_pairs(spark: SparkSession, hub_pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of documents in large regions that share a hash value which neither their hub (a, hub) nor most of its
    members have.

    What a whole region shares, such as a template, cannot tell its documents apart; here every other value
    starts an order of its own, and a frequent one is split by the values after it.
    """
    labels = classes.select("doc_id", "labels")
    chosen = stage(spark, hub_pairs.where("a <> hub").groupBy("a").agg(F.min("hub").alias("hub"))
                   .join(labels, F.col("a") == F.col("doc_id")).select("doc_id", "hub", "labels").repartitionByRange("hub", "doc_id"), "members")
    common = (chosen.select("hub", "labels").mapInArrow(_common_batches, "hub bigint, n bigint, common binary")
              .groupBy("hub").agg(F.max_by("common", F.struct("n", "common")).alias("common")))
    hubs = stage(spark, labels.join(chosen.select(F.col("hub").alias("doc_id")).distinct(), "doc_id")
                 .select(F.col("doc_id").alias("hub"), F.col("labels").alias("hub_labels")).join(common, "hub", "left")
                 .select("hub", "hub_labels", F.coalesce("common", "hub_labels").alias("common")), "hubs")
    orders = chosen.join(hubs, "hub").select("doc_id", "labels", "hub_labels", "common").mapInArrow(
        _own_label_batches, "doc_id bigint, label binary")
    return _sorted_candidates(spark, orders, 1).where("region is null").select("a", "b")


def _sorted_candidates(spark: SparkSession, orders: DataFrame, shared: int) -> DataFrame:
    """Candidates and region members from sorted labels (doc_id, label), dealt out by range."""
    ordered = orders.repartitionByRange("label", "doc_id").sortWithinPartitions("label", "doc_id")
    return stage(spark, ordered.mapInArrow(lambda batches: _candidate_batches(batches, shared),
                                           "a bigint, b bigint, region bigint, label bigint, full bigint"), "candidates")


def _region_pairs(spark: SparkSession, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs within regions, whichever ranges hold their members (a, region, label): all pairs (a, b) of small
    regions, and each member of a large one with the region's hub (a, hub)."""
    labels = members.groupBy("region", "label").agg(F.count("*").alias("n"))
    regions = stage(spark, labels.groupBy("region").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "label"))["label"].alias("label")).where("size > 1"), "regions")
    # tables are written before they are joined, so that Spark can split a large region's join
    small = (members.join(regions.where(F.col("size") <= FULL_REGION).select("region"), "region")
             .groupBy("region").agg(F.collect_list("a").alias("all"))
             .select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a < b"))
    large = regions.where(F.col("size") > FULL_REGION)
    votes = stage(spark, members.join(large, ["region", "label"], "left_semi").groupBy("a").agg(
        F.count("*").alias("votes")), "votes")
    hubs = stage(spark, members.join(large.select("region"), "region").join(votes, "a").groupBy("region").agg(
        F.max(F.struct("votes", (-F.col("a")).alias("hub"))).alias("top"))
        .select("region", (-F.col("top.hub")).alias("hub")), "hubs")
    return small, stage(spark, members.join(hubs, "region").select("a", "hub").distinct(), "hubs")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` % similar."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (both.select("a", "b", common.alias("c"), (F.size("sa") + F.size("sb")).alias("n"))
            .where(F.lit(100) * F.col("c") >= F.lit(percent) * (F.col("n") - F.col("c"))).select("a", "b"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of five-word shingles (ASCII letters in lower case) have a
    Jaccard similarity of at least ``percent`` %; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks that document. The method is an LSH forest:

    1. Every document gets 24 labels of 8 MinHash values. Equal sets are one class from here on.
    2. Each tree is one sorted order of its labels, dealt out by range, so that no group is gathered
       in one task. Neighbours that share at least 6 leading values (5 for 80 %) are candidates. They form regions,
       which may go on over several ranges. A region of up to 9 documents is compared in full. A larger one is split
       by its next values until its parts can be compared in full. Each of its documents is also compared with the
       region's one hub, the document that most often has the most common label, and with those that share
       a value which neither the hub nor most of its members have: so documents meet that have more in
       common than a template.
       This is left out where the comparisons in full find such neighbours surely enough, and where hub pairs have
       brought all of a hub's members into one component.
    3. Candidates are confirmed on their full sets: hub pairs first, then the neighbours that are
       not yet in one component.

    Null, empty and blank texts have ``n_shingles`` 0 and are linked with nothing. Rows that share an
    id count as one node of the link graph; rows without id are never linked and have a null
    ``component_id``. An empty table gives an empty result; further columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stage(spark, texts.mapInArrow(
        _sketch_batches, "doc_id bigint, n_shingles bigint, set_key binary, labels binary"), "sketches")
    classes = (sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc_id"), F.first("labels").alias("labels"),
                    F.first("n_shingles").alias("n"), F.count("*").alias("copies")))
    classes = stage(spark, classes, "classes")
    size = 2 * DEPTH
    trees = classes.select("doc_id", F.explode(F.array(*[
        F.concat(F.lit(bytes([t])), F.expr(f"substring(labels, {t * size + 1}, {size})"))
        for t in range(TREES)])).alias("label"))
    found = _sorted_candidates(spark, trees, _shared_values(percent))
    sizes = classes.select("doc_id", "n")

    def possible(pairs: DataFrame) -> DataFrame:
        """Distinct pairs whose set sizes allow the similarity."""
        pairs = (pairs.where("a <> b").distinct()
                 .join(sizes.select(F.col("doc_id").alias("a"), F.col("n").alias("na")), "a")
                 .join(sizes.select(F.col("doc_id").alias("b"), F.col("n").alias("nb")), "b"))
        return pairs.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).select("a", "b")

    members = found.where("region is not null").select("a", "region", "label", "full")
    small, with_hub = _region_pairs(spark, members)
    hub_pairs = stage(spark, possible(small.unionByName(with_hub.select(
        F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b")))), "pairs")
    near_pairs = found.where("region is null").select("a", "b")
    uncertain = stage(spark, with_hub.join(_uncertain(members, percent), "a", "left_semi"), "uncertain")
    ends = hub_pairs.unionByName(near_pairs)
    ends = ends.select(F.col("a").alias("doc_id")).union(ends.select("b")).union(uncertain.select("a")).distinct()
    # one way at every size: the texts move to the ids, and only the ids are held in memory
    sets = stage(spark, texts.join(ends.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(
        _set_batches, "doc_id bigint, shingles array<bigint>"), "shingles")
    links = stage(spark, _confirmed(hub_pairs, sets, percent), "links")
    known = connected_components(spark, links)
    own_pairs = _own_value_pairs(spark, _unsettled(with_hub, known).join(uncertain, ["a", "hub"], "left_semi"), classes)
    near_pairs = stage(spark, possible(near_pairs.unionByName(own_pairs)), "pairs")
    rest = (near_pairs.join(known.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
            .join(known.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left")
            .where("ca is null or cb is null or ca <> cb").select("a", "b"))
    links = known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        _confirmed(rest, sets, percent))
    groups = connected_components(spark, links)
    named = (classes.join(groups, classes["doc_id"] == groups["node"], "left")
             .where("copies > 1 or component is not null")
             .select("set_key", F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents of ``data_dir``."""
    return near_duplicate_groups(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
