"""Document quality: kernel ridge regression on text statistics through random Fourier features."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import Words, find_words, grams, slices
from sluice.session import stage

#: Random features; the normal equations have as many rows.
FEATURES = 192
#: Tasks that sum the normal equations; each sends one matrix of FEATURES squared to the driver.
SUM_TASKS = 32
#: Scores are calibrated on counts in this many bins.
BINS = 2000
RIDGE = 1e-3
ACCEPT = 0.3
_MARKS = {"upper": (65, 91), "lower": (97, 123), "digit": (48, 58), "high": (128, 256)}


def _repeated(words: Words, values: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Per text, how many of the taken values repeat an earlier one."""
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[take]
    values = values[take]
    order = np.lexsort((values, texts))
    texts, values = texts[order], values[order]
    again = (texts[1:] == texts[:-1]) & (values[1:] == values[:-1])
    return np.bincount(texts[1:][again], minlength=len(words.first) - 1)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text, over the whole text; an empty text has zeros."""
    words, n = find_words(data, offsets), len(offsets) - 1
    chars, count = np.diff(offsets), np.diff(words.first)

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(of, 1)

    def per_word(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(count, 1)

    length = words.ends - words.starts
    runs, left = grams(words, 5)
    same = np.zeros(len(length))
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (left[:-1] > 1)
    columns = [np.log1p(count), np.log1p(chars)]
    columns += [share((data >= a) & (data < b), chars) for a, b in _MARKS.values()]
    columns += [share(np.isin(data, list(marks)), chars) for marks in (b"#*$%&|<>", b".,;:", b"!?")]
    columns += [share(data == 10, count), per_word(length), np.sqrt(per_word(length.astype(float) ** 2)),
                per_word(length == 1), per_word(same),
                _repeated(words, words.hashes, np.ones(len(length), bool)) / np.maximum(count, 1),
                _repeated(words, runs, left >= 5) / np.maximum(count, 1)]
    return np.stack(columns, axis=1).reshape(n, -1)


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in slices(batch.column(1)):
            found = text_statistics(data, offsets)
            values = pa.array(found.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start),
                 pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], values)],
                names=["doc_id", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


@dataclass
class QualityModel:
    """A fitted model: standardisation, random frequencies and phases, ridge weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        z = np.cos(((stats - self.mean) / self.scale).clip(-6, 6) @ self.frequencies + self.phases)
        return np.concatenate([z * np.sqrt(2 / len(self.phases)), np.ones((len(z), 1))], axis=1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools.pop()
            pools.append([(u * x + v * w) / (x + w), x + w, m + n])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(labelled: DataFrame, seed: int = 3) -> QualityModel | None:
    """Fit on rows of ``stats`` (array of numbers) and ``label`` (0 or 1); None if there are none.

    Every labelled row counts. Each of at most SUM_TASKS tasks sums its part of the normal equations;
    a fifth of the rows, chosen by a hash, is left for the calibration, of which bins reach the driver.
    """
    parts = labelled.withColumn("part", F.pmod(F.xxhash64("stats"), F.lit(5)))
    n = parts.agg(F.max(F.size("stats"))).first()[0]
    if not n:
        return None
    moments = parts.agg(*[f(F.col("stats")[i]) for i in range(n) for f in (F.avg, F.stddev_pop)]).first()
    draw = np.random.default_rng(seed)
    scale = np.array(moments[1::2], dtype=float)
    model = QualityModel(np.array(moments[::2], dtype=float), np.where(scale > 1e-9, scale, 1.0),
                         draw.normal(0, 1 / np.sqrt(n), (n, FEATURES)), draw.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                z = model.features(_matrix(part.column(0)))
                total += z.T @ np.column_stack([z, np.asarray(part.column(1), dtype=float)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    rows = parts.where("part > 0").select("stats", "label").coalesce(SUM_TASKS).mapInArrow(sums, "total binary")
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for row in rows.toLocalIterator():
        total += np.frombuffer(row[0]).reshape(total.shape)
    ridge = RIDGE * max(total[-1, -2], 1.0) / FEATURES
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(FEATURES + 1), total[:, -1])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch.column(0))) if len(batch) else np.zeros(0)
            at = ((raw.clip(-0.5, 1.5) + 0.5) / 2 * (BINS - 1)).round().astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["bin", "label"])

    counts = (parts.where("part = 0").select("stats", F.col("label").cast("double").alias("label"))
              .mapInArrow(bins, "bin bigint, label double").groupBy("bin")
              .agg(F.avg("label"), F.count("*")).orderBy("bin").collect())
    if counts:
        at, mean, weight = (np.array(x, dtype=float) for x in zip(*counts, strict=True))
        model.knots, model.levels = at / (BINS - 1) * 2 - 0.5, isotonic(mean, weight)
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def _learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str,
           text_col: str) -> tuple[DataFrame, QualityModel | None]:
    """Statistics of all documents, and the model fitted on the labelled ones that are not held out."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    stats = stage(spark, texts.mapInArrow(_statistics_batches, "doc_id bigint, stats array<double>"), "statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    return stats, fit(stats.join(known.where(~held_out(F.col("doc_id"))), "doc_id").select("stats", "label"))


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns. The statistics are taken
    again beside the texts, which is cheaper than moving the texts to their scores."""
    _, model = _learn(spark, docs, labels, id_col, text_col)
    at = docs.columns.index(text_col)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column(at)):
                good = model.score(text_statistics(data, offsets)) >= ACCEPT
                yield batch.slice(start, end - start).filter(pa.array(good))

    return docs.mapInArrow(accepted, docs.schema) if model else docs


def quality_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); held-out ids and null labels are not
    learned from. Statistics cover whole texts; null counts as empty. Rows that repeat an id are scored
    each; without usable labels every score is 0.5. ``predicted`` is 1 from a score of 0.3 on.
    """
    stats, model = _learn(spark, docs, labels, id_col, text_col)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_matrix(batch.column(1))) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    return stats.mapInArrow(scores, "doc_id bigint, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of ``data_dir``, learned from its labels."""
    return quality_scores(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")),
                          spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
