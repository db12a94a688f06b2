"""Rule-based quality: counts per text, and how far its letters and common words stray from its language.

Only DataFrame expressions are used, so texts never leave the JVM.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import stage

_SPACE = r"[\x20\x09-\x0D]+"
#: Character classes; a last class holds all other characters.
CLASSES = ("[a-z]+", "[A-Z]+", "[0-9]+", _SPACE, r"[.,;:!?'\x22()-]+", r"[#*$%&|<>]+")
_SYMBOLS = 5
#: Frequent function words of each language with a reference, in order of the alphabet.
COMMON_WORDS = {
    "de": "als auf aus das dem den der des die ein eine im in ist mit nicht sich und von werden zu für".split(),
    "en": "a and are as at be by for from he in is it of on or that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une".split(),
}
#: Texts shorter than this are not compared: their shares are mostly chance.
MIN_CHARS = 400
MIN_WORDS = 80
#: The greatest Jensen-Shannon distances (0 to 1) at which a text still passes.
MAX_CLASS_DISTANCE = 0.24
MAX_WORD_DISTANCE = 0.305


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _covered(hashes: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more, from the words' hashes."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 4, F.lit(0))), lambda x, i: F.xxhash64(
        x, *[F.get(hashes, i + step) for step in range(1, 5)]))

    def repeats(found: Column) -> Column:
        """Sorting the windows with their places brings equal ones together: no pairs are compared."""
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        again = _let(placed, lambda p: F.transform(F.filter(p, lambda x, i: (
            x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"]))), lambda x: x["at"]))
        return _let(F.sort_array(again), lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(
            F.lit(5), F.coalesce(F.get(at, i + 1) - x, F.lit(5)))), F.lit(0).cast("bigint"), lambda a, x: a + x))

    return _let(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("bigint")).otherwise(repeats(found)))


def _word_counts(words: Column, lang: Column) -> Column:
    """Counts of the language's common words, and of all other words; null without a reference."""
    counts = F.lit(None).cast("array<bigint>")
    for name, listed in COMMON_WORDS.items():
        known = F.array(*map(F.lit, listed))
        found = F.transform(words, _position_in(known))
        counts = F.when(lang == name, _let(found, _histogram(len(listed)))).otherwise(counts)
    return counts


def _position_in(known: Column) -> Callable[[Column], Column]:
    return lambda word: F.array_position(known, word)


def _histogram(size: int) -> Callable[[Column], Column]:
    return lambda found: F.array(*[
        (F.size(found) - F.size(F.array_remove(found, F.lit(i).cast("bigint")))).cast("bigint") for i in range(size + 1)])


def _distance(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, 0 for equal and 1 for disjoint ones."""
    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return _let(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(0.0)))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0) / 2

    terms = F.zip_with(shares(left), shares(right), lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts per document over its whole text, and its class and common-word histograms."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # generators hold the split words and the counts, so that later columns do not compute them again
    words = texts.select("*", F.explode(F.array(F.array_remove(F.split("text", _SPACE), ""))).alias("words"))
    chars = F.length("text")
    removed = [chars - F.length(F.regexp_replace("text", rule, "")) for rule in CLASSES]
    counted = words.select("*", F.explode(F.array(F.array(*removed))).alias("classes"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    other = chars - F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    return counted.select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
        (chars - F.col("classes")[3]).cast("bigint").alias("word_chars"),
        F.col("classes")[_SYMBOLS].cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _let(F.transform("words", lambda w: F.xxhash64(w)), _covered).alias("n_repeat_words"),
        F.concat("classes", F.array(other)).cast("array<bigint>").alias("classes"),
        _word_counts(F.col("words"), F.col("lang")).alias("common"))


def _references(measures: DataFrame) -> DataFrame:
    """Per language with a word list, the summed histograms of its documents that pass the basic rules:
    at most one row for each list."""
    def summed(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(F.col(name), F.lit(i))) for i in range(size)])

    rows = measures.where(F.col("lang").isin(list(COMMON_WORDS)) & ~F.col("base_failed"))
    most = max(map(len, COMMON_WORDS.values())) + 1
    return rows.groupBy("lang").agg(summed("classes", len(CLASSES) + 1).alias("all_classes"),
                                    summed("common", most).alias("all_common"))


def quality_verdicts(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, ``base_failed``, the two distances and ``kept``.

    A text fails the basic rules with fewer than 10 words, or with more than a fifth of its words in
    repeated five-word windows. Otherwise it is kept unless its character classes or its common words lie
    too far from those of its language, by the Jensen-Shannon distance. The references are summed over all
    documents of the language. Texts below the minimum lengths, and those whose language is null or has no
    word list, are not compared and have null distances. Null text counts as empty; rows that repeat an id
    are judged each; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = stage(spark, text_measures(docs, id_col, text_col, lang_col).withColumn("base_failed", failed), "measures")
    both = measures.join(F.broadcast(_references(measures)), "lang", "left")
    chars = F.aggregate("classes", F.lit(0).cast("bigint"), lambda a, x: a + x)
    common = F.slice("all_common", 1, F.greatest(F.size("common"), F.lit(1)))
    both = both.select(
        *[c for c in measures.columns if c not in ("lang", "classes", "common")],
        F.when((chars >= MIN_CHARS), _distance(F.col("classes"), F.col("all_classes"))).alias("class_distance"),
        F.when(F.col("n_words") >= MIN_WORDS, _distance(F.col("common"), common)).alias("word_distance"))
    near = (F.coalesce(F.col("class_distance") <= MAX_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return both.withColumn("kept", ~F.col("base_failed") & near)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based verdicts on all documents of ``data_dir``."""
    return quality_verdicts(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
