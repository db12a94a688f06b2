"""Finding and removing passages of benchmark items in documents, by a suffix automaton of the items.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. A window is a number of
consecutive words of an item, or all words of a shorter item. The automaton accepts every run of words of every item.
A document's words are streamed through it; after each word it knows the longest run that ends there and is part of
an item, and its state tells which windows end there and which items hold them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from sluice.llm.words import PUNCTUATION, find_words, slices
from sluice.session import stage

WINDOW = 10
#: Characters of item texts in one automaton. More of them are taken in turns, each over all documents.
ITEM_CHARS = 1 << 20

_MATCHES = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])


class SuffixAutomaton:
    """All runs of words of a list of items, each item a list of word numbers.

    Each state stands for the runs that end at the same places of the items. Its longest run has ``length`` words,
    and ``link`` leads to the state of the longest run that ends at further places too.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.window = [-1], [0], window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.holders: dict[int, set[str]] = {}
        for name, words in items:
            for state in self._windows_of(words):
                self.holders.setdefault(state, set()).add(name)
        # the nearest state with windows on the way to the root, the state itself included
        self.marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.holders else self.marked[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, known, word)
        return new

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, before: int, state: int, word: int) -> int:
        """A state of its own for the shorter runs of ``state`` that are reached from ``before``."""
        short = self._add(dict(self.next[state]), self.length[before] + 1, self.link[state])
        self.link[state] = short
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = short
            before = self.link[before]
        return short

    def _windows_of(self, words: list[int]) -> Iterator[int]:
        size, state = min(self.window, len(words)), 0
        for place, word in enumerate(words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if place >= size:
                yield state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Windows in the words as (first word, word after the last, items), by their ends."""
        following, link, length, marked = self.next, self.link, self.length, self.marked
        state, run = 0, 0
        for place, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                run = length[state]
            if word in following[state]:
                state, run = following[state][word], run + 1
            found = marked[state]
            while found:
                size = min(length[found], self.window)
                if size <= run:
                    yield place - size, place, self.holders[found]
                found = marked[link[found]]


class ItemIndex:
    """The automaton of a set of items, with what maps the words of documents to its alphabet."""

    def __init__(self, names: list[str], texts: list[str | None], window: int = WINDOW):
        hashes, first = [], [0]
        for _, _, data, offsets in slices(pa.array(texts, pa.string())):
            words = find_words(data, offsets, lower=True, gap=PUNCTUATION)
            hashes.append(words.hashes)
            first += (words.first[1:] + first[-1]).tolist()
        joined = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.vocabulary, numbers = np.unique(joined, return_inverse=True)
        items = [(name, numbers[a:b].tolist()) for name, a, b in zip(names, first[:-1], first[1:], strict=True) if b > a]
        self.shortest = min([window, *(len(words) for _, words in items)])
        follows = [np.asarray(words[:-1]) * len(self.vocabulary) + words[1:] for _, words in items if len(words) > 1]
        self.pairs = np.unique(np.concatenate([*follows, np.zeros(0, np.int64)]))
        self.automaton = SuffixAutomaton(items, window)

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Runs of words that may hold a window, as (first word, word after the last, word numbers): each word and
        each pair of neighbours occurs in some item, so all other words would lead the automaton to its root."""
        if not len(self.vocabulary) or not len(hashes):
            return
        numbers = _position(self.vocabulary, hashes)
        joined = numbers[:-1] * len(self.vocabulary) + numbers[1:]
        linked = (numbers[:-1] >= 0) & (numbers[1:] >= 0) & (_position(self.pairs, joined) >= 0)
        inner = first[(first > 0) & (first < len(hashes))]
        linked[inner - 1] = False  # the next text begins
        starts = np.flatnonzero(np.concatenate(([True], ~linked)))
        ends = np.append(starts[1:], len(hashes))
        keep = (ends - starts >= self.shortest) & (numbers[starts] >= 0)
        for start, end in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True):
            yield start, end, numbers[start:end].tolist()


def _position(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``known``, -1 if it is not there."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _join(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends last, joined with those that it touches."""
    while spans and start <= spans[-1][1]:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _search(index: Broadcast, text_col: str,
            columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for batches of texts, with ``matches`` of earlier items if there were any: adds the index's
    windows to the matches and returns ``columns``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = batch.schema.names, []
            for row, end, data, offsets in slices(batch.column(names.index(text_col))):
                words = find_words(data, offsets, lower=True, gap=PUNCTUATION)
                first = words.first.tolist()
                hits: list = [None] * (end - row)
                for start, _, numbers in index.value.stretches(words.hashes, words.first):
                    text = bisect_right(first, start) - 1
                    spans, items = hits[text] = hits[text] or ([], set())
                    for a, b, holders in index.value.automaton.matches(numbers):
                        _join(spans, start - first[text] + a, start - first[text] + b)
                        items |= holders
                found += [(b - a, *(hit or ((), ()))) for a, b, hit in zip(first[:-1], first[1:], hits, strict=True)]
            if "matches" in names:
                for i, earlier in enumerate(batch.column(names.index("matches")).to_pylist()):
                    n_words, spans, items = found[i]
                    both: list[tuple[int, int]] = []
                    for start, end in sorted([*spans, *((s["start"], s["end"]) for s in earlier["spans"])],
                                             key=lambda span: (span[1], span[0])):
                        _join(both, start, end)
                    found[i] = n_words, both, {*items, *earlier["items"]}
            matches = pa.array([{"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)}
                                for n, spans, items in found], _MATCHES)
            yield pa.RecordBatch.from_arrays(
                [matches if c == "matches" else batch.column(names.index(c)) for c in columns], names=columns)
    return search


def benchmark_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, columns: list[str], window: int = WINDOW,
                      text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``columns`` of every document and ``matches``: ``n_words``, ``spans`` and ``items``.

    ``spans`` are the stretches of words that lie in windows of items, as numbers of the first word and of the word
    after the last; ``items`` are the ids, as sorted strings, of the items that hold one of these windows. Null texts
    have no words, items without words are never found, null item ids count as empty ones. Columns of ``docs`` named
    ``matches`` are replaced. Both tables may be empty.
    """
    kept = [c for c in columns if c != "matches"]
    found = docs.select(*kept, *([] if text_col in kept else [text_col]))
    listed = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                          F.col(item_text).cast("string").alias("text"))
    parts = max(1, -(-(listed.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS))
    for part in range(parts):
        # a bounded part of the items at a time: its automaton goes to all tasks
        chosen = listed.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.name for r in chosen], [r.text for r in chosen], window))
        last = part == parts - 1
        given = kept if last else [c for c in found.columns if c != "matches"]
        schema = StructType([found.schema[c] for c in given]).add("matches", from_arrow_type(_MATCHES))
        found = found.mapInArrow(_search(index, text_col, [*given, "matches"]), schema)
        if not last:
            found = stage(spark, found, "matches")
    return found


def _hit_words() -> Column:
    """How many words lie in the spans of ``matches``."""
    return F.aggregate("matches.spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])


def without_benchmark(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      most_percent: int = 50, text_col: str = "text") -> DataFrame:
    """``docs`` with every stretch of item windows cut out of the texts. Documents in which more than ``most_percent``
    of the words lie in such stretches are left out whole; all others stay, null and empty texts too."""
    others = F.struct(*[c for c in docs.columns if c != text_col])
    found = benchmark_matches(spark, docs.select(others.alias("others"), F.col(text_col).alias("text")), items,
                              ["others", "text"], window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, spans in enumerate(batch.column(2).to_pylist()):
                if spans:
                    data = texts[i].encode()
                    words = find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), gap=PUNCTUATION)
                    edges = [0, *(int(edge) for span in spans for edge in (
                        words.starts[span["start"]], words.ends[span["end"] - 1])), len(data)]
                    texts[i] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["others", "text"])

    left = found.where(100 * _hit_words() <= most_percent * F.col("matches.n_words")).select("others", "text", "matches.spans")
    return left.mapInArrow(cut, StructType(left.schema[:2])).select(
        *[F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of ``data_dir``, how many words lie in windows of benchmark items, and a digest of those items."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = benchmark_matches(spark, docs, items, ["doc_id"])
    return found.select("doc_id", "matches.n_words", _hit_words().alias("n_hit"),
                        F.size("matches.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
                        (F.size("matches.spans") > 0).alias("contaminated"))
