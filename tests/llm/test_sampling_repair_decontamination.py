"""Importance resampling, conversation repair and benchmark decontamination against brute-force versions. All texts
and chat turns are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sluice.llm import decontamination
from sluice.llm.conversations import EditSearch, repair_report, repaired_turns
from sluice.llm.decontamination import benchmark_matches, without_benchmark
from sluice.llm.importance_sampling import REACH, resample, span_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(n, seed, vocabulary=60):
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgé中") + str(draw.randrange(vocabulary // 9)) + draw.choice(["", ",", ".", "\n", "É", "X"])
                    for _ in range(n))


TEXTS = [None, "", " .,- ", "one", "ONE two", "x" * 5000 + " y", "中文" * 900, "a b " * 4000, *(prose(n, n) for n in range(15, 60)),
         *[prose(40, 41)] * 3, prose(9000, 5)]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves; one id is null."""
    rows = [(i, t, 1, "m", 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)],
                                 "doc_id bigint, text string, weight int, matches string, rank double").repartition(3)


def test_span_checksums():
    data = np.frombuffer(random.Random(3).randbytes(9000), np.uint8)
    draw = np.random.default_rng(3)
    for longest in (1, REACH, REACH + 1, 2 * REACH, 4000):
        starts = draw.integers(0, 5000, 200)
        ends = starts + draw.integers(1, longest + 1, 200)
        assert span_checksums(data, starts, ends).tolist() == [
            zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def test_resample(spark, docs):
    target = [prose(30, 77), None, "one two one two"]

    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in itertools.pairwise(words)]]

    rows = [*enumerate(TEXTS), (None, "no id")]
    s, t = Counter(b for _, x in rows for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    expected = {}
    for i, text in rows:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    eligible = sorted((-expected[i][2], i) for i, text in rows if len(words_of(text)) >= 20)
    ranks = {i: place for place, (_, i) in enumerate(eligible[:25 * len(eligible) // 100], 1)}
    items = spark.createDataFrame([(text,) for text in target], "text string")
    got = resample(spark, docs, items).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {
        i: (*expected[i], ranks.get(i)) for i in expected}
    assert len(got) == len(rows)
    assert resample(spark, docs.limit(0), items.limit(0)).count() == 0


def test_benchmark_matches(spark, docs, monkeypatch):
    long = TEXTS[-1].split()
    items = [(1, " ".join(long[100:125])), (2, " ".join(long[110:118]).upper()), (3, " ".join(long[114:117])), (30, None), (4, "?!"),
             (5, "two"), (6, " ".join(long[300:312])), (7, " ".join(long[300:312])), (8, "a b " * 9), (9, prose(40, 41)[30:]), (None, "one")]
    sizes = {i: min(10, len(words_of(x))) for i, x in items}
    expected = {}
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            size, item_words = sizes[name], words_of(item)
            windows = {tuple(item_words[k:k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add("" if name is None else str(name))
        expected[i] = len(words), hit, sorted(names)
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for chars in (decontamination.ITEM_CHARS, 90):  # all items at once, and in turns
        monkeypatch.setattr(decontamination, "ITEM_CHARS", chars)
        got = benchmark_matches(spark, docs, table, ["doc_id"]).collect()
        assert {r.doc_id: (r.matches.n_words, {k for s in r.matches.spans for k in range(s.start, s.end)}, r.matches["items"])
                for r in got} == expected
    assert expected[len(TEXTS) - 1][2] and benchmark_matches(spark, docs, table.limit(0), ["doc_id"]).where(
        "size(matches.spans) > 0").count() == 0


def test_without_benchmark(spark, docs):
    text = TEXTS[-1]
    found = [m.span() for m in WORD.finditer(text.translate(LOWER))][500:530]
    start, end = found[0][0], found[-1][1]
    items = spark.createDataFrame([(1, text[start:end]), (2, "one two")], "item_id int, text string")
    clean = without_benchmark(spark, docs, items)
    assert clean.schema == docs.schema
    left = dict(enumerate(TEXTS)) | {None: "no id", len(TEXTS) - 1: text[:start] + text[end:]}
    del left[4]  # all of it is an item
    assert {r.doc_id: r.text for r in clean.collect()} == left


def cheapest(turns):
    """Every series of edits of (initial, fault) turns, with up to two inserted turns in each gap."""
    sound = re.compile(r"(s?(ua)+)?")
    found = []
    for edits in itertools.product("KRD", repeat=len(turns)):
        for gaps in itertools.product(("", "I", "II"), repeat=len(turns) + 1):
            cost, roles, wanted = 5 * sum(map(len, gaps)), "", True
            for (initial, fault), edit, gap in zip([*turns, ("", None)], [*edits, ""], gaps, strict=True):
                roles += "." * len(gap)
                if edit == "D":
                    cost += 2
                elif edit:
                    wanted &= fault not in ("blank", "duplicate")
                    cost += (edit == "R") + 5 * (fault == "truncated")
                    roles += initial if edit == "K" else "."
            # a dot stands for whichever of user and assistant fits
            if wanted and any(sound.fullmatch(r) for r in fits(roles)):
                found.append((cost, "".join(itertools.chain(*itertools.zip_longest(gaps, edits, fillvalue="")))))
    return min(found)


def fits(roles):
    for start in ("ua", "au"):
        for system in (0, 1):
            yield "".join(r if r != "." else start[(i + system) % 2] for i, r in enumerate(roles))


def test_cheapest_edits():
    draw = random.Random(8)
    for _ in range(150):
        turns = [(draw.choice("suuaa "), draw.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(draw.randrange(5))]
        search = EditSearch()
        edits = "".join(search.add(*turn) for turn in turns)
        cost, rest = search.finish()
        assert (cost, edits + rest) == cheapest(turns), turns


def test_undecided_edits_stay_few():
    """Edits are written while a long conversation is still being read."""
    search, written = EditSearch(), 0
    for place in range(20_000):
        written += len(search.add("ua"[place % 2] if place % 50 else "s", None))
    assert written > 19_900


def test_repair_report(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes. \n"),
             (2, None, "user", "cut"), (2, 5, None, " \t"), (2, 7, "assistant", None), (3, 1, "tool", "Ok."), (3, 2, "tool", "Fine!"),
             (None, 1, "user", "é?"), (None, 2, "assistant", "ü!")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    got = {r.conv_id: r for r in repair_report(repaired_turns(table)).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    columns = "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    assert {i: tuple(r[c] for c in columns) for i, r in got.items()} == {
        1: (2, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.", "user:Hi?", "assistant:Yes. \n")),
        2: (1, 2, 0, 1, 2, 6, "DDD", digest()),
        3: (0, 0, 0, 0, 1, 2, "RR", digest("user:Ok.", "assistant:Fine!")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:é?", "assistant:ü!"))}
    assert repair_report(repaired_turns(table.limit(0))).count() == 0
