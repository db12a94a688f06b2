"""Corpus operators against brute-force versions on small documents, odd ones included (all texts are made up)."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_near_copies
from corpus_pipeline import run as run_pipeline
from sluice.llm import archives, fuse_filter, near_duplicates, token_files
from sluice.llm.exact_duplicates import duplicate_groups
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.packing import END, pack_documents, packed_sequences, place_pieces, plan, read_definition, token_pieces
from sluice.llm.private_data import find_private_data, redact
from sluice.llm.quality_classifier import good_documents, isotonic, quality_scores
from sluice.llm.quality_rules import quality_verdicts
from sluice.llm.repeated_passages import repeated_passages
from sluice.llm.selection import kept_documents
from sluice.llm.sentence_pieces import decode_pieces, encode_pieces, read_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(4)
VOCABULARY = ["".join(DRAW.choice("abdegilmnorstué") for _ in range(DRAW.randint(2, 8))) for _ in range(900)]
#: Extra columns carry names that operators might use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean, digest string, a int"


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def documents():
    shared = prose(70, 1)
    texts = [None, "", " \n\t", "one", "a b c", prose(200, 2), prose(200, 2), prose(200, 2) + "  ", prose(90, 3) + " " + shared,
             shared + "\n" + prose(120, 4), "x " * 3000, prose(30_000, 5), "中文 文字 💥 é", "WARC/1.1\r\n" * 40, prose(60, 6)]
    words = prose(400, 7).split()
    near = list(words)
    near[200] = "changed"
    texts += [" ".join(words), " ".join(near)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), None, "d", 1) for i, t in documents()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(4)


@pytest.fixture
def many_ranges(spark):
    """Small tables are dealt out over very many tasks."""
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect() if row.doc_id is not None}


def test_every_operator_takes_an_empty_table(spark, tmp_path):
    none, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int")
    results = [duplicate_groups(spark, none), near_duplicate_groups(spark, none), pack_documents(spark, none),
               find_private_data(none), redact(none), quality_scores(spark, none, labels), good_documents(spark, none, labels),
               quality_verdicts(spark, none), repeated_passages(spark, none), encode_pieces(none, read_model())]
    assert [r.count() for r in results] == [0] * len(results)
    archives.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "w"))
    assert archives.read_archive(spark, str(tmp_path / "w")).count() == 0


def test_exact_duplicates(spark, docs):
    texts, groups = dict(documents()), defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    got = by_id(duplicate_groups(spark, docs))
    for normal, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(normal.encode()).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000, 20_000])
def test_fuse_filter_has_no_false_negatives(size):
    keys = np.random.default_rng(size).integers(0, 2**63, size + 20_000).astype(np.uint64)
    data = fuse_filter.build(keys[:size])
    assert fuse_filter.contains(data, keys[:size]).all() and fuse_filter.contains(data, keys[size:]).mean() < 0.02


def test_near_duplicates(spark, docs):
    sets = {}
    for i, text in documents():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: min(j for j in sets if i == j or sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
                 for i in sets}
    got = by_id(near_duplicate_groups(spark, docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_near_duplicates_linked_only_through_one_document(spark):
    """Copies with two changed words each are close to their origin and not to each other."""
    words, draw, rows = prose(150, 9).split(), random.Random(9), []
    for i in range(300):
        copy = list(words)
        for at in (draw.randrange(5, 70), draw.randrange(80, 145)) if i != 123 else ():
            copy[at] = f"new{i}"
        rows.append((i, " ".join(copy)))
    groups = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_near_duplicates_of_one_document_in_many_ranges(spark, many_ranges):
    """The copies of one document fill many tasks, most of which do not hold the document itself."""
    words, draw, rows = prose(400, 9).split(), random.Random(9), []
    for i in range(1000):
        copy = list(words)
        for at in range(20, 380, 72) if i != 123 else ():
            copy[at + draw.randrange(60)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    groups = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in groups} == {0}


def test_near_duplicates_among_documents_of_one_template(spark):
    """Twins share 12 words beyond the template, which makes 82 % between strangers and 85 % between twins."""
    draw = random.Random(8)

    def words(n):
        return [f"{draw.getrandbits(40):x}" for _ in range(n)]

    template, texts = words(360), []
    for _ in range(500):
        other, both = words(28), words(12)
        texts += [" ".join(template + other + both), " ".join(template + words(28) + both)]
    ids = draw.sample(range(10_000), len(texts))
    groups = near_duplicate_groups(spark, spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string"))
    component = {row.doc_id: row.component_id for row in groups.collect()}
    twins = list(zip(ids[::2], ids[1::2], strict=True))
    assert all(component[x] in (x, min(pair)) for pair in twins for x in pair)
    assert sum(component[a] == component[b] for a, b in twins) >= 0.9 * len(twins)


def test_near_duplicates_in_one_group_are_not_searched_again(spark, monkeypatch):
    """Copies with one changed word each are all linked to one document at once."""
    words, searched, search = prose(150, 9).split(), [], near_duplicates._own_value_pairs

    def counted(spark, members, classes):
        searched.append(members.count())
        return search(spark, members, classes)

    monkeypatch.setattr(near_duplicates, "_own_value_pairs", counted)
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(100)]
    groups = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert searched == [0]


def test_documents_with_one_passage_in_common_are_few_candidates():
    """Sets of 100 shingles, 60 of them in common; documents 0 and 1 share 30 more."""
    draw = np.random.default_rng(3)
    sets = draw.integers(0, 2**63, (300, 100)).astype(np.uint64)
    sets[:, :60] = sets[0, :60]
    sets[1, :90] = sets[0, :90]
    labels = pa.array([near_duplicates._signature(s).tobytes() for s in sets], pa.binary())
    hubs = pa.array([299] * len(sets))
    common = next(near_duplicates._common_batches([pa.RecordBatch.from_arrays([hubs, labels], names=["hub", "labels"])]))
    members = pa.RecordBatch.from_arrays(
        [pa.array(range(len(sets))), labels, pa.array([labels[299].as_py()] * len(sets)),
         pa.array([common["common"][0].as_py()] * len(sets))], names=["doc_id", "labels", "hub_labels", "common"])
    orders = pa.Table.from_batches(near_duplicates._own_label_batches([members])).sort_by([("label", "ascending")])
    found = pa.Table.from_batches(near_duplicates._candidate_batches(orders.to_batches(), 1)).to_pylist()
    pairs = {(row["a"], row["b"]) for row in found if row["region"] is None}
    assert (0, 1) in pairs and len(pairs) < 10 * len(sets)


def test_pipeline_drops_near_copies_from_80_percent_on(spark):
    words = prose(204, 12).split()
    near, far = list(words), list(words)
    for at in (40, 80, 120, 160):  # 180 of 220 shingles are common
        near[at] = "changed"
    for at in (30, 60, 90, 120, 150):  # 175 of 225
        far[at] = "other"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_packing(spark, docs):
    tokenizer = Tokenizer.from_str(read_definition())
    placed = place_pieces(spark, token_pieces(docs, read_definition())).collect()
    rows = defaultdict(list)
    for row in placed:
        rows[row.sequence_id].append(row)
    for parts in rows.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) <= 2048
    for i, text in documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        pieces = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == np.array(ids, "<u4").tobytes()
        assert all(r.length == 2048 for r in pieces[1:])
    total = packed_sequences(spark.createDataFrame(placed)).selectExpr("sum(length(ids)) / 4", "sum(n_ids)").first()
    assert total[0] == total[1] == sum(r.length for r in placed)
    sums = pack_documents(spark, docs).where("doc_id = 3").first()
    assert sums.ids_crc32 == zlib.crc32(np.array(tokenizer.encode("one").ids + [END], "<u4").tobytes())


def test_plan_uses_every_piece_and_few_sequences():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 2049, 50_000), minlength=2049)
    used = Counter()
    for lengths, count in (made := plan(histogram)):
        assert sum(lengths) <= 2048
        used.update({x: lengths.count(x) * count for x in set(lengths)})
    assert all(used[i] == n for i, n in enumerate(histogram.tolist()))
    assert sum(n for _, n in made) <= 1.01 * np.ceil((histogram * np.arange(2049)).sum() / 2048)


def test_private_data(spark):
    texts = ["mail me: ann.lee+x@mail.example.org, or 203.0.113.7", "card 4111 1111-1111 1111 and 4111111111111112", None, "",
             "call +44 (020) 7946-0958 now; 256.1.1.1", 'token = "0123456789abcdef0123456789abcdef01234567" x',
             "commit 0123456789abcdef0123456789abcdef01234567 fixed it", "plain words only", "1 " * 20_000, "a@b.co_x@d.org"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(x.kind, texts[r.doc_id][x.start:x.finish]) for x in r.found] for r in find_private_data(frame).collect()}
    assert found[0] == [("email", "ann.lee+x@mail.example.org"), ("ip", "203.0.113.7")]
    assert found[1] == [("card", "4111 1111-1111 1111")] and found[4] == [("phone", "+44 (020) 7946-0958")]
    assert found[5] == [("secret", "0123456789abcdef0123456789abcdef01234567")]
    assert found[9] == [("email", "a@b.co"), ("email", "_x@d.org")]
    assert not any(found[i] for i in (2, 3, 6, 7, 8))
    clean = {r.doc_id: r.text for r in redact(frame).collect()}
    assert clean[0] == "mail me: [EMAIL], or [IP]" and clean[7] == texts[7] and clean[2] is None


def test_quality_rules(spark, docs):
    got = by_id(quality_verdicts(spark, docs))
    for i, text in documents():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_classifier(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw.randint(30, 200), i) if i % 4 else "$$ ".join(prose(60, i).split())) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 > 0)) for i, _ in rows), (7, None)], "doc_id bigint, quality int")
    scored = quality_scores(spark, frame, labels).collect()
    held = [r for r in scored if r.held_out]
    assert len(held) > 60 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) > 0.95 * len(held)
    assert good_documents(spark, frame, labels).count() == sum(r.predicted for r in scored)
    assert isotonic(np.array([1.0, 3, 2, 4]), np.ones(4)).tolist() == [1, 2.5, 2.5, 4]


def crossing_passages():
    """Texts around one phrase that share more or fewer of the words before and after it, so that those most alike on
    one side are often not the ones that share 50 words."""
    draw, before, phrase, after = random.Random(8), prose(60, 31).split(), prose(10, 32).split(), prose(60, 33).split()
    for i in range(150):
        left = draw.randint(0, 45)
        right = max(0, draw.randint(30, 48) - left)
        yield i, " ".join([prose(40, 100 + i), *before[60 - left:], *phrase, *after[:right], prose(40, 300 + i)])


@pytest.mark.parametrize("rows", [documents, crossing_passages])
def test_repeated_passages(spark, rows):
    rows = list(rows())
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    owners, words = defaultdict(set), {i: WORD.findall(text or "") for i, text in rows}
    for i, own in words.items():
        for at in range(len(own) - 49):
            owners[tuple(own[at:at + 50])].add(i)
    covered = {(i, at + k) for i, own in words.items() for at in range(len(own) - 49)
               if len(owners[tuple(own[at:at + 50])]) > 1 for k in range(50)}
    got = {(r.doc_id, k) for r in repeated_passages(spark, docs).collect() for k in range(r.start_word, r.end_word)}
    assert got == covered


def test_repeated_passages_in_many_ranges(spark, many_ranges):
    """Each passage is in two documents, which share one position; many pairs are in different tasks."""
    rows = [(2 * i + k, prose(50, 1000 + i)) for i in range(333) for k in (0, 1)]
    found = repeated_passages(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.other_id) for r in found) == [(i, 0, 50, i ^ 1) for i, _ in rows]


def test_sentence_pieces_round_trip(spark, docs):
    source = SentencePieceProcessor(model_proto=read_model())
    encoded = encode_pieces(docs, read_model()).cache()
    assert {i: list(r.ids) for i, r in by_id(encoded).items()} == {i: source.encode(text or "") for i, text in documents()}
    assert {i: r.text for i, r in by_id(decode_pieces(encoded, read_model())).items()} == {i: t or "" for i, t in documents()}
    assert all(r.whole for r in encoded.collect())
    signs = spark.createDataFrame([(1, "a▁b"), (2, "a b")], "doc_id bigint, text string")
    assert {r.doc_id: r.whole for r in encode_pieces(signs, read_model()).collect()} == {1: False, 2: True}


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_token_files(spark, docs, tmp_path, block):
    path = str(tmp_path / "flat")
    token_files.write_token_files(docs.where("doc_id <> 11").coalesce(1), path, read_definition())
    tokenizer = Tokenizer.from_str(read_definition())
    counts = token_files.count_tokens(spark, path, header=5, block=block).collect()
    assert {r.header[0]: r.n_tokens for r in counts} == {
        i: len(tokenizer.encode(text or "").ids) for i, text in documents() if i != 11}
    assert sorted(r.ordinal for r in counts) == list(range(len(counts)))


def test_token_files_with_a_separator_in_a_text(spark, tmp_path):
    texts = ["one", "two<|endoftext|>three four", "<|endoftext|>", "five"]  # made up for this test
    folder = str(tmp_path)
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_str(read_definition())
    counts = sorted((r.doc_id, r.n_tokens) for r in token_files.document_tokens(spark, folder).collect())
    assert counts == [(i, len(tokenizer.encode(text).ids)) for i, text in enumerate(texts)]


def test_archives(spark, tmp_path):
    pages = [(i, f"http://site.example/{i}", text) for i, text in documents()] + [(None, None, "q"), (5, "again", "again")]
    archives.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    rows = archives.read_archive(spark, str(tmp_path / "w")).collect()
    kept = [p for p in pages if p[0] != 6 and not (p[0] == 5 and p[1] != "again")] + [pages[6]]
    assert sorted(bytes(r.payload) for r in rows if r.record_type == "response") == sorted((p[2] or "").encode() for p in kept)
    visits = [r for r in rows if r.record_type == "revisit"]
    assert [r.refers_to for r in visits] == ["<urn:page:6>"] and all(r.whole for r in rows)
    assert archives.decode_chunks(b"5\r\nab") is None and archives.decode_chunks(b"2\r\nab\r\n0\r\n\r\n") == b"ab"


def test_selection_keeps_one_of_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "z")], "doc_id bigint, text string")
    left = kept_documents(frame, duplicate_groups(spark, frame)).collect()
    assert sorted(map(repr, left)) == sorted(map(repr, frame.distinct().where("doc_id is null or doc_id = 1").collect()))


def test_arrow_text_slices_cover_all_rows():
    from sluice.llm.words import slices

    column = pa.array(["ab", None, "", "c" * 50, "d"] * 3)
    parts = list(slices(column, 10))
    assert [p[0] for p in parts] == [0, *(p[1] for p in parts[:-1])] and parts[-1][1] == len(column)


def test_pipeline_ends_with_the_redacted_texts(spark, docs, tmp_path):
    """Documents that fit in a sequence are decoded from the sequences again."""
    mail = "write to ann.lee@mail.example.org today " + prose(80, 12)
    rows = spark.createDataFrame([(50, mail, "en", "s", len(mail), None, "d", 1)], SCHEMA)
    docs.where("text is null or length(text) < 4000").unionByName(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i not in (3, 4))) for i in range(17)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, step in STAGES[:-1]:
        left = step(spark, left, str(tmp_path))
    texts = [row.text or "" for row in left.collect()]
    assert len(texts) > 3 and not any("ann.lee" in text for text in texts)
    tokenizer, found, total = Tokenizer.from_str(read_definition()), Counter(), 0
    for row in run_pipeline(spark, str(tmp_path)).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == row.n_ids <= 2048 and row.doc_ids
        total += len(ids)
        found.update(tokenizer.decode(part.tolist(), skip_special_tokens=False) for part in np.split(ids, np.flatnonzero(ids == END) + 1)
                     for part in [part[part != END]])
    assert total == sum(len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for text in texts)
    found[""] -= found.total() - len(texts)  # nothing follows the last document of a sequence
    assert +found == Counter(texts)
