"""Whole results of corpus jobs against plain Python models (all texts, addresses and numbers are made up)."""

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.archives import archived_pages
from sluice.llm.private_data import private_data
from sluice.llm.quality_classifier import RIDGE, fit

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return [int(x) for x in text if x in "0123456789"]


def luhn(text):
    found = digits(text)[::-1]
    return sum(found[::2]) + sum(sum(divmod(2 * x, 10)) for x in found[1::2])


RULES = [
    ("email", EMAIL, lambda m: True),
    ("ip", ADDRESS, lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(m) % 10 == 0),
    ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15),
]


def test_private_data_of_a_table(spark, tmp_path):
    texts = [
        None, "", "write to ann.b@example.org or ann@host", "💥 é bob@example.com, 10.0.0.255 and 10.0.0.256.",
        "4111 1111 1111 1111 then 4111 1111 1111 1112, +44 (20) 7946-0958", "+1 2", "1.2.3.4.5.6.7.8", "a@b.c@d.e",
        "+4111111111111111 0000-0000-0000", "999999999999999999999.1.1.1 " + "word " * 20_000 + "eve@example.net",
    ]
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(2, texts[3], None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, _ in rows:
        spans = [(m.start(), order, m.end(), kind) for order, (kind, rule, valid) in enumerate(RULES)
                 for m in rule.finditer(text or "") if valid(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = [sum(span[3] == kind for span in spans) for kind, _, _ in RULES]
        expected.append((doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    got = private_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_archived_pages_of_a_table(spark, tmp_path):
    long, other = "<p>é 💥</p>\r\n" * 90, "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4000
    pages = [None, "", "short", "short", long, long, long + "x", other, other, long, "\r\n\r\n", "a" * 999, "a" * 999,
             "b" * 1000, "b" * 1000]
    rows = [(i * 7 % 15, f"http://example.org/{i}", html) for i, html in enumerate(pages)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    equal = defaultdict(list)
    for page_id, _, html in rows:
        equal[html or ""].append(page_id)
    expected = []
    for html, ids in equal.items():
        data = html.encode()
        for page_id in ids:
            again = len(data) >= 1000 and page_id != max(ids)
            expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
                             max(ids) if again else None))
    got = archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_ridge_weights_solve_the_normal_equations(spark):
    draw = np.random.default_rng(5)
    stats = draw.normal(size=(600, 4))
    labels = (stats[:, 0] + stats[:, 1] ** 2 > 0.5).astype(float)
    rows = [(x.tolist(), y) for x, y in zip(stats, labels.tolist(), strict=True)]
    labelled = spark.createDataFrame(rows, "stats array<double>, label double").repartition(7)
    model = fit(labelled)
    learned = labelled.where(F.pmod(F.xxhash64("stats"), F.lit(5)) > 0).collect()
    x, y = np.array([row.stats for row in learned]), np.array([row.label for row in learned])
    z = model.features(x)
    penalty = RIDGE * len(z) / (z.shape[1] - 1)
    expected = np.linalg.lstsq(np.vstack([z, np.sqrt(penalty) * np.eye(z.shape[1])]), np.append(y, np.zeros(z.shape[1])))[0]
    assert np.allclose(z @ model.weights, z @ expected, atol=1e-6)
    assert np.mean((model.score(stats) > 0.5) == labels) > 0.9
