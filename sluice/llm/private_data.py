"""Personal data in texts: fixed patterns, and secrets found by a classifier trained on weak labels.

Everything that touches texts is a DataFrame expression. Only counts of vote and trait combinations
(a few hundred at most) reach the driver, where the label model and the classifier are fitted.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in report order: pattern, a cheap test that rules most texts out, and a test of each match.
#: Possessive quantifiers keep the engine from recursing or retrying on very long runs; the look-behind
#: starts a match only where a run starts or the last match ended, which is where the leftmost one is.
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "contains({text}, '@')", "true"),
    "ip": (r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"{text} rlike r'[0-9]\.[0-9]++\.[0-9]'",
           rf"x.m rlike r'^(?:{_BYTE}\.){{3}}{_BYTE}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"{text} rlike r'[0-9](?:[\x20-]?[0-9]){11}'",
             "length(regexp_replace(x.m, '[^0-9]+', '')) between 12 and 19 "
             "and luhn_check(regexp_replace(x.m, '[^0-9]+', ''))"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "contains({text}, '+')",
              "length(regexp_replace(x.m, '[^0-9]+', '')) between 9 and 15"),
}
#: Candidates for secrets: long unbroken strings with a digit and a letter.
_LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_LONG_TEST = r"{text} rlike r'[0-9][A-Za-z]|[A-Za-z][0-9]'"
_LONG_VALID = r"x.m rlike r'[0-9]' and x.m rlike r'[A-Za-z]' and not x.m rlike r'/.*/'"
_SECRET_WORDS = "token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|credential|bearer|auth"
_PLAIN_WORDS = "commit|revision|checksum|sha-?[0-9]+|md5|digest|version|isbn|uuid|build"
#: Labelers: each votes 1 (secret), -1 (not one) or 0 (no opinion) on a candidate x.
LABELERS = {
    "shape": "case when x.m rlike r'^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$' then 1 "
             "when x.m rlike r'[a-z]' and x.m rlike r'[A-Z]' and length(x.m) >= 24 then 1 "
             "when x.m rlike r'[A-Za-z]{12}' then -1 else 0 end",
    "gazetteer": f"case when x.before rlike r'(?i)(?:{_SECRET_WORDS})\\W*$' then 1 "
                 f"when x.before rlike r'(?i)(?:{_PLAIN_WORDS})\\W*$' then -1 else 0 end",
    "context": "case when x.before rlike r'[=:]\\s*[\\x22\\x27]?$' then 1 "
               "when x.before rlike r'[A-Za-z.,]\\s$' then -1 else 0 end",
}
#: Traits of a candidate that the final classifier weighs.
TRAITS = {
    "one_case_hex": "x.m rlike r'^(?:[0-9a-f]+|[0-9A-F]+)$'",
    "long": "length(x.m) >= 32",
    "assigned": "x.before rlike r'[=:]\\s*[\\x22\\x27]?$'",
    "secret_word": f"x.before rlike r'(?i)(?:{_SECRET_WORDS})\\W*$'",
    "plain_word": f"x.before rlike r'(?i)(?:{_PLAIN_WORDS})\\W*$'",
    "word_like": "x.m rlike r'[A-Za-z]{12}'",
}
_SPANS = "array<struct<start:int,finish:int,m:string,before:string>>"


def _found(text: str, pattern: str, test: str, valid: str) -> str:
    """SQL for the valid matches of a pattern in column ``text``: start, finish (exclusive, in code
    points), m (the match) and before (up to 24 characters). The texts between matches and the matches
    alternate, so their lengths add up to the positions."""
    return f"""filter(case when {test.replace("{text}", text)} then aggregate(
        zip_with(split({text}, r'{pattern}', -1), regexp_extract_all({text}, r'{pattern}', 0),
                 (g, m) -> named_struct('g', g, 'm', m)),
        named_struct('at', 0, 'out', cast(array() as {_SPANS})),
        (a, x) -> case when x.m is null then a else named_struct(
            'at', a.at + length(x.g) + length(x.m),
            'out', concat(a.out, array(named_struct('start', a.at + length(x.g),
                'finish', a.at + length(x.g) + length(x.m), 'm', x.m, 'before', right(x.g, 24))))) end,
        a -> a.out) else cast(array() as {_SPANS}) end, x -> {valid})"""


def _spans(text: str, pattern: str, test: str, valid: str, kind: str, order: int) -> str:
    return (f"transform({_found(text, pattern, test, valid)}, x -> named_struct('start', x.start, "
            f"'kind_order', {order}, 'finish', x.finish, 'kind', '{kind}'))")


def estimate_labels(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a candidate with these votes is a secret, by expectation-maximisation over
    the labelers' reliabilities. Ten pretended votes, eight of them right, steady each labeler."""
    found = {votes: 0.5 + 0.4 * max(-1, min(1, sum(votes))) for votes in counts}
    for _ in range(rounds):
        yes = sum(n * found[v] for v, n in counts.items())
        share = (yes + 1) / (sum(counts.values()) + 2)
        right = []
        for i in range(len(next(iter(counts), ()))):
            of = {c: sum(n * (found[v] if c else 1 - found[v]) for v, n in counts.items() if v[i]) for c in (0, 1)}
            hit = {c: sum(n * (found[v] if c else 1 - found[v]) for v, n in counts.items() if v[i] == 2 * c - 1)
                   for c in (0, 1)}
            right.append([(hit[c] + 8) / (of[c] + 10) for c in (0, 1)])
        for votes in counts:
            odds = math.log(share / (1 - share))
            for vote, (no, sure) in zip(votes, right, strict=True):
                odds += math.log(sure / (1 - no)) if vote > 0 else math.log((1 - sure) / no) if vote < 0 else 0
            found[votes] = 1 / (1 + math.exp(-odds))
    return found


def fit_classifier(rows: list[tuple[tuple[int, ...], float, float]], steps: int = 2000) -> list[float]:
    """Logistic weights (the constant last) for rows of (traits, count, probability)."""
    total, weights = sum(n for _, n, _ in rows), [0.0] * (len(TRAITS) + 1)
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for traits, n, wanted in rows:
            z = weights[-1] + sum(w for w, t in zip(weights, traits, strict=False) if t)
            miss = n / total * (1 / (1 + math.exp(-z)) - wanted)
            for i, t in enumerate((*traits, 1)):
                slope[i] += miss * t
        weights = [w - g for w, g in zip(weights, slope, strict=True)]
    return weights


def train(docs: DataFrame, text_col: str = "text") -> list[float] | None:
    """Weights of the secret classifier from the votes on all candidates of a corpus, or None if it has
    no candidate."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    found = texts.select(F.explode(F.expr(_found("text", _LONG, _LONG_TEST, _LONG_VALID))).alias("x"))
    votes = [F.expr(rule).alias(f"vote_{name}") for name, rule in LABELERS.items()]
    traits = [F.expr(f"int({rule})").alias(name) for name, rule in TRAITS.items()]
    rows = found.select(*votes, *traits).groupBy([f"vote_{x}" for x in LABELERS] + list(TRAITS)).count().collect()
    if not rows:
        return None
    split = [(tuple(r)[:len(LABELERS)], tuple(r)[len(LABELERS):-1], r["count"]) for r in sorted(rows)]
    counts: dict[tuple[int, ...], float] = {}
    for given, _, n in split:
        counts[given] = counts.get(given, 0) + n
    sure = estimate_labels(counts)
    return fit_classifier([(own, n, sure[given]) for given, own, n in split])


def span_column(text_col: str, weights: list[float] | None) -> Column:
    """All spans of a text column as an array of (start, kind_order, finish, kind), in report order."""
    text = "`" + text_col.replace("`", "``") + "`"
    parts = [_spans(text, *rule, kind, i) for i, (kind, rule) in enumerate(KINDS.items())]
    if weights:
        score = " + ".join([repr(weights[-1]), *(f"({w!r}) * int({rule})" for w, rule in
                                                 zip(weights, TRAITS.values(), strict=False))])
        parts.append(_spans(text, _LONG, _LONG_TEST, f"{_LONG_VALID} and {score} > 0", "secret", len(KINDS)))
    return F.expr(f"array_sort(concat({', '.join(parts)}))")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, the spans of emails, IP addresses, card and phone
    numbers and secrets in its whole text, by start and then kind.

    Null and empty texts have no spans. Rows that repeat an id are searched each; an empty table gives an
    empty result, and further columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.select("doc_id", span_column("text", train(texts)).alias("found"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_col`` replaced by its kind, as in [EMAIL].
    Spans that overlap become one mark, of the first one's kind. Other columns stay as they are."""
    spans, text = span_column(text_col, train(docs, text_col)), F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                         F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["finish"]).alias("at"),
                        F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    def whole(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    return docs.withColumn(text_col, F.aggregate(spans, start, step, whole))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents of ``data_dir``; ``spans`` lists all of them as
    kind:start:end, and ``base_sha256`` digests such a list of the four fixed kinds."""
    found = find_private_data(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["finish"])), ",")

    found = found.select("doc_id", F.explode(F.array("found")).alias("found"))  # evaluates the patterns once
    return found.select(
        "doc_id", *[F.expr(f"bigint(size(filter(found, x -> x.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("found", lambda x: x["kind_order"] < len(KINDS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
