"""Record-level operators: decoding, encoding, parsing, filtering, routing and unions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.text import split_runs, split_tokens
from sluice.functions.time import parse_strict

_READERS = {"string": J.json_string, "integer": J.json_integer, "number": J.json_number}


def decode_json(df: DataFrame, source: str, fields: Sequence[tuple[str, Sequence[str], str]],
                required: Iterable[str], keep: Sequence[str] = (), valid: str = "valid") -> DataFrame:
    """Decode JSON text into typed columns.

    ``fields`` lists ``(column, keys, kind)``: the first key that occurs wins, usable or not, and
    ``kind`` is ``string`` (JSON strings only), ``integer`` (JSON integers or digit strings,
    as BIGINT) or ``number`` (JSON numbers or numeric strings, as DOUBLE). A row is valid when
    the text is a JSON object and every ``required`` column is non-NULL; every decoded column of
    an invalid row is NULL, so invalid rows can be quarantined with ``where(~valid)``.

    The text is parsed once (``try_parse_json``, NULL when invalid), all keys are then read from
    the parsed VARIANT in one pass, and the JSON type of each column's value is checked once, in
    separate projections so that no step is evaluated twice per row.
    """
    keys = list(dict.fromkeys(k for _, ks, _ in fields for k in ks))
    # a repeated key does not spoil a message: its last value counts
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.select(*keep, J.parse(F.col(source)).alias("_parsed"))
    objects = parsed.select(*keep, J.only_value(F.col("_parsed"), J.fields_type(keys)).alias("_doc"))
    raw = {name: f"_v{i}" for i, (name, _, _) in enumerate(fields)}
    # a key that holds null occurs as well: its VARIANT is not NULL
    values = objects.select(*keep, F.col("_doc").isNotNull().alias("_obj"),
                            *[F.coalesce(*[F.col("_doc")[k] for k in ks]).alias(raw[name]) for name, ks, _ in fields])
    kinds = values.select("*", *[J.kind(F.col(v)).alias(v + "_t") for v in raw.values()],
                          *[J.as_text(F.col(v)).alias(v + "_s") for v in raw.values()])
    decoded = {name: J.typed(F.col(raw[name]), F.col(raw[name] + "_t"), kind, F.col(raw[name] + "_s"))
               for name, _, kind in fields}
    staged = kinds.select(*keep, "_obj", *[expr.alias(name) for name, expr in decoded.items()])
    ok = F.col("_obj")
    for name in required:
        ok = ok & F.col(name).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    row = F.struct(*[F.col(c) for c in keep], *[F.when(ok, F.col(name)).alias(name) for name in decoded],
                   ok.alias(valid))
    # The decoded row leaves through a one-row generator: a later filter on ``valid`` or a
    # field then stays above the decoding instead of being pushed into it, where it would
    # repeat the whole parse for every condition.
    return staged.select(F.inline(F.array(row)))


def encode_json(df: DataFrame, columns: Sequence[tuple[str, Column]], name: str = "json") -> DataFrame:
    """Render columns as a compact JSON object with keys in the given order; NULL fields are omitted."""
    return df.withColumn(name, F.to_json(F.struct(*[c.alias(k) for k, c in columns])))


def parse_access_log(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``ip user_id dd/MM/yyyy:HH:mm:ss METHOD path`` lines into typed columns.

    A line is trimmed and split on runs of spaces; it is valid with exactly five tokens, an
    integer user id and a real date-time. Fields of invalid lines are NULL.
    """
    tokens = split_runs(F.col(line), " ")
    staged = df.select(*keep, tokens.alias("_t"))
    t = F.col("_t")
    n_ok = F.size(t) == 5
    user = F.when(F.get(t, 1).rlike(r"^[+-]?[0-9]+$"), F.get(t, 1).try_cast("int"))
    when = F.when(F.get(t, 2).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  parse_strict(F.get(t, 2), "dd/MM/yyyy:HH:mm:ss"))
    staged = staged.select(*keep, "_t", n_ok.alias("_n"), user.alias("_u"), when.alias("_w"))
    ok = F.coalesce(F.col("_n") & F.col("_u").isNotNull() & F.col("_w").isNotNull(), F.lit(False))
    return staged.select(
        *keep,
        F.when(ok, F.get(t, 0)).alias("ip"),
        F.when(ok, F.col("_u")).alias("user_id"),
        F.when(ok, F.unix_millis(F.col("_w"))).alias("ts_ms"),
        F.when(ok, F.get(t, 3)).alias("method"),
        F.when(ok, F.get(t, 4)).alias("path"),
        ok.alias("valid"))


def tokenize(df: DataFrame, line: str, separator: str, name: str = "word") -> DataFrame:
    """One row per token of ``line`` (see :func:`sluice.functions.text.split_tokens`)."""
    return df.select("*", F.explode(split_tokens(F.col(line), separator)).alias(name))


def drop_blocked(df: DataFrame, column: str, blocked: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` exactly equals an entry of a short blocklist."""
    return df.where(~F.col(column).isin(*blocked))


def filter_contains(df: DataFrame, column: str, literal: str) -> DataFrame:
    """Keep rows whose ``column`` contains ``literal`` (case-sensitive)."""
    return df.where(F.col(column).contains(literal))


def expand_owner_items(df: DataFrame, line: str, separator: str, joiner: str,
                       keep: Sequence[str] = ()) -> DataFrame:
    """``owner,a,b`` lines into one ``owner + joiner + item`` row per item, numbered from 1."""
    tokens = split_tokens(F.col(line), separator)
    staged = df.select(*keep, tokens.alias("_t"))
    items = F.slice(F.col("_t"), 2, F.greatest(F.size("_t") - 1, F.lit(0)))
    return (staged.select(*keep, F.get(F.col("_t"), 0).alias("_owner"), F.posexplode(items).alias("_i", "_item"))
            .select(*keep, (F.col("_i") + 1).cast("int").alias("item_no"),
                    F.concat(F.col("_owner"), F.lit(joiner), F.col("_item")).alias("pair")))


def route(df: DataFrame, tag: Column, values: Sequence[str], name: str = "route") -> dict[str, DataFrame]:
    """Tag every row and derive one side output per tag value. ``main`` keeps every row (tagged);
    each side output holds exactly the rows carrying its tag. Writing them in one pass is a
    ``partitionBy(name)`` write of ``main``."""
    tagged = df.withColumn(name, tag)
    outputs = {"main": tagged}
    for value in values:
        outputs[value] = side_output(tagged, name, value)
    return outputs


def side_output(tagged: DataFrame, name: str, value: str) -> DataFrame:
    """The rows of a tagged frame that carry one tag value."""
    return tagged.where(F.col(name) == value)


def co_map(left: DataFrame, right: DataFrame, left_cols: Sequence[Column], right_cols: Sequence[Column]) -> DataFrame:
    """Map two differently shaped inputs onto one schema and union them, keeping duplicates."""
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def parse_delimited(df: DataFrame, column: str, fields: Sequence[tuple[str, str]], sep: str = ",",
                    lenient: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """``key,number`` style lines into typed columns. Lenient mode gives NULL for a bad field;
    strict mode (``lenient=False``) fails the job on the first bad row, as an ANSI cast does."""
    parts = F.split(F.col(column), re.escape(sep), -1)
    cols = []
    for i, (name, typ) in enumerate(fields):
        raw = F.get(parts, i)
        cols.append((raw.try_cast(typ) if lenient else raw.cast(typ)).alias(name))
    return df.select(*keep, *cols)


def sql_over(spark, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register frames (batch or stream) as temporary views and run Spark SQL over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def insert_select(stream: DataFrame, predicate: Column, target: str, checkpoint: str):
    """Continuous ``INSERT INTO target SELECT * FROM stream WHERE predicate`` into a Parquet table."""
    return (stream.where(predicate).writeStream.format("parquet").option("path", target)
            .option("checkpointLocation", checkpoint).start())
