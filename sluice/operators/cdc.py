"""Change-data-capture records: feed selection, normalised JSON, retract rows and the current
keyed table.

A change record carries ``before`` and ``after`` row images, an ``op`` (``r`` snapshot read,
``c`` insert, ``u`` update, ``d`` delete) and a ``source`` struct whose (file, pos, row) is the
log position. Records are ordered by log position, never by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators import scan

OPS = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def key_of(df: DataFrame) -> Column:
    return F.coalesce(F.col("after.id"), F.col("before.id"))


def position() -> Column:
    """Log position as a comparable struct; ``ts_ms`` breaks exact ties."""
    return F.struct(F.col("source.file").cast("string").alias("file"), F.col("source.pos").alias("pos"),
                    F.col("source.row").alias("row"), F.col("ts_ms").alias("ts_ms"))


def feed_select(df: DataFrame, tables: Sequence[str], mode: str = "initial") -> DataFrame:
    """Changes of the chosen tables: ``initial`` keeps snapshot reads and later changes,
    ``latest`` only the changes after the snapshot."""
    out = df.where(F.col("source.table").isin(*tables))
    if mode == "latest":
        out = out.where(F.col("op") != "r")
    elif mode != "initial":
        raise ValueError(mode)
    return out


def normalize(df: DataFrame) -> DataFrame:
    """Each record as a flat JSON document: db and tableName from the topic, both images (a
    missing one as ``{}``, NULL fields kept as JSON null) and a readable operation."""
    parts = F.split(F.col("topic"), r"\.", -1)

    def image(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.parse_json(F.lit("{}"))).otherwise(
            F.call_function("to_variant_object", F.col(c)))

    readable = F.when(F.col("op") == "r", "READ").when(F.col("op") == "c", "CREATE") \
        .when(F.col("op") == "u", "UPDATE").when(F.col("op") == "d", "DELETE")
    doc = F.struct(F.get(parts, 1).alias("db"), F.get(parts, 2).alias("tableName"), image("before").alias("before"),
                   image("after").alias("after"), readable.alias("op"))
    return df.select(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                     F.col("source.row").alias("row"), F.to_json(doc).alias("json"))


def retract(df: DataFrame) -> DataFrame:
    """Changes as (is_add, row): inserts and reads add ``after``, deletes retract ``before`` and an
    update retracts ``before`` then adds ``after``."""
    img = "struct<id:bigint,name:string,age:int>"
    entries = (F.when(F.col("op").isin("r", "c"), F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"),
                                                                  F.col("after").cast(img).alias("img"))))
               .when(F.col("op") == "u", F.array(
                   F.struct(F.lit(1).alias("step"), F.lit(False).alias("is_add"), F.col("before").cast(img).alias("img")),
                   F.struct(F.lit(2).alias("step"), F.lit(True).alias("is_add"), F.col("after").cast(img).alias("img"))))
               .when(F.col("op") == "d", F.array(F.struct(F.lit(1).alias("step"), F.lit(False).alias("is_add"),
                                                         F.col("before").cast(img).alias("img")))))
    e = df.select(F.col("source.table").alias("table"), F.col("source.file").alias("file"),
                  F.col("source.pos").alias("pos"), F.col("source.row").alias("row"), F.explode(entries).alias("e"))
    return e.select("table", "file", "pos", "row", F.col("e.step").cast("int").alias("step"), "e.is_add",
                    "e.img.id", "e.img.name", "e.img.age")


def latest_changes(df: DataFrame) -> DataFrame:
    """The last change per (table, id) by log position, delete markers included. Exact repeated
    records collapse because they carry the same position and image."""
    keyed = df.select(F.col("source.table").alias("table"), key_of(df).alias("id"), position().alias("_pos"),
                      F.col("op"), F.col("after"))
    return (keyed.groupBy("table", "id")
            .agg(F.max_by(F.struct("op", "after"), F.col("_pos")).alias("_last"), F.max("_pos").alias("_pos")))


def row_history(df: DataFrame) -> DataFrame:
    """Every version of every row: ``table, id, version, name, age, valid_from, valid_to`` (null while current).

    A version starts at a change that gives the row other values than the change before, or brings it back
    after a delete; it ends at the key's next start or delete. Repeated records and updates that change
    nothing start none. A key's changes are scanned in blocks, so a row that changes all the time is
    no single task's work.
    """
    keys, block = ["table", "id"], F.col("_block")
    changes = df.select(F.col("source.table").alias("table"), key_of(df).alias("id"), position().alias("at"),
                        (F.col("op") == "d").alias("gone"), F.col("after").isNotNull().alias("has_image"),
                        F.col("after.name").alias("name"), F.col("after.age").alias("age"),
                        F.col("source.ts_ms").alias("changed")).where("id is not null and (gone or has_image)")
    c = scan.running(scan.in_blocks(changes, keys, ["at"]), keys, ["at"], block,
                     F.struct("at", "gone", "name", "age"), "max", "previous", inclusive=False)
    lives = F.coalesce(~F.col("previous.gone"), F.lit(False))
    same = F.col("name").eqNullSafe(F.col("previous.name")) & F.col("age").eqNullSafe(F.col("previous.age"))
    c = c.select("*", lives.alias("lives"), (~F.col("gone") & ~(lives & same)).alias("starts"))
    c = scan.running(c, keys, ["at"], block, F.when(F.col("starts"), 1), "count", "version")
    opened = c.where("starts").select(*keys, "version", "name", "age", F.col("changed").alias("valid_from"))
    closed = c.where("lives and (gone or starts)").select(
        *keys, (F.col("version") - F.col("starts").cast("int")).alias("version"), F.col("changed").alias("valid_to"))
    return opened.join(closed, [*keys, "version"], "left")


def current_rows(df: DataFrame) -> DataFrame:
    """The keyed table the feed describes: each key's last change, dropped if it is a delete."""
    last = latest_changes(df)
    return last.where(F.col("_last.op") != "d").select(
        "table", "id", F.col("_last.after.name").alias("name"), F.col("_last.after.age").alias("age"))
