"""Windows: tumbling, sliding, sessions, count windows, changelogs and expiring totals.

Time windows are ``groupBy(F.window(...))`` aggregations, so Spark pre-aggregates them
before the shuffle and the same code runs on a stream. Sessions, count windows and
expiring totals depend on row order; they are built from the balanced keyed scans of
:mod:`sluice.operators.scan` rather than from one window over a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators import scan


def tumble(df: DataFrame, keys: Sequence[str], time_col: str, size: str, aggs: Sequence[Column]) -> DataFrame:
    """Epoch-aligned tumbling windows ``[start, start + size)`` per key."""
    g = df.groupBy(F.window(time_col, size).alias("w"), *keys).agg(*aggs)
    names = [a for a in g.columns if a not in ("w", *keys)]
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names)


def hop(df: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str,
        aggs: Sequence[Column]) -> DataFrame:
    """Sliding windows of ``size`` every ``slide``; each row lies in ``size / slide`` windows."""
    g = df.groupBy(F.window(time_col, size, slide).alias("w"), *keys).agg(*aggs)
    names = [a for a in g.columns if a not in ("w", *keys)]
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names)


def window_all(df: DataFrame, time_col: str, size: str, aggs: Sequence[Column]) -> DataFrame:
    """Un-keyed tumbling windows over the whole input."""
    return tumble(df, [], time_col, size, aggs)


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column, n: int,
                  name: str = "group_no") -> DataFrame:
    """Number each key's rows in ``order`` and put every ``n`` consecutive rows in one group."""
    numbered = scan.ordinal(df, keys, order, block, "_pos")
    return numbered.withColumn(name, F.ceil(F.col("_pos") / F.lit(n)).cast("bigint")).drop("_pos")


def changelog(df: DataFrame, key: str, seq: str, pos: str, total: str, delta: Column) -> DataFrame:
    """Express a running ``total`` as changelog rows.

    A key's first row gives ``+I(total)``; a later row gives ``-U(previous)`` then
    ``+U(total)``, or nothing when ``delta`` (its change to the total) is zero.
    """
    staged = df.select(key, seq, pos, total, delta.alias("_d"))
    first = F.col(pos) == 1
    entries = F.when(first, F.array(F.struct(F.lit(1).alias("change_no"), F.lit("+I").alias("row_kind"),
                                             F.col(total).alias("total")))) \
        .when(F.col("_d") != 0, F.array(
            F.struct(F.lit(1).alias("change_no"), F.lit("-U").alias("row_kind"),
                     (F.col(total) - F.col("_d")).alias("total")),
            F.struct(F.lit(2).alias("change_no"), F.lit("+U").alias("row_kind"), F.col(total).alias("total")))) \
        .otherwise(F.array().cast("array<struct<change_no:int,row_kind:string,total:bigint>>"))
    return (staged.select(key, seq, F.explode(entries).alias("e"))
            .select(key, seq, F.col("e.change_no").cast("int").alias("change_no"), "e.row_kind",
                    F.col("e.total").cast("bigint").alias("total")))


def sessions(df: DataFrame, key: str, time: Column, tiebreak: str, gap: int, value: str = "vc") -> DataFrame:
    """Sessions per key: rows sorted by ``time`` whose neighbours differ by at most ``gap`` share
    one. Returns key, ``session_start_ms`` (first time), ``session_last_ms`` (last time),
    ``readings`` and ``sum_vc`` (sum of ``value``).

    The previous row's time is the running maximum of earlier times; a session starts where
    the gap to it exceeds ``gap``, and the running maximum of start times names the session.
    """
    order, block = ["_t", tiebreak], F.col("_block")
    staged = scan.in_blocks(df.withColumn("_t", time), [key], order)
    prev = scan.running(staged, [key], order, block, F.col("_t"), "max", "_prev_t", inclusive=False)
    starts = prev.withColumn("_start", F.when(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > gap),
                                              F.col("_t")))
    marked = scan.running(starts, [key], order, block, F.col("_start"), "max", "_session")
    return (marked.groupBy(key, "_session")
            .agg(F.count("*").alias("readings"), F.sum(value).alias("sum_vc"), F.max("_t").alias("session_last_ms"))
            .select(key, F.col("_session").alias("session_start_ms"), "session_last_ms", "readings", "sum_vc"))


def expiring_running_sum(df: DataFrame, key: str, time_col: str, tiebreak: str, value: str,
                         ttl_seconds: int) -> DataFrame:
    """Running sum of ``value`` per key that restarts at a row more than ``ttl_seconds`` after the
    key's previous row (state expiry on idle keys). Adds ``running_vc``.

    One pass gives the previous time and the key's running sum and count of values; a second
    carries, from the latest restart, the sum and count before it, which are subtracted.
    """
    ttl = ttl_seconds * 1_000_000
    order, block = ["_t", tiebreak], F.col("_block")
    staged = scan.in_blocks(df.withColumn("_t", F.unix_micros(time_col)).withColumn("_x", F.col(value).cast("bigint")),
                            [key], order)
    a = scan.running_many(staged, [key], order, block, [
        (F.col("_t"), "max", "_prev_t", False),
        (F.col("_x"), "sum", "_sum", True),
        (F.col("_x"), "count", "_cnt", True)])
    restart = F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > ttl)
    base = F.struct(F.col("_t").alias("t"),
                    (F.coalesce(F.col("_sum"), F.lit(0)) - F.coalesce(F.col("_x"), F.lit(0))).alias("s"),
                    (F.col("_cnt") - F.when(F.col("_x").isNotNull(), 1).otherwise(0)).alias("c"))
    b = scan.running(a, [key], order, block, F.when(restart, base), "max", "_base")
    since = F.col("_cnt") - F.col("_base.c")
    return b.withColumn("running_vc", F.when(since > 0, F.coalesce(F.col("_sum"), F.lit(0)) - F.col("_base.s")))


def running_profile(df: DataFrame, key: str, ts: str, tiebreak: str, item: str) -> DataFrame:
    """Per row: visits of the key so far (``visits``), visits of this item so far (``item_visits``; NULL is an
    item like others) and the item before it (``previous_<item>``).

    A full history on every row would grow with the square of a key's rows; it follows from these
    columns, and the final profile holds it once.
    """
    order, block = [ts, tiebreak], F.col("_block")
    out = scan.in_blocks(df.withColumn("_item", F.struct(item)), [key], order)
    out = scan.running_many(out, [key], order, block, [
        (F.lit(1), "count", "visits", True), (F.struct(*order, item), "max", "_previous", False)])
    out = scan.running(out, [key, "_item"], order, block, F.lit(1), "count", "item_visits")
    return out.withColumn(f"previous_{item}", F.col("_previous")[item]).drop("_item", "_previous", "_block")


def history_chunks(df: DataFrame, key: str, ts: str, tiebreak: str, item: str, size: int) -> DataFrame:
    """Each key's items in order, in numbered rows of ``size`` items at most: ``chunk`` (from 1), ``before`` (items in
    earlier chunks), ``history`` and ``item_counts`` (of this chunk, without null). Rows without a time come last.

    One row would hold an unbounded history; the chunks' arrays, put together, are the same.
    """
    order = ["_untimed", ts, tiebreak]
    rows = scan.in_blocks(df.select(key, ts, tiebreak, item, F.col(ts).isNull().alias("_untimed")), [key], order)
    rows = scan.ordinal(rows, [key], order, F.col("_block"), "_pos").withColumn("chunk", F.ceil(F.col("_pos") / F.lit(size)))
    chunks = rows.groupBy(key, "chunk").agg(F.array_sort(F.collect_list(F.struct("_pos", item))).alias("_items"))
    chunks = chunks.select(key, "chunk", F.transform("_items", lambda x: x[item]).alias("history"))
    known = F.array_compact("history")
    counts = F.transform(F.array_distinct(known), lambda x: F.struct(
        x, F.size(F.filter("history", lambda y: y == x)).cast("bigint")))
    return chunks.select(key, "chunk", ((F.col("chunk") - 1) * size).alias("before"), "history",
                         F.map_from_entries(counts).alias("item_counts"))


def with_event_time(df: DataFrame, time_expr: Column, delay: str | None = None, name: str = "event_time") -> DataFrame:
    """Derive the event-time column and, on a stream, declare a watermark ``delay`` behind the
    greatest event time seen (``withWatermark``)."""
    out = df.withColumn(name, time_expr)
    if delay is not None and df.isStreaming:
        out = out.withWatermark(name, delay)
    return out


def with_ingest_time(df: DataFrame, name: str = "ingest_ts") -> DataFrame:
    """Stamp processing time as a column unless the rows already carry it, so processing-time
    windows become ordinary windows over a recorded, replayable column."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.current_timestamp())
