"""A shared event-time watermark evaluated in arrival order, without a global sort.

The watermark before a row is the greatest event time among rows that arrived earlier,
minus a delay, shared by all keys. Whether it has passed a time ``T`` before a row arrived
only depends on the *first* arrival whose event time is at least ``T + delay``: every row
that arrives after it sees a watermark at or past ``T``.

Window ends lie on a grid (multiples of a step), so ``passage`` builds one row per window
end in use: the arrival order of the first row whose event time reaches that end plus the
delay. Rows are aggregated per grid cell (a pre-aggregated shuffle), and a descending
running minimum runs over the occupied cells and window ends only, a table bounded by the
number of distinct windows, not by the number of rows. Rows then look up their window end
with an equi-join that adaptive execution broadcasts when, at run time, the table is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators import scan


ID_OFFSET = 1 << 63
ID_SPAN = 10 ** 20


def arrival_key(ts: str, row_id: str) -> Column:
    """The arrival order ``(ts, row_id)`` of a row as one exact DECIMAL(38,0) number:
    ``microseconds * 10^20 + (row_id + 2^63)``. Ordering is the same as the pair's, and unlike a
    struct it fits the hash aggregate's mutable buffers, so ``min`` needs no sort."""
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    rid = F.col(row_id).cast("decimal(38,0)") + _dec(ID_OFFSET)
    return (micros * _dec(ID_SPAN) + rid).cast("decimal(38,0)")


def _dec(n: int) -> Column:
    return F.expr(f"CAST('{n}' AS DECIMAL(38,0))")


def arrival_micros(key: Column) -> Column:
    """The time part (epoch microseconds) of an :func:`arrival_key`."""
    return F.floor(key / _dec(ID_SPAN)).cast("bigint")


def arrival_id(key: Column) -> Column:
    """The row id part of an :func:`arrival_key`."""
    return (F.pmod(key, _dec(ID_SPAN)) - _dec(ID_OFFSET)).cast("bigint")


GRID_BLOCK = 4096


def cells(df: DataFrame, time_ms: str, arrival: Column, delay_ms: int, step_ms: int) -> DataFrame:
    """``(grid, first)``: the first arrival per grid cell, by event time less the delay. The cells of a table are the
    least values of the cells of its parts, in any order, so a stream can keep them."""
    cell = F.floor((F.col(time_ms) - F.lit(delay_ms)) / F.lit(step_ms)).cast("bigint")
    return df.where(F.col(time_ms).isNotNull()).groupBy(cell.alias("grid")).agg(F.min(arrival).alias("first"))


def passage(df: DataFrame, time_ms: str, arrival: Column, delay_ms: int, step_ms: int,
            needed: DataFrame) -> DataFrame:
    """:func:`cells_passage` of the rows of ``df``."""
    return cells_passage(cells(df, time_ms, arrival, delay_ms, step_ms), needed)


def cells_passage(reached: DataFrame, needed: DataFrame) -> DataFrame:
    """Table ``(grid, first_arrival)``: for every grid index ``g`` in ``needed`` (a column named
    ``grid``), the smallest arrival key among rows with event time ``>= g * step_ms + delay_ms``;
    NULL when no row gets there.

    Rows are pre-aggregated per grid cell; the cells and the needed grid points are then merged
    in one descending running minimum (a cell sorts before a needed point of the same index, so
    it counts for it). The running minimum is itself a two-level block scan, so no single task
    orders the whole table, and only cells and grid points that occur are materialised.
    """
    reached = reached.select("grid", F.col("first").alias("_first"), F.lit(False).alias("_q"))
    queries = (needed.select(F.col("grid").cast("bigint").alias("grid")).distinct()
               .withColumn("_first", F.lit(None).cast(reached.schema["_first"].dataType))
               .withColumn("_q", F.lit(True)))
    merged = reached.unionByName(queries)
    block = -F.floor(F.col("grid") / F.lit(GRID_BLOCK))
    scanned = scan.running(merged, [], [F.col("grid").desc(), F.col("_q").asc()], block, F.col("_first"), "min",
                           "first_arrival")
    return scanned.where("_q").select("grid", "first_arrival")


def passed_before(rows: DataFrame, table: DataFrame, grid_index: Column, arrival: Column, name: str) -> DataFrame:
    """Add boolean ``name``: the watermark had reached grid point ``grid_index`` before the row
    arrived (its first reaching arrival is strictly earlier than the row's own)."""
    t = table.select(F.col("grid").alias(f"_g_{name}"), F.col("first_arrival").alias(f"_fa_{name}"))
    joined = rows.join(t, grid_index == t[f"_g_{name}"], "left")
    flag = F.coalesce(joined[f"_fa_{name}"] < arrival, F.lit(False))
    return joined.withColumn(name, flag).drop(f"_g_{name}", f"_fa_{name}")


def first_reaching(rows: DataFrame, table: DataFrame, grid_index: Column, name: str) -> DataFrame:
    """Add ``name`` = the arrival key of the first row whose arrival moved the watermark to
    ``grid_index`` (NULL if it never got there)."""
    t = table.select(F.col("grid").alias(f"_g_{name}"), F.col("first_arrival").alias(name))
    return rows.join(t, grid_index == t[f"_g_{name}"], "left").drop(f"_g_{name}")


def window_start_ms(time_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``time_ms``."""
    return (F.floor(time_ms / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def tag_lateness(rows: DataFrame, table: DataFrame, end_ms: Column, step_ms: int, lateness_ms: int,
                 arrival: Column, name: str = "tag") -> DataFrame:
    """Tag each row ``on_time`` (watermark before it < window end), ``late`` (within
    ``lateness_ms`` past the end) or ``too_late``. ``table`` comes from :func:`passage` with
    ``step_ms`` dividing both window ends and ``lateness_ms``."""
    if lateness_ms % step_ms:
        raise ValueError("lateness must be a multiple of the grid step")
    g_end, g_late = end_grid(end_ms, step_ms), end_grid(end_ms + F.lit(lateness_ms), step_ms)
    out = passed_before(rows, table, g_end, arrival, "_past_end")
    out = passed_before(out, table, g_late, arrival, "_past_late")
    tag = (F.when(F.col("_past_late"), F.lit("too_late"))
           .when(F.col("_past_end"), F.lit("late"))
           .otherwise(F.lit("on_time")))
    return out.withColumn(name, tag).drop("_past_end", "_past_late")


def counted_windows(rows: DataFrame, table: DataFrame, end_ms: Column, step_ms: int, arrival: Column,
                    name: str = "counted") -> DataFrame:
    """Add ``name`` = the row counts in its window: the watermark had not reached the end."""
    out = passed_before(rows, table, end_grid(end_ms, step_ms), arrival, "_past")
    return out.withColumn(name, ~F.col("_past")).drop("_past")


def end_grid(end_ms: Column, step_ms: int) -> Column:
    """Grid index of a window end (window ends are multiples of the step)."""
    return (end_ms / F.lit(step_ms)).cast("bigint")


def needed_ends(rows: DataFrame, end_ms: Column, step_ms: int, lateness_ms: int = 0) -> DataFrame:
    """The grid points a lateness check looks up: window ends, and ends plus the lateness."""
    ends = rows.select(end_grid(end_ms, step_ms).alias("grid"))
    if lateness_ms:
        ends = ends.unionByName(rows.select(end_grid(end_ms + F.lit(lateness_ms), step_ms).alias("grid")))
    return ends


def gcd_step(*values_ms: int) -> int:
    from math import gcd
    g = 0
    for v in values_ms:
        g = gcd(g, int(v))
    return g


__all__: Sequence[str] = ["arrival_key", "passage", "passed_before", "first_reaching", "window_start_ms",
                          "tag_lateness", "counted_windows", "gcd_step", "end_grid", "needed_ends"]
