"""Event patterns over per-key sequences, built from balanced keyed scans.

Each operator numbers a key's rows in order with :func:`sluice.operators.scan.ordinal`,
reads neighbours within stretches of positions and carries run state with two-level
prefix scans, so a key with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators import scan
from sluice.session import stage


def with_neighbours(df: DataFrame, key: str, ts: str, tiebreak: str, columns: Sequence[str],
                    offsets: Sequence[int]) -> DataFrame:
    """Number rows per key by (ts, tiebreak) as ``pos`` and attach ``columns`` of the rows at each
    offset, named ``n{offset}_{column}`` (``m`` for negative offsets)."""
    out = scan.ordinal(scan.in_blocks(df, [key], [ts, tiebreak]), [key], [ts, tiebreak], F.col("_block"), "pos")
    return scan.neighbours(out, [key], "pos", columns, offsets)


def consecutive_matches(df: DataFrame, key: str, ts: str, tiebreak: str, cond: Column, n: int,
                        within_us: int) -> DataFrame:
    """Non-overlapping matches of ``n`` adjacent rows meeting ``cond`` with last - first < within.

    Candidates are taken left to right and one is skipped when it shares a row with a match
    already kept. Returns ``key, pos, first_<tiebreak>, start_ts, end_ts`` per kept match.

    Each row reads its neighbours ``-(n-1) .. n-1`` in one gather, so it knows whether it and
    the ``n-1`` rows before it start candidates. Candidates at consecutive positions form runs,
    and runs closer than ``n`` form clusters; only the run bounds of a cluster are folded in
    order, each run yielding every ``n``-th position from its first free one.
    """
    staged = df.withColumn("_ok", F.coalesce(cond, F.lit(False)))
    out = with_neighbours(staged, key, ts, tiebreak, ["_ok", ts], [o for o in range(-(n - 1), n) if o])

    def col(off: int, c: str) -> Column:
        if off == 0:
            return F.col(c)
        return F.col(f"n{off}_{c}" if off > 0 else f"m{-off}_{c}")

    def candidate(start: int) -> Column:
        ok = F.lit(True)
        for j in range(start, start + n):
            ok = ok & F.coalesce(col(j, "_ok"), F.lit(False))
        span = F.unix_micros(col(start + n - 1, ts)) - F.unix_micros(col(start, ts))
        return F.coalesce(ok & (span < F.lit(within_us)), F.lit(False))

    out = out.withColumn("_cand", candidate(0))
    cands = out.where("_cand")
    run_start = ~candidate(-1)
    cluster_start = run_start
    for back in range(2, n):
        cluster_start = cluster_start & ~candidate(-back)
    cands = cands.select(key, "pos", tiebreak, ts, col(n - 1, ts).alias("_end"),
                         F.when(run_start, F.col("pos")).alias("_run0"),
                         F.when(cluster_start, F.col("pos")).alias("_clu0"))
    cands = stage(df.sparkSession, cands, "candidates")  # read three times below
    block = F.floor(F.col("pos") / F.lit(1 << 16))
    c = scan.running_many(cands, [key], ["pos"], block, [(F.col("_run0"), "max", "_run", True),
                                                         (F.col("_clu0"), "max", "_cluster", True)])
    runs = c.groupBy(key, "_cluster", "_run").agg(F.max("pos").alias("_b"))
    clusters = runs.groupBy(key, "_cluster").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_run").alias("a"), F.col("_b").alias("b")))).alias("_runs"))
    init = F.struct(F.lit(-(1 << 62)).cast("bigint").alias("next"),
                    F.array().cast("array<struct<f:bigint,b:bigint>>").alias("out"))

    def step(acc, r):
        first = F.greatest(r["a"], acc["next"])
        last_kept = first + F.floor((r["b"] - first) / F.lit(n)) * F.lit(n)
        took = first <= r["b"]
        return F.struct(F.when(took, last_kept + F.lit(n)).otherwise(acc["next"]).cast("bigint").alias("next"),
                        F.when(took, F.array_append(acc["out"], F.struct(first.cast("bigint").alias("f"),
                                                                         r["b"].cast("bigint").alias("b"))))
                        .otherwise(acc["out"]).alias("out"))

    kept = (clusters.select(key, F.explode(F.aggregate("_runs", init, step)["out"]).alias("k"))
            .select(key, F.explode(F.sequence(F.col("k.f"), F.col("k.b"), F.lit(n))).alias("pos")))
    return c.join(kept, [key, "pos"]).select(key, "pos", F.col(tiebreak).alias(f"first_{tiebreak}"),
                                             F.col(ts).alias("start_ts"), F.col("_end").alias("end_ts"))


def spans(df: DataFrame, key: str, ts: str, tiebreak: str, cond: Column, lo: int, hi: int,
          within_us: int) -> DataFrame:
    """Every contiguous span of ``lo`` to ``hi`` adjacent rows meeting ``cond`` with
    last - first < within (overlapping spans included)."""
    staged = df.withColumn("_ok", F.coalesce(cond, F.lit(False)))
    out = with_neighbours(staged, key, ts, tiebreak, ["_ok", ts, tiebreak], list(range(1, hi)))
    parts = []
    all_ok = F.col("_ok")
    for k in range(2, hi + 1):
        all_ok = all_ok & F.coalesce(F.col(f"n{k - 1}__ok"), F.lit(False))
        if k < lo:
            continue
        last_ts, last_id = f"n{k - 1}_{ts}", f"n{k - 1}_{tiebreak}"
        ok = all_ok & ((F.unix_micros(last_ts) - F.unix_micros(ts)) < F.lit(within_us))
        parts.append(F.when(ok, F.struct(F.lit(k).alias("attempts"), F.col(last_id).alias("last_id"),
                                         F.col(last_ts).alias("end_ts"))))
    found = out.select(key, tiebreak, ts, F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("s"))
    return found.select(key, F.col(tiebreak).alias(f"first_{tiebreak}"), F.col("s.last_id").alias(f"last_{tiebreak}"),
                        F.col("s.attempts").cast("int").alias("attempts"), F.col(ts).alias("start_ts"),
                        F.col("s.end_ts").alias("end_ts"))


def longest_spans(df: DataFrame, key: str, ts: str, tiebreak: str, cond: Column, within_us: int) -> DataFrame:
    """For each row meeting ``cond``, the longest contiguous span of such rows that starts there with
    last - first < within, if it has two rows or more. Runs may have any length, and take time in proportion to it.

    A span ends at the last row before its time is up, or before the first row that does not meet ``cond``. For the
    former, every row also stands at the time when its span must end: a running maximum of positions over rows and ends
    tells each end how far the key had come. Adds ``first`` and ``last``, the positions, to the columns of :func:`spans`.
    """
    rows = scan.in_blocks(df.select(key, ts, tiebreak, F.coalesce(cond, F.lit(False)).alias("_ok")), [key], [ts, tiebreak])
    rows = scan.ordinal(rows, [key], [ts, tiebreak], F.col("_block"), "first")
    rows = scan.running(rows, [key], [F.col("first").desc()], -F.col("_block"), F.when(~F.col("_ok"), F.col("first")),
                        "min", "_break").where("_ok").drop("_ok", "_block")
    rows = stage(df.sparkSession, rows, "runs")
    at = F.unix_micros(ts)
    ends = rows.select("*", (at + within_us).alias("_at"), F.lit(False).alias("_here"))  # before rows of the same time
    marks = scan.in_blocks(ends.unionByName(rows.select("*", at.alias("_at"), F.lit(True).alias("_here"))), [key],
                           ["_at", "_here", "first"])
    reached = scan.running(marks, [key], ["_at", "_here", "first"], F.col("_block"),
                           F.when(F.col("_here"), F.col("first")), "max", "_reached").where("not _here")
    found = reached.withColumn("last", F.least("_reached", F.col("_break") - 1)).where("last > first")
    lasts = rows.select(key, F.col("first").alias("last"), F.col(tiebreak).alias(f"last_{tiebreak}"), F.col(ts).alias("end_ts"))
    return found.join(lasts, [key, "last"]).select(
        key, F.col(tiebreak).alias(f"first_{tiebreak}"), f"last_{tiebreak}",
        (F.col("last") - F.col("first") + 1).cast("int").alias("attempts"), F.col(ts).alias("start_ts"), "end_ts", "first", "last")


def all_spans(longest: DataFrame, key: str, tiebreak: str) -> DataFrame:
    """Every span of two rows or more inside those of :func:`longest_spans`. Their number grows with the square of the
    rows within the time bound, so the longest ones alone serve better where that is large."""
    starts = longest.select(key, f"first_{tiebreak}", "start_ts", "first",
                            F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("last"))
    # a row that ends some span ends the longest one from its start, or starts one itself
    rows = longest.select(key, "last", f"last_{tiebreak}", "end_ts").unionByName(longest.select(
        key, F.col("first").alias("last"), F.col(f"first_{tiebreak}").alias(f"last_{tiebreak}"), F.col("start_ts").alias("end_ts")))
    return starts.join(rows.dropDuplicates([key, "last"]), [key, "last"]).select(
        key, f"first_{tiebreak}", f"last_{tiebreak}", (F.col("last") - F.col("first") + 1).cast("int").alias("attempts"),
        "start_ts", "end_ts")


def location_change(df: DataFrame, key: str, ts: str, tiebreak: str, attr: str, within_us: int) -> DataFrame:
    """Successive rows of a key whose ``attr`` differs (both non-NULL) within the bound; in each
    unbroken run of such rows keep the 1st, 3rd, 5th and so on."""
    out = with_neighbours(df, key, ts, tiebreak, [ts, attr], [-1])
    mark = (F.col(f"m1_{ts}").isNotNull() & F.col(attr).isNotNull() & F.col(f"m1_{attr}").isNotNull()
            & (F.col(attr) != F.col(f"m1_{attr}"))
            & ((F.unix_micros(ts) - F.unix_micros(f"m1_{ts}")) < F.lit(within_us)))
    out = out.withColumn("_mark", F.coalesce(mark, F.lit(False)))
    out = scan.running(out, [key], ["pos"], F.floor(F.col("pos") / F.lit(1 << 16)),
                       F.when(~F.col("_mark"), F.col("pos")), "max", "_last_break")
    keep = F.col("_mark") & (F.pmod(F.col("pos") - F.col("_last_break"), F.lit(2)) == 1)
    return out.where(keep)


def followed_by(events: DataFrame, key: str, ts: str, tiebreak: str, first: Column, second: Column,
                within_us: int) -> tuple[DataFrame, DataFrame]:
    """``first`` followed by ``second`` within the bound, other events allowed in between.

    Each ``first`` looks up the next ``second`` after it (a reverse prefix minimum over an exact
    decimal encoding of ``(ts, tiebreak)``, which hash aggregation can carry). Without one inside
    the bound it times out at its time + within. Among the other firsts sharing one second, the
    earliest matches and the rest are discarded. Returns (matches, timeouts):
    ``key, first_<tiebreak>, second_<tiebreak>, first_ts, second_ts`` and
    ``key, first_<tiebreak>, first_ts, timeout_ts``.
    """
    from sluice.operators.watermark import arrival_id, arrival_key, arrival_micros

    e = (events.withColumn("_first", F.coalesce(first, F.lit(False)))
         .withColumn("_second", F.coalesce(second, F.lit(False)))
         .withColumn("_order", arrival_key(ts, tiebreak)))
    e = scan.running(scan.in_blocks(e, [key], [ts, tiebreak]), [key], [F.col(ts).desc(), F.col(tiebreak).desc()],
                     -F.col("_block"),  # backwards in time

                     F.when(F.col("_second"), F.col("_order")), "min", "_next", inclusive=False)
    firsts = e.where("_first").select(key, tiebreak, ts, "_order", "_next")
    next_us = arrival_micros(F.col("_next"))
    inside = F.col("_next").isNotNull() & ((next_us - F.unix_micros(ts)) < F.lit(within_us))
    timeouts = firsts.where(~inside).select(key, F.col(tiebreak).alias(f"first_{tiebreak}"),
                                            F.col(ts).alias("first_ts"),
                                            F.timestamp_micros(F.unix_micros(ts) + F.lit(within_us)).alias("timeout_ts"))
    matches = (firsts.where(inside)
               .groupBy(key, "_next").agg(F.min("_order").alias("_win"))
               .select(key, arrival_id(F.col("_win")).alias(f"first_{tiebreak}"),
                       arrival_id(F.col("_next")).alias(f"second_{tiebreak}"),
                       F.timestamp_micros(arrival_micros(F.col("_win"))).alias("first_ts"),
                       F.timestamp_micros(next_us).alias("second_ts")))
    return matches, timeouts


def _two_earliest(seen: Column) -> Column:
    """The earliest entry ``(a, p)`` of an array, and the earliest one whose ``p`` is another."""
    ordered = F.array_sort(seen)
    others = F.filter(ordered, lambda e: ~e["p"].eqNullSafe(F.get(ordered, 0)["p"]))
    return F.concat(F.slice(ordered, 1, 1), F.slice(others, 1, 1))


def _cell(at: Column, within: int) -> Column:
    return F.floor(at / F.lit(max(64, 8 * within)))


def in_cells(rows: DataFrame, time: str, within: int) -> DataFrame:
    """Each row once for every cell of time (``_cell``) that reaches within ``within`` of it: mostly one, else two."""
    first, last = (_cell(F.col(time) + F.lit(by), within) for by in (-within, within))
    return rows.withColumn("_cell", F.explode(F.sequence(first, last)))


def cloned_sightings(df: DataFrame, key: str, time: str, place: str, arrival: Column, within: int) -> DataFrame:
    """Flag rows for which an earlier-arriving row has the same ``key``, another ``place`` and a
    ``time`` at most ``within`` away (either direction). Adds boolean ``flagged``.

    No pairs are formed. The two earliest arrivals at distinct places are kept per (key, time unit), and a window over
    these summaries finds the two earliest around each time unit. A row is flagged when the earliest arrival at a
    place other than its own came before it. Time is cut into cells, which also get the rows just outside them: a
    hot key is spread over its cells, few rows are sent twice, and each window holds at most two entries per time unit.
    Most keys are at a single place in a cell; nothing there can be flagged, and they are left out early.
    """
    rows = df.withColumn("_arr", arrival)
    near = in_cells(rows.select(key, time, place, "_arr"), time, within).repartition(key, "_cell")
    seen = F.collect_list(F.struct(F.col("_first").alias("a"), F.col(place).alias("p")))
    firsts = near.groupBy(key, "_cell", time, place).agg(F.min("_arr").alias("_first"))
    cell = Window.partitionBy(key, "_cell")
    firsts = firsts.withColumn("_moves", F.min(place).over(cell) != F.max(place).over(cell)).where("_moves")
    units = firsts.groupBy(key, "_cell", time).agg(_two_earliest(seen).alias("_top"))
    around = Window.partitionBy(key, "_cell").orderBy(time).rangeBetween(-within, within)
    best = (units.withColumn("_near", F.collect_list("_top").over(around)).where(F.col("_cell") == _cell(F.col(time), within))
            .select(key, time, _two_earliest(F.flatten("_near")).alias("_top")).where(F.size("_top") > 1))
    j = rows.join(best, [key, time], "left")
    other = F.filter(F.col("_top"), lambda e: e["p"] != F.col(place))
    first_other = F.get(other, 0)["a"]
    return j.withColumn("flagged", F.coalesce(first_other < F.col("_arr"), F.lit(False))).drop("_top", "_arr")
