"""Randomised sequences checked against small row-by-row models of each definition.

Blocks are made tiny (a few rows) so that every scan crosses many block boundaries.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import patterns as P
from sluice.operators import scan
from sluice.operators import watermark as WM

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2025, 1, 1)

keyed_values = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(-5, 9))),
                        min_size=1, max_size=40)


@SETTINGS
@given(keyed_values)
def test_running_scans_match_model(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq bigint, k string, v int")
    block = F.floor(F.col("seq") / 3)
    out = scan.running_many(df, ["k"], ["seq"], block, [(F.col("v"), "sum", "s", True), (F.col("v"), "max", "m", False),
                                                       (F.lit(1), "count", "pos", True)])
    got = {r.seq: (r.s, r.m, r.pos) for r in out.collect()}
    state = {}
    for i, (k, v) in enumerate(rows):
        s, m, n = state.get(k, (None, None, 0))
        expect_m = m
        if v is not None:
            s = v if s is None else s + v
        assert got[i] == (s, expect_m, n + 1)
        state[k] = (s, v if m is None else (m if v is None else max(m, v)), n + 1)


@SETTINGS
@given(keyed_values)
def test_neighbours_match_model(spark, rows):
    df = spark.createDataFrame([(k, i + 1, v) for i, (k, v) in enumerate(rows)], "k string, pos bigint, v int")
    df = scan.ordinal(df.drop("pos").withColumn("seq", F.monotonically_increasing_id()), ["k"], ["seq"],
                      F.floor(F.col("seq") / 2), "pos")
    out = scan.neighbours(df, ["k"], "pos", ["v"], [-1, 2]).collect()
    by_key = {}
    for r in sorted(out, key=lambda r: r.pos):
        by_key.setdefault(r.k, []).append(r)
    for rs in by_key.values():
        vals = [r.v for r in rs]
        for j, r in enumerate(rs):
            assert r.m1_v == (vals[j - 1] if j >= 1 else None)
            assert r.n2_v == (vals[j + 2] if j + 2 < len(vals) else None)


events = st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 30), st.booleans()), min_size=1, max_size=30)


@SETTINGS
@given(events)
def test_consecutive_matches_match_greedy_model(spark, rows):
    data = [(u, i, BASE + dt.timedelta(minutes=m), "fail" if f else "ok") for i, (u, m, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id string, event_id bigint, time timestamp, status string")
    got = sorted(r.first_event_id for r in P.consecutive_matches(
        df, "user_id", "time", "event_id", F.col("status") == "fail", 3, 10 * 60_000_000).collect())
    expect = []
    for u in {d[0] for d in data}:
        seq = sorted([d for d in data if d[0] == u], key=lambda d: (d[2], d[1]))
        j = 0
        while j + 2 < len(seq):
            trio = seq[j:j + 3]
            if all(t[3] == "fail" for t in trio) and trio[2][2] - trio[0][2] < dt.timedelta(minutes=10):
                expect.append(trio[0][1])
                j += 3
            else:
                j += 1
    assert got == sorted(expect)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.sampled_from(["A", "B", "C"]), st.sampled_from(["p1", "p2"])),
                min_size=1, max_size=30))
def test_cloned_sightings_match_pairwise_model(spark, rows):
    data = [(i, t, m, c) for i, (t, m, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "msg_id bigint, action_time bigint, monitor_id string, car string")
    got = sorted(r.msg_id for r in P.cloned_sightings(df, "car", "action_time", "monitor_id", F.col("msg_id"), 5)
                 .where("flagged").collect())
    expect = sorted(i for i, t, m, c in data
                    if any(j < i and c2 == c and m2 != m and abs(t2 - t) <= 5 for j, t2, m2, c2 in data))
    assert got == expect


@SETTINGS
@given(st.lists(st.integers(0, 60), min_size=1, max_size=30))
def test_lateness_tags_match_running_max_model(spark, times):
    data = [(i, t * 1000) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "msg_id bigint, ts_ms bigint").withColumn("_arr", F.col("msg_id"))
    df = df.withColumn("_start", WM.window_start_ms(F.col("ts_ms"), 5000))
    table = WM.passage(df, "ts_ms", F.col("_arr"), 3000, 5000, WM.needed_ends(df, F.col("_start") + 5000, 5000, 5000))
    got = {r.msg_id: r.tag for r in WM.tag_lateness(df, table, F.col("_start") + 5000, 5000, 5000, F.col("_arr"))
           .collect()}
    best = None
    for i, ts in data:
        end = ts // 5000 * 5000 + 5000
        wm = None if best is None else best - 3000
        tag = "on_time" if wm is None or wm < end else ("late" if wm < end + 5000 else "too_late")
        assert got[i] == tag
        best = ts if best is None else max(best, ts)
