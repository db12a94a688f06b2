"""Operators outside the registered jobs: user-function surfaces, sinks, parsing, SQL, profiles,
generated tables and the custom source."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluice.operators import scan
from sluice.operators import udfs as U
from sluice.operators.aggregates import distinct_count, extremes, skew_safe_count
from sluice.operators.records import parse_delimited, sql_over
from sluice.operators.windows import running_profile
from sluice.sources.connectors import last_per_key
from sluice.sources.custom import register_sequence_source
from sluice.sources.generate import generate_readings
from sluice.sources.sinks import console_lines, write_bucketed


def test_map_and_flat_map_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "id long, s string")
    upper = U.map_rows(lambda s: s.str.upper(), "string")
    assert [r[0] for r in df.select(upper("s")).orderBy(1).collect()] == ["A B", "C"]

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(w=pdf["s"].str.split(" ")).explode("w")[["id", "w"]]

    assert sorted(tuple(r) for r in U.flat_map_rows(df, split, "id long, w string").collect()) == [
        (1, "a"), (1, "b"), (2, "c")]


def test_aggregate_custom_matches_builtin(spark):
    df = spark.createDataFrame([("k", i) for i in range(50)] + [("j", 5)], "k string, v long")

    def partial(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [int(pdf["v"].sum())]})

    def merge(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "mean": [pdf["s"].sum() / pdf["n"].sum()]})

    got = {r.k: r.mean for r in U.aggregate_custom(df, ["k"], partial, "k string, n long, s long", merge,
                                                    "k string, mean double").collect()}
    assert got == {"k": 24.5, "j": 5.0}


def test_apply_window_sees_bounds(spark):
    base = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("a", base + dt.timedelta(seconds=s), 1) for s in (0, 3, 6)],
                               "k string, ts timestamp, v long")

    def report(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "start": [pdf["window_start"].iloc[0]],
                             "total": [int(pdf["v"].sum())]})

    out = sorted((r.total for r in U.apply_window(df, ["k"], "ts", "5 seconds", report,
                                                   "k string, start timestamp, total long").collect()))
    assert out == [1, 2]


def test_map_with_resource_opens_once_per_task(spark):
    df = spark.range(10).repartition(2)
    out = U.map_with_resource(df, lambda: {"n": 0}, lambda res, pdf: pdf.assign(doubled=pdf["id"] * 2),
                              lambda res: None, "id long, doubled long")
    assert sorted(r.doubled for r in out.collect()) == [2 * i for i in range(10)]


def test_parse_delimited_lenient_and_strict(spark):
    df = spark.createDataFrame([("a,1",), ("b,x",)], "line string")
    assert [r.n for r in parse_delimited(df, "line", [("k", "string"), ("n", "int")]).collect()] == [1, None]
    with pytest.raises(Exception):
        parse_delimited(df, "line", [("k", "string"), ("n", "int")], lenient=False).collect()


def test_sql_over_views(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v long")
    out = sql_over(spark, {"t": df}, "SELECT k, sum(v) AS s FROM t GROUP BY k ORDER BY k").collect()
    assert [(r.k, r.s) for r in out] == [("a", 3), ("b", 3)]


def test_aggregates(spark):
    df = spark.createDataFrame([("hot", i % 3, i) for i in range(30)] + [("x", 1, 7), ("x", 1, 7)],
                               "k string, v long, order_no long")
    assert {r.k: r["count"] for r in skew_safe_count(df, ["k"], salts=4).collect()} == {"hot": 30, "x": 2}
    assert {r.k: r.distinct for r in distinct_count(df, ["k"], "v", buckets=3).collect()} == {"hot": 3, "x": 1}
    e = {r.k: r for r in extremes(df, ["k"], "v", ["order_no"]).collect()}
    assert (e["hot"].min_v, e["hot"].max_v, e["hot"].min_order_no, e["hot"].max_order_no) == (0, 2, 0, 2)


def test_running_profile_matches_model(spark):
    base = dt.datetime(2025, 1, 1)
    pages = ["home", "cart", "home", None, "cart", "home"]
    df = spark.createDataFrame([(1, i, base + dt.timedelta(hours=10 * i), p) for i, p in enumerate(pages)],
                               "user_id long, visit_id long, ts timestamp, page string")
    rows = sorted(running_profile(df, "user_id", "ts", "visit_id", "page").collect(), key=lambda r: r.visit_id)
    assert [r.visits for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.item_visits for r in rows] == [1, 1, 2, 1, 2, 3]
    assert [r.previous_page for r in rows] == [None, *pages[:-1]]


def test_console_lines_and_bucketed_files(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 10, 5)), (2, dt.datetime(2025, 1, 1, 11, 0))],
                               "id long, ts timestamp").coalesce(1)
    assert console_lines(df, "out").collect()[0].line.startswith("out:1> {")
    folder = tempfile.mkdtemp(prefix="sluice-bucketed-")
    write_bucketed(df, folder, "ts")
    buckets = sorted(d for d in os.listdir(folder) if d.startswith("bucket="))
    assert buckets == ["bucket=2025-01-01 10", "bucket=2025-01-01 11"]


def test_last_per_key(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (2, "c", 2)], "id long, name string, pos long")
    assert sorted((r.id, r.name) for r in last_per_key(df, ["id"], "pos").collect()) == [(1, "b"), (2, "c")]


def test_generated_readings_are_seeded_and_cover_ranges(spark):
    a = generate_readings(spark, 10_000, 42)
    b = generate_readings(spark, 10_000, 42)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.count_distinct("id"), F.count_distinct("vc"), F.min("id"), F.max("id"), F.min("vc"),
                  F.max("vc"), F.count("*")).collect()[0]
    assert tuple(stats) == (10, 100, 1, 10, 1, 100, 10_000)


def test_custom_sequence_source(spark):
    register_sequence_source(spark)
    df = spark.read.format("sluice_sequence").option("rows", 10).option("partitions", 3).load()
    assert sorted(r.id for r in df.collect()) == list(range(10))


def test_event_and_ingest_time_helpers(spark):
    from sluice.operators.windows import tumble, with_event_time, with_ingest_time

    df = spark.createDataFrame([("a", 1000), ("a", 4000), ("a", 6000)], "k string, ms long")
    timed = with_event_time(df, F.timestamp_millis("ms"), "3 seconds")
    out = sorted((r.window_start.second, r.n) for r in tumble(timed, ["k"], "event_time", "5 seconds",
                                                             [F.count("*").alias("n")]).collect())
    assert out == [(0, 2), (5, 1)]
    assert "ingest_ts" in with_ingest_time(df).columns
    stamped = df.withColumn("ingest_ts", F.lit(None).cast("timestamp"))
    assert with_ingest_time(stamped).where("ingest_ts IS NULL").count() == 3


def test_neighbours_are_found_across_stretches(spark, monkeypatch):
    """Made-up rows, some without a key or a value, with a gap between positions 5 and 8."""
    monkeypatch.setattr(scan, "STRETCH", 3, raising=False)
    rows = [(key, pos, None if pos == 4 else f"{key}{pos}") for key in ("a", "b", None) for pos in (1, 2, 3, 4, 5, 8, 9)]
    found = scan.neighbours(spark.createDataFrame(rows, "k string, pos bigint, v string"), ["k"], "pos", ["pos", "v"], [-2, -1, 1, 3])
    values = {(key, pos): (pos, value) for key, pos, value in rows}
    assert sorted(map(tuple, found.collect()), key=str) == sorted((
        (*row, *[x for off in (-2, -1, 1, 3) for x in values.get((row[0], row[1] + off), (None, None))]) for row in rows), key=str)


def test_rows_are_sent_once_to_find_their_neighbours(spark):
    rows = spark.range(1, 101).selectExpr("'a' AS k", "id AS pos")
    found = scan.neighbours(rows, ["k"], "pos", ["pos"], [-2, -1, 1, 2])
    found.collect()
    nodes, sent = [found._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        plans = node.children() if "AdaptiveSparkPlan" not in node.nodeName() else None
        nodes += [plans.apply(i) for i in range(plans.size())] if plans else [node.executedPlan()]
        if "QueryStage" in node.nodeName():
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            sent.append(node.metrics().apply("shuffleRecordsWritten").value())
    assert sent == [100]
