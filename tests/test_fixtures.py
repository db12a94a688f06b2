"""Worked examples: inputs made up for these tests, with results derived by hand from each operator's definition."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from helpers import messages, write_tables
from sluice.operators import layers as L
from sluice.operators import patterns as P
from sluice.operators.records import parse_access_log, tokenize
from sluice.plans import orders, security, traffic

UTC = dt.timezone.utc
EPOCH_S = 1_900_000_000  # a multiple of five seconds, so windows start at it


def test_sensor_report_over_buckets(spark):
    # pond: bucket 1 holds 20 and 31 (sum 51), bucket 2 holds 45; weir: 60 is HIGH, 2 is LOW, 130 is implausible
    rows = [("pond", 1100, 20), ("pond", 1900, 31), ("pond", 2500, 45), ("weir", 1000, 60), ("weir", 7000, 2),
            ("weir", 8000, 130)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq bigint, id string, ts bigint, vc int")
    silver = L.clean_readings(df)
    assert silver.count() == 5
    report = {r.sensor_id: r for r in L.sensor_report(L.bucket_stats(silver)).collect()}
    pond, weir = report["pond"], report["weir"]
    assert (pond.record_count, pond.min_vc, pond.max_vc, pond.avg_vc) == (3, 20, 45, 32.0)
    assert (weir.record_count, weir.avg_vc) == (2, 31.0)
    assert [r.sensor_id for r in L.sensor_alerts(L.sensor_report(L.bucket_stats(silver))).collect()] == ["weir"]


def test_truncating_mean_differs_from_exact_mean(spark):
    # one bucket with mean 6.67 over 3 rows contributes trunc(20.01) = 20; one with 8.33 contributes trunc(24.99) = 24
    df = spark.createDataFrame([(i, "x", 100 + i, v) for i, v in enumerate((8, 8, 9))], "seq bigint, id string, ts bigint, vc int")
    r = L.sensor_report(L.bucket_stats(L.clean_readings(df))).collect()[0]
    assert r.avg_vc == 8.0 and r.weighted_avg_vc == 8.33


def test_access_log_line(spark):
    lines = ["198.51.100.4 12 03/02/2024:23:59:58 POST /cart", "198.51.100.4 12 31/02/2024:00:00:00 GET /a",
             "198.51.100.4 guest 03/02/2024:10:00:00 GET /a", "  203.0.113.9   5 01/01/2024:00:00:00 put /b ", "oops"]
    rows = parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.valid for r in rows] == [True, False, False, True, False]
    assert (rows[0].method, rows[0].path, rows[3].method, rows[3].path) == ("POST", "/cart", "put", "/b")


def test_split_drops_trailing_empty_tokens_only(spark):
    lines = [" red  blue ", "", "  ", "green \r", "end \n"]
    words = [r.word for r in tokenize(spark.createDataFrame([(x,) for x in lines], "line string"), "line", " ").collect()]
    assert words == ["", "red", "", "blue", "", "green", "\r", "end", "\n"]


def test_failed_login_triples(spark):
    # mira: a success breaks the first run, then three failures within 10 minutes; otto: the third comes too late
    rows = [("mira", "fail", "08:00:00"), ("mira", "fail", "08:01:00"), ("mira", "success", "08:02:00"),
            ("mira", "fail", "08:03:00"), ("mira", "fail", "08:04:30"), ("mira", "fail", "08:06:00"),
            ("otto", "fail", "09:00:00"), ("otto", "fail", "09:04:00"), ("otto", "fail", "09:11:00")]
    folder = write_tables({"login_events": pa.table({
        "event_id": pa.array(range(len(rows)), pa.int64()), "user_id": [r[0] for r in rows],
        "status": [r[1] for r in rows], "login_time": [f"2024-03-05 {r[2]}" for r in rows]})})
    out = security.failed_login_triples(spark, folder).collect()
    assert [(r.user_id, r.first_event_id, r.end_time) for r in out] == [("mira", 3, dt.datetime(2024, 3, 5, 8, 6))]


def test_paid_and_unpaid_orders(spark):
    flow = [("create", "12:00:00"), ("other", "12:01:00"), ("pay", "12:05:00"), ("create", "12:30:00"), ("pay", "12:45:00")]
    values = [{"user_id": "5", "type": kind, "ts": f"2024-03-05 {time}"} for kind, time in flow]
    folder = write_tables({"pay_messages": messages(values, range(len(values)))})
    assert [(r.create_msg_id, r.pay_msg_id) for r in security.order_pay_matches(spark, folder).collect()] == [(0, 2)]
    late = security.unpaid_order_timeouts(spark, folder).collect()
    assert [(r.create_msg_id, r.timeout_ts) for r in late] == [(3, dt.datetime(2024, 3, 5, 12, 40))]


def test_card_location_change(spark):
    # five minutes between the towns count, the way back after more than ten does not
    base, seconds, towns = dt.datetime(2024, 3, 5, tzinfo=UTC), [0, 300, 1000], ["Norwick", "Eastham", "Norwick"]
    folder = write_tables({"card_activity": pa.table({
        "event_id": pa.array(range(3), pa.int64()),
        "ts": pa.array([base + dt.timedelta(seconds=s) for s in seconds], pa.timestamp("us", tz="UTC")),
        "card_id": ["k1"] * 3, "location": towns, "action": ["purchase"] * 3})})
    out = security.card_location_change(spark, folder).collect()
    assert [(r.end_event_id, r.start_location, r.end_location) for r in out] == [(1, "Norwick", "Eastham")]


def _sightings(rows):
    values = [{"action_time": EPOCH_S + s, "monitor_id": m, "car": "ZX81", "speed": v} for s, m, v in rows]
    return write_tables({"car_sightings": messages(values, range(len(rows)))})


def test_cloned_plates_and_growing_table(spark, tmp_path):
    first = _sightings([(0, "0001", 40), (4, "0002", 40), (12, "0001", 40), (13, "0001", 40), (15, "0003", 40)])
    table = str(tmp_path / "violations")
    for _ in range(2):  # a second run on the same sightings adds nothing
        assert sorted(r.msg_id for r in traffic.cloned_plate_violations(spark, first, table).collect()) == [1, 4]
    values = [{"action_time": EPOCH_S + 9 * s, "monitor_id": m, "car": "QL68", "speed": 40} for s, m in ((0, "0001"), (0, "0002"))]
    later = messages(values, range(2)).set_column(0, "msg_id", pa.array([70, 71], pa.int64()))
    grown = traffic.cloned_plate_violations(spark, write_tables({"car_sightings": later}), table).collect()
    assert sorted(r.msg_id for r in grown) == [1, 4, 71]


def _orders(rows):
    values = [{"money": m, "orderId": f"o{i}", "timeStamp": (EPOCH_S + s) * 1000, "uid": 3} for i, (s, m) in enumerate(rows)]
    return write_tables({"order_messages": messages(values, range(len(rows)))})


def test_late_side_output(spark):
    # before each order the watermark is the greatest earlier time less 3: none, -2, 9, 9, 17, 17
    folder = _orders([(s, 1) for s in (1, 12, 4, 20, 11, 3)])
    tags = [r.tag for r in orders.order_late_split(spark, folder).orderBy("msg_id").collect()]
    assert tags[2] == tags[4] == "late" and tags[5] == "too_late"
    assert not {"late", "too_late"} & {tags[0], tags[1], tags[3]}


def test_late_orders_emit_the_window_again(spark):
    # the order at 9 s closes the window of the first five seconds, the one at 19 s ends its ten seconds of lateness
    folder = _orders([(1, 10), (2, 5), (9, 7), (3, 4), (19, 1), (4, 100)])
    start = dt.datetime.fromtimestamp(EPOCH_S, UTC).replace(tzinfo=None)
    out = orders.order_late_updates(spark, folder).where(F.col("window_start") == F.lit(start)).orderBy("emit_msg_id").collect()
    assert [(r.kind, r.emit_msg_id, r.total_money) for r in out] == [("fire", 2, 15), ("late", 3, 19)]


def test_consecutive_matches_skip_overlaps(spark):
    # five failures a minute apart in groups of two: 0-1 and 2-3; the last one stays alone
    base = dt.datetime(2024, 3, 5)
    df = spark.createDataFrame([("u", i, base + dt.timedelta(minutes=i), "fail") for i in range(5)],
                               "user_id string, event_id bigint, time timestamp, status string")
    out = P.consecutive_matches(df, "user_id", "time", "event_id", F.col("status") == "fail", 2, 600_000_000)
    assert sorted(r.first_event_id for r in out.collect()) == [0, 2]
