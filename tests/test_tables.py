"""Tables stored as folders, declared types, and decoding of malformed messages (made up for these tests)."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import messages, write_tables
from oracle import assert_same
from sluice.plans import orders, sensors, streams, text
from sluice.plans import messages as M

STREAMS = [
    (text.word_count, "text_lines"), (streams.order_exactly_once_copy, "order_messages"),
    (streams.page_success_copy, "page_visits"), (streams.sensor_resumable_totals, "sensor_readings"),
    (streams.sensor_hourly_files, "sensor_readings"), (streams.cdc_mirror_upsert, "cdc_changes"),
    (streams.order_timer_totals_stream, "order_messages"), (streams.sighting_enrich_fresh, "car_sightings"), (streams.sighting_enrich_cached, "car_sightings"),
]


@pytest.mark.parametrize(("job", "table"), STREAMS, ids=lambda x: getattr(x, "__name__", x))
def test_streams_read_every_file_of_a_folder(spark, data_root, tmp_path, job, table):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    if table == "car_sightings":
        spark.read.parquet(f"{source}/monitors.parquet").write.parquet(str(tmp_path / "monitors.parquet"))
    rows = sorted(map(repr, job(spark, str(tmp_path)).collect()))
    assert rows == sorted(map(repr, job(spark, source).collect())) and rows


def test_bronze_takes_readings_that_come_later(spark, data_root, tmp_path):
    """Half of the readings of every hour are added after bronze was first read."""
    rows, table = spark.read.parquet(os.path.join(data_root, "sf0.001", "sensor_readings.parquet")), str(tmp_path / "sensor_readings.parquet")
    loads = {}
    for half in (0, 1):
        rows.where(f"seq % 2 = {half}").write.mode("append").parquet(table)
        here = spark.read.parquet(table).withColumn("load", F.date_format("ingest_ts", "yyyyMMddHH").cast("bigint"))
        as_of, pruned = sensors.AS_OF_LOAD, "id = 'WS-000000' and vc >= 50 and date_format(timestamp_millis(ts), 'yyyyMMdd') = '20251103'"
        assert sensors.bronze_as_of(spark, str(tmp_path)).count() == here.where(f"load <= {as_of}").count() > 0
        assert sensors.bronze_pruned_scan(spark, str(tmp_path)).count() == here.where(pruned).count()
        assert sensors.bronze_file_stats(spark, str(tmp_path)).where("level = 'total'").first()["rows"] == here.count()
        before, loads = loads, {r.load_id: r.rows_added for r in sensors.bronze_load_history(spark, str(tmp_path)).collect()}
        assert loads == {r.load: r["count"] for r in here.groupBy("load").count().collect()}
    assert any(loads[load] > n for load, n in before.items())


def test_malformed_orders(spark):
    good = '{"money":1,"orderId":"a","timeStamp":1000,"uid":7}'
    cases = [(good, True), (good + " junk", False), (good + good, False), (good + "\n ", True),
             (good[:-1] + ',"x":1,"x":2}', True), (good.replace("7", '"7\\n"'), False),
             ("[" + good + "]", False)]
    folder = write_tables({"order_messages": messages([c[0] for c in cases], range(len(cases)))})
    rows = M.decode_orders(spark.read.parquet(f"{folder}/order_messages.parquet")).orderBy("msg_id").collect()
    assert [r.valid for r in rows] == [c[1] for c in cases]


def test_first_key_wins_even_if_unusable(spark):
    texts = ['{"action_time":"abc","actionTime":5,"car":"K","monitor_id":"1"}', '{"actionTime":5,"car":"K","monitorId":"1"}',
             '{"action_time":6,"actionTime":5,"car":"K","monitor_id":"1","camera_id":7,"cameraId":"c"}']
    folder = write_tables({"car_sightings": messages(texts, range(3))})
    decoded = M.decode_sightings(spark.read.parquet(f"{folder}/car_sightings.parquet"))
    assert [(r.valid, r.action_time, r.camera_id) for r in decoded.orderBy("msg_id").collect()] == [
        (False, None, None), (True, 5, None), (True, 6, None)]
    assert_same(decoded, M.SIGHTINGS_DECODED_SQL, folder)


def test_absurd_times_do_not_end_a_job(spark):
    values = [{"money": 1, "orderId": "a", "timeStamp": t, "uid": 1} for t in (5000, 9_000_000_000_000_000_000, 6000)]
    folder = write_tables({"order_messages": messages(values, range(3))})
    assert orders.order_tumble_totals(spark, folder).count() >= 1


def test_load_id_is_bigint(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (sensors.sensor_bronze_append, sensors.bronze_load_history, sensors.bronze_as_of):
        assert dict(job(spark, folder).dtypes)["load_id"] == "bigint"


def test_busy_user_takes_linear_time(spark):
    values = [{"money": 1, "orderId": "a", "timeStamp": 0, "uid": 1}] * 20_000
    folder = write_tables({"order_messages": messages(values, range(len(values)))})
    out = orders.order_timer_totals(spark, folder)
    assert out.where("kind = 'timer'").count() == 4000 and out.where("total_money = 5 and kind = 'row'").count() == 4000


def test_layer_tables_keep_their_place(spark, data_root, tmp_path):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "sensor_readings.parquet"))
    table, first_day = str(tmp_path / "sensor_readings.parquet"), "ingest_ts < timestamp'2025-11-03 00:00:00'"
    rows.where(first_day).write.parquet(table)
    before = {r.load_id: r.rows_added for r in sensors.bronze_load_history(spark, str(tmp_path)).collect()}
    report = sensors.sensor_layers_job(spark, str(tmp_path)).count()
    databases = spark.sql("show databases").count()
    # the rest holds more readings of a load that is stored already
    rows.where(f"not ({first_day})").write.mode("append").parquet(table)
    after = {r.load_id: r.rows_added for r in sensors.bronze_load_history(spark, str(tmp_path)).collect()}
    assert before.items() < after.items() and sum(after.values()) == rows.count()
    again = {r.load_id: r.rows_added for r in sensors.sensor_bronze_append(spark, str(tmp_path)).collect()}
    assert again == after
    assert sensors.sensor_layers_job(spark, str(tmp_path)).count() >= report > 0
    assert spark.sql("show databases").count() == databases
    silver = [sensors.sensor_silver_clean(spark, str(tmp_path)).count() for _ in range(2)]
    assert silver[0] == silver[1] == rows.where("vc <= 120").count()
