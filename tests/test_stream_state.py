"""State that waits for the watermark is shared by many keys, so that its cost follows the rows and not the keys."""

import datetime as dt

from helpers import messages, write_tables
from sluice.plans import streams

KEYS = 1500


def state_keys(spark, root):
    return spark.read.format("statestore").option("stateVarName", "waiting").load(f"{root}/checkpoint").select("key").distinct().count()


def test_users_share_the_state_of_order_timers(spark, tmp_path):
    folder = write_tables({"order_messages": messages(
        [{"money": 2, "orderId": "a", "timeStamp": 0, "uid": n} for n in range(KEYS)], range(KEYS))})
    rows = streams.order_timer_totals_stream(spark, folder, str(tmp_path)).groupBy("kind").count().collect()
    assert {row["kind"]: row["count"] for row in rows} == {"row": KEYS, "timer": KEYS}
    assert state_keys(spark, tmp_path) < KEYS / 2


def test_sensors_share_the_state_of_expiring_sums(spark, tmp_path):
    start = dt.datetime(2025, 11, 1)
    rows = [(n, start + dt.timedelta(seconds=n), f"s{n}", 0, 3) for n in range(KEYS)]
    readings = spark.createDataFrame(rows, "seq bigint, ingest_ts timestamp, id string, ts bigint, vc int")
    readings.coalesce(1).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    sums = streams.sensor_expiring_sum_stream(spark, str(tmp_path), str(tmp_path / "job"))
    assert sums.where("running_vc = 3").count() == KEYS
    assert state_keys(spark, tmp_path / "job") < KEYS / 2
