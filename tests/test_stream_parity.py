"""Stream forms give the batch results, however their input is cut, ordered or interrupted."""

import datetime as dt
import os
import random

import pytest

from helpers import messages, write_tables
from sluice.plans import orders, sensors, streams


def same_rows(left, right):
    left, right = (sorted(map(repr, df.select(left.columns).collect())) for df in (left, right))
    assert left == right and left


@pytest.mark.parametrize(("stream", "batch", "table", "time"), [
    (streams.order_timer_totals_stream, orders.order_timer_totals, "order_messages", "arrival_ts"),
    (streams.sensor_expiring_sum_stream, sensors.sensor_expiring_sum, "sensor_readings", "ingest_ts")], ids=["timers", "expiring"])
@pytest.mark.parametrize("disorder", ["30 days", "1 second"])
def test_keyed_state_of_a_shuffled_folder(spark, data_root, tmp_path, disorder, stream, batch, table, time):
    """Files come in any order, the job stops and goes on with more of them. With a short bound, only files in order of
    time may come, and rows leave while the stream runs."""
    rows, path = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")), str(tmp_path / f"{table}.parquet")
    if disorder == "30 days":
        parts = rows.randomSplit([1.0, 1.0], seed=5)
    else:
        parts = [rows.where(f"day({time}) % 8 in {days}") for days in ("(1, 2, 3)", "(4, 5, 6, 7, 0)")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(path)
        same_rows(stream(spark, str(tmp_path), str(tmp_path / "job"), disorder), batch(spark, str(tmp_path)))
    written = [folder for folder in ("spans", "sums") if (tmp_path / "job" / folder).exists()]
    assert (spark.read.parquet(str(tmp_path / "job" / written[0])).count() > 0) == (disorder != "30 days")


def test_spans_of_a_user_who_is_never_idle(spark):
    """The orders of one user fill many blocks; a step-by-step model gives the expected spans."""
    draw, at, times = random.Random(2), 0, []
    for _ in range(30_000):
        at += draw.choice([0, 1, 1, 2, 4])
        times.append(at)
    folder = write_tables({"order_messages": messages(
        [{"money": 1, "orderId": "a", "timeStamp": 0, "uid": 1 if i % 50 else i} for i in range(len(times))], times)})
    got = {r.msg_id: r.span_start for r in orders.order_timer_totals(spark, folder).where("kind = 'row'").collect()}
    start = None
    for i, time in enumerate(times):
        if i % 50:
            start = time if start is None or time >= start + 5 else start
        expected = start if i % 50 else time
        assert got[i] == dt.datetime(2025, 11, 1) + dt.timedelta(seconds=expected)
