"""Result tables that grow with their input end up the same, wherever the input is cut and the job is stopped."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sluice.plans import revenue, streams, violations
from sluice.streaming import tables


@pytest.mark.parametrize(("job", "table", "sql"), [
    (revenue.order_revenue_daily, "order_messages", revenue.REVENUE_SQL),
    (violations.car_violation_record, "car_sightings", violations.CAR_RECORD_SQL),
    (streams.order_late_split_stream, "order_messages", streams.LATE_SPLIT_STREAM_SQL)], ids=["revenue", "violations", "late"])
def test_several_runs_equal_one(spark, data_root, tmp_path, monkeypatch, job, table, sql):
    """Messages come in three unordered files, one per run. The second run stops at each publication once."""
    source, root, publish = os.path.join(data_root, "sf0.001"), str(tmp_path / "job"), tables.publish
    if table == "car_sightings":
        spark.read.parquet(f"{source}/monitors.parquet").write.parquet(str(tmp_path / "monitors.parquet"))
    for run, part in enumerate(spark.read.parquet(f"{source}/{table}.parquet").randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        left = [run == 1]
        stopped = set()

        def stop_once(spark, path, text, left=left, stopped=stopped):
            if left[0] and path not in stopped:
                stopped.add(path)
                raise RuntimeError("stopped")
            publish(spark, path, text)

        with monkeypatch.context() as patch:
            patch.setattr(tables, "publish", stop_once)
            while True:
                try:
                    result = job(spark, str(tmp_path), root)
                    break
                except Exception as error:
                    assert "stopped" in str(error)
        assert len(stopped) == {0: 0, 1: 3 if job is revenue.order_revenue_daily else 1, 2: 0}[run]
    assert_same(result, sql, source)
    assert_same(job(spark, str(tmp_path), root), sql, source)


def test_a_first_batch_looks_for_no_earlier_sightings(spark, data_root, monkeypatch):
    calls, near = [], violations.near_sightings
    monkeypatch.setattr(violations, "near_sightings", lambda *frames: (calls.append(1), near(*frames))[1])
    assert violations.car_violation_record(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert not calls


def _take(spark, root, batch_id, rows, limit):
    """Give made-up sightings ``(msg_id, car, monitor_id, action_time, speed)`` to the violation table as one batch."""
    new = spark.createDataFrame(rows, "msg_id long, car string, monitor_id string, action_time long, speed double")
    new.withColumn("arrival_ts", F.timestamp_seconds("msg_id")).write.parquet(f"{root}/batch-{batch_id}")
    monitors = spark.createDataFrame([("m1", "r", "a", limit)], "monitor_id string, road_id string, area_id string, limit_speed double")
    violations.take_sightings(spark, spark.read.parquet(f"{root}/batch-{batch_id}"), monitors, root, batch_id)
    return sorted(tuple(row) for row in tables.read_upserted(spark, f"{root}/violations").select("violation_id", "limit_speed").collect())


def test_a_sighting_is_judged_for_all_kinds_but_its_speed_only_once(spark, tmp_path):
    first = [(2, "a", "m1", 100, 90.0), (2, "a", "m1", 100, 90.0), (3, "b", "m2", 100, None), (4, "b", "m1", 103, None), (5, "c", "m2", 100, 61.0),
             (6, "a", "m1", 500, 50.0)]
    found = [("cloned_plate-4", None), ("speeding-2", 80.0), ("speeding-5", 60.0)]
    assert _take(spark, str(tmp_path), 0, first, 80.0) == found
    # a message that arrived before them flags stored sightings; a new limit does not judge their speed again
    both = [("cloned_plate-2", None), ("cloned_plate-4", None), ("cloned_plate-7", None), ("speeding-2", 80.0), ("speeding-5", 60.0), ("speeding-7", 40.0)]
    assert _take(spark, str(tmp_path), 1, [(1, "a", "m3", 104, None), (7, "a", "m1", 105, 70.0)], 40.0) == both


def test_new_sightings_are_read_twice_to_find_their_violations(spark, tmp_path, monkeypatch):
    plans, upsert = [], violations.upsert
    monkeypatch.setattr(violations, "upsert", lambda target, changes, *rest: (
        plans.append(changes._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")), upsert(target, changes, *rest)))
    _take(spark, str(tmp_path), 0, [(1, "a", "m1", 100, 90.0)], 80.0)
    assert plans[0].count("action_time") == 2  # once for where each car was, once for the sightings themselves
