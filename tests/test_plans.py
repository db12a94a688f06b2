"""Physical plans: filters and columns reach the Parquet scan; small dimensions are broadcast;
built-in paths run without Python workers."""

import os

from pyspark.sql import functions as F

from sluice.operators import patterns
from sluice.plans import messages, sensors, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pruned_scan_pushes_filters_and_columns(spark, data_root):
    df = sensors.bronze_pruned_scan(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(ts), IsNotNull(vc), EqualTo(id,WS-000000)" in plan
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in plan
    assert "ingest_ts" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_monitor_dimension_is_broadcast(spark, data_root):
    df = traffic.sighting_enrich_static(spark, os.path.join(data_root, "sf0.001"))
    df.count()
    assert "BroadcastHashJoin" in _plan(df)


def test_built_in_jobs_use_no_python_workers(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (sensors.sensor_report, sensors.sensor_running_sum, traffic.plate_hit_counts):
        plan = _plan(job(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_messages_are_searched_for_all_keys_at_once(spark):
    raw = spark.createDataFrame([], "msg_id long, arrival_ts timestamp, value string")
    plan = messages.decode_sightings(raw)._jdf.queryExecution().analyzed().toString()
    assert "try_variant_get" in plan and "$.action_time" not in plan


def test_only_cars_that_move_are_searched_for_clones(spark):
    """Made-up sightings: 50 cars that stay where they are, and one seen at two places."""
    seen = [(n, f"car {n}", n, "x") for n in range(50)] + [(50, "car", 7, "x"), (51, "car", 9, "y")]
    df = spark.createDataFrame(seen, "arrival long, car string, time long, place string")
    flagged = patterns.cloned_sightings(df, "car", "time", "place", F.col("arrival"), 5)
    assert [row["arrival"] for row in flagged.where("flagged").collect()] == [51] and flagged.count() == 52
    assert "_moves" in flagged._jdf.queryExecution().analyzed().toString()
