"""A violation table that grows with the stream of camera sightings, and each car's record from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import patterns as P
from sluice.operators import watermark as WM
from sluice.plans import messages as M
from sluice.plans.traffic import CLONED_PLATES_SQL, SPEEDING_SQL, current_monitors, speeding
from sluice.session import stage, use_utc, work_dir
from sluice.sources.tables import stream_table
from sluice.streaming import jobs as J
from sluice.streaming.tables import read_upserted, upsert

WITHIN = 5
"""Seconds between two checkpoints that no car can have passed both in."""
CELL = 240
"""Seconds in which stored sightings are looked up together: so many that few sightings are near a second cell, and
whole cells fill a day."""


def _cell(time: F.Column) -> F.Column:
    return F.floor(time / F.lit(CELL))


def near_sightings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sightings of the new ones' cars in the cells within two ``WITHIN`` of them: all that a new sighting can
    flag, and all that decides about these. Days without new sightings are not read."""
    first, last = (_cell(F.col("action_time") + F.lit(by)) for by in (-2 * WITHIN, 2 * WITHIN))
    cells = new.select("car", F.explode(F.sequence(first, last)).alias("cell")).distinct()
    cells = cells.withColumn("day", F.floor(F.col("cell") * CELL / 86_400))
    return stored.withColumn("cell", _cell(F.col("action_time"))).join(cells, ["day", "car", "cell"], "left_semi").select(new.columns)


def take_sightings(spark: SparkSession, new: DataFrame, monitors: DataFrame, root: str, batch_id: int) -> None:
    """Add the violations that a batch of valid sightings brings to light to the table under ``root``.

    A sighting is a cloned plate if another checkpoint saw the car at nearly the same time in a message that arrived
    before. Either of the two may come first, so the batch is judged together with the stored sightings near it. Once
    found, a violation stays: further sightings only add reasons for it.
    """
    new = new.select("msg_id", "arrival_ts", "car", "monitor_id", "action_time", "speed")
    seen = new.withColumn("day", F.floor(F.col("action_time") / 86_400))
    J.write_batch(seen.hint("rebalance", "day"), f"{root}/sightings", batch_id, ("day",))
    stored = spark.read.schema(f"{', '.join(f'{c} {t}' for c, t in seen.dtypes)}, batch_id bigint").parquet(f"{root}/sightings")
    earlier = stored.where(F.col("batch_id") != batch_id)
    near = new.withColumn("is_new", F.lit(True))
    if not earlier.isEmpty():
        near = near_sightings(earlier, new).withColumn("is_new", F.lit(False)).unionByName(near)
    judged = P.cloned_sightings(near, "car", "action_time", "monitor_id", WM.arrival_key("arrival_ts", "msg_id"), WITHIN)
    # one sighting can be both; stored ones had their speed judged when they were new
    kinds = F.array(F.when(F.col("flagged"), F.lit("cloned_plate")), F.when(F.col("is_new"), F.col("violation")))
    found = speeding(judged, monitors, also=F.col("flagged")).withColumn("violation", F.explode(F.array_compact(kinds)))
    found = found.withColumn("limit_speed", F.when(F.col("violation") == "speeding", F.col("limit_speed")))
    found = found.select(
        F.concat_ws("-", "violation", "msg_id").alias("violation_id"), "msg_id", "car", "violation",
        F.col("action_time").alias("create_time"), "monitor_id", "speed", "limit_speed")
    # few are repeated, so they are sorted once, where they meet, and not before they are sent there as well
    found = found.repartition("violation_id").dropDuplicates(["violation_id"])
    upsert(f"{root}/violations", found, ["violation_id"], "sightings", batch_id)


def car_records(violations: DataFrame) -> DataFrame:
    """One row per car: its violations of each kind, where and when, and by how much it was too fast at worst."""
    fast = F.col("violation") == "speeding"
    return violations.groupBy("car").agg(
        F.count_if(~fast).alias("cloned_plates"), F.count_if(fast).alias("speeding"),
        F.count_distinct("monitor_id").alias("monitors"), F.min("create_time").alias("first_time"),
        F.max("create_time").alias("last_time"),
        F.max(F.when(fast, F.col("speed") - F.col("limit_speed"))).alias("worst_excess"))


def car_violation_record(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Find cloned plates and speeding in the stream of sightings, add them to the violation table under ``root`` and
    report each car's record over the whole table.

    A later run with the same ``root`` takes new files only and adds what they bring to light, also about earlier
    sightings. Undecodable messages go to ``quarantine`` under ``root``.
    """
    use_utc(spark)
    root = root or work_dir(spark, "violation-record")

    def take(batch: DataFrame, batch_id: int) -> None:
        # only undecodable messages keep their text
        decoded = M.decode_sightings(batch, keep=tuple(batch.columns)).withColumn("value", F.when(~F.col("valid"), F.col("value")))
        decoded = stage(spark, decoded, "sightings")
        J.write_batch(decoded.where("not valid").select(batch.columns), f"{root}/quarantine", batch_id)
        take_sightings(spark, decoded.where("valid"), current_monitors(spark, data_dir), root, batch_id)

    J.run_until_caught_up(stream_table(spark, data_dir, "car_sightings").writeStream.foreachBatch(take), f"{root}/checkpoint")
    return car_records(read_upserted(spark, f"{root}/violations"))


CAR_RECORD_SQL = f"""
WITH v AS (SELECT car, monitor_id, action_time, 1 AS cloned, 0 AS fast, NULL AS excess FROM ({CLONED_PLATES_SQL})
           UNION ALL SELECT car, monitor_id, action_time, 0, 1, speed - limit_speed FROM ({SPEEDING_SQL}))
SELECT car, CAST(sum(cloned) AS BIGINT) AS cloned_plates, CAST(sum(fast) AS BIGINT) AS speeding,
       count(DISTINCT monitor_id) AS monitors, min(action_time) AS first_time, max(action_time) AS last_time,
       max(excess) AS worst_excess
FROM v GROUP BY car
"""
