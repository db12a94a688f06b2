"""Traffic camera jobs: decoding sightings, dimension enrichment, violations and reports.

Sightings come from ``car_sightings`` (raw JSON messages); ``monitors`` is the checkpoint
dimension, where the row with the greatest version of a monitor is current. Plates and
monitor ids compare exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import utc_day_of_ms
from sluice.operators import enrich as E
from sluice.operators import patterns as P
from sluice.operators import watermark as WM
from sluice.operators.aggregates import distinct_count, skew_safe_count, top_k
from sluice.plans import messages as M
from sluice.plans.messages import SIGHTINGS_DECODED_SQL, VALID_SIGHTINGS_SQL
from sluice.session import stage, use_utc, work_dir
from sluice.sources.tables import read_table

DEFAULT_LIMIT = 60.0
DIM_COLUMNS = [("road_id", "dim_road_id"), ("area_id", "dim_area_id"), ("limit_speed", "limit_speed")]


def staged_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sightings, decoded once and staged for jobs that read them several times."""
    return stage(spark, M.sightings(spark, data_dir), "sightings")


def current_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every monitor (greatest version)."""
    return E.latest_version(read_table(spark, data_dir, "monitors"), "monitor_id", "version")


def sighting_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting message decoded; undecodable ones also go to a quarantine folder."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "car_sightings")
    decoded = stage(spark, M.decode_sightings(raw), "sightings-decoded")
    M.quarantine(decoded, raw, work_dir(spark, "sighting-quarantine"))
    return decoded


def _enriched(spark: SparkSession, data_dir: str, sightings: DataFrame | None = None) -> DataFrame:
    s = sightings if sightings is not None else M.sightings(spark, data_dir)
    return E.enrich_static(s, current_monitors(spark, data_dir), "monitor_id", DIM_COLUMNS)


def sighting_enrich_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting with road, area and limit of its monitor's current row (NULLs on a miss)."""
    e = _enriched(spark, data_dir)
    return e.select("msg_id", "monitor_id", "car", "speed", "dim_road_id", "dim_area_id", "limit_speed")


def speeding(sightings: DataFrame, monitors: DataFrame, also: Column | None = None) -> DataFrame:
    """Sightings faster than their checkpoint's limit, with ``limit_speed``, ``dim_area_id`` and ``violation``.
    Those that meet ``also`` are returned as well, with a NULL ``violation`` if they were not too fast."""
    e = E.enrich_static(sightings, monitors, "monitor_id", DIM_COLUMNS)
    e = e.withColumn("limit_speed", F.coalesce(F.col("limit_speed"), F.lit(DEFAULT_LIMIT)))
    fast = F.col("speed") > F.col("limit_speed")
    return e.where(fast if also is None else fast | also).withColumn("violation", F.when(fast, F.lit("speeding")))


def _speeding(spark: SparkSession, data_dir: str, sightings: DataFrame | None = None) -> DataFrame:
    s = sightings if sightings is not None else M.sightings(spark, data_dir)
    return speeding(s, current_monitors(spark, data_dir)).select(
        "msg_id", "car", "monitor_id", "action_time", "speed", "limit_speed", "violation", "area_id", "dim_area_id")


def _cloned(spark: SparkSession, data_dir: str, sightings: DataFrame | None = None, within: int = 5) -> DataFrame:
    s = sightings if sightings is not None else staged_sightings(spark, data_dir)
    f = P.cloned_sightings(s, "car", "action_time", "monitor_id", WM.arrival_key("arrival_ts", "msg_id"), within)
    return f.where("flagged").select("msg_id", "car", "monitor_id", "action_time",
                                     F.lit("cloned_plate").alias("violation"), "area_id")


def write_violations(spark: SparkSession, violations: DataFrame, path: str) -> DataFrame:
    """Append violations to the table under ``path``, one partition per kind. The generated id follows from
    the sighting and the kind, and ids that the table holds are left out: it grows with every run on new
    sightings, and a re-run adds nothing. Returns the whole table."""
    with_id = violations.withColumn("violation_id", F.concat_ws("-", F.col("violation"), F.col("msg_id")))
    with_id.limit(0).write.mode("append").partitionBy("violation").parquet(path)  # makes the folder
    stored = spark.read.schema(with_id.schema).parquet(path).select("violation_id")
    with_id.join(stored, "violation_id", "left_anti").select(with_id.columns).write.mode("append").partitionBy(
        "violation").parquet(path)
    return spark.read.schema(with_id.schema).parquet(path)


def cloned_plate_violations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Sightings of a plate seen, by an earlier-arriving message, at another checkpoint within
    5 seconds; stored in the violation table."""
    v = _cloned(spark, data_dir).drop("area_id")
    stored = write_violations(spark, v, table or work_dir(spark, "violations"))
    return stored.where(F.col("violation") == "cloned_plate").select(*v.columns)


def speeding_violations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Sightings faster than their checkpoint's limit (60.0 when unknown); stored as violations."""
    v = _speeding(spark, data_dir).drop("area_id", "dim_area_id")
    stored = write_violations(spark, v, table or work_dir(spark, "violations"))
    return stored.where(F.col("violation") == "speeding").select(*v.columns)


def checkpoint_average_speed(spark: SparkSession, data_dir: str, size_s: int = 10, delay_s: int = 3) -> DataFrame:
    """Mean speed and car count per checkpoint per 10 s event-time window, under a shared
    watermark of the greatest earlier action time minus 3 s."""
    s = staged_sightings(spark, data_dir).withColumn("_arr", WM.arrival_key("arrival_ts", "msg_id"))
    s = s.withColumn("_start", WM.window_start_ms(F.col("action_time"), size_s))
    table = WM.passage(s, "action_time", F.col("_arr"), delay_s, size_s,
                       WM.needed_ends(s, F.col("_start") + size_s, size_s))
    c = WM.counted_windows(s, table, F.col("_start") + size_s, size_s, F.col("_arr"))
    c = c.where(F.col("counted") & F.col("speed").isNotNull())
    g = c.groupBy("monitor_id", "_start").agg(F.avg("speed").alias("avg_speed"), F.count("*").alias("cars"))
    return g.select("monitor_id", F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"), "avg_speed", "cars")


def road_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and distinct cars per (road, area), NULLs forming their own groups."""
    s = M.sightings(spark, data_dir)
    return s.groupBy("road_id", "area_id").agg(F.count("*").alias("sightings"),
                                               F.count_distinct("car").alias("cars"))


def speed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpoint the lowest and highest speed and the sighting holding each; the earliest
    arrival wins ties."""
    s = M.sightings(spark, data_dir).where(F.col("speed").isNotNull())
    lo = F.min(F.struct("speed", F.unix_micros("arrival_ts").alias("a"), "msg_id"))
    hi = F.max(F.struct("speed", (-F.unix_micros("arrival_ts")).alias("a"), (-F.col("msg_id")).alias("m")))
    g = s.groupBy("monitor_id").agg(lo.alias("lo"), hi.alias("hi"))
    return g.select("monitor_id", F.col("lo.speed").alias("min_speed"), F.col("hi.speed").alias("max_speed"),
                    F.col("lo.msg_id").alias("min_msg_id"), (-F.col("hi.m")).alias("max_msg_id"))


def plate_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per plate. The placeholder plate holds a large share of rows, so counts are
    combined per task before the shuffle and the hot plate is split over salted groups."""
    s = M.sightings(spark, data_dir)
    return skew_safe_count(s, ["car"], salts=16, name="sightings")


def monitor_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct plates per checkpoint (deduplicated per (monitor, plate) first)."""
    s = M.sightings(spark, data_dir)
    return distinct_count(s, ["monitor_id"], "car", name="distinct_cars")


def top_speed_sightings(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` fastest sightings by speed, then msg_id; ranked 1..k."""
    s = M.sightings(spark, data_dir).where(F.col("speed").isNotNull())
    order = [F.col("speed").desc(), F.col("msg_id").asc()]
    top, w = top_k(s, k, order), Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "msg_id", "car", "monitor_id", "speed")


def sighting_window_all(spark: SparkSession, data_dir: str, size_s: int = 60) -> DataFrame:
    """Un-keyed one-minute windows over all checkpoints: sightings and mean speed."""
    s = M.sightings(spark, data_dir)
    start = WM.window_start_ms(F.col("action_time"), size_s)
    g = s.groupBy(start.alias("_start")).agg(F.count("*").alias("sightings"), F.avg("speed").alias("avg_speed"))
    return g.select(F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"), "sightings", "avg_speed")


def traffic_daily_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and area: cloned-plate and speeding violations and distinct cars involved."""
    s = staged_sightings(spark, data_dir)
    dims = current_monitors(spark, data_dir).select("monitor_id", F.col("area_id").alias("_dim_area"))
    cloned = _cloned(spark, data_dir, s).select("msg_id", "car", "monitor_id", "action_time", "violation", "area_id")
    speeding = _speeding(spark, data_dir, s).select("msg_id", "car", "monitor_id", "action_time", "violation",
                                                     "area_id")
    v = cloned.unionByName(speeding)
    v = v.join(dims, "monitor_id", "left")
    v = v.select(utc_day_of_ms(F.col("action_time") * 1000).alias("day"),
                 F.coalesce(F.col("_dim_area"), F.col("area_id")).alias("area_id"), "violation", "car")
    return v.groupBy("day", "area_id").agg(
        F.count_if(F.col("violation") == "cloned_plate").alias("cloned_plates"),
        F.count_if(F.col("violation") == "speeding").alias("speeding"),
        F.count_distinct("car").alias("cars"))


# --- reference SQL (DuckDB dialect), written from the definitions -----------------------------


_CURRENT_MONITORS = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY version DESC) AS rk FROM monitors) WHERE rk = 1
"""

SIGHTING_DECODE_SQL = SIGHTINGS_DECODED_SQL

ENRICH_STATIC_SQL = f"""
SELECT s.msg_id, s.monitor_id, s.car, s.speed, m.road_id AS dim_road_id, m.area_id AS dim_area_id, m.limit_speed
FROM ({VALID_SIGHTINGS_SQL}) s LEFT JOIN ({_CURRENT_MONITORS}) m ON s.monitor_id = m.monitor_id
"""

CLONED_PLATES_SQL = f"""
WITH s AS ({VALID_SIGHTINGS_SQL})
SELECT a.msg_id, a.car, a.monitor_id, a.action_time, 'cloned_plate' AS violation
FROM s a
WHERE EXISTS (
  SELECT 1 FROM s b
  WHERE b.car = a.car AND b.monitor_id <> a.monitor_id AND abs(b.action_time - a.action_time) <= 5
    AND (b.arrival_ts < a.arrival_ts OR (b.arrival_ts = a.arrival_ts AND b.msg_id < a.msg_id)))
"""

SPEEDING_SQL = f"""
WITH s AS ({VALID_SIGHTINGS_SQL}),
e AS (SELECT s.*, coalesce(m.limit_speed, 60.0) AS lim
      FROM s LEFT JOIN ({_CURRENT_MONITORS}) m ON s.monitor_id = m.monitor_id)
SELECT msg_id, car, monitor_id, action_time, speed, lim AS limit_speed, 'speeding' AS violation
FROM e WHERE speed IS NOT NULL AND speed > lim
"""

AVERAGE_SPEED_SQL = f"""
WITH w AS (
  SELECT *, floor(action_time / 10) * 10 AS s,
         max(action_time) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
  FROM ({VALID_SIGHTINGS_SQL}))
SELECT monitor_id, make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(s + 10 AS BIGINT) * 1000000) AS window_end, avg(speed) AS avg_speed, count(*) AS cars
FROM w WHERE (wm IS NULL OR wm < s + 10) AND speed IS NOT NULL GROUP BY monitor_id, s
"""

ROAD_AREA_SQL = f"""
SELECT road_id, area_id, count(*) AS sightings, count(DISTINCT car) AS cars FROM ({VALID_SIGHTINGS_SQL})
GROUP BY road_id, area_id
"""

SPEED_EXTREMES_SQL = f"""
WITH s AS (SELECT * FROM ({VALID_SIGHTINGS_SQL}) WHERE speed IS NOT NULL),
lo AS (SELECT monitor_id, speed, msg_id, row_number() OVER (PARTITION BY monitor_id ORDER BY speed, arrival_ts, msg_id) AS r
       FROM s),
hi AS (SELECT monitor_id, speed, msg_id,
              row_number() OVER (PARTITION BY monitor_id ORDER BY speed DESC, arrival_ts, msg_id) AS r FROM s)
SELECT lo.monitor_id, lo.speed AS min_speed, hi.speed AS max_speed, lo.msg_id AS min_msg_id, hi.msg_id AS max_msg_id
FROM lo JOIN hi ON lo.monitor_id = hi.monitor_id AND lo.r = 1 AND hi.r = 1
"""

PLATE_HITS_SQL = f"SELECT car, count(*) AS sightings FROM ({VALID_SIGHTINGS_SQL}) GROUP BY car"

DISTINCT_CARS_SQL = f"""
SELECT monitor_id, count(DISTINCT car) AS distinct_cars FROM ({VALID_SIGHTINGS_SQL}) GROUP BY monitor_id
"""

TOP_SPEED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY speed DESC, msg_id) AS INTEGER) AS rank, msg_id, car, monitor_id, speed
FROM ({VALID_SIGHTINGS_SQL}) WHERE speed IS NOT NULL ORDER BY speed DESC, msg_id LIMIT 100
"""

WINDOW_ALL_SQL = f"""
SELECT make_timestamp(CAST(floor(action_time / 60) * 60 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(action_time / 60) * 60 + 60 AS BIGINT) * 1000000) AS window_end,
       count(*) AS sightings, avg(speed) AS avg_speed
FROM ({VALID_SIGHTINGS_SQL}) GROUP BY floor(action_time / 60)
"""

DAILY_VIOLATIONS_SQL = f"""
WITH s AS ({VALID_SIGHTINGS_SQL}),
v AS (
  SELECT msg_id, 'cloned_plate' AS violation FROM ({CLONED_PLATES_SQL})
  UNION ALL SELECT msg_id, 'speeding' FROM ({SPEEDING_SQL})),
j AS (SELECT v.violation, s.car, CAST(make_timestamp(s.action_time * 1000000) AS DATE) AS day,
             coalesce(m.area_id, s.area_id) AS area_id
      FROM v JOIN s ON v.msg_id = s.msg_id LEFT JOIN ({_CURRENT_MONITORS}) m ON s.monitor_id = m.monitor_id)
SELECT day, area_id, count(*) FILTER (WHERE violation = 'cloned_plate') AS cloned_plates,
       count(*) FILTER (WHERE violation = 'speeding') AS speeding, count(DISTINCT car) AS cars
FROM j GROUP BY day, area_id
"""
