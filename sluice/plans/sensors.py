"""Water-level sensor jobs: the bronze/silver/gold pipeline and keyed per-reading scans.

Every job takes ``(spark, data_dir)`` and reads ``sensor_readings`` from ``data_dir``:
``seq`` (arrival order), ``ingest_ts`` (processing time), ``id``, ``ts`` (event time, epoch
ms) and ``vc`` (water level). Sensor ids are compared exactly as written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import layers as L
from sluice.operators import scan
from sluice.operators import windows as W
from sluice.operators.records import route
from sluice.session import stage, table_dir, use_utc, work_dir
from sluice.sources.tables import read_table

SEQ_BLOCK = 1 << 16
"""Arrival-order block for keyed scans: at most 65,536 readings of one sensor per task."""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def seq_block() -> F.Column:
    return F.floor(F.col("seq") / F.lit(SEQ_BLOCK))


# --- layers ------------------------------------------------------------------------------

def sensor_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver (partitioned by status, overwritten) and return it."""
    silver = L.clean_readings(readings(spark, data_dir))
    path = table_dir(spark, data_dir, "silver") + "/readings"
    silver.write.mode("overwrite").partitionBy("status").parquet(path)
    return spark.read.schema(silver.schema).parquet(path).select(*L.SILVER_COLUMNS)


def sensor_gold_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold per-second buckets (overwritten) and return them."""
    gold = L.bucket_stats(L.clean_readings(readings(spark, data_dir)), bucket_ms=1000)
    path = table_dir(spark, data_dir, "gold") + "/buckets"
    gold.write.mode("overwrite").parquet(path)
    return L.gold_view(spark.read.parquet(path))


def sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor roll-up of gold buckets, with the truncating and the exact mean."""
    return L.sensor_report(L.bucket_stats(L.clean_readings(readings(spark, data_dir))))


def sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with any HIGH or LOW silver reading."""
    silver = L.clean_readings(readings(spark, data_dir))
    g = silver.groupBy(F.col("id").alias("sensor_id")).agg(
        F.count_if(F.col("status") == "HIGH").alias("high_count"),
        F.count_if(F.col("status") == "LOW").alias("low_count"))
    return L.sensor_alerts(g)


def sensor_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of HIGH or of LOW silver readings per sensor, with start, end and extreme level;
    ``ended`` tells whether the sensor has reported since."""
    order, block = ["ts", "seq"], F.col("_block")
    s = scan.in_blocks(L.clean_readings(readings(spark, data_dir)), ["id"], order)
    newest = s.groupBy("id").agg(F.max(F.struct(*order)).alias("newest"))
    s = scan.running(s, ["id"], order, block, F.struct(*order, "status"), "max", "previous", inclusive=False)
    begins = F.col("previous").isNull() | (F.col("previous.status") != F.col("status"))
    s = scan.running(s, ["id"], order, block, F.when(begins, F.struct(*order)), "max", "begin")
    episodes = s.where("status <> 'NORMAL'").groupBy("id", "begin", "status").agg(
        F.count("*").alias("readings"), F.max(F.struct(*order)).alias("end"), F.max("vc").alias("most"),
        F.min("vc").alias("least"))
    return episodes.join(newest, "id").select(
        F.col("id").alias("sensor_id"), F.col("begin.seq").alias("first_seq"), "status",
        F.col("begin.ts").alias("start_ts"), F.col("end.ts").alias("end_ts"), "readings",
        F.when(F.col("status") == "HIGH", F.col("most")).otherwise(F.col("least")).alias("extreme_vc"),
        (F.col("end") < F.col("newest")).alias("ended"))


def sensor_high_with_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH silver readings with their sensor's overall maximum (-1 on a miss)."""
    return L.join_group_max(L.clean_readings(readings(spark, data_dir)))


def sensor_high_gold_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH silver readings beside the gold statistics of the bucket that holds them."""
    silver = L.clean_readings(readings(spark, data_dir))
    return L.join_layers(silver, L.bucket_stats(silver))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze, silver and gold, stacked as one labelled table."""
    raw = readings(spark, data_dir)
    silver = L.clean_readings(raw)
    return L.layer_counts([("bronze", raw), ("silver", silver), ("gold", L.bucket_stats(silver))])


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and maximum per sensor, and per silver status."""
    raw = readings(spark, data_dir)
    return L.group_profile(raw, L.clean_readings(raw))


def _bronze_path(spark: SparkSession, data_dir: str) -> str:
    return table_dir(spark, data_dir, "bronze") + "/readings"


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table, brought up to date: loads that it lacks, or holds with another number of readings because
    more of them came in since, are written; all others stay as they are."""
    path, raw = _bronze_path(spark, data_dir), L.with_load_id(readings(spark, data_dir))
    L.append_load(raw.limit(0), path)  # makes the folder
    stored = L.read_bronze(spark, path).groupBy("load_id").count()
    current = raw.groupBy("load_id").count().join(stored, ["load_id", "count"], "left_semi").select("load_id")
    L.append_load(raw.join(stage(spark, current, "current-loads"), "load_id", "left_anti").select(raw.columns), path)
    return L.read_bronze(spark, path)


def sensor_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings to bronze by load (a re-run load replaces itself); rows per load."""
    path = _bronze_path(spark, data_dir)
    L.append_load(L.with_load_id(readings(spark, data_dir)), path)
    return L.read_bronze(spark, path).groupBy("load_id").agg(F.count("*").alias("rows_added"))


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows and data files added to bronze."""
    return L.load_history(_bronze(spark, data_dir))


def bronze_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bronze data file, with per-load subtotals and a total."""
    return L.file_stats(_bronze(spark, data_dir))


AS_OF_LOAD = 2025110312


def bronze_as_of(spark: SparkSession, data_dir: str, as_of: int = AS_OF_LOAD) -> DataFrame:
    """Bronze as it stood after load ``as_of``."""
    b = L.read_as_of(_bronze(spark, data_dir), as_of)
    return b.select("seq", "id", "ts", "vc", "load_id")


def bronze_pruned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of sensor WS-000000 on 2025-11-03 UTC with vc >= 50; only seq, ts, vc are read."""
    b = _bronze(spark, data_dir)
    pred = ((F.col("id") == "WS-000000") & (F.col("ts") >= 1762128000000) & (F.col("ts") < 1762214400000)
            & (F.col("vc") >= 50))
    return L.scan_pruned(b, ["seq", "ts", "vc"], pred)


def sensor_layers_job(spark: SparkSession, data_dir: str, root: str | None = None,
                      names: dict[str, str] | None = None) -> DataFrame:
    """The whole batch job: bronze by load, silver, gold, report and alerts, as catalog tables.

    Namespaces and tables are created if absent. Bronze is written per load with dynamic
    partition overwrite, silver (by status) and gold are overwritten, so a re-run gives the
    same tables. The tables lie under ``root``, by default one folder per application and
    ``data_dir``; ``names`` of the databases follow from it unless given. Returns the per-sensor
    report read back from its table.
    """
    use_utc(spark)
    root = root or table_dir(spark, data_dir, "layers")
    if names is None:
        place = hashlib.sha256(root.encode()).hexdigest()[:12]
        names = {layer: f"{layer}_{place}" for layer in ("bronze", "silver", "gold")}
    L.create_layers(spark, root, names)
    bronze_t, silver_t = f"`{names['bronze']}`.readings", f"`{names['silver']}`.readings"
    gold_t, report_t, alerts_t = (f"`{names['gold']}`.buckets", f"`{names['gold']}`.report",
                                  f"`{names['gold']}`.alerts")

    raw = L.with_load_id(readings(spark, data_dir))
    (raw.select("seq", "ingest_ts", "id", "ts", "vc", "load_id").hint("rebalance", "load_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(bronze_t))
    bronze = spark.table(bronze_t)
    silver = L.clean_readings(bronze)
    silver.select(*L.SILVER_COLUMNS).write.mode("overwrite").insertInto(silver_t, overwrite=True)
    gold = L.bucket_stats(spark.table(silver_t))
    gold.write.mode("overwrite").insertInto(gold_t, overwrite=True)
    report = L.sensor_report(spark.table(gold_t))
    report.write.mode("overwrite").insertInto(report_t, overwrite=True)
    L.sensor_alerts(spark.table(report_t)).write.mode("overwrite").insertInto(alerts_t, overwrite=True)
    return spark.table(report_t).select(*L.REPORT_COLUMNS)


# --- keyed per-reading scans ---------------------------------------------------------------

def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each sensor's values in arrival order, one row per reading."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    out = scan.running(r, ["id"], ["seq"], seq_block(), F.col("vc").cast("bigint"), "sum", "running_vc")
    return out.select("seq", "id", "vc", "running_vc")


def sensor_previous_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest earlier value of the sensor (``prev_max``) and highest including this reading."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    out = scan.running(r, ["id"], ["seq"], seq_block(), F.col("vc"), "max", "prev_max", inclusive=False)
    out = out.withColumn("running_max", F.greatest("prev_max", "vc"))
    return out.select("seq", "id", "vc", "prev_max", "running_max")


def _count_groups(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return W.count_windows(r, ["id"], ["seq"], seq_block(), n)


def sensor_count_window_sum(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Sum of each complete group of ``n`` consecutive readings per sensor."""
    g = _count_groups(spark, data_dir, n)
    return (g.groupBy("id", "group_no")
            .agg(F.count("*").alias("_n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.sum("vc").alias("sum_vc"))
            .where(F.col("_n") == n).select("id", "group_no", "first_seq", "last_seq", "sum_vc"))


def sensor_count_window_avg(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Mean (double) of each complete group of ``n`` consecutive readings per sensor."""
    g = _count_groups(spark, data_dir, n)
    return (g.groupBy("id", "group_no").agg(F.count("*").alias("_n"), F.avg("vc").alias("avg_vc"))
            .where(F.col("_n") == n).select("id", "group_no", "avg_vc"))


def sensor_sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's updating total as +I, -U and +U rows (nothing when unchanged)."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    r = scan.running_many(r, ["id"], ["seq"], seq_block(), [
        (F.coalesce(F.col("vc").cast("bigint"), F.lit(0)), "sum", "total", True),
        (F.lit(1), "count", "pos", True)])
    return W.changelog(r, "id", "seq", "pos", "total", F.coalesce(F.col("vc").cast("bigint"), F.lit(0)))


def sensor_expiring_sum(spark: SparkSession, data_dir: str, ttl_seconds: int = 3600) -> DataFrame:
    """Running total per sensor that restarts after the sensor was idle for over ``ttl_seconds``."""
    r = readings(spark, data_dir).select("seq", "id", "vc", "ingest_ts")
    return W.expiring_running_sum(r, "id", "ingest_ts", "seq", "vc", ttl_seconds).select("seq", "id", "running_vc")


def sensor_event_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 3000) -> DataFrame:
    """Event-time sessions per sensor (gap of at most ``gap_ms`` stays in one session)."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    s = W.sessions(r, "id", F.col("ts"), "seq", gap_ms)
    return s.select("id", F.timestamp_millis("session_start_ms").alias("session_start"),
                    F.timestamp_millis(F.col("session_last_ms") + gap_ms).alias("session_end"),
                    "readings", "sum_vc")


def sensor_ingest_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Processing-time sessions per sensor over the recorded ingest time."""
    r = readings(spark, data_dir).select("seq", "id", "ingest_ts", "vc")
    gap = gap_seconds * 1_000_000
    s = W.sessions(r, "id", F.unix_micros("ingest_ts"), "seq", gap)
    return s.select("id", F.timestamp_micros("session_start_ms").alias("session_start"),
                    F.timestamp_micros(F.col("session_last_ms") + gap).alias("session_end"),
                    "readings", "sum_vc")


def sensor_ingest_tumble(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Processing-time tumbling windows per sensor over ingest time."""
    r = readings(spark, data_dir)
    return W.tumble(r, ["id"], "ingest_ts", size,
                    [F.count("*").alias("readings"), F.sum("vc").alias("sum_vc")])


def sensor_ingest_hop(spark: SparkSession, data_dir: str, size: str = "60 seconds",
                      slide: str = "10 seconds") -> DataFrame:
    """Processing-time sliding windows per sensor over ingest time."""
    r = readings(spark, data_dir)
    return W.hop(r, ["id"], "ingest_ts", size, slide,
                 [F.count("*").alias("readings"), F.sum("vc").alias("sum_vc")])


def sensor_route_even_odd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag readings even or odd by value, write both side outputs, return the main output."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    tag = F.when(F.col("vc").isNull(), None).when(F.pmod(F.col("vc"), F.lit(2)) == 0, "even").otherwise("odd")
    outputs = route(r, tag, ["even", "odd"])
    out_dir = out_dir or work_dir(spark, "routes")
    # both side outputs in one pass: one folder per tag
    outputs["main"].where(F.col("route").isNotNull()).write.mode("overwrite").partitionBy("route").parquet(out_dir)
    return outputs["main"]


def synthetic_readings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A generated stand-in for the reading table, of the same size."""
    from sluice.sources.generate import generate_readings

    n = readings(spark, data_dir).count()
    return generate_readings(spark, n, seed)


# --- reference SQL (DuckDB dialect) over the raw table, used to check the jobs above ----------

SILVER_SQL = """
SELECT seq, id, ts, vc,
       CASE WHEN vc >= 50 THEN 'HIGH' WHEN vc <= 5 THEN 'LOW' ELSE 'NORMAL' END AS status
FROM sensor_readings WHERE vc IS NOT NULL AND vc <= 120
"""

GOLD_BUCKETS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
g AS (
  SELECT id AS sensor_id, CAST(floor(ts / 1000) AS BIGINT) AS time_bucket, count(*) AS record_count,
         min(vc) AS min_vc, max(vc) AS max_vc, CAST(sum(vc) AS BIGINT) AS s,
         count(*) FILTER (WHERE status = 'HIGH') AS high_count,
         count(*) FILTER (WHERE status = 'LOW') AS low_count
  FROM silver GROUP BY 1, 2)
SELECT sensor_id, time_bucket, record_count, min_vc, max_vc,
       sign(s) * ((200 * abs(s) + record_count) // (2 * record_count)) / 100.0 AS avg_vc,
       high_count, low_count
FROM g
"""

REPORT_SQL = f"""
WITH silver AS ({SILVER_SQL}),
g AS (
  SELECT id AS sensor_id, count(*) AS c, min(vc) AS mn, max(vc) AS mx, CAST(sum(vc) AS BIGINT) AS s,
         count(*) FILTER (WHERE status = 'HIGH') AS h, count(*) FILTER (WHERE status = 'LOW') AS l
  FROM silver GROUP BY id, floor(ts / 1000)),
k AS (SELECT *, CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS BIGINT) AS cents FROM g),
t AS (SELECT *, CAST(sign(cents * c) * (abs(cents * c) // 100) AS BIGINT) AS tr FROM k),
r AS (
  SELECT sensor_id, CAST(sum(c) AS BIGINT) AS record_count, min(mn) AS min_vc, max(mx) AS max_vc,
         CAST(sum(tr) AS BIGINT) AS ts_, CAST(sum(s) AS BIGINT) AS ss, CAST(sum(h) AS BIGINT) AS high_count,
         CAST(sum(l) AS BIGINT) AS low_count
  FROM t GROUP BY sensor_id)
SELECT sensor_id, record_count, min_vc, max_vc,
       sign(ts_) * ((200 * abs(ts_) + record_count) // (2 * record_count)) / 100.0 AS avg_vc,
       sign(ss) * ((200 * abs(ss) + record_count) // (2 * record_count)) / 100.0 AS weighted_avg_vc,
       high_count, low_count
FROM r
"""

ALERTS_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT id AS sensor_id, count(*) FILTER (WHERE status = 'HIGH') AS high_count,
       count(*) FILTER (WHERE status = 'LOW') AS low_count
FROM silver GROUP BY id HAVING high_count + low_count > 0
"""

ALARM_EPISODES_SQL = f"""
WITH s AS (SELECT *, lag(status) OVER w AS before, lead(seq) OVER w AS later FROM ({SILVER_SQL})
           WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
e AS (SELECT *, sum(CASE WHEN before IS NULL OR before <> status THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS episode FROM s)
SELECT id AS sensor_id, first(seq ORDER BY ts, seq) AS first_seq, status, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, CASE WHEN status = 'HIGH' THEN max(vc) ELSE min(vc) END AS extreme_vc,
       bool_and(later IS NOT NULL) AS ended
FROM e WHERE status <> 'NORMAL' GROUP BY id, episode, status
"""

HIGH_WITH_MAX_SQL = f"""
WITH silver AS ({SILVER_SQL}), m AS (SELECT id, max(vc) AS mx FROM silver GROUP BY id)
SELECT s.seq, s.id AS sensor_id, s.ts, s.vc, s.status, coalesce(m.mx, -1) AS max_vc
FROM silver s LEFT JOIN m ON s.id = m.id WHERE s.status = 'HIGH'
"""

LAYER_COUNTS_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT 'bronze' AS layer, count(*) AS row_count FROM sensor_readings
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT id, floor(ts / 1000) FROM silver)
"""

PROFILE_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT 'sensor' AS kind, id AS name, count(*) AS rows, max(vc) AS max_vc FROM sensor_readings GROUP BY id
UNION ALL SELECT 'status', status, count(*), max(vc) FROM silver GROUP BY status
"""

LOAD_ROWS_SQL = """
SELECT CAST(strftime(ingest_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS BIGINT) AS load_id, count(*) AS rows_added
FROM sensor_readings GROUP BY 1
"""

AS_OF_SQL = """
SELECT seq, id, ts, vc, CAST(strftime(ingest_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS BIGINT) AS load_id
FROM sensor_readings
WHERE CAST(strftime(ingest_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS BIGINT) <= 2025110312
"""

PRUNED_SCAN_SQL = """
SELECT seq, ts, vc FROM sensor_readings
WHERE id = 'WS-000000' AND ts >= 1762128000000 AND ts < 1762214400000 AND vc >= 50
"""

RUNNING_SUM_SQL = """
SELECT seq, id, vc, sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_vc
FROM sensor_readings
"""

PREVIOUS_MAX_SQL = """
SELECT seq, id, vc,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_max
FROM sensor_readings
"""

COUNT_WINDOW_SUM_SQL = """
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 2) // 3 AS group_no FROM sensor_readings)
SELECT id, group_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc) AS sum_vc
FROM n GROUP BY id, group_no HAVING count(*) = 3
"""

COUNT_WINDOW_AVG_SQL = """
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 2) // 3 AS group_no FROM sensor_readings)
SELECT id, group_no, avg(vc) AS avg_vc FROM n GROUP BY id, group_no HAVING count(*) = 3
"""

SUM_CHANGELOG_SQL = """
WITH r AS (
  SELECT id, seq, coalesce(vc, 0) AS d,
         sum(coalesce(vc, 0)) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS pos
  FROM sensor_readings)
SELECT id, seq, 1 AS change_no, '+I' AS row_kind, total FROM r WHERE pos = 1
UNION ALL SELECT id, seq, 1, '-U', total - d FROM r WHERE pos > 1 AND d <> 0
UNION ALL SELECT id, seq, 2, '+U', total FROM r WHERE pos > 1 AND d <> 0
"""

EXPIRING_SUM_SQL = """
WITH o AS (
  SELECT seq, id, vc, ingest_ts, lag(ingest_ts) OVER (PARTITION BY id ORDER BY ingest_ts, seq) AS prev
  FROM sensor_readings),
m AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ingest_ts - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) AS seg
  FROM o)
SELECT seq, id, sum(vc) OVER (PARTITION BY id, seg ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) AS running_vc
FROM m
"""

EVENT_SESSIONS_SQL = """
WITH o AS (SELECT id, ts, vc, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev FROM sensor_readings),
m AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 3000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM o)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 3000) * 1000) AS session_end,
       count(*) AS readings, sum(vc) AS sum_vc
FROM m GROUP BY id, s
"""

INGEST_SESSIONS_SQL = """
WITH o AS (SELECT id, epoch_us(ingest_ts) AS t, vc, seq,
                  lag(epoch_us(ingest_ts)) OVER (PARTITION BY id ORDER BY ingest_ts, seq) AS prev
           FROM sensor_readings),
m AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 5000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS s FROM o)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 5000000) AS session_end,
       count(*) AS readings, sum(vc) AS sum_vc
FROM m GROUP BY id, s
"""

INGEST_TUMBLE_SQL = """
WITH w AS (SELECT id, vc, (epoch_us(ingest_ts) // 10000000) * 10000000 AS s FROM sensor_readings)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS readings, sum(vc) AS sum_vc
FROM w GROUP BY id, s
"""

INGEST_HOP_SQL = """
WITH w AS (
  SELECT id, vc, (epoch_us(ingest_ts) // 10000000) * 10000000 - k * 10000000 AS s
  FROM sensor_readings, range(0, 6) AS r(k))
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end,
       count(*) AS readings, sum(vc) AS sum_vc
FROM w GROUP BY id, s
"""

ROUTE_SQL = """
SELECT seq, id, vc, CASE WHEN vc IS NULL THEN NULL WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM sensor_readings
"""
