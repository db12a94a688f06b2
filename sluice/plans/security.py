"""Security and payment-flow detections: failed logins, unpaid orders, card location changes,
and a daily summary of all alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import parse_strict
from sluice.operators import patterns as P
from sluice.operators import scan
from sluice.operators.records import filter_contains
from sluice.plans import messages as M
from sluice.plans.messages import PAYS_DECODED_SQL, VALID_PAYS_SQL
from sluice.session import stage, use_utc, work_dir
from sluice.sources.tables import read_table

TEN_MINUTES_US = 600_000_000


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login attempts with ``login_time`` parsed strictly as ``yyyy-MM-dd HH:mm:ss`` (UTC);
    other forms and NULL times are dropped."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "login_events")
    t = F.when(F.col("login_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               parse_strict(F.col("login_time"), "yyyy-MM-dd HH:mm:ss"))
    return raw.select("event_id", "user_id", "status", t.alias("time")).where(F.col("time").isNotNull())


def failed_login_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent failed logins of a user within 10 minutes, without overlapping matches."""
    m = P.consecutive_matches(logins(spark, data_dir), "user_id", "time", "event_id",
                              F.col("status") == "fail", 3, TEN_MINUTES_US)
    return m.select("user_id", "first_event_id", F.col("start_ts").alias("start_time"),
                    F.col("end_ts").alias("end_time"))


def failed_login_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of two to four adjacent failed logins of a user inside 10 minutes."""
    s = P.spans(logins(spark, data_dir), "user_id", "time", "event_id", F.col("status") == "fail", 2, 4,
                TEN_MINUTES_US)
    return s.select("user_id", "first_event_id", "last_event_id", "attempts", F.col("start_ts").alias("start_time"),
                    F.col("end_ts").alias("end_time"))


def _longest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.longest_spans(logins(spark, data_dir), "user_id", "time", "event_id", F.col("status") == "fail", TEN_MINUTES_US)


def login_fail_longest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed login that another follows directly, the longest unbroken run of failures from it on that fits
    in 10 minutes: one row per failure, however many there are."""
    return _longest_failures(spark, data_dir).select(
        "user_id", "first_event_id", "last_event_id", "attempts", F.col("start_ts").alias("start_time"),
        F.col("end_ts").alias("end_time"))


def login_fail_spans_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of two or more failed logins of a user within 10 minutes, of any length, those inside longer
    ones included."""
    s = P.all_spans(_longest_failures(spark, data_dir), "user_id", "event_id")
    return s.select("user_id", "first_event_id", "last_event_id", "attempts", F.col("start_ts").alias("start_time"),
                    F.col("end_ts").alias("end_time"))


def login_breach_suspects(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """Successful logins directly after ``least`` or more failed ones within 10 minutes, the sign of a guessed
    password. A run of failures is named by the last other attempt before it."""
    order = ["time", "event_id"]
    attempts = logins(spark, data_dir).withColumn("failed", F.coalesce(F.col("status") == "fail", F.lit(False)))
    attempts = scan.running(
        scan.in_blocks(attempts, ["user_id"], order), ["user_id"], order, F.col("_block"),
        F.when(~F.col("failed"), F.struct(*order)), "max", "other", inclusive=False)
    attempts = attempts.withColumn("run", F.coalesce(F.col("other.event_id").cast("string"), F.lit("")))
    successes = attempts.where("status = 'success'").select(
        "user_id", "run", F.col("event_id").alias("success_event_id"), F.col("time").alias("success_time"))
    recent = F.unix_micros("success_time") - F.unix_micros("time") < TEN_MINUTES_US
    return (attempts.where("failed").join(successes, ["user_id", "run"]).where(recent)
            .groupBy("user_id", "success_event_id", "success_time")
            .agg(F.count("*").alias("attempts"), F.min("time").alias("first_fail_time")).where(F.col("attempts") >= least)
            .select("user_id", "success_event_id", "attempts", "first_fail_time", "success_time"))


def card_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive purchases on a card at different locations within 10 minutes."""
    use_utc(spark)
    p = read_table(spark, data_dir, "card_activity").where(
        (F.col("action") == "purchase") & F.col("ts").isNotNull())
    m = P.location_change(p, "card_id", "ts", "event_id", "location", TEN_MINUTES_US)
    return m.select("card_id", F.col("event_id").alias("end_event_id"), F.col("m1_ts").alias("start_ts"),
                    F.col("ts").alias("end_ts"), F.col("m1_location").alias("start_location"),
                    F.col("location").alias("end_location"))


def _pay_flows(spark: SparkSession, data_dir: str, pays: DataFrame | None = None):
    p = pays or stage(spark, M.pays(spark, data_dir), "pays")
    return P.followed_by(p, "user_id", "ts", "msg_id", F.col("type") == "create", F.col("type") == "pay",
                         TEN_MINUTES_US)


def payment_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of creation: how many created orders were paid within 10 minutes, expired, or were discarded
    because another order took the payment, and how long paying took."""
    pays = stage(spark, M.pays(spark, data_dir), "pays")
    matches, timeouts = _pay_flows(spark, data_dir, pays)

    def steps(rows: DataFrame, ts: str, kind: str, seconds: Column) -> DataFrame:
        return rows.select(F.to_date(ts).alias("day"), F.lit(kind).alias("kind"), seconds.cast("bigint").alias("seconds"))

    took = F.unix_seconds("second_ts") - F.unix_seconds("first_ts")
    rows = (steps(pays.where("type = 'create'"), "ts", "created", F.lit(None))
            .unionByName(steps(matches, "first_ts", "paid", took))
            .unionByName(steps(timeouts, "first_ts", "expired", F.lit(None))))
    daily = rows.groupBy("day").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("created", "paid", "expired")],
        F.avg("seconds").alias("mean_seconds"), F.median("seconds").alias("median_seconds"))
    return daily.select("day", "created", "paid", "expired",
                        (F.col("created") - F.col("paid") - F.col("expired")).alias("discarded"),
                        (F.col("paid") / F.col("created")).alias("paid_share"), "mean_seconds", "median_seconds")


def pay_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment-flow message decoded; invalid ones also go to a quarantine folder."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "pay_messages")
    decoded = stage(spark, M.decode_pays(raw), "pays-decoded")
    M.quarantine(decoded, raw, work_dir(spark, "pay-quarantine"))
    return decoded


def order_pay_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created and then paid within 10 minutes, other events allowed in between."""
    matches, _ = _pay_flows(spark, data_dir)
    return matches.select("user_id", F.col("first_msg_id").alias("create_msg_id"),
                          F.col("second_msg_id").alias("pay_msg_id"), F.col("first_ts").alias("create_ts"),
                          F.col("second_ts").alias("pay_ts"))


def unpaid_order_timeouts(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Order creations not paid within 10 minutes, also written to a side output."""
    _, timeouts = _pay_flows(spark, data_dir)
    out = timeouts.select("user_id", F.col("first_msg_id").alias("create_msg_id"),
                          F.col("first_ts").alias("create_ts"), "timeout_ts")
    side = side_dir or work_dir(spark, "unpaid-timeouts")
    out.write.mode("overwrite").parquet(side)
    return spark.read.parquet(side)


PAY_LITERAL = '"type":"pay"'


def pay_messages_forward(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw payment messages containing ``"type":"pay"``, forwarded unchanged to an output folder."""
    raw = read_table(spark, data_dir, "pay_messages").select("msg_id", "value")
    kept = filter_contains(raw, "value", PAY_LITERAL)
    kept.write.mode("overwrite").parquet(out_dir or work_dir(spark, "pay-forward"))
    return kept


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: failed-login matches, unpaid-order timeouts and card location changes."""
    logins_ = failed_login_triples(spark, data_dir).select(F.to_date("start_time").alias("day"),
                                                           F.lit("login").alias("k"))
    _, timeouts = _pay_flows(spark, data_dir)
    unpaid = timeouts.select(F.to_date("first_ts").alias("day"), F.lit("unpaid").alias("k"))
    cards = card_location_change(spark, data_dir).select(F.to_date("start_ts").alias("day"), F.lit("card").alias("k"))
    alerts = logins_.unionByName(unpaid).unionByName(cards)
    return (alerts.groupBy("day")
            .agg(F.count_if(F.col("k") == "login").alias("login_alerts"),
                 F.count_if(F.col("k") == "unpaid").alias("unpaid_timeouts"),
                 F.count_if(F.col("k") == "card").alias("card_alerts")))


# --- reference SQL (DuckDB dialect), written from the definitions -----------------------------


_LOGINS = """
SELECT event_id, user_id, status,
       CAST(CASE WHEN regexp_full_match(login_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(login_time, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS time
FROM login_events
"""

_NUMBERED_LOGINS = f"""
SELECT *, coalesce(status = 'fail', false) AS f,
       row_number() OVER (PARTITION BY user_id ORDER BY time, event_id) AS pos
FROM ({_LOGINS}) WHERE time IS NOT NULL
"""

FAILED_LOGIN_TRIPLES_SQL = f"""
WITH RECURSIVE n AS ({_NUMBERED_LOGINS}),
c AS (
  SELECT a.user_id, a.pos, a.event_id, a.time AS start_time, z.time AS end_time
  FROM n a JOIN n b ON b.user_id = a.user_id AND b.pos = a.pos + 1
           JOIN n z ON z.user_id = a.user_id AND z.pos = a.pos + 2
  WHERE a.f AND b.f AND z.f AND z.time - a.time < INTERVAL 10 MINUTE),
cn AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS k FROM c),
r AS (
  SELECT user_id, k, pos, pos AS last_kept, true AS kept FROM cn WHERE k = 1
  UNION ALL
  SELECT cn.user_id, cn.k, cn.pos, CASE WHEN cn.pos >= r.last_kept + 3 THEN cn.pos ELSE r.last_kept END,
         cn.pos >= r.last_kept + 3
  FROM r JOIN cn ON cn.user_id = r.user_id AND cn.k = r.k + 1)
SELECT c.user_id, c.event_id AS first_event_id, c.start_time, c.end_time
FROM r JOIN c ON c.user_id = r.user_id AND c.pos = r.pos WHERE r.kept
"""

FAILED_LOGIN_SPANS_SQL = f"""
WITH n AS ({_NUMBERED_LOGINS}), k AS (SELECT * FROM range(2, 5) AS t(k))
SELECT a.user_id, a.event_id AS first_event_id, z.event_id AS last_event_id, CAST(k.k AS INTEGER) AS attempts,
       a.time AS start_time, z.time AS end_time
FROM n a, k JOIN n z ON z.user_id = a.user_id AND z.pos = a.pos + k.k - 1
WHERE z.time - a.time < INTERVAL 10 MINUTE
  AND (SELECT bool_and(f) FROM n x WHERE x.user_id = a.user_id AND x.pos BETWEEN a.pos AND a.pos + k.k - 1)
"""

LOGIN_FAIL_SPANS_SQL = f"""
WITH n AS ({_NUMBERED_LOGINS}), b AS (SELECT *, sum(CASE WHEN f THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY pos) AS run FROM n)
SELECT a.user_id, a.event_id AS first_event_id, z.event_id AS last_event_id, CAST(z.pos - a.pos + 1 AS INTEGER) AS attempts,
       a.time AS start_time, z.time AS end_time
FROM b a JOIN b z ON z.user_id = a.user_id AND z.run = a.run AND z.pos > a.pos
WHERE a.f AND z.f AND z.time - a.time < INTERVAL 10 MINUTE
"""

LOGIN_FAIL_LONGEST_SQL = f"""
SELECT * FROM ({LOGIN_FAIL_SPANS_SQL}) QUALIFY attempts = max(attempts) OVER (PARTITION BY first_event_id)
"""

CARD_LOCATION_CHANGE_SQL = """
WITH p AS (SELECT * FROM card_activity WHERE action = 'purchase' AND ts IS NOT NULL),
n AS (SELECT *, lag(ts) OVER w AS pts, lag(location) OVER w AS ploc,
             row_number() OVER w AS pos
      FROM p WINDOW w AS (PARTITION BY card_id ORDER BY ts, event_id)),
m AS (SELECT *, coalesce(pts IS NOT NULL AND location IS NOT NULL AND ploc IS NOT NULL AND location <> ploc
                         AND ts - pts < INTERVAL 10 MINUTE, false) AS mk FROM n),
b AS (SELECT *, max(CASE WHEN NOT mk THEN pos END) OVER (PARTITION BY card_id ORDER BY pos ROWS UNBOUNDED PRECEDING)
                  AS lb FROM m)
SELECT card_id, event_id AS end_event_id, pts AS start_ts, ts AS end_ts, ploc AS start_location,
       location AS end_location
FROM b WHERE mk AND (pos - lb) % 2 = 1
"""

_CREATES = f"""
WITH e AS ({VALID_PAYS_SQL}),
n AS (SELECT *, first_value(CASE WHEN type = 'pay' THEN msg_id END IGNORE NULLS)
                  OVER (PARTITION BY user_id ORDER BY ts, msg_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
      FROM e)
SELECT n.user_id, n.msg_id, n.ts, n.np, p.ts AS pts,
       coalesce(n.np IS NOT NULL AND p.ts - n.ts < INTERVAL 10 MINUTE, false) AS inside
FROM n LEFT JOIN e p ON p.msg_id = n.np WHERE n.type = 'create'
"""

ORDER_PAY_MATCHES_SQL = f"""
WITH c AS ({_CREATES}),
r AS (SELECT *, row_number() OVER (PARTITION BY np ORDER BY ts, msg_id) AS rk FROM c WHERE inside)
SELECT user_id, msg_id AS create_msg_id, np AS pay_msg_id, ts AS create_ts, pts AS pay_ts FROM r WHERE rk = 1
"""

UNPAID_TIMEOUTS_SQL = f"""
WITH c AS ({_CREATES})
SELECT user_id, msg_id AS create_msg_id, ts AS create_ts, ts + INTERVAL 10 MINUTE AS timeout_ts
FROM c WHERE NOT inside
"""

PAYMENT_FUNNEL_SQL = f"""
WITH c AS (SELECT msg_id, CAST(ts AS DATE) AS day FROM ({VALID_PAYS_SQL}) WHERE type = 'create'),
p AS (SELECT create_msg_id, epoch(pay_ts) - epoch(create_ts) AS seconds FROM ({ORDER_PAY_MATCHES_SQL})),
x AS (SELECT create_msg_id FROM ({UNPAID_TIMEOUTS_SQL}))
SELECT day, count(*) AS created, count(p.create_msg_id) AS paid, count(x.create_msg_id) AS expired,
       count(*) FILTER (WHERE p.create_msg_id IS NULL AND x.create_msg_id IS NULL) AS discarded,
       count(p.create_msg_id) / count(*) AS paid_share, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM c LEFT JOIN p ON p.create_msg_id = c.msg_id LEFT JOIN x ON x.create_msg_id = c.msg_id GROUP BY day
"""

LOGIN_BREACHES_SQL = f"""
WITH n AS ({_NUMBERED_LOGINS}),
b AS (SELECT *, coalesce(max(CASE WHEN NOT f THEN pos END) OVER (
                PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS other FROM n)
SELECT s.user_id, s.event_id AS success_event_id, count(*) AS attempts, min(x.time) AS first_fail_time,
       s.time AS success_time
FROM b s JOIN n x ON x.user_id = s.user_id AND x.pos > s.other AND x.pos < s.pos AND s.time - x.time < INTERVAL 10 MINUTE
WHERE s.status = 'success' GROUP BY s.user_id, s.event_id, s.time HAVING count(*) >= 3
"""

PAY_DECODE_SQL = PAYS_DECODED_SQL

PAY_FORWARD_SQL = """SELECT msg_id, value FROM pay_messages WHERE contains(value, '"type":"pay"')"""

DAILY_ALERT_SUMMARY_SQL = f"""
WITH a AS (
  SELECT CAST(start_time AS DATE) AS day, 'login' AS k FROM ({FAILED_LOGIN_TRIPLES_SQL})
  UNION ALL SELECT CAST(create_ts AS DATE), 'unpaid' FROM ({UNPAID_TIMEOUTS_SQL})
  UNION ALL SELECT CAST(start_ts AS DATE), 'card' FROM ({CARD_LOCATION_CHANGE_SQL}))
SELECT day, count(*) FILTER (WHERE k = 'login') AS login_alerts, count(*) FILTER (WHERE k = 'unpaid') AS unpaid_timeouts,
       count(*) FILTER (WHERE k = 'card') AS card_alerts
FROM a GROUP BY day
"""
