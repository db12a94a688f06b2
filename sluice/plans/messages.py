"""Decoders for the raw JSON message tables: orders, payment flows and camera sightings.

Each decoder keeps one row per message with a ``valid`` flag; invalid rows carry NULL
fields so they can be routed to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import parse_strict
from sluice.operators.records import decode_json
from sluice.session import use_utc
from sluice.sources.tables import read_table

ORDER_FIELDS = [
    ("order_id", ["orderId", "order_id"], "string"),
    ("uid", ["uid"], "integer"),
    ("money", ["money"], "integer"),
    ("ts_ms", ["timeStamp", "time_stamp"], "integer"),
]

PAY_FIELDS = [
    ("user_id", ["user_id", "userId"], "integer"),
    ("type", ["type"], "string"),
    ("ts_text", ["ts"], "string"),
]

SIGHTING_FIELDS = [
    ("action_time", ["action_time", "actionTime"], "integer"),
    ("monitor_id", ["monitor_id", "monitorId"], "string"),
    ("camera_id", ["camera_id", "cameraId"], "string"),
    ("car", ["car"], "string"),
    ("speed", ["speed"], "number"),
    ("road_id", ["road_id", "roadId"], "string"),
    ("area_id", ["area_id", "areaId"], "string"),
]


def decode_orders(raw: DataFrame) -> DataFrame:
    """``msg_id, arrival_ts, order_id, uid, money, ts_ms, valid`` from order messages."""
    return decode_json(raw, "value", ORDER_FIELDS, required=["order_id", "uid", "ts_ms"],
                       keep=["msg_id", "arrival_ts"])


def decode_pays(raw: DataFrame) -> DataFrame:
    """``msg_id, arrival_ts, user_id, type, ts, valid`` from payment-flow messages; ``ts`` must be
    exactly ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    d = decode_json(raw, "value", PAY_FIELDS, required=["user_id", "type"], keep=["msg_id", "arrival_ts"])
    strict = F.when(F.col("ts_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                    parse_strict(F.col("ts_text"), "yyyy-MM-dd HH:mm:ss"))
    d = d.withColumn("ts", strict)
    ok = F.col("valid") & F.col("ts").isNotNull()
    return d.select("msg_id", "arrival_ts", *[F.when(ok, F.col(c)).alias(c) for c in ("user_id", "type", "ts")],
                    ok.alias("valid"))


def decode_sightings(raw: DataFrame, keep: tuple[str, ...] = ("msg_id", "arrival_ts")) -> DataFrame:
    """Typed camera sightings; ``action_time`` stays in epoch seconds."""
    return decode_json(raw, "value", SIGHTING_FIELDS, required=["action_time", "monitor_id", "car"], keep=keep)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded orders."""
    use_utc(spark)
    return decode_orders(read_table(spark, data_dir, "order_messages")).where("valid").drop("valid")


def pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded payment-flow events."""
    use_utc(spark)
    return decode_pays(read_table(spark, data_dir, "pay_messages")).where("valid").drop("valid")


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded camera sightings."""
    use_utc(spark)
    return decode_sightings(read_table(spark, data_dir, "car_sightings")).where("valid").drop("valid")


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day of arrival: messages, undecodable ones, ones whose text had arrived before, and
    valid ones that arrived over 3 seconds after their event time."""
    use_utc(spark)
    topics = [("orders", "order_messages", decode_orders, F.col("ts_ms"), 1_000),
              ("payments", "pay_messages", decode_pays, F.unix_micros("ts"), 1),
              ("sightings", "car_sightings", decode_sightings, F.col("action_time"), 1_000_000)]
    day, zero, parts = F.to_date("arrival_ts").alias("day"), F.lit(0), []
    for topic, table, decode, event, micros in topics:
        raw = read_table(spark, data_dir, table)
        # wrong event times may be huge, so they are compared as decimals
        late = F.unix_micros("arrival_ts") - 3_000_000 > event.cast("decimal(20,0)") * F.lit(micros)
        decoded = decode(raw).select(day, F.lit(1).alias("messages"), (~F.col("valid")).cast("int").alias("invalid"),
                                     zero.alias("resent"), F.coalesce(F.col("valid") & late, F.lit(False)).cast("int").alias("late"))
        # a text is re-sent as often as it arrives, less its first arrival
        texts = raw.where("value is not null")
        firsts = texts.groupBy(F.unhex(F.sha2("value", 256))).agg(F.min("arrival_ts").alias("arrival_ts"))
        for rows, count in ((texts, 1), (firsts, -1)):
            decoded = decoded.unionByName(rows.select(day, zero.alias("messages"), zero.alias("invalid"),
                                                      F.lit(count).alias("resent"), zero.alias("late")))
        sums = [F.sum(c).alias(c) for c in ("messages", "invalid", "resent", "late")]
        parts.append(decoded.groupBy("day").agg(*sums).select(F.lit(topic).alias("topic"), "day", *decoded.columns[1:]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine(decoded: DataFrame, raw: DataFrame, path: str) -> None:
    """Write the raw text of invalid messages to their own output."""
    bad = decoded.where(~F.col("valid")).select("msg_id")
    raw.join(bad, "msg_id", "left_semi").write.mode("overwrite").parquet(path)


# --- reference SQL (DuckDB dialect) for the decoders ------------------------------------------

def _sql_int(key: str) -> str:
    j = f"json_extract_string(value, '$.{key}')"
    return (f"CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({j} AS BIGINT) "
            f"WHEN json_type(value, '$.{key}') = 'VARCHAR' AND regexp_full_match({j}, '[0-9]+') "
            f"THEN TRY_CAST({j} AS BIGINT) END")


def _sql_str(key: str) -> str:
    return f"CASE WHEN json_type(value, '$.{key}') = 'VARCHAR' THEN json_extract_string(value, '$.{key}') END"


def _sql_num(key: str) -> str:
    j = f"json_extract_string(value, '$.{key}')"
    return (f"CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({j} AS DOUBLE) "
            f"WHEN json_type(value, '$.{key}') = 'VARCHAR' "
            f"AND regexp_full_match({j}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({j} AS DOUBLE) END")


def _sql_first(reader, first: str, second: str) -> str:
    """The first key that occurs, usable or not."""
    return f"CASE WHEN json_type(value, '$.{first}') IS NOT NULL THEN {reader(first)} ELSE {reader(second)} END"


_OBJ = "obj"


def _safe(table: str) -> str:
    """The table with invalid JSON replaced by an empty object and an ``obj`` flag, so that the
    JSON functions only ever see valid documents."""
    return (f"(SELECT * EXCLUDE (value), coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) "
            f"THEN value ELSE 'null' END) = 'OBJECT', false) AS obj, "
            f"CASE WHEN json_valid(value) THEN value ELSE '{{}}' END AS value FROM {table})")

ORDERS_DECODED_SQL = f"""
SELECT msg_id, arrival_ts,
       CASE WHEN ok THEN order_id END AS order_id, CASE WHEN ok THEN uid END AS uid,
       CASE WHEN ok THEN money END AS money, CASE WHEN ok THEN ts_ms END AS ts_ms, ok AS valid
FROM (
  SELECT *, coalesce(obj AND order_id IS NOT NULL AND uid IS NOT NULL AND ts_ms IS NOT NULL, false) AS ok
  FROM (
    SELECT msg_id, arrival_ts, obj,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_str, 'orderId', 'order_id')} END AS order_id,
           CASE WHEN {_OBJ} THEN {_sql_int('uid')} END AS uid,
           CASE WHEN {_OBJ} THEN {_sql_int('money')} END AS money,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_int, 'timeStamp', 'time_stamp')} END AS ts_ms
    FROM {_safe('order_messages')}))
"""

PAYS_DECODED_SQL = f"""
SELECT msg_id, arrival_ts, CASE WHEN ok THEN user_id END AS user_id, CASE WHEN ok THEN type END AS type,
       CASE WHEN ok THEN ts END AS ts, ok AS valid
FROM (
  SELECT *, coalesce(obj AND user_id IS NOT NULL AND type IS NOT NULL AND ts IS NOT NULL, false) AS ok
  FROM (
    SELECT msg_id, arrival_ts, obj,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_int, 'user_id', 'userId')} END AS user_id,
           CASE WHEN {_OBJ} THEN {_sql_str('type')} END AS type,
           CASE WHEN {_OBJ} AND regexp_full_match({_sql_str('ts')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN CAST(try_strptime({_sql_str('ts')}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
    FROM {_safe('pay_messages')}))
"""

SIGHTINGS_DECODED_SQL = f"""
SELECT msg_id, arrival_ts,
       CASE WHEN ok THEN action_time END AS action_time, CASE WHEN ok THEN monitor_id END AS monitor_id,
       CASE WHEN ok THEN camera_id END AS camera_id, CASE WHEN ok THEN car END AS car,
       CASE WHEN ok THEN speed END AS speed, CASE WHEN ok THEN road_id END AS road_id,
       CASE WHEN ok THEN area_id END AS area_id, ok AS valid
FROM (
  SELECT *, coalesce(obj AND action_time IS NOT NULL AND monitor_id IS NOT NULL AND car IS NOT NULL, false) AS ok
  FROM (
    SELECT msg_id, arrival_ts, obj,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_int, 'action_time', 'actionTime')} END AS action_time,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_str, 'monitor_id', 'monitorId')} END AS monitor_id,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_str, 'camera_id', 'cameraId')} END AS camera_id,
           CASE WHEN {_OBJ} THEN {_sql_str('car')} END AS car,
           CASE WHEN {_OBJ} THEN {_sql_num('speed')} END AS speed,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_str, 'road_id', 'roadId')} END AS road_id,
           CASE WHEN {_OBJ} THEN {_sql_first(_sql_str, 'area_id', 'areaId')} END AS area_id
    FROM {_safe('car_sightings')}))
"""

VALID_ORDERS_SQL = f"SELECT * FROM ({ORDERS_DECODED_SQL}) WHERE valid"
VALID_PAYS_SQL = f"SELECT * FROM ({PAYS_DECODED_SQL}) WHERE valid"
VALID_SIGHTINGS_SQL = f"SELECT * FROM ({SIGHTINGS_DECODED_SQL}) WHERE valid"


def _sql_quality(topic: str, table: str, decoded: str, event_us: str) -> str:
    return f"""
SELECT '{topic}' AS topic, day, messages, invalid, resent, late
FROM (SELECT CAST(arrival_ts AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE NOT valid) AS invalid,
             count(*) FILTER (WHERE valid AND epoch_us(arrival_ts) - 3000000 > {event_us}) AS late
      FROM ({decoded}) GROUP BY 1)
JOIN (SELECT CAST(arrival_ts AS DATE) AS day, count(*) FILTER (WHERE value IS NOT NULL AND n > 1) AS resent
      FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival_ts, msg_id) AS n FROM {table}) GROUP BY 1)
USING (day)"""


MESSAGE_QUALITY_SQL = " UNION ALL ".join([
    _sql_quality("orders", "order_messages", ORDERS_DECODED_SQL, "CAST(ts_ms AS HUGEINT) * 1000"),
    _sql_quality("payments", "pay_messages", PAYS_DECODED_SQL, "epoch_us(ts)"),
    _sql_quality("sightings", "car_sightings", SIGHTINGS_DECODED_SQL, "CAST(action_time AS HUGEINT) * 1000000")])
