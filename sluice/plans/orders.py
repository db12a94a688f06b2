"""Order stream jobs: decoding, event-time windows under a shared watermark, late data,
per-user timers, JSON encoding and keyed totals.

Orders arrive in ``(arrival_ts, msg_id)`` order. The watermark before an order is the
greatest event time (``ts_ms``) among earlier valid orders minus a 3 s delay, shared by
all users; see :mod:`sluice.operators.watermark` for how it is evaluated without a global
sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import from_epoch_ms
from sluice.operators import scan
from sluice.operators import watermark as WM
from sluice.operators.anchored import anchored_spans
from sluice.operators.records import co_map, encode_json
from sluice.plans import messages as M
from sluice.plans.messages import ORDERS_DECODED_SQL, VALID_ORDERS_SQL, VALID_PAYS_SQL
from sluice.session import stage, use_utc, work_dir
from sluice.sources.tables import read_table

DELAY_MS = 3000
WINDOW_MS = 5000
HOUR_US = 3_600_000_000


def _arrival() -> F.Column:
    return WM.arrival_key("arrival_ts", "msg_id")


def _money() -> F.Column:
    return F.coalesce(F.col("money"), F.lit(0)).cast("bigint")


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order message decoded, with invalid ones also written to a quarantine folder."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "order_messages")
    decoded = stage(spark, M.decode_orders(raw), "orders-decoded")
    M.quarantine(decoded, raw, work_dir(spark, "order-quarantine"))
    return decoded


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders, decoded once and staged for jobs that read them several times."""
    return stage(spark, M.orders(spark, data_dir), "orders")


def _counted_tumbling(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    o = staged_orders(spark, data_dir).withColumn("_arr", _arrival())
    o = o.withColumn("_start", WM.window_start_ms(F.col("ts_ms"), size_ms))
    table = WM.passage(o, "ts_ms", F.col("_arr"), DELAY_MS, size_ms,
                       WM.needed_ends(o, F.col("_start") + size_ms, size_ms))
    return WM.counted_windows(o, table, F.col("_start") + size_ms, size_ms, F.col("_arr")).where("counted")


def order_tumble_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and order count per user per 5 s event-time window; orders arriving after the
    watermark passed their window are dropped."""
    c = _counted_tumbling(spark, data_dir)
    g = c.groupBy("uid", "_start").agg(F.count("*").alias("orders"), F.sum(_money()).alias("total_money"))
    return g.select("uid", from_epoch_ms("_start").alias("window_start"),
                    from_epoch_ms(F.col("_start") + WINDOW_MS).alias("window_end"), "orders", "total_money")


def order_window_report(spark: SparkSession, data_dir: str, offset: str = "+08:00") -> DataFrame:
    """One formatted line per user and 5 s window: ``start->end->uid-->total`` in UTC+8."""
    c = _counted_tumbling(spark, data_dir)
    g = c.groupBy("uid", "_start").agg(F.sum(_money()).alias("total"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    start = from_epoch_ms("_start")
    end = from_epoch_ms(F.col("_start") + WINDOW_MS)
    line = F.concat(F.date_format(F.from_utc_timestamp(start, offset), fmt), F.lit("->"),
                    F.date_format(F.from_utc_timestamp(end, offset), fmt), F.lit("->"),
                    F.col("uid").cast("string"), F.lit("-->"), F.col("total").cast("string"))
    return g.select("uid", start.alias("window_start"), line.alias("line"))


def order_hop_totals(spark: SparkSession, data_dir: str, size_ms: int = 60_000, slide_ms: int = 10_000) -> DataFrame:
    """Order count and money per user in 60 s windows sliding every 10 s, under the watermark."""
    o = staged_orders(spark, data_dir).withColumn("_arr", _arrival())
    base = WM.window_start_ms(F.col("ts_ms"), slide_ms)
    reached = WM.cells(o, "ts_ms", F.col("_arr"), DELAY_MS, slide_ms)
    n = size_ms // slide_ms
    o = o.withColumn("_start", F.explode(F.sequence(base - F.lit((n - 1) * slide_ms), base, F.lit(slide_ms))))
    table = WM.cells_passage(reached, WM.needed_ends(o, F.col("_start") + size_ms, slide_ms))
    c = WM.counted_windows(o, table, F.col("_start") + size_ms, slide_ms, F.col("_arr")).where("counted")
    g = c.groupBy("uid", "_start").agg(F.count("*").alias("orders"), F.sum(_money()).alias("total_money"))
    return g.select("uid", from_epoch_ms("_start").alias("window_start"),
                    from_epoch_ms(F.col("_start") + size_ms).alias("window_end"), "orders", "total_money")


def tag_late(orders: DataFrame, lateness_ms: int,
             reached: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Valid orders with their 5 s window's ``_start`` and a ``tag``: on_time, late or too_late. Also returns when the
    watermark passed which time, and the grid step of these times. ``reached`` gives the watermark's cells if a stream
    has kept them; otherwise they are taken from the orders."""
    o = orders.withColumn("_arr", _arrival()).withColumn("_start", WM.window_start_ms(F.col("ts_ms"), WINDOW_MS))
    step = WM.gcd_step(WINDOW_MS, lateness_ms)
    reached = reached if reached is not None else WM.cells(o, "ts_ms", F.col("_arr"), DELAY_MS, step)
    table = WM.cells_passage(reached, WM.needed_ends(o, F.col("_start") + WINDOW_MS, step, lateness_ms))
    return WM.tag_lateness(o, table, F.col("_start") + WINDOW_MS, step, lateness_ms, F.col("_arr")), table, step


def late_split(tagged: DataFrame) -> DataFrame:
    """Each tagged order with its window."""
    return tagged.select("msg_id", "uid", "ts_ms", from_epoch_ms("_start").alias("window_start"), "tag")


def order_late_split(spark: SparkSession, data_dir: str, lateness_ms: int = 5000,
                     side_dir: str | None = None) -> DataFrame:
    """Tag each order on_time, late or too_late; too-late orders also go to a side output."""
    out = stage(spark, late_split(tag_late(staged_orders(spark, data_dir), lateness_ms)[0]), "late-split")
    out.where(F.col("tag") == "too_late").write.mode("overwrite").parquet(side_dir or work_dir(spark, "too-late"))
    return out


def order_late_updates(spark: SparkSession, data_dir: str, lateness_ms: int = 10_000) -> DataFrame:
    """Totals of windows that stay open ``lateness_ms`` past the watermark (see :func:`late_updates`)."""
    return late_updates(*tag_late(staged_orders(spark, data_dir), lateness_ms))


def late_updates(tagged: DataFrame, table: DataFrame, step: int) -> DataFrame:
    """Every total that a window emits, from the results of :func:`tag_late`.

    A window fires once, when the watermark first passes its end, with the total of its
    on-time orders; each late order then re-emits the full total; windows the watermark never
    passed emit a final total at end of input. Too-late orders are never counted.
    """
    tagged = tagged.withColumn("_m", _money())
    on_time = (tagged.where(F.col("tag") == "on_time").groupBy("uid", "_start")
               .agg(F.sum("_m").alias("_on_time")))
    fired = WM.first_reaching(on_time, table, ((F.col("_start") + WINDOW_MS) / F.lit(step)).cast("bigint"), "_fire")
    fires = fired.select("uid", "_start",
                         F.when(F.col("_fire").isNull(), "final").otherwise("fire").alias("kind"),
                         WM.arrival_id(F.col("_fire")).alias("emit_msg_id"), F.col("_on_time").alias("total_money"))
    late = tagged.where(F.col("tag") == "late")
    block = F.floor(F.unix_micros("arrival_ts") / F.lit(HOUR_US))
    late = scan.running(late, ["uid", "_start"], ["arrival_ts", "msg_id"], block, F.col("_m"), "sum", "_late_sum")
    late = late.join(on_time, ["uid", "_start"], "left")
    lates = late.select("uid", "_start", F.lit("late").alias("kind"), F.col("msg_id").alias("emit_msg_id"),
                        (F.coalesce(F.col("_on_time"), F.lit(0)) + F.col("_late_sum")).alias("total_money"))
    out = fires.unionByName(lates)
    return out.select("uid", from_epoch_ms("_start").alias("window_start"),
                      from_epoch_ms(F.col("_start") + WINDOW_MS).alias("window_end"), "kind", "emit_msg_id",
                      F.col("total_money").cast("bigint").alias("total_money"))


def keyed_sum(decoded: DataFrame) -> DataFrame:
    """Order count and money total per user over decoded orders, a table or a stream."""
    return (decoded.where("valid").groupBy("uid")
            .agg(F.count("*").alias("orders"), F.sum(_money()).alias("total_money")))


SPAN_US = 5_000_000


def timer_totals(o: DataFrame) -> DataFrame:
    """Every order (``uid, msg_id, arrival_ts, _m``) with its span's running total, and each span's final total at
    its end. A row without ``msg_id`` stands for earlier orders of a span: it counts, but gives no row of its own."""
    s = anchored_spans(o, "uid", "arrival_ts", "msg_id", SPAN_US)
    w = Window.partitionBy("uid", "_span").orderBy("arrival_ts", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = s.select("uid", F.timestamp_micros("_span").alias("span_start"), F.lit("row").alias("kind"), "msg_id",
                    F.col("arrival_ts").alias("emit_ts"), F.sum("_m").over(w).alias("total_money"))
    timers = (s.groupBy("uid", "_span").agg(F.sum("_m").alias("total_money"))
              .select("uid", F.timestamp_micros("_span").alias("span_start"), F.lit("timer").alias("kind"),
                      F.lit(None).cast("bigint").alias("msg_id"),
                      F.timestamp_micros(F.col("_span") + SPAN_US).alias("emit_ts"), "total_money"))
    return rows.where("msg_id is not null").unionByName(timers).withColumn(
        "total_money", F.col("total_money").cast("bigint"))


def order_timer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 5 s spans opened by an order: every order emits its span's running total and
    each span's timer emits the final one at start + 5 s."""
    return timer_totals(staged_orders(spark, data_dir).select("uid", "msg_id", "arrival_ts", _money().alias("_m")))


def order_json_encode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid orders rendered as canonical JSON (keys sorted, money omitted when NULL), written
    to an output folder of JSON lines."""
    o = M.orders(spark, data_dir)
    enc = encode_json(o, [("money", F.col("money")), ("orderId", F.col("order_id")),
                          ("timeStamp", F.col("ts_ms")), ("uid", F.col("uid"))]).select("msg_id", "json")
    enc.select(F.col("json").alias("value")).write.mode("overwrite").text(out_dir or work_dir(spark, "order-json"))
    return enc


def order_pay_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and payment events, of different shapes, as one event stream (duplicates kept)."""
    order_columns = [
        F.lit("order").alias("source"), F.col("msg_id"), F.col("uid").alias("user_id"), from_epoch_ms("ts_ms").alias("event_ts"),
        F.lit("order").alias("kind"), F.col("money").alias("amount")]
    pay_columns = [
        F.lit("pay").alias("source"), F.col("msg_id"), F.col("user_id"), F.col("ts").alias("event_ts"),
        F.col("type").alias("kind"), F.lit(None).cast("bigint").alias("amount")]
    return co_map(M.orders(spark, data_dir), M.pays(spark, data_dir), order_columns, pay_columns)


# --- reference SQL (DuckDB dialect); the watermark is written as a plain running maximum ------


_WM = f"""
SELECT *, coalesce(money, 0) AS m, floor(ts_ms / 5000) * 5000 AS s,
       max(ts_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm,
       max(ts_ms) OVER (ORDER BY arrival_ts, msg_id ROWS UNBOUNDED PRECEDING) - 3000 AS wm_incl
FROM ({VALID_ORDERS_SQL})
"""

ORDER_DECODE_SQL = ORDERS_DECODED_SQL

ORDER_TUMBLE_SQL = f"""
WITH w AS ({_WM})
SELECT uid, make_timestamp(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(s + 5000 AS BIGINT) * 1000) AS window_end, count(*) AS orders,
       CAST(sum(m) AS BIGINT) AS total_money
FROM w WHERE wm IS NULL OR wm < s + 5000 GROUP BY uid, s
"""

ORDER_WINDOW_REPORT_SQL = f"""
WITH w AS ({_WM}), g AS (SELECT uid, s, CAST(sum(m) AS BIGINT) AS total FROM w WHERE wm IS NULL OR wm < s + 5000
                         GROUP BY uid, s)
SELECT uid, make_timestamp(CAST(s AS BIGINT) * 1000) AS window_start,
       strftime(make_timestamp(CAST(s AS BIGINT) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') || '->' ||
       strftime(make_timestamp(CAST(s + 5000 AS BIGINT) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') || '->' ||
       CAST(uid AS VARCHAR) || '-->' || CAST(total AS VARCHAR) AS line
FROM g
"""

ORDER_HOP_SQL = f"""
WITH w AS ({_WM}),
h AS (SELECT uid, m, wm, floor(ts_ms / 10000) * 10000 - k * 10000 AS hs FROM w, range(0, 6) AS r(k))
SELECT uid, make_timestamp(CAST(hs AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(hs + 60000 AS BIGINT) * 1000) AS window_end, count(*) AS orders,
       CAST(sum(m) AS BIGINT) AS total_money
FROM h WHERE wm IS NULL OR wm < hs + 60000 GROUP BY uid, hs
"""

ORDER_LATE_SPLIT_SQL = f"""
WITH w AS ({_WM})
SELECT msg_id, uid, ts_ms, make_timestamp(CAST(s AS BIGINT) * 1000) AS window_start,
       CASE WHEN wm IS NULL OR wm < s + 5000 THEN 'on_time' WHEN wm < s + 10000 THEN 'late' ELSE 'too_late' END AS tag
FROM w
"""

ORDER_LATE_UPDATES_SQL = f"""
WITH w AS ({_WM}),
t AS (SELECT *, CASE WHEN wm IS NULL OR wm < s + 5000 THEN 'on_time' WHEN wm < s + 15000 THEN 'late'
                     ELSE 'too_late' END AS tag FROM w),
ont AS (SELECT uid, s, sum(m) AS on_sum FROM t WHERE tag = 'on_time' GROUP BY uid, s),
fire AS (
  SELECT o.uid, o.s, o.on_sum,
         (SELECT msg_id FROM w x WHERE x.wm_incl >= o.s + 5000 ORDER BY x.arrival_ts, x.msg_id LIMIT 1) AS fire_msg
  FROM ont o),
late AS (
  SELECT uid, s, msg_id,
         sum(m) OVER (PARTITION BY uid, s ORDER BY arrival_ts, msg_id ROWS UNBOUNDED PRECEDING) AS late_sum
  FROM t WHERE tag = 'late')
SELECT uid, make_timestamp(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(s + 5000 AS BIGINT) * 1000) AS window_end,
       CASE WHEN fire_msg IS NULL THEN 'final' ELSE 'fire' END AS kind, fire_msg AS emit_msg_id,
       CAST(on_sum AS BIGINT) AS total_money
FROM fire
UNION ALL
SELECT l.uid, make_timestamp(CAST(l.s AS BIGINT) * 1000), make_timestamp(CAST(l.s + 5000 AS BIGINT) * 1000), 'late',
       l.msg_id, CAST(coalesce(o.on_sum, 0) + l.late_sum AS BIGINT)
FROM late l LEFT JOIN ont o ON l.uid = o.uid AND l.s = o.s
"""

ORDER_KEYED_SUM_SQL = f"""
SELECT uid, count(*) AS orders, CAST(sum(coalesce(money, 0)) AS BIGINT) AS total_money
FROM ({VALID_ORDERS_SQL}) GROUP BY uid
"""

ORDER_TIMER_SQL = f"""
WITH RECURSIVE n AS (
  SELECT uid, msg_id, arrival_ts, epoch_us(arrival_ts) AS t, coalesce(money, 0) AS m,
         row_number() OVER (PARTITION BY uid ORDER BY arrival_ts, msg_id) AS rn
  FROM ({VALID_ORDERS_SQL})),
r AS (
  SELECT uid, rn, t AS span FROM n WHERE rn = 1
  UNION ALL
  SELECT n.uid, n.rn, CASE WHEN n.t >= r.span + 5000000 THEN n.t ELSE r.span END
  FROM r JOIN n ON n.uid = r.uid AND n.rn = r.rn + 1),
s AS (SELECT n.*, r.span FROM n JOIN r USING (uid, rn))
SELECT uid, make_timestamp(span) AS span_start, 'row' AS kind, msg_id, arrival_ts AS emit_ts,
       CAST(sum(m) OVER (PARTITION BY uid, span ORDER BY arrival_ts, msg_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total_money
FROM s
UNION ALL
SELECT uid, make_timestamp(span), 'timer', NULL, make_timestamp(span + 5000000), CAST(sum(m) AS BIGINT)
FROM s GROUP BY uid, span
"""

ORDER_JSON_SQL = f"""
SELECT msg_id,
       '{{' || CASE WHEN money IS NULL THEN '' ELSE '"money":' || CAST(money AS VARCHAR) || ',' END ||
       '"orderId":' || CAST(to_json(order_id) AS VARCHAR) || ',"timeStamp":' || CAST(ts_ms AS VARCHAR) ||
       ',"uid":' || CAST(uid AS VARCHAR) || '}}' AS json
FROM ({VALID_ORDERS_SQL})
"""

ORDER_PAY_UNION_SQL = f"""
SELECT 'order' AS source, msg_id, uid AS user_id, make_timestamp(ts_ms * 1000) AS event_ts, 'order' AS kind,
       money AS amount
FROM ({VALID_ORDERS_SQL})
UNION ALL
SELECT 'pay', msg_id, user_id, ts, type, NULL FROM ({VALID_PAYS_SQL})
"""
