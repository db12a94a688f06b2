"""Daily revenue over the order topic, where each order counts once although its messages are re-sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import messages as M
from sluice.plans.messages import VALID_ORDERS_SQL
from sluice.session import stage, use_utc, work_dir
from sluice.sources.tables import stream_table
from sluice.streaming import jobs as J
from sluice.streaming.tables import read_upserted, upsert

_ORDERS = "order_id string, first struct<arrival_ts: timestamp, msg_id: bigint, uid: bigint, money: bigint>, messages bigint"
_SUMS = ("orders", "revenue", "unpriced", "resent")
_TOTALS = ", ".join(f"{name} bigint" for name in _SUMS)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What the orders of a batch add to each day and user: their new state, less the old one."""
    first = F.col("first")
    signed = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    return signed.groupBy(F.to_date(first["arrival_ts"]).alias("day"), first["uid"].alias("uid")).agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.coalesce(first["money"], F.lit(0))).alias("revenue"),
        F.sum(F.when(first["money"].isNull(), F.col("sign")).otherwise(0)).alias("unpriced"),
        F.sum(F.col("sign") * (F.col("messages") - 1)).alias("resent"))


def _added(stored: DataFrame, change: DataFrame, keys: list[str], sums: tuple[str, ...]) -> DataFrame:
    """The stored sums of the changed keys with the change added, and the old order count as ``before``."""
    was = stored.select(*keys, *[F.col(c).alias(f"_{c}") for c in sums])
    both = change.join(was, keys, "left")
    return both.select(*keys, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("bigint").alias(c) for c in sums],
                       F.coalesce("_orders", F.lit(0)).alias("before"))


def take_orders(spark: SparkSession, messages: DataFrame, root: str, source: str, batch_id: int) -> None:
    """Bring the tables under ``root`` up to date with a batch of valid order messages.

    ``orders`` holds the first message of each order so far and their number, ``buyers`` the orders per day and user,
    ``daily`` the result. If an earlier message of a known order turns up, the order moves to its day, and the old day
    gives it back. The tables are published in the order in which they depend on each other, the one that all
    changes follow from last: a batch repeated after a stop finds the same changes for what is not published yet.
    """
    arrived = messages.groupBy("order_id").agg(
        F.min(F.struct("arrival_ts", "msg_id", "uid", "money")).alias("first"), F.count("*").alias("messages"))
    known = read_upserted(spark, f"{root}/orders", _ORDERS)
    known = stage(spark, known.join(arrived.select("order_id"), "order_id", "left_semi"), "known-orders")
    orders = stage(spark, known.unionByName(arrived).groupBy("order_id").agg(
        F.min("first").alias("first"), F.sum("messages").alias("messages")), "changed-orders")

    buyers = stage(spark, _added(read_upserted(spark, f"{root}/buyers", "day date, uid bigint, orders bigint"),
                                 _changes(known, orders), ["day", "uid"], ("orders",)), "buyers")
    appears = (F.col("orders") > 0).cast("int") - (F.col("before") > 0).cast("int")
    change = _changes(known, orders).groupBy("day").agg(*[F.sum(c).alias(c) for c in _SUMS]).join(
        buyers.groupBy("day").agg(F.sum(appears).alias("buyers")), "day")
    daily = _added(read_upserted(spark, f"{root}/daily", f"day date, buyers bigint, {_TOTALS}"), change, ["day"],
                   ("buyers", *_SUMS))
    upsert(f"{root}/daily", daily.drop("before"), ["day"], source, batch_id)
    upsert(f"{root}/buyers", buyers.drop("before"), ["day", "uid"], source, batch_id)
    upsert(f"{root}/orders", orders, ["order_id"], source, batch_id)


def order_revenue_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per day: orders, buyers, revenue, orders without a price, and re-sent messages, from a table that every
    micro-batch of the topic updates. An order belongs to the day of its first message, by time of arrival.

    Undecodable messages go to ``quarantine`` under ``root``. A later run with the same ``root`` goes on with new files.
    """
    use_utc(spark)
    root = root or work_dir(spark, "order-revenue")

    def take(batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        decoded = stage(spark, M.decode_orders(raw), "orders")
        J.write_batch(raw.join(decoded.where("not valid"), "msg_id", "left_semi"), f"{root}/quarantine", batch_id)
        take_orders(spark, decoded.where("valid"), root, "orders", batch_id)
        raw.unpersist()

    J.run_until_caught_up(stream_table(spark, data_dir, "order_messages").writeStream.foreachBatch(take), f"{root}/checkpoint")
    return read_upserted(spark, f"{root}/daily").where("orders > 0").select(
        "day", "orders", "buyers", "revenue", "unpriced", "resent")


REVENUE_SQL = f"""
WITH m AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival_ts, msg_id) AS n,
                  count(*) OVER (PARTITION BY order_id) AS messages FROM ({VALID_ORDERS_SQL}))
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders, count(DISTINCT uid) AS buyers,
       CAST(sum(coalesce(money, 0)) AS BIGINT) AS revenue, count(*) - count(money) AS unpriced,
       CAST(sum(messages - 1) AS BIGINT) AS resent
FROM m WHERE n = 1 GROUP BY 1
"""
