"""Stream jobs over the raw tables: each runs its stream until the available input is
consumed, stops and resumes once from the same checkpoint (showing a restart adds nothing
twice), then returns the sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import watermark as WM
from sluice.operators.windows import expiring_running_sum
from sluice.plans import messages as M
from sluice.plans.cdc import CDC_CURRENT_SQL
from sluice.plans.orders import (
    DELAY_MS,
    ORDER_KEYED_SUM_SQL,
    ORDER_LATE_SPLIT_SQL,
    ORDER_LATE_UPDATES_SQL,
    ORDER_TIMER_SQL,
    WINDOW_MS,
    keyed_sum,
    late_split,
    late_updates,
    tag_late,
    timer_totals,
)
from sluice.plans.sensors import EXPIRING_SUM_SQL
from sluice.plans.traffic import DIM_COLUMNS, ENRICH_STATIC_SQL, current_monitors
from sluice.session import stage, use_utc, work_dir
from sluice.sources.latest import read_latest, register_latest
from sluice.sources.tables import stream_table, table_path
from sluice.streaming import jobs as J
from sluice.streaming.stateful import expiring_sum_stream, held_rows, timer_totals_stream
from sluice.streaming.tables import read_upserted, upsert

CELLS = "grid bigint, first decimal(38,0)"
IDLE_SECONDS = 3600
"""A sensor idle for longer loses its running total."""
ONE_MIB_ROWS = 20_000
"""Rows per file that keep a file near 1 MiB; files also roll with every micro-batch."""


def _twice(run) -> None:
    run()
    run()


def order_exactly_once_copy(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Copy every raw order message exactly once into a Parquet sink."""
    use_utc(spark)
    root = root or work_dir(spark, "order-copy")
    _twice(lambda: J.exactly_once_copy(stream_table(spark, data_dir, "order_messages"), f"{root}/sink",
                                       f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink").select("msg_id", "arrival_ts", "value")


def sensor_resumable_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings and value total per sensor, kept in checkpointed streaming state."""
    use_utc(spark)
    root = root or work_dir(spark, "sensor-totals")
    _twice(lambda: J.keep_table(J.keyed_totals(stream_table(spark, data_dir, "sensor_readings")),
                                f"{root}/totals", f"{root}/checkpoint", ["id"]))
    return read_upserted(spark, f"{root}/totals").select("id", "readings", "total_vc")


def order_keyed_sum(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Order count and money total per user, in a table that is updated with every micro-batch."""
    use_utc(spark)
    root = root or work_dir(spark, "order-totals")
    _twice(lambda: J.keep_table(keyed_sum(M.decode_orders(stream_table(spark, data_dir, "order_messages"))),
                                f"{root}/totals", f"{root}/checkpoint", ["uid"]))
    return read_upserted(spark, f"{root}/totals").select("uid", "orders", "total_money")


def order_timer_totals_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                              disorder: str = "30 days") -> DataFrame:
    """Per-user 5 s spans with running and final totals from keyed state and event-time timers.

    Orders may come in any order within ``disorder``: they wait in state until the watermark has passed them. The
    default suits folders of files, which are read in no order of time; a topic needs seconds. When the input ends,
    what still waits is closed in the result only. The state keeps it, so later input goes on from there.
    """
    use_utc(spark)
    root = root or work_dir(spark, "order-timers")
    orders = M.decode_orders(stream_table(spark, data_dir, "order_messages")).where("valid")
    spans = timer_totals_stream(orders.select("uid", "msg_id", "arrival_ts", "money"), disorder)
    _twice(lambda: J.append_to_table(spans, f"{root}/spans", f"{root}/checkpoint"))
    held = held_rows(spark, f"{root}/checkpoint").toDF("uid", "msg_id", "arrival_ts", "_m")
    return spark.read.schema(spans.schema).parquet(f"{root}/spans").unionByName(timer_totals(held))


def sensor_expiring_sum_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                               disorder: str = "30 days") -> DataFrame:
    """Running total per sensor, for every reading, from keyed state that a sensor idle for over an hour leaves.

    Readings may come in any order within ``disorder``; what still waits at the end of the input is summed in the
    result only, as in :func:`order_timer_totals_stream`.
    """
    use_utc(spark)
    root = root or work_dir(spark, "sensor-expiring")
    sums = expiring_sum_stream(stream_table(spark, data_dir, "sensor_readings"), disorder, IDLE_SECONDS)
    _twice(lambda: J.append_to_table(sums, f"{root}/sums", f"{root}/checkpoint"))
    held = held_rows(spark, f"{root}/checkpoint").toDF("id", "seq", "ingest_ts", "vc")
    rest = expiring_running_sum(held, "id", "ingest_ts", "seq", "vc", IDLE_SECONDS).where("seq is not null")
    return spark.read.schema(sums.schema).parquet(f"{root}/sums").unionByName(rest.select("seq", "id", "running_vc"))


def _late_orders(spark: SparkSession, data_dir: str, root: str, lateness_ms: int) -> tuple[DataFrame, DataFrame, int]:
    """Take the stream of orders in, keeping the watermark's cells up to date, and tag all orders by them.

    The watermark moves with every arrival, not with every micro-batch: what it had reached when an order came
    follows from the times of arrival, so neither the batches nor the order of files decide who is late.
    """
    step = WM.gcd_step(WINDOW_MS, lateness_ms)

    def take(batch: DataFrame, batch_id: int) -> None:
        orders = stage(spark, M.decode_orders(batch).where("valid").drop("valid"), "orders")
        J.write_batch(orders, f"{root}/orders", batch_id)
        new = WM.cells(orders, "ts_ms", WM.arrival_key("arrival_ts", "msg_id"), DELAY_MS, step)
        known = read_upserted(spark, f"{root}/cells", CELLS).join(new.select("grid"), "grid", "left_semi")
        upsert(f"{root}/cells", known.unionByName(new).groupBy("grid").agg(F.min("first").alias("first")), ["grid"],
               "orders", batch_id)

    _twice(lambda: J.run_until_caught_up(stream_table(spark, data_dir, "order_messages").writeStream.foreachBatch(take),
                                         f"{root}/checkpoint"))
    return tag_late(spark.read.parquet(f"{root}/orders").drop("batch_id"), lateness_ms, read_upserted(spark, f"{root}/cells"))


def order_late_split_stream(spark: SparkSession, data_dir: str, root: str | None = None, lateness_ms: int = 5000) -> DataFrame:
    """Tag each order of the stream on_time, late or too_late; the too-late ones are also written to ``too_late``."""
    use_utc(spark)
    root = root or work_dir(spark, "late-split")
    out = stage(spark, late_split(_late_orders(spark, data_dir, root, lateness_ms)[0]), "late-split")
    out.where(F.col("tag") == "too_late").write.mode("overwrite").parquet(f"{root}/too_late")
    return out


def order_late_updates_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                              lateness_ms: int = 10_000) -> DataFrame:
    """Every total that the stream's 5 s windows emit while they stay open for late orders."""
    use_utc(spark)
    return late_updates(*_late_orders(spark, data_dir, root or work_dir(spark, "late-updates"), lateness_ms))


LATEST_COLUMNS = "seq bigint, id string, ts bigint, vc int"


def sensor_latest_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each sensor's reading with the greatest time, then arrival number, whatever order they come in: from a stream
    source and a sink of the library's own."""
    root = root or work_dir(spark, "sensor-latest")
    register_latest(spark)
    stream = (spark.readStream.format("sluice_files").schema(LATEST_COLUMNS)
              .load(table_path(data_dir, "sensor_readings")))
    _twice(lambda: J.run_until_caught_up(stream.writeStream.format("sluice_latest").option("path", f"{root}/table")
                                         .option("keys", "id").option("order", "ts,seq"), f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/table", LATEST_COLUMNS, ["id"], ["ts", "seq"]).select("id", "seq", "ts", "vc")


def sensor_hourly_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream readings into one folder per UTC ingest hour; rows per folder, read back through
    the sink's commit log (only files of committed batches are visible)."""
    use_utc(spark)
    root = root or work_dir(spark, "hourly")
    s = stream_table(spark, data_dir, "sensor_readings").withColumn(
        "bucket", F.date_format("ingest_ts", "yyyy-MM-dd HH"))
    _twice(lambda: J.append_to_table(s, f"{root}/files", f"{root}/checkpoint", ["bucket"], ONE_MIB_ROWS))
    return spark.read.schema(s.schema).parquet(f"{root}/files").groupBy("bucket").agg(F.count("*").alias("rows"))


def page_success_copy(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Continuously insert successful page visits into a downstream table."""
    use_utc(spark)
    root = root or work_dir(spark, "page-success")
    s = (stream_table(spark, data_dir, "page_visits").where(F.col("status") == "success")
         .select("visit_id", "ts", "user_id", "page", "action"))
    _twice(lambda: J.append_to_table(s, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(s.schema).parquet(f"{root}/table").select("visit_id", "ts", "user_id", "page", "action")


def cdc_mirror_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the change feed into a keyed mirror of its source tables by upsert and delete; the stored mirror
    keeps a marker for each deleted row."""
    use_utc(spark)
    root = root or work_dir(spark, "cdc-mirror")
    _twice(lambda: J.keep_table(J.cdc_mirror(stream_table(spark, data_dir, "cdc_changes")),
                                f"{root}/mirror", f"{root}/checkpoint", ["table", "id"]))
    return J.mirror_rows(read_upserted(spark, f"{root}/mirror"))


def _sighting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = stream_table(spark, data_dir, "car_sightings")
    return M.decode_sightings(raw).where("valid").select("msg_id", "monitor_id", "car", "speed")


def sighting_enrich_fresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enrich each micro-batch of sightings against the monitor dimension re-read for that batch."""
    use_utc(spark)
    root = root or work_dir(spark, "enrich-fresh")
    fn = J.batch_partitioned_writer(f"{root}/out", J.fresh_lookup(lambda: current_monitors(spark, data_dir),
                                                                  "monitor_id", DIM_COLUMNS))
    _twice(lambda: J.run_until_caught_up(_sighting_stream(spark, data_dir).writeStream.foreachBatch(fn),
                                         f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def sighting_enrich_cached(spark: SparkSession, data_dir: str, root: str | None = None,
                           ttl_seconds: float = 100.0, max_entries: int = 1000) -> DataFrame:
    """Enrich sightings from a cached dimension whose entries expire ``ttl_seconds`` after loading."""
    use_utc(spark)
    root = root or work_dir(spark, "enrich-cached")
    cache = J.CachedDimension(lambda: current_monitors(spark, data_dir), "monitor_id", ttl_seconds, max_entries)
    fn = J.batch_partitioned_writer(f"{root}/out", cache.lookup(DIM_COLUMNS))
    _twice(lambda: J.run_until_caught_up(_sighting_stream(spark, data_dir).writeStream.foreachBatch(fn),
                                         f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").drop("batch_id")


# --- reference SQL (DuckDB dialect): what each sink holds once the stream has caught up -------

ORDER_COPY_SQL = "SELECT msg_id, arrival_ts, value FROM order_messages"

RESUMABLE_TOTALS_SQL = "SELECT id, count(*) AS readings, sum(vc) AS total_vc FROM sensor_readings GROUP BY id"

HOURLY_FILES_SQL = """
SELECT strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS bucket, count(*) AS rows FROM sensor_readings GROUP BY 1
"""

PAGE_SUCCESS_SQL = "SELECT visit_id, ts, user_id, page, action FROM page_visits WHERE status = 'success'"

# Once caught up, the mirror equals the current rows of the feed, and enrichment against a
# dimension that did not change during the run equals the static lookup.
CDC_MIRROR_SQL = CDC_CURRENT_SQL
KEYED_SUM_SQL = ORDER_KEYED_SUM_SQL
TIMER_TOTALS_SQL = ORDER_TIMER_SQL
LATEST_SQL = """
SELECT id, seq, ts, vc FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""
LATE_SPLIT_STREAM_SQL = ORDER_LATE_SPLIT_SQL
LATE_UPDATES_STREAM_SQL = ORDER_LATE_UPDATES_SQL
EXPIRING_STREAM_SQL = EXPIRING_SUM_SQL
ENRICH_SQL = ENRICH_STATIC_SQL
