"""Keyed state on streams: per-row running totals and user processors.

Spark's update mode emits one row per key per micro-batch, so per-row running totals are
produced by a state function that sorts each key's new rows by their order column, adds them to
the stored total and emits one row per input row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUCKETS = 512
"""Groups of keys that share their state in :class:`InOrder`. A stream's stored state holds for this number only."""
STORED_ROWS = 10_000
"""Rows that :class:`InOrder` stores together at most."""


def running_sum_stream(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per-row running total of ``value`` per ``key`` in ``order`` over a stream (state: the total
    and whether any non-NULL value was seen). Output: key, order, value, running."""
    out_schema = f"{key} string, {order} bigint, {value} long, running long"
    state_schema = "total long, seen boolean"

    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, seen = state.get if state.exists else (0, False)
        rows = pd.concat(list(pdfs)).sort_values(order)  # a micro-batch reaches a key in several parts
        values = rows[value].astype("Int64")
        running = values.fillna(0).cumsum() + total
        known = values.notna().cummax() | seen
        if len(rows):
            state.update((int(running.iloc[-1]), bool(known.iloc[-1])))
        yield pd.DataFrame({key: rows[key].astype(str), order: rows[order].astype("int64"), value: values,
                            "running": running.where(known)})

    return df.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                  GroupStateTimeout.NoTimeout)


def process_keyed(df: DataFrame, key: str, processor, schema: str, time_mode: str = "None") -> DataFrame:
    """Run a user ``StatefulProcessor`` (value, list and map state, timers) per key. Such state needs the RocksDB
    store, which the session is set to."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return df.groupBy(key).transformWithStateInPandas(processor, schema, "append", time_mode)


def _plain(column: pd.Series) -> list:
    """Whole numbers or texts as Python's own values, None where there is none."""
    known = column.notna()
    if pd.api.types.is_float_dtype(column):  # whole numbers with gaps
        column = column.astype("Int64")
    return column.tolist() if known.all() else column.astype(object).where(known, None).tolist()


class InOrder(StatefulProcessor):
    """Takes each key's rows (``key``, ``at``, a timestamp, ``row_id`` and ``value``) in order of time, however they come.

    Rows wait in state until the watermark has passed them, because no earlier row can come then. Each access to state
    costs about the same, however much it moves. So keys share the state of a ``bucket``, and rows are stored as
    columns, many at a time. A subclass works in ``advance``, one key after the other.
    """

    columns: tuple[str, ...]
    key_type: str

    def advance(self, key, carried: tuple[int, int] | None, ready: list[tuple],
                passed: int) -> tuple[list[tuple], tuple[int, int] | None, int | None]:
        """Output rows after the ``ready`` rows (time in microseconds, id, value), now that the watermark has come to
        ``passed``; what the key carries on (a time and a total), and the time at which it must be looked at again."""
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.looked_at = handle, set()
        # parts have names of their own: a list would be read again with everything that is added to it
        self.waiting = handle.getMapState("waiting", "part string", (
            f"key array<{self.key_type}>, at array<bigint>, row_id array<bigint>, value array<bigint>"))
        self.carried = handle.getValueState("carried", f"key array<{self.key_type}>, at array<bigint>, total array<bigint>")

    def _store(self, *columns: list) -> None:
        self.waiting.updateValue((uuid.uuid4().hex,), columns)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = []
        for part in rows:
            at = part["at"].astype("datetime64[us]").astype("int64")
            self._store(_plain(part["key"]), at.tolist(), _plain(part["row_id"]), _plain(part["value"]))
            first.append(int(at.min()))
        self._wake(first)
        yield pd.DataFrame(columns=self.columns)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        out = []
        if key not in self.looked_at:  # one look does for all timers that the watermark has passed
            self.looked_at.add(key)
            out = self._look(timerValues.getCurrentWatermarkInMs() * 1000)
        yield pd.DataFrame(out, columns=self.columns, dtype=object)

    def _look(self, passed: int) -> list[tuple]:
        ready, later, out, kept, wake = {}, [], [], [], []
        for stored in self.waiting.values():
            for key, at, row_id, value in zip(*stored, strict=True):
                if at <= passed:
                    ready.setdefault(key, []).append((at, row_id, value))
                else:
                    later.append((key, at, row_id, value))
        carried = {key: (at, total) for key, at, total in zip(*(self.carried.get() or ()), strict=True)}
        for key in ready.keys() | carried.keys():
            rows, state, again = self.advance(
                key, carried.get(key), sorted(ready.get(key, ()), key=lambda row: row[:2]), passed)
            out += rows
            if state is not None:
                kept.append((key, *state))
                wake.append(again)
        if ready:
            self.waiting.clear()
            for start in range(0, len(later), STORED_ROWS):
                self._store(*map(list, zip(*later[start:start + STORED_ROWS], strict=True)))
        if kept:
            self.carried.update(tuple(map(list, zip(*kept, strict=True))))
        else:
            self.carried.clear()
        self._wake(wake + [row[1] for row in later])
        return out

    def _wake(self, micros: list[int]) -> None:
        if micros:
            self.handle.registerTimer(-(-min(micros) // 1000))

    def close(self) -> None:
        pass


class SpanTimers(InOrder):
    """Spans opened by a row and closed by a timer: each row gives a ``row`` with its span's running total, and a span
    gives a ``timer`` with the final total once the watermark has passed its end."""

    columns = ("uid", "span_start", "kind", "msg_id", "emit_ts", "total_money")
    key_type = "bigint"

    def __init__(self, span_us: int):
        self.span_us = span_us

    def advance(self, key, carried, ready, passed):
        start, total = carried or (None, 0)
        out = []

        def emit(kind: str, msg_id: int | None, at: int) -> None:
            out.append((key, pd.Timestamp(start, unit="us"), kind, msg_id, pd.Timestamp(at, unit="us"), total))

        for at, msg_id, money in ready:
            if start is not None and at >= start + self.span_us:
                emit("timer", None, start + self.span_us)
                start, total = None, 0
            start, total = at if start is None else start, total + money
            emit("row", msg_id, at)
        if start is not None and start + self.span_us <= passed:
            emit("timer", None, start + self.span_us)
            start = None
        return (out, None, None) if start is None else (out, (start, total), start + self.span_us)


class ExpiringSums(InOrder):
    """Running sums that start anew for a key idle for longer than a time to live; its state is removed then."""

    columns = ("seq", "id", "running_vc")
    key_type = "string"

    def __init__(self, ttl_us: int):
        self.ttl_us = ttl_us

    def advance(self, key, carried, ready, passed):
        last, total = carried or (None, None)
        out = []
        for at, seq, value in ready:
            if last is not None and at - last > self.ttl_us:
                total = None
            last = at
            total = total if value is None else (total or 0) + value
            out.append((seq, key, total))
        if last is None or passed - last > self.ttl_us:
            return out, None, None
        return out, (last, total), last + self.ttl_us + 1000


def _in_order(rows: DataFrame, disorder: str, processor: InOrder, schema: str) -> DataFrame:
    """Run the processor on a stream of ``key, row_id, at, value`` that comes at most ``disorder`` out of order."""
    rows = rows.withWatermark("at", disorder).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)))
    return process_keyed(rows, "bucket", processor, schema, "EventTime")


def _held(spark: SparkSession, checkpoint: str, state: str, columns: str) -> DataFrame:
    """Columns that the stream with this checkpoint has stored in a state variable, one row per entry."""
    stored = spark.read.format("statestore").option("stateVarName", state).load(checkpoint).select(columns)
    return stored.select(F.inline(F.arrays_zip(*stored.columns))).toDF(*stored.columns)


def held_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a stream of :class:`InOrder` still holds, as ``key, row_id, at, value``: the rows that the watermark has not
    passed, and for each key that carries something on one row without id, made of its time and total."""
    waiting = _held(spark, checkpoint, "waiting", "user_map_value.*").select("key", "row_id", "at", "value")
    carried = _held(spark, checkpoint, "carried", "value.*").select("key", F.lit(None).cast("bigint").alias("row_id"), "at", "total")
    return waiting.union(carried).withColumn("at", F.timestamp_micros("at"))


def timer_totals_stream(orders: DataFrame, disorder: str, span_seconds: int = 5) -> DataFrame:
    """Per-user spans opened by an order and closed by a timer ``span_seconds`` later, on a stream of valid orders
    (``uid, msg_id, arrival_ts, money``) that come at most ``disorder`` out of order (see :class:`SpanTimers`)."""
    rows = orders.select(F.col("uid").alias("key"), F.col("msg_id").alias("row_id"), F.col("arrival_ts").alias("at"),
                         F.coalesce("money", F.lit(0)).alias("value"))
    return _in_order(rows, disorder, SpanTimers(span_seconds * 1_000_000),
                     "uid long, span_start timestamp, kind string, msg_id long, emit_ts timestamp, total_money long")


def expiring_sum_stream(readings: DataFrame, disorder: str, ttl_seconds: int) -> DataFrame:
    """Per reading (``id, seq, ingest_ts, vc``) its sensor's running sum, which a sensor idle for longer than
    ``ttl_seconds`` loses (see :class:`ExpiringSums`)."""
    rows = readings.select(F.col("id").alias("key"), F.col("seq").alias("row_id"), F.col("ingest_ts").alias("at"),
                           F.col("vc").cast("bigint").alias("value"))
    return _in_order(rows, disorder, ExpiringSums(ttl_seconds * 1_000_000), "seq long, id string, running_vc long")
