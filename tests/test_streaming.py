"""Streams that stop, receive more input and resume from the same checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sluice.sources.tables import stream_folder
from sluice.streaming import jobs as J
from sluice.streaming import tables
from sluice.streaming.tables import read_upserted

SCHEMA = "id string, seq bigint, vc int"


def _drop(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_copy_and_totals_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="sluice-stream-")
    inbox = os.path.join(root, "in")
    os.makedirs(inbox)
    spark.createDataFrame([("a", 1, 1), ("b", 2, None)], SCHEMA).write.parquet(os.path.join(inbox, "part1"))

    def run():
        src = stream_folder(spark, os.path.join(inbox, "*"), SCHEMA)
        J.exactly_once_copy(src, f"{root}/copy", f"{root}/ck-copy")
        J.keep_table(J.keyed_totals(stream_folder(spark, os.path.join(inbox, "*"), SCHEMA)),
                     f"{root}/totals", f"{root}/ck-totals", ["id"])

    run()
    run()  # a restart with no new input changes nothing
    spark.createDataFrame([("a", 3, 5), ("a", 4, 2)], SCHEMA).write.parquet(os.path.join(inbox, "part2"))
    run()
    copied = sorted(r.seq for r in spark.read.parquet(f"{root}/copy").collect())
    assert copied == [1, 2, 3, 4]
    totals = {r.id: (r.readings, r.total_vc) for r in read_upserted(spark, f"{root}/totals").collect()}
    assert totals == {"a": (3, 8), "b": (1, None)}


def test_stop_between_writing_and_publishing_loses_no_key(spark, tmp_path, monkeypatch):
    """The second batch stops after its rows are written, at first for good and then when it is repeated."""
    inbox, target = tmp_path / "in", str(tmp_path / "totals")
    spark.createDataFrame([(str(i % 50), i, 1) for i in range(100)], SCHEMA).coalesce(1).write.parquet(str(inbox / "part1"))

    def run():
        J.keep_table(J.keyed_totals(stream_folder(spark, str(inbox / "*"), SCHEMA)), target, str(tmp_path / "ck"), ["id"])

    def totals():
        return {r.id: (r.readings, r.total_vc) for r in read_upserted(spark, target).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    run()
    first = {str(i): (2, 2) for i in range(50)}
    assert totals() == first
    spark.createDataFrame([("7", 100, 5), (None, 101, 3)], SCHEMA).coalesce(1).write.parquet(str(inbox / "part2"))
    for _ in range(2):
        with monkeypatch.context() as patch:
            patch.setattr(tables, "publish", stop)
            with pytest.raises(Exception, match="stopped"):
                run()
        assert totals() == first
    run()
    run()
    assert totals() == first | {"7": (3, 7), None: (1, 3)}


def test_upserts_keep_few_parts(spark, tmp_path):
    target, expected = str(tmp_path / "t"), {}
    for batch_id in range(12):
        rows = [(key, batch_id) for key in range(batch_id, batch_id + 4)]
        expected |= dict(rows)
        tables.upsert(target, spark.createDataFrame(rows, "k int, v int"), ["k"], "a stream", batch_id)
    tables.upsert(target, spark.createDataFrame([(0, 99)], "k int, v int"), ["k"], "a stream", 11)  # published already
    assert {r.k: r.v for r in read_upserted(spark, target).collect()} == expected
    assert len(tables._listing(spark, target)["parts"]) <= 4


CDC_SCHEMA = ("topic string, before struct<id:bigint,name:string,age:int>, after struct<id:bigint,name:string,age:int>, "
              "source struct<db:string,table:string,file:string,pos:bigint,row:int,ts_ms:bigint>, op string, ts_ms bigint")


def _change(op, pos, before, after):
    img = lambda t: None if t is None else Row(id=t[0], name=t[1], age=t[2])
    return ("binlog_src.shop.customers", img(before), img(after), Row(db="shop", table="customers", file="f1", pos=pos,
                                                                       row=0, ts_ms=pos), op, pos)


def test_mirror_keeps_delete_markers_across_batches(spark):
    root = tempfile.mkdtemp(prefix="sluice-cdc-")
    inbox = os.path.join(root, "in")
    # made-up change records: insert, update, then delete of id 1; an insert of id 2
    first = [_change("c", 1, None, (1, "Ann", 30)), _change("u", 2, (1, "Ann", 30), (1, "Ann", 31)),
             _change("d", 3, (1, "Ann", 31), None), _change("c", 4, None, (2, "Bo", 20))]
    spark.createDataFrame(first, CDC_SCHEMA).write.parquet(os.path.join(inbox, "b1"))

    def run():
        latest = J.cdc_mirror(stream_folder(spark, os.path.join(inbox, "*"), CDC_SCHEMA))

        def publish(batch, batch_id):
            J.mirror_rows(batch).write.mode("overwrite").parquet(f"{root}/mirror")

        J.run_until_caught_up(latest.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/ck")

    run()
    # a late copy of the old update arrives in a later batch; the delete marker must win
    spark.createDataFrame([_change("u", 2, (1, "Ann", 30), (1, "Ann", 31))], CDC_SCHEMA) \
        .write.parquet(os.path.join(inbox, "b2"))
    run()
    rows = sorted((r.id, r.name, r.age) for r in spark.read.parquet(f"{root}/mirror").collect())
    assert rows == [(2, "Bo", 20)]


def test_cached_dimension_reloads_after_ttl(spark):
    now = [0.0]
    dim = spark.createDataFrame([("m1", "r1"), ("m2", "r2")], "monitor_id string, road_id string")
    cache = J.CachedDimension(lambda: dim, "monitor_id", ttl_seconds=100, max_entries=10, clock=lambda: now[0])
    batch = spark.createDataFrame([("m1",), ("m2",), ("m3",)], "monitor_id string")
    enrich = cache.lookup([("road_id", "road")])
    got = sorted((r.monitor_id, r.road) for r in enrich(batch, 0).collect())
    assert got == [("m1", "r1"), ("m2", "r2"), ("m3", None)]
    now[0] = 50.0
    enrich(batch, 1)
    assert cache.loads == 1
    now[0] = 151.0
    enrich(batch, 2)
    assert cache.loads == 2
    small = J.CachedDimension(lambda: dim, "monitor_id", ttl_seconds=100, max_entries=1, clock=lambda: now[0])
    for batch_id in range(2):  # keys beyond the cache's size are read from the dimension
        assert sorted((r.monitor_id, r.road) for r in small.lookup([("road_id", "road")])(batch, batch_id).collect()) == got
