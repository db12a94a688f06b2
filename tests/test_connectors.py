"""Connectors without their servers: the options and statements that they hand to Spark, sinks and file streams."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.plans import messages as M
from sluice.plans import streams
from sluice.sources import connectors, sinks, tables, text
from sluice.streaming import jobs as J


class Recorder:
    """Takes every call and attribute, and lists the calls."""

    def __init__(self, calls=None, name=""):
        self.calls, self.name = [] if calls is None else calls, name

    def __getattr__(self, name):
        return Recorder(self.calls, name)

    def __call__(self, *args, **options):
        self.calls.append((self.name, *args, *options.items()))
        return self


def options(calls):
    return {call[1]: call[2] for call in calls if call[0] == "option"}


def test_read_jdbc_splits_by_range():
    spark = Recorder()
    connectors.read_jdbc(spark, "jdbc:x", "t", "id", 1, 100, 4, {"user": "u"})
    assert ("format", "jdbc") in spark.calls and spark.calls[-1] == ("load",)
    assert options(spark.calls) == {"url": "jdbc:x", "dbtable": "t", "user": "u", "partitionColumn": "id", "lowerBound": 1,
                                    "upperBound": 100, "numPartitions": 4}


def test_write_jdbc_appends():
    df = Recorder()
    connectors.write_jdbc(df, "jdbc:x", "t", {"user": "u"}, "name VARCHAR(9)")
    assert ("mode", "append") in df.calls and df.calls[-1] == ("save",)
    assert options(df.calls) == {"url": "jdbc:x", "dbtable": "t", "createTableColumnTypes": "name VARCHAR(9)", "user": "u"}


def test_upsert_jdbc_merges_the_last_rows(monkeypatch):
    spark, last = Recorder(), Recorder()
    monkeypatch.setattr(connectors, "last_per_key", lambda df, keys, order: last if (df, keys, order) == ("df", ["id"], "at") else None)
    connectors.upsert_jdbc(spark, "df", "jdbc:x", "t", ["id"], "at", "t_new", "MERGE INTO t", {"user": "u"})
    assert last.calls == [("jdbc", "jdbc:x", "t_new", ("mode", "overwrite"), ("properties", {"user": "u"}))]
    names = [call[0] for call in spark.calls]
    assert ("setProperty", "user", "u") in spark.calls and ("executeUpdate", "MERGE INTO t") in spark.calls
    assert names.index("executeUpdate") < names.index("close") and names[-1] == "close"


def test_topics(spark):
    source, sink = Recorder(), Recorder()
    connectors.read_topic(source, "host:1", "orders", "earliest")
    assert options(source.calls) == {"kafka.bootstrap.servers": "host:1", "subscribe": "orders", "startingOffsets": "earliest"}
    sink.columns = ["a"]
    connectors.write_topic(sink, "host:1", "orders", "/check")
    assert options(sink.calls) == {"kafka.bootstrap.servers": "host:1", "topic": "orders", "checkpointLocation": "/check"}
    assert sink.calls[-1] == ("start",)


def test_typed_json_takes_quoted_numbers_and_other_keys(spark):
    values = ['{"order_id":"a","uid":"7","time_stamp":"5"}', '{"orderId":"b","uid":8,"timeStamp":6,"money":2}', "{"]
    rows = connectors.typed_json_stream(spark.createDataFrame([(v,) for v in values], "value string"), M.ORDER_FIELDS,
                                        ["order_id", "uid", "ts_ms"]).collect()
    assert [tuple(r) for r in rows] == [("a", 7, None, 5, True), ("b", 8, 2, 6, True), (None, None, None, None, False)]


def test_custom_writer_opens_and_closes_once_per_task(spark, tmp_path):
    def write(out, row):
        if row.id == 13:
            raise ValueError("stop")
        out.write(f"{row.id}\n")

    def close(out):
        out.write("closed\n")
        out.close()

    folder = str(tmp_path)
    opened = lambda task: open(f"{folder}/{task}", "w")
    sinks.write_custom(spark.range(12).repartition(3), opened, write, close)
    lines = [path.read_text().split() for path in tmp_path.iterdir()]
    assert len(lines) == 3 and all(part.count("closed") == 1 and part[-1] == "closed" for part in lines)
    assert sorted(int(x) for part in lines for x in part[:-1]) == list(range(12))
    with pytest.raises(Exception, match="stop"):
        sinks.write_custom(spark.range(13, 14).coalesce(1), opened, write, close)
    assert (tmp_path / "0").read_text() == "closed\n"


def test_line_streams_and_views(spark, tmp_path):
    text.write_lines(spark.createDataFrame([("a b",), ("",)], "line string"), str(tmp_path / "in"))
    J.exactly_once_copy(text.stream_lines(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "check"))
    tables.parquet_view(spark, "copied_lines", str(tmp_path / "out"))
    assert sorted(r.line for r in spark.sql("select line from copied_lines").collect()) == ["", "a b"]


def test_latest_rows_survive_a_failed_batch(spark, tmp_path):
    """The second run finds a file that cannot be read (made up for this test). Nothing of it shows until it is mended."""
    source, root = tmp_path / "sensor_readings.parquet", str(tmp_path / "job")
    rows = spark.range(200).select(F.col("id").alias("seq"), F.concat(F.lit("s"), F.col("id") % 7).alias("id"),
                                   (F.col("id") * 37 % 101).alias("ts"), F.when(F.col("id") % 5 > 0, F.col("id")).cast("int").alias("vc"))

    def expected(seen):
        best = {}
        for r in seen.collect():
            best[r.id] = max(best.get(r.id, (-1,)), (r.ts, r.seq, r.vc), key=lambda x: x[:2])
        return best

    def result():
        return {r.id: (r.ts, r.seq, r.vc) for r in streams.sensor_latest_table(spark, str(tmp_path), root).collect()}

    rows.where("seq % 3 = 1").write.parquet(str(source))
    assert result() == expected(rows.where("seq % 3 = 1"))
    rows.where("seq % 3 = 0").write.mode("append").parquet(str(source))
    broken = source / "broken.parquet"
    broken.write_text("no table")
    with pytest.raises(Exception, match="(?i)parquet"):
        result()
    listed = [json.loads(batch.read_text())["files"] for batch in (tmp_path / "job" / "table" / "batches").iterdir()]
    assert len(listed) == 1
    rows.where("seq % 3 = 2").toPandas().astype({"vc": "Int32"}).to_parquet(broken)
    assert result() == expected(rows)
