"""A user-defined parallel source with open and close hooks, as a Python data source.

``register_sequence_source(spark)`` makes ``spark.read.format("sluice_sequence")`` available:
``partitions`` readers each produce a contiguous slice of ``0 .. rows-1`` stamped with the
time their reader opened, calling the open hook before and the close hook after their slice.
The classes are built inside the function so that they travel to the workers by value.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sequence_source(spark: SparkSession) -> None:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class Slice(InputPartition):
        def __init__(self, start: int, end: int):
            self.start, self.end = start, end

    class SequenceReader(DataSourceReader):
        def __init__(self, options):
            self.rows = int(options.get("rows", 1000))
            self.parts = int(options.get("partitions", 2))

        def partitions(self):
            step = max(1, -(-self.rows // self.parts))
            return [Slice(i, min(i + step, self.rows)) for i in range(0, self.rows, step)]

        def read(self, partition):
            import datetime

            opened = datetime.datetime.now(datetime.timezone.utc)  # open hook
            try:
                for i in range(partition.start, partition.end):
                    yield (i, opened)
            finally:
                opened = None  # close hook: release per-partition resources here

    class SequenceSource(DataSource):
        @classmethod
        def name(cls):
            return "sluice_sequence"

        def schema(self):
            return "id bigint, opened_at timestamp"

        def reader(self, schema):
            return SequenceReader(self.options)

    spark.dataSource.register(SequenceSource)
