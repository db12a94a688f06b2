"""A user-defined stream source over Parquet files, and a user-defined sink that keeps the newest row of each key.

``register_latest(spark)`` makes ``sluice_files`` available to ``readStream`` and ``sluice_latest`` to ``writeStream``.
The source's offsets tell which files it has read, so a restart goes on with the next ones. The sink's tasks
write files of their own, and a batch becomes visible with one small file that names them. A batch that is repeated
names its files again in the same place; what an unfinished one has left is never read.

The classes are built inside the function, so that they travel to the workers by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_latest(spark: SparkSession) -> None:
    import json
    import posixpath
    import re
    import uuid
    from dataclasses import dataclass

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs
    from pyspark.sql.datasource import (
        DataSource,
        DataSourceStreamArrowWriter,
        DataSourceStreamReader,
        InputPartition,
        WriterCommitMessage,
    )

    def store_of(path: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))

    class RowGroup(InputPartition):
        def __init__(self, path: str, number: int):
            self.path, self.number = path, number

    class FilesReader(DataSourceStreamReader):
        """An offset is the time of the newest file read, with the names of the files of that time."""

        def __init__(self, path: str, columns: list[str]):
            self.path, self.columns = path, columns

        def _files(self) -> list[tuple[int, str]]:
            store, path = store_of(self.path)
            found = store.get_file_info(path)
            if found.type == fs.FileType.Directory:
                listed = store.get_file_info(fs.FileSelector(path, recursive=True))
            else:
                listed = [found]
            return sorted((file.mtime_ns, file.path) for file in listed if file.type == fs.FileType.File
                          and not file.base_name.startswith(("_", ".")))

        def initialOffset(self) -> dict:
            return {"time": -1, "names": []}

        def latestOffset(self) -> dict:
            files = self._files()
            newest = files[-1][0] if files else -1
            return {"time": newest, "names": [name for time, name in files if time == newest]}

        def partitions(self, start: dict, end: dict) -> list[RowGroup]:
            store, _ = store_of(self.path)
            parts = []
            for time, name in self._files():
                begun = time > start["time"] or (time == start["time"] and name not in start["names"])
                if begun and (time < end["time"] or (time == end["time"] and name in end["names"])):
                    with store.open_input_file(name) as file:
                        parts += [RowGroup(name, number) for number in range(pq.ParquetFile(file).num_row_groups)]
            return parts

        def read(self, partition: RowGroup):
            store, _ = store_of(self.path)
            with store.open_input_file(partition.path) as file:
                yield from pq.ParquetFile(file).iter_batches(row_groups=[partition.number], columns=self.columns)

        def commit(self, end: dict) -> None:
            """Files stay where they are."""

    @dataclass
    class Written(WriterCommitMessage):
        file: str | None

    class LatestWriter(DataSourceStreamArrowWriter):
        def __init__(self, path: str, keys: list[str], order: list[str]):
            self.path, self.keys, self.order = path, keys, order

        def write(self, iterator) -> Written:
            newest = None
            for batch in iterator:
                rows = pa.Table.from_batches([batch])
                rows = rows if newest is None else pa.concat_tables([newest, rows])
                last = rows.select([*self.keys, *self.order]).append_column("row", pa.array(range(len(rows)))).sort_by(
                    [(column, "ascending") for column in self.order])
                newest = rows.take(last.group_by(self.keys, use_threads=False).aggregate([("row", "last")])["row_last"])
            if newest is None or not len(newest):
                return Written(None)
            store, path = store_of(self.path)
            store.create_dir(f"{path}/parts", recursive=True)
            name = f"parts/{uuid.uuid4().hex}.parquet"
            pq.write_table(newest, f"{path}/{name}", filesystem=store)
            return Written(name)

        def commit(self, messages, batchId: int) -> None:
            store, path = store_of(self.path)
            store.create_dir(f"{path}/batches", recursive=True)
            draft = f"{path}/.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(json.dumps({"files": [m.file for m in messages if m is not None and m.file]}).encode())
            store.move(draft, posixpath.join(path, "batches", f"{batchId}.json"))

        def abort(self, messages, batchId: int) -> None:
            """Delete what this attempt has written."""
            store, path = store_of(self.path)
            for message in messages:
                if message is not None and message.file:
                    store.delete_file(f"{path}/{message.file}")

    class Files(DataSource):
        @classmethod
        def name(cls) -> str:
            return "sluice_files"

        def streamReader(self, schema) -> FilesReader:
            return FilesReader(self.options["path"], schema.names)

    class Latest(DataSource):
        @classmethod
        def name(cls) -> str:
            return "sluice_latest"

        def streamWriter(self, schema, overwrite) -> LatestWriter:
            return LatestWriter(self.options["path"], self.options["keys"].split(","), self.options["order"].split(","))

    spark.dataSource.register(Files)
    spark.dataSource.register(Latest)


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str], order: list[str]) -> DataFrame:
    """The newest row of each key over all finished batches of a ``sluice_latest`` sink."""
    batches = spark.read.schema("files array<string>").json(f"{path}/batches")
    files = [f"{path}/{row.file}" for row in batches.select(F.explode("files").alias("file")).toLocalIterator()]
    if not files:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*files)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("row"))
    return newest.select("row.*")
