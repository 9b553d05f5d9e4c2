"""A growing Parquet table as a stream, in the order its rows arrived.

File streams need files that land one after the other.  Many tables instead grow in
place and carry the arrival time of each row.  This source, written against
Spark's Python data source interface, streams such a table: an offset is an arrival
time, and a micro-batch holds the rows that arrived after one offset and up to
the next.  The checkpoint keeps the offset, so a restart goes on with the first
row not yet processed, and a repeated batch has the same rows.

Every task reads one row group of one file; row groups whose statistics
lie outside the time range are not opened.  Arrival times must not go backwards:
a row that is added with an older time than one already read is not seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

BEGINNING = -(1 << 62)
BATCH_ROWS = 10_000


def _micros(value: dt.datetime | None) -> int:
    return BEGINNING if value is None else (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


class ArrivalReader(DataSourceStreamReader):
    def __init__(self, path: str, column: str, until: str | None, columns: list[str]):
        self.path, self.column, self.columns = path, column, columns
        self.until = None if until is None else _micros(dt.datetime.fromisoformat(until))

    def _row_groups(self) -> Iterator[tuple[str, int, int, int]]:
        """(file, row group, first and last arrival) from the files' footers."""
        files, root = pafs.FileSystem.from_uri(self.path)
        for fragment in pads.dataset(root, filesystem=files, format="parquet").get_fragments():
            for group in fragment.row_groups:
                times = (group.statistics or {}).get(self.column)
                if times is None:
                    raise ValueError(f"{fragment.path} has no statistics of {self.column}")
                yield fragment.path, group.id, _micros(times["min"]), _micros(times["max"])

    def initialOffset(self) -> dict:
        return {"after": BEGINNING}

    def latestOffset(self) -> dict:
        newest = max((last for *_, last in self._row_groups()), default=BEGINNING)
        return {"after": newest if self.until is None else min(newest, self.until)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        after, until = start["after"], end["after"]
        return [InputPartition((f, g, after, until)) for f, g, first, last in self._row_groups() if last > after and first <= until]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, group, after, until = partition.value
        files, _ = pafs.FileSystem.from_uri(self.path)
        with files.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(BATCH_ROWS, row_groups=[group], columns=self.columns):
                arrived = batch[self.column].cast(pa.timestamp("us")).cast(pa.int64())
                new = pc.and_(pc.greater(arrived, after), pc.less_equal(arrived, until))
                yield batch.filter(new).select(self.columns)

    def commit(self, end: dict) -> None:
        pass


class ArrivalSource(DataSource):
    """Options: ``path``, ``column`` (the arrival time) and, to stop early, ``until`` (an ISO time)."""

    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def schema(self) -> str:
        raise ValueError("the stream of a growing table needs its schema")

    def streamReader(self, schema: StructType) -> ArrivalReader:
        return ArrivalReader(self.options["path"], self.options["column"], self.options.get("until"), schema.names)


def read_arrivals(spark: SparkSession, path: str, schema: StructType, column: str, until: dt.datetime | None = None) -> DataFrame:
    """The rows of the Parquet table at ``path`` as a stream by arrival time, up to ``until`` if given.

    ``path`` must be readable by pyarrow on every machine: a shared folder or an
    address such as ``s3://`` or ``hdfs://``.
    """
    spark.dataSource.register(ArrivalSource)
    reader = spark.readStream.format("arrivals").schema(schema).option("path", path).option("column", column)
    return (reader.option("until", until.isoformat()) if until else reader).load()
