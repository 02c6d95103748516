"""A user-written streaming line source, read on executors.

``line_log`` reads an ordered log of lines: a folder of Parquet files with
``seq`` (0, 1, 2, ... in arrival order), ``arrival`` and ``value``.  Its
offsets are sequence numbers, so every micro-batch reads a fixed range,
split by number of lines into partitions read by executors; after a failure the query
restarts from its checkpointed offset and reads the same ranges again,
losing and repeating no line.  The range of every file is noted when it is
first seen, and a task opens only the files of its own range.  Lines exactly equal to the ``marker`` option
are skipped (the marker does not end the stream).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidepool.session import ship_package

SOURCE_NAME = "line_log"
# Lines that one task reads; a backlog is read by as many tasks as it needs.
SPLIT_LINES = 1_000_000


class _SeqRange(InputPartition):
    def __init__(self, lo: int, hi: int, files: list[str], filesystem):
        self.lo, self.hi, self.files, self.filesystem = lo, hi, files, filesystem


class LineLogReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.marker = options.get("marker")
        self.split_lines = int(options.get("split_lines", SPLIT_LINES))
        # First and last seq of every file seen so far; files never change.
        self.files: dict[str, tuple[int, int]] = {}
        self.filesystem = None

    def initialOffset(self) -> dict:
        return {"seq": 0}

    def look(self) -> None:
        """Note the range of each new file, from its footer's statistics or, without these, the column."""
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        import pyarrow.parquet as pq

        data = ds.dataset(self.path, format="parquet")
        self.filesystem = data.filesystem
        for path in data.files:
            if path in self.files:
                continue
            file = pq.ParquetFile(data.filesystem.open_input_file(path))
            column, ends = file.metadata.schema.names.index("seq"), []
            for group in range(file.metadata.num_row_groups):
                stats = file.metadata.row_group(group).column(column).statistics
                if stats is not None and stats.has_min_max:
                    ends += [stats.min, stats.max]
                else:
                    found = pc.min_max(file.read_row_group(group, columns=["seq"])["seq"]).as_py()
                    ends += [end for end in found.values() if end is not None]
            self.files[path] = (min(ends), max(ends)) if ends else (0, -1)

    def latestOffset(self) -> dict:
        """One past the largest ``seq``."""
        self.look()
        return {"seq": max((last for _, last in self.files.values()), default=-1) + 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        lo, hi = int(start["seq"]), int(end["seq"])
        if hi <= lo:
            return []
        if hi > max((last for _, last in self.files.values()), default=-1) + 1:
            self.look()  # a restarted query repeats its last range before it asks for the newest lines
        ranges = [(at, min(at + self.split_lines, hi)) for at in range(lo, hi, self.split_lines)]
        return [_SeqRange(a, b, [path for path, (first, last) in self.files.items() if first < b and last >= a], self.filesystem) for a, b in ranges]

    def read(self, partition: _SeqRange) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        if not partition.files:
            return
        data = ds.dataset(partition.files, format="parquet", filesystem=partition.filesystem)
        seq = ds.field("seq")
        table = data.to_table(columns=["seq", "arrival", "value"],
                              filter=(seq >= partition.lo) & (seq < partition.hi)).sort_by("seq")
        if self.marker is not None:
            table = table.filter(pc.fill_null(pc.not_equal(table["value"], self.marker), True))
        # Times without a zone are UTC.
        lines = pa.table({"value": table["value"].cast(pa.string()),
                          "arrival": table["arrival"].cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC"))})
        yield from lines.to_batches()

    def commit(self, end: dict) -> None:
        return None


class LineLogSource(DataSource):
    """Streaming source over an ordered line log; options ``path``, ``marker``, ``split_lines``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "value string, arrival timestamp"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LineLogReader(self.options)


def read_line_log(spark: SparkSession, path: str, marker: str | None = "==end==",
                  split_lines: int = SPLIT_LINES) -> DataFrame:
    """Stream of (value, arrival) from the line log at ``path``, skipping the marker line."""
    ship_package(spark)
    # The source is planned in a separate Python process that may not see
    # this package, so its classes travel by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LineLogSource)
    reader = spark.readStream.format(SOURCE_NAME).option("path", path).option("split_lines", str(int(split_lines)))
    if marker is not None:
        reader = reader.option("marker", marker)
    return reader.load()
