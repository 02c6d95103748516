"""Streams over files arriving in a folder, and over network line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.streaming.batches import DEFAULT_TRIGGER, read_interval_word_counts, start_interval_word_counts
from tidepool.streaming.sources import read_file_lines_stream, read_line_stream, relative_path


def start_file_stream_word_count(spark: SparkSession, folder: str, output: str, checkpoint: str,
                                 since: str | None = None, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch ``folder`` and count words per micro-batch and three-second interval of file arrival.

    A file arrives at its modification time; files present at start count
    too unless modified before ``since``.  Read the result with
    :func:`word_counts`.  The checkpoint records which files were read, so a
    restarted query neither recounts nor skips a file.
    """
    lines = read_file_lines_stream(spark, folder, since, max_files_per_trigger)
    return start_interval_word_counts(lines, output, checkpoint, trigger)


def start_line_stream_word_count(spark: SparkSession, output: str, checkpoint: str, transport: str = "socket",
                                 trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Count words per micro-batch of a line source (``socket`` with ``host`` and ``port``, ``text``, ``kafka``)."""
    lines = read_line_stream(spark, transport, **options)
    return start_interval_word_counts(lines, output, checkpoint, trigger)


def word_counts(spark: SparkSession, output: str) -> DataFrame:
    """(batch_start, word, count) of a word-count stream's output folder."""
    return read_interval_word_counts(spark, output)


def start_file_landing(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the lines of each new file below ``folder`` to a Parquet folder, each file exactly once.

    Rows are (file_name relative to ``folder``, value).  The Parquet sink
    commits every batch through its log in the checkpoint, so a stop and
    restart neither repeats nor skips a file.
    """
    lines = read_file_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    rows = lines.select(relative_path(F.col("file_path"), folder).alias("file_name"), "value")
    return (rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def landed_lines(spark: SparkSession, output: str) -> DataFrame:
    """The (file_name, value) rows landed so far."""
    return spark.read.parquet(output).select("file_name", "value")
