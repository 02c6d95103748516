"""Streaming sources: files appearing in a folder, network line sources and message topics."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidepool.functions.text import decode_utf8

# Columns of a message-topic record, as a broker delivers them.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("timestamp", TimestampType()), StructField("timestampType", IntegerType()),
])

# Files older than the newest seen file by more than this are still read, so
# that a late file with an old time is never skipped.
NO_FILE_AGE_LIMIT = "36500d"


# Spark looks up the files of a batch in a job with one task per file, up to this many tasks.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def share_lookups(spark: SparkSession) -> None:
    """Let each task look up many files, so that a batch of small files does not wait for thousands of tasks.

    A file stream reads this setting from its session at every batch, so it stays lowered.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LOOKUP_TASKS)) > most:
        spark.conf.set(LOOKUP_TASKS, str(most))


def read_file_lines_stream(spark: SparkSession, folder: str, since: Column | str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files that appear below ``folder``: ``value``, ``file_path``, ``arrival``.

    ``arrival`` is the file's modification time.  Files already present at
    start are read too; ``since`` (a timestamp) skips files modified before it.
    Only ``\\n`` ends a line.  Progress is kept in the query's checkpoint, so a
    restarted query reads each file once.
    """
    share_lookups(spark)
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("maxFileAge", NO_FILE_AGE_LIMIT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    lines = reader.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrival"))
    if since is not None:
        lines = lines.where(F.col("arrival") >= (F.lit(since).cast("timestamp") if isinstance(since, str) else since))
    return lines


def relative_path(file_path: Column, folder: str) -> Column:
    """The part of a file URI or path below ``folder``; a relative local folder is made absolute."""
    if ":" not in folder.split("/", 1)[0]:
        folder = os.path.abspath(folder)
    base = folder.rstrip("/") + "/"
    return F.substring(file_path, F.instr(file_path, F.lit(base)) + F.lit(len(base)), 1 << 30)


def read_line_stream(spark: SparkSession, transport: str = "socket", **options: str) -> DataFrame:
    """Lines (``value``) and their ``arrival`` time from a line source.

    ``transport`` is ``socket`` (options ``host`` and ``port``), ``text``
    (option ``path``: a folder of line files; arrival is the file time) or
    ``kafka`` (Kafka options; arrival is the record time).
    """
    if transport == "socket":
        raw = (spark.readStream.format("socket").option("includeTimestamp", "true").options(**options).load())
        return raw.select("value", F.col("timestamp").alias("arrival"))
    if transport == "text":
        opts = dict(options)
        path = opts.pop("path")
        return read_file_lines_stream(spark, path, **opts).select("value", "arrival")
    if transport == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(decode_utf8(F.col("value")).alias("value"), F.col("timestamp").alias("arrival"))
    raise ValueError(f"unknown line transport {transport!r}")


def read_topic_stream(spark: SparkSession, topics: Sequence[str], kafka_options: dict[str, str] | None = None,
                      path: str | None = None, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` as a stream with the broker's columns.

    With ``kafka_options`` the records come from Kafka, subscribed by name
    from the latest offsets (or as the options say).  Otherwise they are read
    from a folder of record files in ``fmt`` -- a landed copy of the topics,
    every file of which arrives after the start.
    """
    if kafka_options is not None:
        opts = {"startingOffsets": "latest", **kafka_options, "subscribe": ",".join(topics)}
        return spark.readStream.format("kafka").options(**opts).load().select(*TOPIC_RECORD_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("give kafka_options or a path of landed records")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(path).where(F.col("topic").isin(list(topics)))
