"""Batch reports over message topics and the consumer-group commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import read_table
from tidepool.streaming import topics


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every topic partition, with its last commit."""
    return topics.committed_positions(read_table(spark, tables_dir, "consumer_offsets"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records left to read per consumer group and partition of the topics it reads."""
    return topics.consumer_lag(read_table(spark, tables_dir, "topic_records"),
                               read_table(spark, tables_dir, "consumer_offsets"))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset ranges that are missing from each topic partition, with the times around them."""
    return topics.offset_gaps(read_table(spark, tables_dir, "topic_records"))
