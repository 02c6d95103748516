"""Shared helpers: intermediate tables, document keys and Arrow text buffers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Orders documents without an id after all others.
NO_ID = (1 << 63) - 1
# Text bytes that one numpy step works on; a longer document is a step of its own.
STEP_BYTES = 1 << 18


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the cluster's shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Plans that run inside delete their shuffle files when they are done."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage with files every executor can read, so a lost executor costs
    only its running tasks, and frees the shuffle files of the finished plan.
    """
    path = work_path(df.sparkSession, name)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest() -> "F.Column":
    """128 bits of the text, so that different texts stay apart however many share an id or have none."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit(""))))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc`` (the id, nulls last), ``part`` (a digest of the text) and ``text``.

    Rows that repeat an id with another text stay apart by their ``part``; equal rows
    share a key and get equal results.
    """
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       text_digest().alias("part"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def rows_among(docs: DataFrame, keys: DataFrame, how: str, distinct: bool = False) -> DataFrame:
    """The rows of ``docs`` whose :func:`keyed_texts` key is (``left_semi``) or is not
    (``left_anti``) among ``keys``, one per key if ``distinct``; columns stay as they are."""
    own = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "__part": text_digest()})
    rows = own.join(keys.select(F.col("doc").alias("__doc"), F.col("part").alias("__part")), ["__doc", "__part"], how)
    return (rows.dropDuplicates(["__doc", "__part"]) if distinct else rows).drop("__doc", "__part").select(docs.columns)


def plain_id() -> "F.Column":
    """The document id behind ``doc``."""
    return F.when(F.col("doc") != NO_ID, F.col("doc"))


def text_steps(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``STEP_BYTES``.

    Yields (first row, end row, UTF-8 bytes, byte bounds of the rows).
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + STEP_BYTES, "right")) - 1)
        yield row, end, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end
