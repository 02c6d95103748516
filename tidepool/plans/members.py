"""Jobs over the wide-column member store, kept as a cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import encode_utf8
from tidepool.operators import cells
from tidepool.session import new_work_path
from tidepool.sources.tables import read_table

# Output columns of the member snapshot and the (family, qualifier) cell behind each.
SNAPSHOT_COLUMNS = {"age": ("address", "age"), "city": ("address", "city"), "level": ("info", "level")}


def _write_store(spark: SparkSession, store: DataFrame, output_path: str | None, name: str) -> DataFrame:
    path = output_path or new_work_path(spark, name)
    store.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def member_cells_write(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write member (rowkey, age, city) updates into the store as ``address`` cells.

    The version of an update's cells is its time in epoch milliseconds.  The
    merged store is written to a new location, never over its input.
    """
    updates = read_table(spark, tables_dir, "member_updates")
    new_cells = cells.rows_to_cells(updates, "rowkey", "address", ["age", "city"],
                                    F.unix_millis(F.col("update_time")))
    merged = cells.upsert_cells(read_table(spark, tables_dir, "member_cells"), new_cells)
    return _write_store(spark, merged, output_path, "member_cells_written")


def member_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row key of the store once, as text."""
    return cells.row_keys(read_table(spark, tables_dir, "member_cells"))


def member_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest age, city and level of every member."""
    return cells.snapshot(read_table(spark, tables_dir, "member_cells"), SNAPSHOT_COLUMNS).select(
        "row_key", *SNAPSHOT_COLUMNS)


def member_cells_compact(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Compact the store to the newest version of every cell, written to a new location."""
    compact = cells.current_cells(read_table(spark, tables_dir, "member_cells"))
    return _write_store(spark, compact, output_path, "member_cells_compact")


def member_update_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose newest version holds different values, with each value: the traces of writes that raced."""
    return cells.conflicting_values(read_table(spark, tables_dir, "member_cells"))


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which age, city and level held from when to when, for every member."""
    return cells.history(read_table(spark, tables_dir, "member_cells"), SNAPSHOT_COLUMNS)


def member_updates_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member update with the age and city that the store held just before it.

    Earlier updates count as part of the store.
    """
    updates = read_table(spark, tables_dir, "member_updates")
    version = F.unix_millis(F.col("update_time"))
    store = read_table(spark, tables_dir, "member_cells").select(*cells.CELL_COLUMNS).unionByName(
        cells.rows_to_cells(updates, "rowkey", "address", ["age", "city"], version))
    moments = updates.select(encode_utf8(F.col("rowkey")).alias("row_key"), version.alias("version"), "rowkey", "update_time", "age", "city")
    before = cells.values_before(store, moments, {"old_age": ("address", "age"), "old_city": ("address", "city")})
    return before.drop("row_key", "version")
