"""Jobs over a list of values: the staff ids, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import comma_line
from tidepool.operators import values as ops
from tidepool.session import new_work_path
from tidepool.sources.files import write_text_lines
from tidepool.sources.tables import read_table

STAFF = "staff"


def _ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF).select("id")


def map_double_values(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """Every id with ``id * factor``; 64-bit overflow is an error."""
    return _ids(spark, tables_dir).select("id", ops.scaled(F.col("id"), factor).alias("doubled"))


def filter_odd_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The odd ids, negative ones included."""
    return _ids(spark, tables_dir).where(ops.odd(F.col("id")))


def collect_ids_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ids gathered under their signed parity, repeats kept, ascending."""
    return ops.collect_by(_ids(spark, tables_dir), ops.parity(F.col("id")), "id", "parity")


def sort_values_desc(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Every id with its position 1..N in descending order; the sorted rows are kept at ``work_path``."""
    return ops.with_positions(_ids(spark, tables_dir), F.col("id").desc(), path=work_path).select("position", "id")


def collection_slices_to_text(spark: SparkSession, tables_dir: str, n: int = 3,
                              output_path: str | None = None) -> DataFrame:
    """Write the ascending ids as ``n`` contiguous slices, one text file per slice.

    Each slice is gathered into one task so that it lands in a single file, in
    order; choose ``n`` so that a slice fits one task.

    Returns (slice, value) as read back from the written files.
    """
    sliced = ops.contiguous_slices(_ids(spark, tables_dir), F.col("id").asc(), n)
    path = output_path or new_work_path(spark, "id_slices")
    in_order = sliced.repartition(int(n), "slice").sortWithinPartitions("slice", "id")
    by_slice = in_order.select("slice", F.col("id").cast("string").alias("value"))
    write_text_lines(by_slice, path, partition_by=["slice"])
    back = spark.read.option("lineSep", "\n").text(path)
    return back.select(F.col("slice").cast("int").alias("slice"), F.col("value").cast("bigint").alias("value"))


def staff_export_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every staff row as a comma-joined line into a new folder; return the lines read back."""
    staff = read_table(spark, tables_dir, STAFF)
    lines = staff.select(comma_line(F.col("id"), F.col("name"), F.col("sex")).alias("value"))
    path = output_path or new_work_path(spark, "staff_text")
    write_text_lines(lines, path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
