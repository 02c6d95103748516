"""Operators over a single column of values: scaling, filtering, grouping, ordering, slicing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import new_work_path

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def scaled(value: Column, factor: int) -> Column:
    """``value * factor`` in 64-bit integers; an overflow raises instead of wrapping."""
    product = F.try_multiply(value.cast("bigint"), F.lit(int(factor)).cast("bigint"))
    overflow = value.isNotNull() & product.isNull()
    return F.when(overflow, F.raise_error(F.lit("integer overflow while scaling values"))).otherwise(product)


def odd(value: Column) -> Column:
    """True for values with a non-zero remainder on division by 2 (negatives too)."""
    return (value % F.lit(2)) != F.lit(0)


def parity(value: Column) -> Column:
    """Remainder on division by 2, carrying the sign of the value (0, 1 or -1)."""
    return value % F.lit(2)


def collect_by(df: DataFrame, key: Column, value_col: str, key_name: str = "key") -> DataFrame:
    """All values under each computed key, repeats kept, ascending."""
    return (df.groupBy(key.alias(key_name))
            .agg(F.sort_array(F.collect_list(F.col(value_col))).alias(f"{value_col}s")))


def with_positions(df: DataFrame, order: Column, position_col: str = "position",
                   one_based: bool = True, total_col: str | None = None, path: str | None = None) -> DataFrame:
    """Number rows consecutively in the global order ``order``, without a single-task window.

    Equal values are ordered by their input row id, so a value shared by a
    large share of the rows still spreads over many range partitions.  One
    pass range-partitions and sorts the rows, tags each with its
    partition and its index inside the partition, and writes them as a table
    in the shared folder, which fixes the layout and cuts the lineage.  The
    partition sizes (one row per partition, broadcast) give each partition's
    start, and a row's position is that start plus its index.  ``total_col``
    optionally adds the number of rows.

    The result reads the written table, which therefore has to stay while the
    result is in use.  Name its ``path`` to remove it afterwards; without one
    it lies in a fresh folder below the shared one.
    """
    spark = df.sparkSession
    with_tie = df.select("*", F.monotonically_increasing_id().alias("_tie"))
    tagged = with_tie.orderBy(order, F.col("_tie")).drop("_tie").select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    path = path or new_work_path(spark, "ordered")
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    first = 1 if one_based else 0
    positioned = stored.join(F.broadcast(offsets), "_part").withColumn(
        position_col,
        (F.col("_offset") + F.col("_mid") - F.col("_part").cast("bigint") * F.lit(_PARTITION_SHIFT)
         + F.lit(first)).cast("bigint"))
    helpers = ["_part", "_mid", "_offset"]
    if total_col:
        positioned = positioned.withColumnRenamed("_total", total_col)
    else:
        helpers.append("_total")
    return positioned.drop(*helpers)


def contiguous_slices(df: DataFrame, order: Column, n: int, slice_col: str = "slice") -> DataFrame:
    """Assign rows, in the order ``order``, to ``n`` contiguous slices.

    With ``L`` rows, slice ``i`` holds zero-based positions
    ``floor(i*L/n)`` to ``floor((i+1)*L/n) - 1``.
    """
    positioned = with_positions(df, order, "_pos", one_based=False, total_col="_total")
    slice_expr = F.expr(f"((_pos + 1) * {int(n)} + _total - 1) div _total - 1")
    return positioned.withColumn(slice_col, slice_expr.cast("int")).drop("_pos", "_total")
