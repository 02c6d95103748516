"""Ranks and top-k selections.

``rank`` here is competition ranking: 1 + the number of rows of the same
partition with a strictly larger value, so ties share a rank and leave a gap.

Two strategies are used:

* :func:`top_k_within` ranks with a window function and filters
  ``rank <= k``; Spark plans it as ``WindowGroupLimit``, which keeps only each
  input partition's leading rows before the shuffle on the partition keys.
* :func:`rank_by_histogram` ranks every row without moving the rows into one
  task per partition key: it counts rows per (partition keys, value), ranks
  that histogram, whose size is bounded by the number of distinct values, and
  joins the rank back on (partition keys, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_within(df: DataFrame, partition_cols: Sequence[str], value_col: str, k: int,
                 rank_col: str = "rank", strict: bool = False) -> DataFrame:
    """Rows whose rank by descending ``value_col`` within ``partition_cols`` is at most ``k``.

    Ties are all kept.  ``strict`` keeps ``rank < k`` instead.
    """
    window = Window.partitionBy(*partition_cols).orderBy(F.col(value_col).desc())
    ranked = df.withColumn(rank_col, F.rank().over(window))
    keep = F.col(rank_col) < k if strict else F.col(rank_col) <= k
    return ranked.where(keep)


def rank_by_histogram(df: DataFrame, value_col: str, partition_cols: Sequence[str] = (),
                      rank_col: str = "rank") -> DataFrame:
    """Add the competition rank of every row by descending ``value_col``.

    Null partition keys form their own partition.  The rows stay where they
    are: only the (keys, value) histogram is ranked, then joined back.
    """
    keys = list(partition_cols)
    hist = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.partitionBy(*keys).orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        F.col(value_col).alias("_v"),
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    cond = [df[k].eqNullSafe(ranks[f"_k_{i}"]) for i, k in enumerate(keys)]
    cond.append(df[value_col].eqNullSafe(ranks["_v"]))
    return df.join(ranks, cond, "inner").drop(*[f"_k_{i}" for i in range(len(keys))], "_v")


def top_k_by_histogram(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of global rank at most ``k`` by descending ``value_col``, ties included.

    The qualifying values have ranks 1..k, so there are at most ``k`` of
    them: that short list is broadcast to filter the rows, with no global sort.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        F.col(value_col).alias("_v"),
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    return df.join(F.broadcast(ranks), df[value_col] == ranks["_v"], "inner").drop("_v")


def preview_rows(df: DataFrame, n: int = 20, order: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, after sorting by ``order`` when the preview must be repeatable.

    With an order, Spark plans a top-``n`` per task and merges only those.
    """
    ordered = df.orderBy(*order) if order else df
    return ordered.limit(int(n))
