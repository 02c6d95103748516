"""Sampling and partition layout operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_with_replacement(df: DataFrame, fraction: float = 2.0, seed: int = 1) -> DataFrame:
    """Each row appears a Poisson(``fraction``) number of times; repeatable for a seed and layout."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def distinct_into(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    """Distinct values of ``cols`` delivered in exactly ``n`` partitions.

    Duplicates are first combined inside each task (partial aggregation), so
    only distinct values reach the final hash repartition into ``n``
    partitions; a user-given partition count is kept by adaptive execution.
    """
    return df.select(*cols).distinct().repartition(int(n), *cols)


def reduce_partitions(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """At most ``n`` partitions: merged whole partitions, or ``n`` even ones with a shuffle."""
    return df.repartition(int(n)) if shuffle else df.coalesce(int(n))


def partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions and count each partition, empty ones included."""
    spread = df.repartition(int(n)).select(F.spark_partition_id().alias("partition_id"))
    counts = spread.groupBy("partition_id").agg(F.count(F.lit(1)).alias("row_count"))
    ids = df.sparkSession.range(int(n)).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(counts, "partition_id", "left")
            .select("partition_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
