"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import materialize
from tidepool.session import ship_package


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of links to stars around the smallest node it connects."""
    for batch in batches:
        nodes, ends = np.unique(np.concatenate([batch.column(i).to_numpy() for i in (0, 1)]), return_inverse=True)
        a, b = ends[:len(ends) // 2], ends[len(ends) // 2:]
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            for side in (a, b):
                np.minimum.at(root, root[side], low)
            root = root[root]
            if np.array_equal(root, before):
                break
        leaf = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_pydict({"a": nodes[leaf], "b": nodes[root[leaf]]})


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node of ``links(a long, b long)``; root is the smallest node.

    Each round joins nodes to the smallest node among their neighbours, in both directions in
    turn. The number of rounds grows with the logarithm of the largest component; a node with
    very many links is a sum over partial minima, not one group in memory.
    """
    ship_package(links.sparkSession)
    pairs = materialize(links.mapInArrow(_forest, "a long, b long").distinct(), "links")

    def star(table: DataFrame, large: bool) -> DataFrame:
        """Links go from the larger node ``a`` to the smaller ``b``."""
        if large:
            table = table.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = table.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = table.join(least, "a")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(moved.select("a", "low"))
        return moved.where("a > b").distinct()

    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        pairs = materialize(star(star(pairs, True), False), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b"), F.col("b")).distinct())
