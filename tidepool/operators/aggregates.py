"""User-defined mergeable aggregates run as Spark jobs.

A :class:`MergeableAggregate` names four steps over a declared buffer:
``initialize`` a buffer, ``update`` it with a batch of input rows, ``merge``
two buffers and ``finish`` a buffer into the result.  :func:`aggregate`
runs them the way Spark runs its own aggregates: every task folds its Arrow
batches into one buffer per key (``mapInPandas``), handing them on in portions
when there are many keys; only those partial buffers are shuffled by key, and
each key's partials are merged and finished (``applyInPandas``).  Neither a key's
rows nor the whole input ever meet in one task.

:func:`register_merge_function` makes the merge and finish steps callable by
name from SQL, as a grouped-aggregate function over buffer columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegralType, LongType, StringType, StructField, StructType

from tidepool.session import ship_package


@dataclass(frozen=True)
class MergeableAggregate:
    """Steps of an aggregate over a buffer of named fields.

    ``update(buffer, batch)`` receives a pandas DataFrame of input rows of one
    key; buffers are tuples matching ``buffer_schema``.
    """

    buffer_schema: StructType
    result_type: str
    initialize: Callable[[], tuple]
    update: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], Any]


# Buffers that a task holds before it hands them on; a key may have several.
HELD_BUFFERS = 10_000


def _partials(agg: MergeableAggregate, keys: Sequence[str]):
    names = list(keys) + agg.buffer_schema.fieldNames()

    def table(buffers: dict[tuple, tuple]) -> pd.DataFrame:
        return pd.DataFrame([list(k) + list(b) for k, b in buffers.items()], columns=names)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffers: dict[tuple, tuple] = {}
        for batch in batches:
            if batch.empty:
                continue
            if keys:
                for key, rows in batch.groupby([_key_column(k) for k in keys], dropna=False, sort=False):
                    key = tuple(None if pd.isna(part) else part for part in key)
                    buffers[key] = agg.update(buffers.get(key, agg.initialize()), rows)
                    if len(buffers) >= HELD_BUFFERS:
                        yield table(buffers)
                        buffers = {}
            else:
                buffers[()] = agg.update(buffers.get((), agg.initialize()), batch)
        yield table(buffers)
    return fold


def _key_column(key: str) -> str:
    return f"_key_{key}"


def _merge_group(agg: MergeableAggregate, keys: Sequence[str], result_name: str):
    fields = agg.buffer_schema.fieldNames()

    def merge(partials: pd.DataFrame) -> pd.DataFrame:
        buffer = agg.initialize()
        for row in partials[fields].itertuples(index=False, name=None):
            buffer = agg.merge(buffer, row)
        out = {k: [partials[k].iloc[0]] for k in keys}
        out[result_name] = [agg.finish(buffer)]
        return pd.DataFrame(out)
    return merge


def partial_buffers(df: DataFrame, agg: MergeableAggregate, keys: Sequence[str] = (),
                    with_initial: bool = False) -> DataFrame:
    """One buffer per key and input partition, folded inside each task.

    ``with_initial`` (no keys only) adds one ``initialize()`` buffer, so a
    global merge sees at least one row and an empty input still finishes.
    """
    ship_package(df.sparkSession)
    # pandas turns integers beside a null into doubles, so these keys travel as text.
    types = {k: StringType() if isinstance(df.schema[k].dataType, IntegralType) else df.schema[k].dataType for k in keys}
    keyed = df.withColumns({_key_column(k): F.col(k).cast(kind) for k, kind in types.items()}) if keys else df
    schema = StructType([StructField(k, kind) for k, kind in types.items()] + list(agg.buffer_schema.fields))
    partials = keyed.mapInPandas(_partials(agg, keys), schema)
    if keys:
        partials = partials.withColumns({k: F.col(k).cast(df.schema[k].dataType) for k in keys})
    if with_initial and not keys:
        initial = df.sparkSession.createDataFrame([tuple(agg.initialize())], agg.buffer_schema)
        partials = partials.unionByName(initial)
    return partials


def aggregate(df: DataFrame, agg: MergeableAggregate, keys: Sequence[str] = (),
              result_name: str = "result") -> DataFrame:
    """Run ``agg`` per key (or over all rows): partial buffers, shuffle by key, merge and finish.

    With no keys every partial buffer goes to one final group, which holds
    one small row per input partition.  A key present in no row gives no
    output row; with no keys, an empty input gives one row of
    ``finish(initialize())``.
    """
    partials = partial_buffers(df, agg, keys, with_initial=True)
    schema = StructType([df.schema[k] for k in keys]).add(result_name, agg.result_type)
    if keys:
        return partials.groupBy(*keys).applyInPandas(_merge_group(agg, keys, result_name), schema)
    everything = partials.withColumn("_all", F.lit(0))
    return everything.groupBy("_all").applyInPandas(_merge_group(agg, [], result_name), schema)


def register_merge_function(spark: SparkSession, name: str, agg: MergeableAggregate) -> None:
    """Register ``name(buffer)``: a SQL aggregate that merges buffer structs and finishes.

    SQL passes the buffer as a struct with the fields in buffer order,
    ``name(named_struct('total', t, 'n', n))``.
    Called over partial buffers (one row per key and partition), it sees few
    rows per group however large the input was.
    """
    ship_package(spark)

    def merge_and_finish(buffers: pd.DataFrame) -> float:
        buffer = agg.initialize()
        if isinstance(buffers, pd.DataFrame):
            rows = buffers.itertuples(index=False, name=None)
        else:
            rows = (tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in buffers)
        for row in rows:
            buffer = agg.merge(buffer, row)
        return agg.finish(buffer)

    spark.udf.register(name, pandas_udf(merge_and_finish, agg.result_type))


def _mean_update(buffer: tuple, rows: pd.DataFrame) -> tuple:
    values = pd.to_numeric(rows.iloc[:, 0], errors="coerce").dropna()
    return (buffer[0] + float(values.sum()), buffer[1] + int(values.count()))


def mean_aggregate() -> MergeableAggregate:
    """Mean of the first input column from a (sum, count) buffer; nulls skipped, null on no values."""
    return MergeableAggregate(
        buffer_schema=StructType([StructField("total", DoubleType()), StructField("n", LongType())]),
        result_type="double",
        initialize=lambda: (0.0, 0),
        update=_mean_update,
        merge=lambda a, b: (a[0] + (0.0 if pd.isna(b[0]) else float(b[0])), a[1] + (0 if pd.isna(b[1]) else int(b[1]))),
        finish=lambda b: (b[0] / b[1]) if b[1] else None,
    )
