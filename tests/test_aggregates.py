"""User-defined mergeable aggregates: same result on one partition or many."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators.aggregates import aggregate, mean_aggregate, partial_buffers, register_merge_function


@pytest.mark.parametrize("partitions", [1, 4])
def test_mean_skips_nulls(spark, partitions):
    df = spark.createDataFrame([(20.0,), (None,), (40.0,)], "age double").repartition(partitions)
    assert aggregate(df, mean_aggregate(), result_name="avg").first().avg == 30.0


def test_mean_of_no_rows_is_null(spark):
    df = spark.createDataFrame([], "age double")
    rows = aggregate(df, mean_aggregate(), result_name="avg").collect()
    assert len(rows) == 1 and rows[0].avg is None


@pytest.mark.parametrize("partitions", [1, 6])
def test_keyed_mean(spark, partitions):
    rows = [(k, float(v)) for k in ("a", "b") for v in range(10)] + [(None, 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    got = {r.k: r.result for r in aggregate(df.select("v", "k"), mean_aggregate(), ["k"]).collect()}
    assert got == {"a": 4.5, "b": 4.5, None: 5.0, "c": None}


def test_merge_function_callable_from_sql(spark):
    agg = mean_aggregate()
    register_merge_function(spark, "mean_of_buffers", agg)
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "age double").repartition(5)
    partial_buffers(df, agg).createOrReplaceTempView("age_buffers_test")
    got = spark.sql("SELECT mean_of_buffers(named_struct('total', total, 'n', n)) AS m FROM age_buffers_test").first().m
    assert got == pytest.approx(50.5)
    assert df.agg(F.avg("age")).first()[0] == pytest.approx(got)


def test_large_integer_keys_stay_exact_beside_a_null(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(1.0, big), (3.0, big), (5.0, None), (7.0, big - 1)], "v double, k long").coalesce(1)
    assert {r.k: r.result for r in aggregate(df, mean_aggregate(), ["k"]).collect()} == {big: 2.0, None: 5.0, big - 1: 7.0}


def test_many_keys_are_handed_on_in_portions(spark):
    df = spark.range(25_000, numPartitions=1).selectExpr("CAST(id AS double) AS v", "id AS k")
    buffers = partial_buffers(df, mean_aggregate(), ["k"])
    assert buffers.where("total = k AND n = 1").count() == 25_000
