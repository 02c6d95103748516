"""Jobs over JSON-lines files of people: parsing, filtering, means and conversion to Parquet.

A line is a record only when it is one JSON object.  ``username`` and
``city`` are taken when they are JSON strings, ``age`` when it is a JSON
number (integer or fractional, as a double); any other value is null.
Blank and malformed lines give no record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidepool.functions.json_records import is_json_object, json_number_field, json_string_field, parse_json_line
from tidepool.operators.aggregates import aggregate, mean_aggregate, partial_buffers, register_merge_function
from tidepool.operators.records import conform
from tidepool.session import new_work_path
from tidepool.sources.files import read_json_lines, read_text_lines, write_parquet
from tidepool.sources.tables import read_table

# The record type people bind to, by field name.
PERSON_TYPE = StructType([StructField("username", StringType()), StructField("age", DoubleType())])


def _person_fields(parsed: Column) -> list[Column]:
    return [json_string_field(parsed, "username").alias("username"),
            json_number_field(parsed, "age").alias("age"),
            json_string_field(parsed, "city").alias("city")]


def people_records(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records (username, age, city) of the JSON-object lines, with the ``keep`` columns."""
    parsed = lines.select(*keep, parse_json_line(F.col(line_col)).alias("_json"))
    return parsed.where(is_json_object(F.col("_json"))).select(*keep, *_person_fields(F.col("_json")))


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Records of every JSON-lines file below ``path``."""
    return people_records(read_text_lines(spark, path))


def people_older_than(spark: SparkSession, path: str, bound: float = 30, view: str | None = None) -> DataFrame:
    """People older than ``bound``, selected in SQL through a named temporary view."""
    name = view or f"people_{uuid.uuid4().hex[:10]}"
    read_people(spark, path).createOrReplaceTempView(name)
    return spark.sql(f"SELECT username, age FROM `{name}` WHERE age > :bound", args={"bound": float(bound)})


def avg_age_sql(spark: SparkSession, path: str, function_name: str = "avg_age") -> DataFrame:
    """Mean age, computed in SQL by a custom aggregate registered as ``function_name``.

    Each task first folds its rows into a (total, n) buffer; the registered
    aggregate then merges those buffers and finishes the mean.
    """
    agg = mean_aggregate()
    register_merge_function(spark, function_name, agg)
    buffers = partial_buffers(read_people(spark, path).select("age"), agg, with_initial=True)
    name = f"age_buffers_{uuid.uuid4().hex[:10]}"
    buffers.createOrReplaceTempView(name)
    return spark.sql(f"SELECT {function_name}(named_struct('total', total, 'n', n)) AS avg_age FROM `{name}`")


def avg_age_typed(spark: SparkSession, path: str) -> DataFrame:
    """Mean age over (username, age) records with a user-defined mergeable aggregate."""
    people = conform(read_people(spark, path), PERSON_TYPE)
    return aggregate(people.select("age"), mean_aggregate(), result_name="avg_age")


def json_to_parquet_append(spark: SparkSession, path: str, target: str | None = None, runs: int = 2) -> DataFrame:
    """Append the people records (age, city, username) to a Parquet folder ``runs`` times."""
    out = target or new_work_path(spark, "people_parquet")
    records = read_people(spark, path).select("age", "city", "username")
    for _ in range(int(runs)):
        write_parquet(records, out, mode="append")
    return spark.read.parquet(out)


def infer_people_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Infer a schema from the JSON-lines files, then read them with it.

    Inference is one extra pass over the files; a ``sampling_ratio`` below 1
    infers from that fraction of the lines instead.
    """
    schema = read_json_lines(spark, path, sampling_ratio=sampling_ratio).schema
    return read_json_lines(spark, path, schema)


def parse_people_json(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of the people lines; lines that are neither blank nor an object go to quarantine.

    The quarantine table (file_name, line_no, value) is written to
    ``quarantine`` (by default a new folder below the shared folder).
    """
    lines = read_table(spark, tables_dir, "people_json")
    parsed = lines.select("file_name", "line_no", "value", parse_json_line(F.col("value")).alias("_json"))
    rejected = parsed.where(~is_json_object(F.col("_json")) & ~F.col("value").rlike(r"^\s*$"))
    rejected.select("file_name", "line_no", "value").write.mode("errorifexists").parquet(
        quarantine or new_work_path(spark, "people_quarantine"))
    return parsed.where(is_json_object(F.col("_json"))).select(
        "file_name", "line_no", *_person_fields(F.col("_json")))
