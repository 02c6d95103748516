"""Sources and sinks: round trips through text, JSON, Parquet, the catalog and JDBC."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidepool.plans import people
from tidepool.sources.catalog import read_catalog_table, register_parquet_tables
from tidepool.sources.files import read_format, read_text_lines, write_parquet, write_text_lines

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"


def test_text_round_trip_keeps_carriage_returns_and_fails_on_existing(spark, workdir):
    lines = ["a b", "", "\r", "  ", "last"]
    df = spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1)
    path = os.path.join(workdir, "out")
    write_text_lines(df, path)
    assert [r.value for r in read_text_lines(spark, path).collect()] == lines
    with pytest.raises(Exception):
        write_text_lines(df, path)


def test_json_lines_typing_rules(spark, workdir):
    os.makedirs(os.path.join(workdir, "people", "nested"))
    # Made-up people lines, some deliberately malformed.
    content = "\n".join([
        '{"username":"lisi","age":20}', '{"age":"35","username":"quoted"}', '{"username":"frac","age":34.5,"city":"x"}',
        "", '{"username":"missing"}', '{"username":"nul","age":null}', '{"username":"trunc","age":3',
        "[1, 2]", '{"username":7,"age":4294967296}', '{"username":"esc\\"aped\\\\","age":-3}',
    ]) + "\n"
    with open(os.path.join(workdir, "people", "nested", "part-0.json"), "w") as f:
        f.write(content)
    got = sorted((r.username or "", r.age, r.city) for r in people.read_people(spark, os.path.join(workdir, "people")).collect())
    assert got == sorted([("lisi", 20.0, None), ("quoted", None, None), ("frac", 34.5, "x"), ("missing", None, None),
                          ("nul", None, None), ("", 4294967296.0, None), ('esc"aped\\', -3.0, None)])
    older = {r.username for r in people.people_older_than(spark, os.path.join(workdir, "people"), 30).collect()}
    assert older == {"frac", None}
    avg = people.avg_age_sql(spark, os.path.join(workdir, "people")).first().avg_age
    typed = people.avg_age_typed(spark, os.path.join(workdir, "people")).first().avg_age
    assert avg == pytest.approx((20 + 34.5 + 4294967296 - 3) / 4) and typed == pytest.approx(avg)


def test_parquet_append_adds_rows_each_run(spark, workdir):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    path = os.path.join(workdir, "pq")
    write_parquet(df, path)
    write_parquet(df, path)
    assert read_format(spark, path).count() == 2


def test_catalog_read_restores_current_database(spark, workdir):
    spark.range(5).write.parquet(os.path.join(workdir, "t", "numbers.parquet"))
    register_parquet_tables(spark, "catalog_test", os.path.join(workdir, "t"), ["numbers"], os.path.join(workdir, "db"))
    before = spark.catalog.currentDatabase()
    assert read_catalog_table(spark, "numbers", "catalog_test", use_database=True).count() == 5
    assert read_catalog_table(spark, "catalog_test.numbers").count() == 5
    assert spark.catalog.currentDatabase() == before


def test_means_of_files_without_records_are_null(spark, workdir):
    folder = os.path.join(workdir, "empty_people")
    os.makedirs(folder)
    # Made-up lines that hold no JSON object.
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write("\n[1]\n{\"username\": \"x\", \"age\": \"40\"\n")
    assert [r.avg_age for r in people.avg_age_sql(spark, folder).collect()] == [None]
    assert [r.avg_age for r in people.avg_age_typed(spark, folder).collect()] == [None]


def test_schema_inference_reads_with_the_inferred_schema(spark, workdir):
    folder = os.path.join(workdir, "json")
    os.makedirs(folder)
    # Made-up people lines.
    with open(os.path.join(folder, "p.json"), "w") as f:
        f.write('{"username":"a","age":1}\n\n{"age":2.5,"city":"c"}\n')
    df = people.infer_people_schema(spark, folder)
    assert sorted(df.columns) == ["age", "city", "username"]
    assert sorted((r.username or "", r.age) for r in df.collect()) == [("", 2.5), ("a", 1.0)]


@pytest.mark.parametrize("line, is_record", [
    ('{"a":1}', True), ('  {"a":1} \t', True), ('{"a":1}�(', False), ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('[{"a":1}]', False), ('{"a":1', False),
    ('"text"', False), ("", False), ('{"a":{"b":[1,2]}}', True),
])
def test_only_whole_lines_that_are_one_object_are_records(spark, line, is_record):
    from tidepool.functions.json_records import is_json_object, parse_json_line

    # Made-up lines, some deliberately corrupted.
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(is_json_object(parse_json_line(F.col("v"))).alias("ok")).first().ok is is_record


def test_json_records_match_a_strict_parser_on_random_lines(spark):
    import json
    import random

    from tidepool.plans.people import people_records

    def reject_constant(text):
        raise ValueError(text)

    def expected(line):
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        age = value.get("age")
        age = float(age) if isinstance(age, (int, float)) and not isinstance(age, bool) else None
        name = value.get("username") if isinstance(value.get("username"), str) else None
        city = value.get("city") if isinstance(value.get("city"), str) else None
        return (name, age, city)

    rng = random.Random(9)
    # Made-up people lines, many deliberately corrupted.
    lines = []
    for _ in range(1500):
        fields = {"username": rng.choice(["li", "王五", 'q"uote', 7, None]),
                  "age": rng.choice([30, -3, 34.5, "35", None, 2 ** 40, True])}
        if rng.random() < 0.3:
            fields["city"] = rng.choice(["x", 3])
        items = list(fields.items())
        rng.shuffle(items)
        line = json.dumps(dict(items), ensure_ascii=False)
        kind = rng.randint(0, 7)
        if kind == 1:
            line = line[:rng.randint(0, len(line) - 1)]
        elif kind == 2:
            line = line + rng.choice(["x", "�(", " }", ",{}", "{}", "]"])
        elif kind == 3:
            line = rng.choice(["[", "x", "\"", "1"]) + line
        elif kind == 4:
            line = "[" + line + "]"
        elif kind == 5:
            line = rng.choice(["", "   ", "\t", "null", "\"s\"", "42"])
        elif kind == 6:
            line = "  " + line + " \t"
        lines.append(line)
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    got = {r.i: (r.username, r.age, r.city) for r in people_records(df, keep=("i",)).collect()}
    for i, line in enumerate(lines):
        assert got.get(i) == expected(line), line
