"""Hand-written cases at the edges of the table jobs; all rows are made up."""

import os

from pyspark.sql import functions as F

from tidepool.functions.json_records import json_number_field, parse_json_line
from tidepool.operators import actions, cells
from tidepool.plans import values
from tidepool.sources.catalog import read_catalog_table, register_parquet_tables


def test_nineteen_digit_category_ids_count(spark):
    rows = [(-1, "9223372036854775807,9223372036854775808,7", None)]
    table = spark.createDataFrame(rows, "click_category_id long, order_category_ids string, pay_category_ids string")
    found = {row.category_id for row in actions.category_action_counts(table).collect() if row.category_id is not None}
    assert found == {9223372036854775807, 7}


def test_member_with_other_cells_only_has_a_row_of_nulls(spark):
    rows = [(b"ann", "info", "level", b"3", 2), (b"ann", "info", "level", b"2", 1), (b"bob", "info", "note", b"x", 1)]
    store = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, value binary, version long")
    found = {row.row_key: row.level for row in cells.snapshot(store, {"level": ("info", "level")}).collect()}
    assert found == {"ann": "3", "bob": None}


def test_slices_keep_the_order_of_the_list(spark, workdir):
    tables, output = os.path.join(workdir, "tables"), os.path.join(workdir, "slices")
    spark.range(200).selectExpr("(id * 37) % 200 AS id", "'n' AS name", "'f' AS sex").repartition(16).write.parquet(
        os.path.join(tables, "staff.parquet"))
    values.collection_slices_to_text(spark, tables, n=3, output_path=output)
    written = []
    for i in range(3):
        folder = os.path.join(output, f"slice={i}")
        files = [name for name in os.listdir(folder) if name.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(folder, files[0]), encoding="utf-8") as lines:
            written += [int(line) for line in lines]
    assert written == list(range(200))


def test_registering_another_folder_shows_its_rows(spark, workdir):
    for n, folder in ((3, "a"), (5, "b")):
        spark.range(n).write.parquet(os.path.join(workdir, folder, "t.parquet"))
        register_parquet_tables(spark, "moved_tables", os.path.join(workdir, folder), ["t"], os.path.join(workdir, "db"))
        assert read_catalog_table(spark, "t", "moved_tables").count() == n


def test_the_last_value_of_a_repeated_json_field_counts(spark):
    df = spark.createDataFrame([('{"age": 1, "age": 2}',), ('{"age": 1} {"age": 2}',)], "line string")
    parsed = parse_json_line(F.col("line"))
    assert [tuple(r) for r in df.select(parsed.isNotNull(), json_number_field(parsed, "age")).collect()] == [(True, 2.0), (False, None)]
