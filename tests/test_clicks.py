"""Click reports: golden cases, partition independence, plans and the expected-result SQL."""

import os

import pytest

from tests.oracle import assert_same_rows, data_dir
from tidepool.operators import clicks as ops
from tidepool.operators.ranking import top_k_within
from tidepool.plans import clicks
from tidepool.sources.catalog import register_parquet_tables

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tidepool", "plans")

# (product id, city id) x clicks of the golden action log.
GOLDEN_CLICKS = [((1, 1), 3), ((6, 1), 2), ((1, 2), 3), ((1, 3), 1), ((1, 4), 1), ((2, 1), 2), ((2, 2), 2),
                 ((3, 3), 2), ((3, 1), 1), ((4, 4), 3), ((5, 1), 1), ((1, 5), 31), ((1, 6), 1), ((-1, 1), 4),
                 ((99, 1), 1), ((1, 99), 1), ((None, 1), 1)]


def golden(spark, partitions=1):
    cities = spark.createDataFrame(
        [(1, "A", "north"), (2, "B", "north"), (3, "C", "north"), (4, "D", "north"), (5, "E", "south"), (6, "F", "south")],
        "city_id long, city_name string, area string")
    products = spark.createDataFrame(
        [(1, "p1"), (2, "p2"), (3, "p3"), (4, "p4"), (5, "p5"), (6, "p1"), (-1, "none")],
        "product_id long, product_name string")
    rows = [(p, c) for (p, c), n in GOLDEN_CLICKS for _ in range(n)]
    actions = spark.createDataFrame(rows, "click_product_id long, city_id long").repartition(partitions)
    return actions, cities, products


def report(spark, partitions, k=3, style="fixed", strict=False):
    actions, cities, products = golden(spark, partitions)
    remarks = ops.area_product_remarks(actions, cities, products, style)
    ranked = top_k_within(remarks, ["area"], "click_count", k, strict=strict)
    return {(r.area, r.product_name): (r.click_count, r.remark, r.rank) for r in ranked.collect()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_golden_top_three(spark, partitions):
    assert report(spark, partitions) == {
        ("north", "p1"): (10, "A 50.00%,B 30.00%，其他 20.00%", 1),
        ("north", "p2"): (4, "A 50.00%,B 50.00%", 2),
        ("north", "p3"): (3, "C 66.67%,A 33.33%", 3),
        ("north", "p4"): (3, "D 100.00%", 3),
        ("south", "p1"): (32, "E 96.88%,F 3.13%", 1),
    }


@pytest.mark.parametrize("partitions", [1, 5])
def test_golden_top_two_raw(spark, partitions):
    assert report(spark, partitions, k=3, style="raw", strict=True) == {
        ("north", "p1"): (10, "A50.0%, B30.0%, 其他 20.0%", 1),
        ("north", "p2"): (4, "A50.0%, B50.0%", 2),
        ("south", "p1"): (32, "E96.875%, F3.125%", 1),
    }


def test_sql_report_on_catalog_tables(spark, workdir):
    actions, cities, products = golden(spark)
    for name, df in (("user_visit_action", actions), ("city_info", cities), ("product_info", products)):
        df.write.parquet(os.path.join(workdir, "tables", f"{name}.parquet"))
    register_parquet_tables(spark, "golden_clicks", os.path.join(workdir, "tables"),
                            ["user_visit_action", "city_info", "product_info"], os.path.join(workdir, "db"))
    got = {(r.area, r.product_name): (r.click_count, r.remark, r.rank)
           for r in clicks.top_three_products_by_area(spark, "golden_clicks").collect()}
    assert got == report(spark, 3)


def test_null_city_name_and_null_area(spark):
    cities = spark.createDataFrame([(1, None, "x"), (2, "B", None), (3, "C", "x")], "city_id long, city_name string, area string")
    products = spark.createDataFrame([(0, "zero"), (1, None)], "product_id long, product_name string")
    actions = spark.createDataFrame([(0, 1), (0, 1), (0, 3), (1, 2), (0, None), (None, 1)],
                                    "click_product_id long, city_id long")
    got = {(r.area, r.product_name): (r.click_count, r.remark)
           for r in ops.area_product_remarks(actions, cities, products).collect()}
    assert got == {("x", "zero"): (3, "null 66.67%,C 33.33%"), (None, None): (1, "B 100.00%")}


def test_misses_count_null_and_unknown_ids(spark):
    actions, cities, products = golden(spark)
    got = {(r.kind, r.missing_id): r.click_count for r in ops.dimension_misses(actions, cities, products).collect()}
    assert got == {("city", 99): 1, ("product", 99): 1}


def test_flagship_plan_limits_per_area_and_runs_no_python(spark, workdir):
    actions, cities, products = golden(spark)
    for name, df in (("user_visit_action", actions), ("city_info", cities), ("product_info", products)):
        df.write.parquet(os.path.join(workdir, "t", f"{name}.parquet"))
    register_parquet_tables(spark, "plan_clicks", os.path.join(workdir, "t"),
                            ["user_visit_action", "city_info", "product_info"], os.path.join(workdir, "d"))
    plan = clicks.top_three_products_by_area(spark, "plan_clicks")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_valid_clicks_enriched_written_table(spark, workdir):
    path = os.path.join(workdir, "enriched")
    df = clicks.valid_clicks_enriched(spark, data_dir("sf0.01"), path)
    with open(os.path.join(SQL_DIR, "valid_clicks_enriched.sql"), encoding="utf-8") as f:
        assert_same_rows(df, f.read(), data_dir("sf0.01"))
    assert os.path.isdir(path)
