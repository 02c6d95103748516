"""The command line runs a job over a tables folder and writes its result."""

import os
from collections import Counter

from tests.oracle import data_dir
from tidepool.__main__ import TABLE_JOBS, main


def test_run_writes_the_job_result(spark, workdir):
    out = os.path.join(workdir, "top_words")
    main(["run", "top_words", "--tables", data_dir("sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["word", "count", "rank"]
    assert written.count() == TABLE_JOBS["top_words"](spark, data_dir("sf0.001")).count()


def test_jobs_lists_every_table_job(capsys):
    main(["jobs"])
    assert capsys.readouterr().out.split() == sorted(TABLE_JOBS)


def test_report_over_catalog_tables(spark, workdir):
    from tidepool.sources.catalog import register_parquet_tables

    register_parquet_tables(spark, "cli_clicks", data_dir("sf0.01"), ["user_visit_action", "city_info", "product_info"],
                            os.path.join(workdir, "db"))
    out = os.path.join(workdir, "report")
    main(["report", "--database", "cli_clicks", "--k", "3", "--style", "raw", "--strict", "--output", out])
    from tidepool.plans.clicks import top_two_products_by_area_raw

    written = spark.read.parquet(out).collect()
    assert Counter(map(tuple, written)) == Counter(map(tuple, top_two_products_by_area_raw(spark, "cli_clicks").collect()))
    assert written and all(r["rank"] < 3 for r in written)
