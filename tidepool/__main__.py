"""Command line: run a job over a folder of tables, or the flagship report over a catalog database.

    python -m tidepool jobs
    python -m tidepool run top_words --tables /data/tables --show 20
    python -m tidepool run dedup_visit_actions --tables /data/tables --output /shared/out/dedup
    python -m tidepool report --database clicks --k 3 --style fixed

``run`` writes the result as Parquet to ``--output`` when given, else shows
its first ``--show`` rows.  Spark settings come from the usual
``spark-submit`` configuration; ``--master`` and ``--checkpoint-dir`` are
conveniences for local runs.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import actions, behaviour, clicks, members, people, topics, values, words
from tidepool.session import build_session

# Jobs that take (spark, tables_dir) and read the tables they need by name.
TABLE_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "valid_clicks_enriched": clicks.valid_clicks_enriched,
    "area_product_click_counts": clicks.area_product_click_counts,
    "area_product_city_counts": clicks.area_product_city_counts,
    "area_product_remarks": clicks.area_product_remarks,
    "area_product_remarks_raw": clicks.area_product_remarks_raw,
    "click_rank_by_area": clicks.click_rank_by_area,
    "top_three_products_by_area_daily": clicks.top_three_products_by_area_daily,
    "area_click_share_trend": clicks.area_click_share_trend,
    "late_click_impact": clicks.late_click_impact,
    "clicks_with_subtotals": clicks.clicks_with_subtotals,
    "distinct_users_rollup": clicks.distinct_users_rollup,
    "action_log_load": actions.action_log_load,
    "page_dwell_times": behaviour.page_dwell_times,
    "product_set_rules": behaviour.product_set_rules,
    "product_purchase_funnel": behaviour.product_purchase_funnel,
    "text_search_index": words.text_search_index,
    "member_history": members.member_history,
    "member_updates_before_after": members.member_updates_before_after,
    "topic_offset_gaps": topics.topic_offset_gaps,
    "page_conversion_rates": behaviour.page_conversion_rates,
    "search_click_through": behaviour.search_click_through,
    "products_ordered_together": behaviour.products_ordered_together,
    "user_retention_by_day": behaviour.user_retention_by_day,
    "copied_text_files": words.copied_text_files,
    "member_update_conflicts": members.member_update_conflicts,
    "product_click_ranking": clicks.product_click_ranking,
    "click_dimension_misses": clicks.click_dimension_misses,
    "sampled_click_estimate_by_area": clicks.sampled_click_estimate_by_area,
    "dedup_visit_actions": actions.dedup_visit_actions,
    "search_keyword_count": actions.search_keyword_count,
    "late_filed_actions": actions.late_filed_actions,
    "session_page_lists": actions.session_page_lists,
    "sample_with_replacement": actions.sample_with_replacement,
    "distinct_into_partitions": actions.distinct_into_partitions,
    "coalesce_rows": actions.coalesce_rows,
    "repartition_and_glom": actions.repartition_and_glom,
    "top_categories_by_actions": actions.top_categories_by_actions,
    "top_sessions_by_category": actions.top_sessions_by_category,
    "map_double_values": values.map_double_values,
    "filter_odd_values": values.filter_odd_values,
    "collect_ids_by_parity": values.collect_ids_by_parity,
    "sort_values_desc": values.sort_values_desc,
    "collection_slices_to_text": values.collection_slices_to_text,
    "staff_export_text": values.staff_export_text,
    "top_words": words.top_words,
    "parse_people_json": people.parse_people_json,
    "member_cells_write": members.member_cells_write,
    "member_row_keys": members.member_row_keys,
    "member_snapshot": members.member_snapshot,
    "member_cells_compact": members.member_cells_compact,
    "committed_positions": topics.committed_positions,
    "consumer_lag": topics.consumer_lag,
}


def _session(args: argparse.Namespace) -> SparkSession:
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    return build_session(args.master, "tidepool", conf)


def _emit(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        order = [c for c in ("rank", "position") if c in df.columns]
        (df.orderBy(*order) if order else df).show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared work folder (spark.checkpoint.dir)")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that run over a tables folder")
    run = commands.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=sorted(TABLE_JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", default=None, help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    report = commands.add_parser("report", help="top products per area over catalog tables")
    report.add_argument("--database", required=True)
    report.add_argument("--k", type=int, default=3)
    report.add_argument("--style", choices=["fixed", "raw"], default="fixed")
    report.add_argument("--strict", action="store_true", help="keep ranks below k instead of up to k")
    report.add_argument("--output", default=None)
    report.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(TABLE_JOBS)))
        return
    spark = _session(args)
    if args.command == "run":
        _emit(TABLE_JOBS[args.job](spark, args.tables), args)
    else:
        _emit(clicks.top_products_by_area(spark, args.database, args.k, args.style, args.strict), args)


if __name__ == "__main__":
    main()
