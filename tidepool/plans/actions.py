"""Jobs over the action log: cleaning, keyword counts, filing delays, sessions, sampling, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import actions as ops
from tidepool.operators import partitions
from tidepool.operators.ranking import top_k_by_histogram, top_k_within
from tidepool.operators.words import word_count
from tidepool.session import new_work_path
from tidepool.sources.tables import read_table

ACTIONS = "user_visit_action"


def dedup_visit_actions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the action log without exact repeated rows (all columns equal, nulls matching).

    Copies are combined inside each task before the shuffle, so a row that
    was delivered many times costs one shuffled row per task.
    """
    clean = read_table(spark, tables_dir, ACTIONS).dropDuplicates()
    path = output_path or new_work_path(spark, "dedup_visit_actions")
    clean.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def search_keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated word of the non-null search keywords."""
    keywords = read_table(spark, tables_dir, ACTIONS).where(F.col("search_keyword").isNotNull())
    return word_count(keywords, "search_keyword").select("word", "count")


def late_filed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed under a day other than the UTC day of their action, per (filed, actual) day."""
    return ops.late_filed(read_table(spark, tables_dir, ACTIONS))


def session_page_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and user, the visited pages in time order with repeats."""
    return ops.session_page_lists(read_table(spark, tables_dir, ACTIONS))


def sample_with_replacement(spark: SparkSession, tables_dir: str, fraction: float = 2.0,
                            seed: int = 1) -> DataFrame:
    """A seeded sample with replacement of the action log, about ``fraction`` times its size."""
    return partitions.sample_with_replacement(read_table(spark, tables_dir, ACTIONS), fraction, seed)


def distinct_into_partitions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each distinct user id once, in exactly ``n`` partitions."""
    return partitions.distinct_into(read_table(spark, tables_dir, ACTIONS), ["user_id"], n)


def coalesce_rows(spark: SparkSession, tables_dir: str, n: int = 4, shuffle: bool = False) -> DataFrame:
    """The action log in at most ``n`` partitions, every row kept."""
    return partitions.reduce_partitions(read_table(spark, tables_dir, ACTIONS), n, shuffle)


def repartition_and_glom(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Rows per partition after spreading the action log evenly over ``n`` partitions."""
    return partitions.partition_sizes(read_table(spark, tables_dir, ACTIONS), n)


def top_categories_by_actions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading categories by clicks, then orders, then payments, ties included.

    Clicks count rows whose click_category_id is above -1; orders and
    payments count every id in the comma-joined order and pay lists.  rank =
    1 + the number of categories with a larger (clicks, orders, payments).
    """
    counts = ops.category_action_counts(read_table(spark, tables_dir, ACTIONS))
    keyed = counts.withColumn("_key", F.struct("click_count", "order_count", "pay_count"))
    return top_k_by_histogram(keyed, "_key", k).select(
        "category_id", "click_count", "order_count", "pay_count", "rank")


def top_sessions_by_category(spark: SparkSession, tables_dir: str, categories: int = 10,
                             sessions: int = 10) -> DataFrame:
    """For each of the leading ``categories`` categories, its ``sessions`` most clicking sessions.

    Categories are ranked as in :func:`top_categories_by_actions`.  Within a
    category, sessions rank by their clicks on it (rows with that
    click_category_id), ties included.  Clicks are counted per (category,
    session) inside each task before the shuffle, only the leading
    categories are kept (a semi-join), and each category's top sessions are
    selected with a per-category window limit.
    """
    actions = read_table(spark, tables_dir, ACTIONS)
    leaders = top_categories_by_actions(spark, tables_dir, categories).select("category_id")
    clicks = (actions.where(F.col("click_category_id") > F.lit(-1))
              .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    kept = clicks.join(leaders, "category_id", "left_semi")
    return top_k_within(kept, ["category_id"], "click_count", sessions).select(
        "category_id", "session_id", "click_count", "rank")


LOG_SCHEMA = ("user_id bigint, session_id string, page_id bigint, action_time timestamp, search_keyword string, click_category_id bigint, "
              "click_product_id bigint, order_category_ids array<bigint>, order_product_ids array<bigint>, pay_category_ids array<bigint>, "
              "pay_product_ids array<bigint>, city_id bigint, day string")


def action_log_load(spark: SparkSession, tables_dir: str, output_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Load the raw action log into a clean, typed table partitioned by day of action.

    Rows with an unreadable id list go to the quarantine table as they came. Both tables are replaced
    by a repeated run.
    """
    output = output_path or new_work_path(spark, "action_log")
    quarantine = quarantine_path or new_work_path(spark, "action_log_quarantine")
    rows = ops.typed_log(read_table(spark, tables_dir, ACTIONS))
    columns = [field.split()[0] for field in LOG_SCHEMA.split(", ")]
    rows.where("usable").select(columns).write.mode("overwrite").partitionBy("day").parquet(output)
    kept = ["action_date", *columns[:-1]]
    rows.where("NOT usable").select(*(F.col(f"raw.{c}") if c in ops.LIST_COLUMNS else F.col(c) for c in kept)).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(LOG_SCHEMA).parquet(output).select("day", *columns[:-1])
