"""Jobs on the order of user actions: page steps, searches, orders and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import behaviour as ops
from tidepool.sources.tables import read_table

ACTIONS = "user_visit_action"


def page_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page, the share of its views that lead to each other page; rows delivered again count once."""
    return ops.page_conversion(read_table(spark, tables_dir, ACTIONS).dropDuplicates())


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search keyword, how many searches lead to a product click before the next search."""
    return ops.search_click_through(read_table(spark, tables_dir, ACTIONS))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of products stands in the same order, as a base for recommendations."""
    return ops.ordered_together(read_table(spark, tables_dir, ACTIONS))


def user_retention_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the users first seen on each day, how many come back on each later day."""
    return ops.retention_by_day(read_table(spark, tables_dir, ACTIONS))


def page_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users stay on each page before their next view; rows delivered again count once."""
    return ops.page_dwell(read_table(spark, tables_dir, ACTIONS).dropDuplicates())


def product_set_rules(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    """Which product customers also order when an order holds two or more certain products."""
    return ops.product_sets(read_table(spark, tables_dir, ACTIONS), min_orders)


def product_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every clicked product, how many users click, then order, then pay for it."""
    return ops.purchase_funnel(read_table(spark, tables_dir, ACTIONS))
