"""Operators over the raw action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp's UTC calendar date, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def late_filed(actions: DataFrame) -> DataFrame:
    """Rows per (action_date, event_date) where the filed day differs from the action's UTC day."""
    dated = actions.select("action_date", utc_date_text(F.col("action_time")).alias("event_date"))
    return (dated.where(F.col("action_date") != F.col("event_date"))
            .groupBy("action_date", "event_date").agg(F.count(F.lit(1)).alias("row_count")))


def session_page_lists(actions: DataFrame) -> DataFrame:
    """Per (session_id, user_id): its pages ordered by (action_time, page_id), repeats kept.

    Only the two ordering columns travel through the shuffle; the list of a
    session is built from sorted (time, page) pairs.
    """
    pairs = actions.select("session_id", "user_id", F.struct("action_time", "page_id").alias("visit"))
    grouped = pairs.groupBy("session_id", "user_id").agg(F.sort_array(F.collect_list("visit")).alias("visits"))
    return grouped.select("session_id", "user_id",
                          F.transform("visits", lambda v: v["page_id"]).alias("pages"),
                          F.size("visits").cast("bigint").alias("action_count"))


_INTEGER = r"^-?[0-9]+\z"
_EVENTS_TYPE = "array<struct<category_id:bigint,kind:string>>"


def _id_list(text_col: str, kind: str) -> Column:
    """(category_id, kind) events of a comma-joined id list; a null list gives none.

    Entries that are no integers or do not fit a bigint give null. Others do not
    reach the checked cast, whose failures are slow.
    """
    ids = F.split(F.col(text_col), ",", -1)
    events = F.transform(ids, lambda x: F.struct(
        F.when(x.rlike(_INTEGER), x.try_cast("bigint")).alias("category_id"), F.lit(kind).alias("kind")))
    return F.when(F.col(text_col).isNull(), F.array().cast(_EVENTS_TYPE)).otherwise(events)


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Per category id: clicks (click_category_id above -1), orders and payments (ids in the lists).

    One scan turns every row into its (category_id, kind) events; the counts
    are combined inside each task before the shuffle by category.
    """
    click = F.when(F.col("click_category_id") > F.lit(-1),
                   F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))))
    events = actions.select(F.explode(F.concat(
        F.coalesce(click, F.array().cast(_EVENTS_TYPE)),
        _id_list("order_category_ids", "order"), _id_list("pay_category_ids", "pay"))).alias("e"))
    return (events.where(F.col("e.category_id").isNotNull())
            .groupBy(F.col("e.category_id").alias("category_id"))
            .agg(F.count_if(F.col("e.kind") == "click").alias("click_count"),
                 F.count_if(F.col("e.kind") == "order").alias("order_count"),
                 F.count_if(F.col("e.kind") == "pay").alias("pay_count")))


LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def id_list(text: Column) -> Column:
    """The ids of a comma-joined list in their order; a part that is no id gives null."""
    return F.transform(F.split(text, ",", -1), lambda part: F.when(F.trim(part).rlike(r"^[0-9]+\z"), F.trim(part).try_cast("bigint")))


def typed_log(actions: DataFrame) -> DataFrame:
    """Each different row once, with its UTC ``day``, its lists as arrays and whether it is ``usable``.

    A row is usable if every part of its lists is an id. ``raw`` keeps the four lists as they came.
    """
    typed = actions.dropDuplicates().select(
        utc_date_text(F.col("action_time")).alias("day"), *(c for c in actions.columns if c not in LIST_COLUMNS),
        *(id_list(F.col(name)).alias(name) for name in LIST_COLUMNS), F.struct(*LIST_COLUMNS).alias("raw"))
    broken = [F.exists(name, lambda part: part.isNull()) for name in LIST_COLUMNS]
    return typed.withColumn("usable", ~F.greatest(*(F.coalesce(b, F.lit(False)) for b in broken)))
