"""What users do one after the other: page steps, searches and clicks, orders and returns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.actions import utc_date_text
from tidepool.operators.clicks import is_valid_click
from tidepool.session import new_work_path

SESSION = ["session_id", "user_id"]


def page_conversion(actions: DataFrame) -> DataFrame:
    """Per (from_page, to_page): steps between consecutive views of a session, and their share of all views of ``from_page``.

    Views are ordered by (action_time, page_id). A session is sorted by one task, which spills
    to disk but does not hold the session in memory.
    """
    visits = Window.partitionBy(*SESSION).orderBy("action_time", "page_id")
    views = actions.select(F.col("page_id").alias("from_page"), F.lead("page_id").over(visits).alias("to_page"))
    # The last view of a session has no next page; it counts among the views only.
    steps = views.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("steps"))
    return (steps.withColumn("from_views", F.sum("steps").over(Window.partitionBy("from_page")))
            .where(F.col("to_page").isNotNull())
            .withColumn("conversion_rate", F.col("steps") / F.col("from_views")))


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per search keyword: its searches, and those with a product click before the session's next search.

    Both the click and the next search must be later than the search itself.
    """
    events = actions.where(F.col("search_keyword").isNotNull() | is_valid_click()).select(
        *SESSION, "search_keyword", F.unix_micros("action_time").alias("at"),
        F.coalesce(is_valid_click(), F.lit(False)).alias("click"))
    # Latest first, so that the events after a search are the ones already seen.
    later = Window.partitionBy(*SESSION).orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    seen = events.withColumns({
        "next_click": F.min(F.when(F.col("click"), F.col("at"))).over(later),
        "next_search": F.min(F.when(F.col("search_keyword").isNotNull(), F.col("at"))).over(later)})
    followed = F.col("next_click").isNotNull() & (F.col("next_search").isNull() | (F.col("next_click") < F.col("next_search")))
    counts = seen.where(F.col("search_keyword").isNotNull()).groupBy("search_keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(followed).alias("followed_up"))
    return counts.withColumn("click_rate", F.col("followed_up") / F.col("searches"))


def listed_ids(text: Column) -> Column:
    """The different ids of a comma-joined list in ascending order; parts that are no bigint are left out."""
    parts = F.filter(F.transform(F.split(text, ",", -1), lambda part: F.trim(part)), lambda part: part.rlike(r"^[0-9]+\z"))
    return F.array_sort(F.array_distinct(F.filter(F.transform(parts, lambda part: part.try_cast("bigint")),
                                                  lambda number: number.isNotNull())))


def ordered_together(actions: DataFrame) -> DataFrame:
    """Per pair of products that share an order: the orders with both, and those with each.

    An order is one row's list, so its pairs are formed inside the row and counted in each
    task before anything moves.
    """
    orders = actions.where(F.col("order_product_ids").isNotNull()).select(listed_ids(F.col("order_product_ids")).alias("ids"))
    first = orders.select("ids", F.posexplode("ids").alias("place", "product_a"))
    pairs = (first.select("product_a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    single = orders.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("orders"))
    return (pairs.join(single.select(F.col("id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))


def retention_by_day(actions: DataFrame) -> DataFrame:
    """Per first day of users and days since then: how many of these users are active again.

    Days are UTC dates of ``action_time``. A user's set of days is bounded by the days of the log.
    """
    days = actions.select("user_id", utc_date_text(F.col("action_time")).cast("date").alias("day"))
    users = days.groupBy("user_id").agg(F.collect_set("day").alias("days")).withColumn("first", F.array_min("days"))
    active = (users.select("first", F.explode("days").alias("day"))
              .groupBy("first", F.date_diff("day", "first").alias("days_later")).agg(F.count(F.lit(1)).alias("active_users")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_users", cohort).select(
        F.col("first").cast("string").alias("first_day"), "days_later", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def page_dwell(actions: DataFrame, shares: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 2000) -> DataFrame:
    """Per page: how many views have a next view in their session, and quantiles of the seconds until then.

    The quantiles come from summaries that each task builds and the shuffle merges, so no task holds a
    page's views. Their rank is off by at most ``1 / accuracy`` of the views.
    """
    visits = Window.partitionBy(*SESSION).orderBy("action_time", "page_id")
    at = F.unix_micros("action_time")
    timed = actions.select("page_id", ((F.lead(at).over(visits) - at) / 1_000_000).alias("seconds")).where(F.col("seconds").isNotNull())
    found = timed.groupBy("page_id").agg(F.count(F.lit(1)).alias("timed_views"),
                                         F.percentile_approx("seconds", F.array(*map(F.lit, shares)), accuracy).alias("found"))
    return found.select("page_id", "timed_views", *(F.get("found", F.lit(i)).alias(f"p{round(100 * share)}") for i, share in enumerate(shares)))


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder, so that later steps do not work them out again."""
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def frequent_sets(lists: DataFrame, least: int) -> DataFrame:
    """``items, orders`` of every set that stands in ``least`` or more of the ascending lists ``items``.

    Sets grow by one item a step. A row is a set and what follows it in a list, with the number of such
    lists; only rows of frequent sets grow on. Steps are sums and joins that spill to disk, so memory is
    bounded however many sets there are.
    """
    rows = lists.groupBy(F.col("items").alias("rest")).agg(F.count(F.lit(1)).alias("n")).withColumn("items", F.array().cast("array<bigint>"))
    found = []
    while True:
        longer = rows.select("items", "rest", "n", F.posexplode("rest").alias("at", "item")).select(
            F.concat("items", F.array("item")).alias("items"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n")
        longer = _saved(longer.groupBy("items", "rest").agg(F.sum("n").alias("n")), "grown-sets")
        found.append(_saved(longer.groupBy("items").agg(F.sum("n").alias("orders")).where(F.col("orders") >= least), "frequent-sets"))
        if found[-1].isEmpty():
            return reduce(DataFrame.unionAll, found)
        rows = longer.where(F.size("rest") > 0).join(found[-1].select("items"), "items", "left_semi")


def product_sets(actions: DataFrame, min_orders: int = 5) -> DataFrame:
    """Rules of the product sets that stand in ``min_orders`` orders or more: what else an order holds.

    Each product of a set of three or more is once the one to recommend (``then_product``), the others
    being in the order already (``if_products``).
    """
    lists = actions.where(F.col("order_product_ids").isNotNull()).select(listed_ids(F.col("order_product_ids")).alias("items"))
    orders = lists.count()
    sets = frequent_sets(lists, min_orders)
    joined = lambda items: F.array_join(items.cast("array<string>"), ",")
    known = sets.select(joined(F.col("items")), "orders")
    rules = (sets.where(F.size("items") > 2).select("items", "orders", F.explode("items").alias("then_product"))
             .withColumn("if_products", joined(F.array_remove("items", F.col("then_product")))))
    # Every part of a frequent set is itself frequent, so both joins find their counts.
    confidence = F.col("orders") / F.col("if_orders")
    return (rules.withColumn("then_text", F.col("then_product").cast("string"))
            .join(known.toDF("if_products", "if_orders"), "if_products").join(known.toDF("then_text", "then_orders"), "then_text")
            .select("if_products", "then_product", F.col("orders").alias("orders_together"), confidence.alias("confidence"),
                    (confidence / (F.col("then_orders") / F.lit(orders))).alias("lift")))


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked product: users who click it, of these who order it later, and of these who pay for it later still.

    Each step keeps the first time of a user and product, so the joins carry one row per pair and
    meet on the same key.
    """
    pair = ["product_id", "user_id"]
    clicks = actions.where(is_valid_click()).groupBy(F.col("click_product_id").alias("product_id"), "user_id").agg(F.min("action_time").alias("clicked"))
    listed = lambda name: (actions.where(F.col(name).isNotNull()).select("user_id", "action_time", F.explode(listed_ids(F.col(name))).alias("product_id"))
                           .distinct())
    ordered = (clicks.join(listed("order_product_ids"), pair).where("action_time > clicked")
               .groupBy(*pair).agg(F.min("action_time").alias("ordered")))
    paid = ordered.join(listed("pay_product_ids"), pair).where("action_time > ordered").select(*pair).distinct()
    count = lambda users, name: users.groupBy("product_id").agg(F.count(F.lit(1)).alias(name))
    funnel = (count(clicks, "clicked_users").join(count(ordered, "ordered_users"), "product_id", "left").join(count(paid, "paid_users"), "product_id", "left")
              .na.fill(0, ["ordered_users", "paid_users"]))
    return funnel.withColumns({"order_rate": F.col("ordered_users") / F.col("clicked_users"),
                               "pay_rate": F.try_divide("paid_users", "ordered_users")})
