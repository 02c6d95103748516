"""Click-stream operators: valid clicks, dimension joins and per-group counts.

The action log is the large table.  Clicks are first counted per
(click_product_id, city_id) -- a map-side partial aggregation, so a hot
product or city collapses to a handful of rows per task before any shuffle --
and only those pair counts meet the city and product dimensions.  A join
multiplies a pair count by the number of matching dimension rows, exactly as
joining every click would, so all counts equal those of the click-level join.

Join strategy is left to Spark: the city dimension has a fixed size and is
broadcast by the optimizer's size estimate; the product dimension grows with
volume and is broadcast only when its estimated size allows, else sort-merge
joined (adaptive execution re-plans at runtime and splits skewed keys).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.shares import city_label, share_remark
from tidepool.operators.actions import utc_date_text

# Columns of the action log, in table order.
ACTION_COLUMNS = [
    "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def is_valid_click(product_col: str = "click_product_id"):
    """A click names a product id above -1 (0 is a product; null is no click)."""
    return F.col(product_col) > F.lit(-1)


def valid_clicks(actions: DataFrame) -> DataFrame:
    """Actions that are clicks on a product."""
    return actions.where(is_valid_click())


def city_dimension(cities: DataFrame) -> DataFrame:
    return cities.select("city_id", "city_name", "area")


def product_dimension(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name")


def join_click_dimensions(clicks: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join clicks to every matching city and product row.

    Keeps the click's columns and adds ``area``, ``city_name`` and
    ``product_name`` unchanged.  Null or unmatched keys drop; repeated
    dimension rows multiply.
    """
    city = city_dimension(cities)
    product = product_dimension(products)
    joined = (clicks.join(city, "city_id", "inner")
              .join(product, clicks["click_product_id"] == product["product_id"], "inner"))
    return joined.select(*[clicks[c] for c in clicks.columns], city["area"], city["city_name"],
                         product["product_name"])


def click_pair_counts(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Valid clicks counted per (keys, click_product_id, city_id)."""
    return (valid_clicks(actions)
            .groupBy(*keys, "click_product_id", "city_id")
            .agg(F.count(F.lit(1)).alias("n")))


def city_click_counts(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Joined clicks per (keys, area, product_name, city label) as ``n``.

    A missing city name is counted under the label ``null``.
    """
    return city_counts_from_pairs(click_pair_counts(actions, keys), cities, products, keys)


def city_counts_from_pairs(pairs: DataFrame, cities: DataFrame, products: DataFrame,
                           keys: Sequence[str] = ()) -> DataFrame:
    """:func:`city_click_counts` from (keys, click_product_id, city_id, n) pair counts."""
    joined = join_click_dimensions(pairs, cities, products)
    return (joined.groupBy(*keys, "area", "product_name", city_label(F.col("city_name")).alias("label"))
            .agg(F.sum("n").alias("n")))


def area_product_city_state(city_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, area, product_name): the city counts as an array and their total.

    The array holds one entry per city of the area, so it is bounded by the
    city dimension whatever the number of clicks.
    """
    return (city_counts.groupBy(*keys, "area", "product_name")
            .agg(F.collect_list(F.struct(F.col("label"), F.col("n"))).alias("cities"),
                 F.sum("n").alias("click_count")))


def area_product_click_counts(actions: DataFrame, cities: DataFrame, products: DataFrame,
                              keys: Sequence[str] = ()) -> DataFrame:
    """Joined clicks per (keys, area, product_name) as ``click_count``."""
    pairs = click_pair_counts(actions, keys)
    joined = join_click_dimensions(pairs, cities, products)
    return joined.groupBy(*keys, "area", "product_name").agg(F.sum("n").alias("click_count"))


def area_product_remarks(actions: DataFrame, cities: DataFrame, products: DataFrame,
                         style: str = "fixed", keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, area, product_name): click count and city-share remark."""
    return remarks_from_pairs(click_pair_counts(actions, keys), cities, products, style, keys)


def remarks_from_pairs(pairs: DataFrame, cities: DataFrame, products: DataFrame,
                       style: str = "fixed", keys: Sequence[str] = ()) -> DataFrame:
    """:func:`area_product_remarks` from (keys, click_product_id, city_id, n) pair counts."""
    state = area_product_city_state(city_counts_from_pairs(pairs, cities, products, keys), keys)
    return state.select(*keys, "area", "product_name", "click_count",
                        share_remark("cities", "click_count", style).alias("remark"))


def area_click_shares(actions: DataFrame, cities: DataFrame, products: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, area, product_name): joined clicks, those of the whole (keys, area), and their ratio."""
    counts = area_product_click_counts(actions, cities, products, keys)
    within = [*keys, "area"]
    totals = counts.groupBy(*[F.col(k).alias(f"_{k}") for k in within]).agg(F.sum("click_count").alias("area_clicks"))
    matches = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in within]
    return counts.join(totals, matches).select(
        *within, "product_name", "click_count", "area_clicks", (F.col("click_count") / F.col("area_clicks")).alias("share"))


def action_day() -> Column:
    """The UTC day of an action that was filed on the next day; for all others the day of filing."""
    happened = utc_date_text(F.col("action_time"))
    late = F.col("action_date") == F.date_add(happened.cast("date"), 1).cast("string")
    return F.when(late, happened).otherwise(F.col("action_date"))


def dimension_misses(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Valid clicks whose city or product has no dimension row, per (kind, missing_id).

    The anti-joins run on the pair counts, so the dimension lookups see one
    row per (product, city) pair rather than one per click.  A null city id
    never matches and is reported with a null ``missing_id``.
    """
    pairs = click_pair_counts(actions)
    city_ids = cities.select("city_id")
    product_ids = products.select(F.col("product_id").alias("click_product_id"))
    city_miss = (pairs.join(city_ids, "city_id", "left_anti")
                 .groupBy(F.col("city_id").alias("missing_id"))
                 .agg(F.sum("n").alias("click_count"))
                 .select(F.lit("city").alias("kind"), "missing_id", "click_count"))
    product_miss = (pairs.join(product_ids, "click_product_id", "left_anti")
                    .groupBy(F.col("click_product_id").alias("missing_id"))
                    .agg(F.sum("n").alias("click_count"))
                    .select(F.lit("product").alias("kind"), "missing_id", "click_count"))
    return city_miss.unionByName(product_miss)


def product_click_counts(actions: DataFrame) -> DataFrame:
    """Valid clicks per click_product_id, with no dimension join."""
    return valid_clicks(actions).groupBy("click_product_id").agg(F.count(F.lit(1)).alias("click_count"))


def click_subtotals(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Joined clicks for every choice of columns from (day, area, category), the grand total included.

    Clicks are counted per full key first, so only these counts are multiplied by the choices.
    ``all_*`` says that a column is left out of a row's group; a null beside false is an unknown value.
    """
    pairs = click_pair_counts(actions, ["action_date", "click_category_id"])
    counts = (join_click_dimensions(pairs, cities, products)
              .groupBy(F.col("action_date").alias("day"), "area", F.col("click_category_id").alias("category")).agg(F.sum("n").alias("n")))
    left_out = [F.grouping(name).cast("boolean").alias(f"all_{plural}") for name, plural in (("day", "days"), ("area", "areas"), ("category", "categories"))]
    totals = counts.cube("day", "area", "category").agg(*left_out, F.sum("n").alias("click_count"))
    return totals.where(F.col("click_count").isNotNull())


def user_summaries(actions: DataFrame, cities: DataFrame, products: DataFrame, precision: int = 12) -> DataFrame:
    """Per (area, product_name, day): a mergeable summary (HyperLogLog) of the users who click it.

    With ``precision`` 12, estimates are off by 1.6 % in the standard case and a summary takes 4 KB at most.
    """
    pairs = valid_clicks(actions).groupBy("action_date", "click_product_id", "city_id").agg(F.hll_sketch_agg("user_id", precision).alias("users"))
    return (join_click_dimensions(pairs, cities, products).groupBy("area", "product_name", F.col("action_date").alias("day"))
            .agg(F.hll_union_agg("users").alias("users")))


def distinct_users(summaries: DataFrame) -> DataFrame:
    """Estimated users per day, product, area and in all, from :func:`user_summaries`.

    Each level merges the summaries of the one below, so a user counts once however many days they come.
    """
    merged, levels = summaries, [("day", ["area", "product_name", "day"]), ("product", ["area", "product_name"]), ("area", ["area"]), ("all", [])]
    found = []
    for level, keys in levels:
        if level != "day":
            # Grouping by the level's name keeps an empty table empty at the last level, too.
            merged = merged.groupBy(F.lit(level).alias("level"), *keys).agg(F.hll_union_agg("users").alias("users"))
        found.append(merged.select(F.lit(level).alias("level"), *(F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in levels[0][1]),
                                   F.hll_sketch_estimate("users").cast("double").alias("users")))
    return reduce(DataFrame.unionAll, found)
