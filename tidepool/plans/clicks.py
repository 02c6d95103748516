"""Click-stream reports over the action log and its city and product dimensions.

Every report counts *valid clicks* (``click_product_id > -1``) joined to each
matching city and product row, grouped by exact (area, product_name): product
namesakes merge, case and blanks matter, and a null name is a group of its own.

The flagship report, :func:`top_products_by_area`, is a SQL query over
catalog tables that calls the remark by name; the other reports use the
DataFrame operators in :mod:`tidepool.operators.clicks`.  Both shapes plan the
same way: clicks are counted per (product, city) before the dimension joins,
so the joins and later shuffles carry pair counts, not clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.shares import (NULL_CITY_LABEL, RAW_REMARK_FUNCTION, REMARK_FUNCTION,
                                       register_remark_functions, share_remark)
from tidepool.operators import clicks as ops
from tidepool.operators.ranking import preview_rows, rank_by_histogram, top_k_within
from tidepool.session import new_work_path
from tidepool.sources.tables import read_table

ACTIONS, CITIES, PRODUCTS = "user_visit_action", "city_info", "product_info"


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, ACTIONS), read_table(spark, tables_dir, CITIES),
            read_table(spark, tables_dir, PRODUCTS))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# The report as SQL.  click_pairs is the partial count per (product, city);
# city_clicks joins it to the dimensions; groups holds each group's total and
# city counts; the window keeps ranks up to the bound, ties included, and only
# the kept groups call the registered remark function on their city counts.
TOP_PRODUCTS_SQL = """
WITH click_pairs AS (
  SELECT click_product_id, city_id, count(*) AS n
  FROM {actions}
  WHERE click_product_id > -1
  GROUP BY click_product_id, city_id
),
city_clicks AS (
  SELECT c.area, p.product_name, coalesce(c.city_name, '{null_label}') AS city, sum(v.n) AS n
  FROM click_pairs v
  JOIN {cities} c ON v.city_id = c.city_id
  JOIN {products} p ON p.product_id = v.click_product_id
  GROUP BY c.area, p.product_name, coalesce(c.city_name, '{null_label}')
),
groups AS (
  SELECT area, product_name, sum(n) AS click_count,
         collect_list(named_struct('label', city, 'n', n)) AS city_counts
  FROM city_clicks
  GROUP BY area, product_name
),
ranked AS (
  SELECT area, product_name, click_count, city_counts,
         rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank
  FROM groups
)
SELECT area, product_name, click_count, {remark}(city_counts, click_count) AS remark, rank
FROM ranked
WHERE rank {bound}
"""


def top_products_by_area(spark: SparkSession, database: str, k: int = 3, style: str = "fixed",
                         strict: bool = False) -> DataFrame:
    """Per area, the products of rank at most ``k`` (below ``k`` if ``strict``), with remarks.

    Reads ``user_visit_action``, ``city_info`` and ``product_info`` by name
    from the catalog database ``database``.  Returns
    ``area, product_name, click_count, remark, rank`` for every qualifying
    group, ties included.  The rank filter is planned as a per-area
    ``WindowGroupLimit``, so only each task's leading groups are shuffled.
    """
    register_remark_functions(spark)
    db = _quote(database)
    text = TOP_PRODUCTS_SQL.format(
        actions=f"{db}.{ACTIONS}", cities=f"{db}.{CITIES}", products=f"{db}.{PRODUCTS}",
        null_label=NULL_CITY_LABEL,
        remark=REMARK_FUNCTION if style == "fixed" else RAW_REMARK_FUNCTION,
        bound=f"< {int(k)}" if strict else f"<= {int(k)}",
    )
    return spark.sql(text)


def top_three_products_by_area(spark: SparkSession, database: str) -> DataFrame:
    """The flagship report: ranks 1 to 3 per area, two-decimal remarks."""
    return top_products_by_area(spark, database, k=3, style="fixed")


def top_two_products_by_area_raw(spark: SparkSession, database: str) -> DataFrame:
    """The sibling report: ranks 1 and 2 per area, unrounded remarks."""
    return top_products_by_area(spark, database, k=3, style="raw", strict=True)


def top_three_report_preview(spark: SparkSession, database: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the flagship report by area, rank and product name, with their position."""
    order = ["area", "rank", "product_name"]
    rows = preview_rows(top_three_products_by_area(spark, database), n, order)
    # Only the n rows are numbered in one task.
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                       "area", "product_name", "click_count", "remark", "rank")


def valid_clicks_enriched(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every valid click joined to its city and product, and read the table back.

    Columns: the thirteen action columns, then ``area``, ``city_name`` and
    ``product_name``.  The table lands in ``output_path`` (by default a new
    folder below the session's shared folder).
    """
    actions, cities, products = _tables(spark, tables_dir)
    enriched = ops.join_click_dimensions(ops.valid_clicks(actions), cities, products)
    path = output_path or new_work_path(spark, "valid_clicks_enriched")
    enriched.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def area_product_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined clicks per (area, product_name)."""
    return ops.area_product_click_counts(*_tables(spark, tables_dir))


def area_product_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, product_name): a city -> clicks map and the total, the state behind remarks."""
    state = ops.area_product_city_state(ops.city_click_counts(*_tables(spark, tables_dir)))
    return state.select("area", "product_name",
                        F.map_from_entries(F.array_sort(F.col("cities"))).alias("city_counts"),
                        F.col("click_count").alias("total"))


def area_product_remarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, product_name): click count and two-decimal remark, unranked."""
    return ops.area_product_remarks(*_tables(spark, tables_dir), style="fixed")


def area_product_remarks_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, product_name): click count and unrounded remark, unranked."""
    return ops.area_product_remarks(*_tables(spark, tables_dir), style="raw")


def click_rank_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (area, product_name) with its click count and rank within the area."""
    counts = ops.area_product_click_counts(*_tables(spark, tables_dir))
    return rank_by_histogram(counts, "click_count", ["area"]).select(
        "area", "product_name", "click_count", "rank")


def top_three_products_by_area_daily(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The top-three report computed within each filed day (``action_date``)."""
    keys = ["action_date"]
    state = ops.area_product_city_state(ops.city_click_counts(*_tables(spark, tables_dir), keys=keys), keys)
    top = top_k_within(state, ["action_date", "area"], "click_count", k)
    return top.select("action_date", "area", "product_name", "click_count",
                      share_remark("cities", "click_count", "fixed").alias("remark"), "rank")


def area_click_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filed day and area, each product's share of the joined clicks."""
    return ops.area_click_shares(*_tables(spark, tables_dir), keys=["action_date"])


def late_click_changes(counts: DataFrame, k: int = 3) -> DataFrame:
    """The daily top-``k`` report by filed day beside the same report by action day.

    ``counts`` holds joined clicks (``n``) per (filed, moved, area, product_name, label). One row
    per (day, area, product_name) in either report, with both reports' values as ``before`` and
    ``after`` and the ``change``: entered, dropped, changed or unchanged.
    """
    keys = ["report", "day"]
    both = counts.select("area", "product_name", "label", "n", F.explode(F.create_map(
        F.lit("before"), F.col("filed"), F.lit("after"), F.col("moved"))).alias(*keys))
    cities = both.groupBy(*keys, "area", "product_name", "label").agg(F.sum("n").alias("n"))
    top = top_k_within(ops.area_product_city_state(cities, keys), [*keys, "area"], "click_count", k)
    row = F.struct("click_count", share_remark("cities", "click_count", "fixed").alias("remark"), "rank")
    matched = top.withColumn("row", row).groupBy("day", "area", "product_name").agg(
        *[F.max(F.when(F.col("report") == side, F.col("row"))).alias(side) for side in ("before", "after")])
    return matched.withColumn("change", F.when(F.col("before").isNull(), "entered").when(F.col("after").isNull(), "dropped")
                              .when(F.col("before") == F.col("after"), "unchanged").otherwise("changed"))


def late_click_impact(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Per day, the clicks filed a day late and how the daily top-three report changes without the delay.

    The report rows that differ are written to ``output_path`` (by default a new folder below the
    session's shared folder), with the values of both reports.
    """
    actions, cities, products = _tables(spark, tables_dir)
    days = actions.withColumns({"filed": F.col("action_date"), "moved": ops.action_day()})
    counts_path = new_work_path(spark, "late_click_counts")
    ops.city_click_counts(days, cities, products, ["filed", "moved"]).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)

    changes_path = new_work_path(spark, "late_click_rows")
    late_click_changes(counts).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    changes.where("change != 'unchanged'").write.mode("errorifexists").parquet(
        output_path or new_work_path(spark, "late_click_changes"))

    late = counts.where("filed != moved").groupBy(F.col("filed").alias("day")).agg(F.sum("n").alias("late_clicks"))
    kinds = ("entered", "dropped", "changed", "unchanged")
    per_day = changes.groupBy("day").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    return per_day.join(late, "day", "left").select("day", F.coalesce("late_clicks", F.lit(0)).alias("late_clicks"), *kinds)


def product_click_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clicked product id ranked by valid clicks, highest first; no dimension join."""
    counts = ops.product_click_counts(read_table(spark, tables_dir, ACTIONS))
    return rank_by_histogram(counts, "click_count").select("click_product_id", "click_count", "rank")


def click_dimension_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks lost by the report joins, per missing city or product id."""
    return ops.dimension_misses(*_tables(spark, tables_dir))


def sampled_click_estimate_by_area(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                   seed: int | None = None) -> DataFrame:
    """Estimated joined clicks per area from a Bernoulli sample of the action log.

    Each action row is kept with probability ``fraction``; the kept joined
    clicks of an area, divided by ``fraction``, estimate its total.
    """
    actions, cities, products = _tables(spark, tables_dir)
    sample = actions.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = ops.area_product_click_counts(sample, cities, products)
    return counts.groupBy("area").agg((F.sum("click_count") / F.lit(float(fraction))).alias("est_clicks"))


def clicks_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined clicks by day, area and category with every subtotal and the grand total in one table."""
    return ops.click_subtotals(*_tables(spark, tables_dir))


def distinct_users_rollup(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """How many different users click each product per area and day, with totals that count nobody twice.

    The summaries of the days are written as a table; the totals merge these, so further days need no
    second pass over the earlier ones.
    """
    path = output_path or new_work_path(spark, "user_summaries")
    ops.user_summaries(*_tables(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return ops.distinct_users(spark.read.parquet(path))
