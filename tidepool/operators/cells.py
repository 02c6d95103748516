"""Wide-column cell tables: (row_key, family, qualifier, value, version) rows.

A cell is (row_key, family, qualifier); each stored row is one version of a
cell, and the cell's current value is that of its largest version.  Among
rows sharing the largest version, the largest value (byte order) is taken,
so results are repeatable.  Grouping by cell uses ``max`` over
``struct(version, value)``, which Spark aggregates partially inside each
task; a member with very many cells spreads over many cell keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import decode_utf8, encode_utf8

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]


def rows_to_cells(rows: DataFrame, key_col: str, family: str, qualifiers: Sequence[str],
                  version: Column) -> DataFrame:
    """One UTF-8 cell per non-null field of each row, in one family.

    ``key_col`` becomes the row key and each of ``qualifiers`` a cell whose
    value is the field's text; a null field writes no cell.
    """
    pairs = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("text"))
                      for q in qualifiers])
    exploded = rows.select(encode_utf8(F.col(key_col).cast("string")).alias("row_key"),
                           version.cast("bigint").alias("version"), F.explode(pairs).alias("cell"))
    return exploded.where(F.col("cell.text").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("cell.qualifier").alias("qualifier"),
        encode_utf8(F.col("cell.text")).alias("value"), "version")


def current_cells(cells: DataFrame, key: Sequence[str] = tuple(CELL_KEY)) -> DataFrame:
    """The newest version of every cell: one row per cell key with its value and version."""
    newest = cells.groupBy(*key).agg(F.max(F.struct("version", "value")).alias("_newest"))
    return newest.select(*key, F.col("_newest.value").alias("value"), F.col("_newest.version").alias("version"))


def upsert_cells(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new cell versions into a store; the newest version of each cell wins, other cells stay."""
    return current_cells(store.select(*CELL_COLUMNS).unionByName(updates.select(*CELL_COLUMNS)))


def conflicting_values(cells: DataFrame) -> DataFrame:
    """Every value of the cells whose largest version holds different values, with its number of rows.

    Equal rows are counted first, so a value written very often is one row afterwards.
    """
    values = cells.groupBy(*CELL_KEY, "version", "value").agg(F.count(F.lit(1)).alias("copies"))
    versions = values.groupBy(*CELL_KEY, "version").agg(F.count(F.lit(1)).alias("different"))
    newest = versions.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "different")).alias("newest"))
    torn = newest.where("newest.different > 1").select(*CELL_KEY, "newest.version")
    return values.join(torn, [*CELL_KEY, "version"], "left_semi").select(*CELL_KEY, "version", "value", "copies")


def row_keys(cells: DataFrame) -> DataFrame:
    """Every row key once, decoded as UTF-8 text."""
    return cells.select(decode_utf8(F.col("row_key")).alias("row_key")).distinct()


def snapshot(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per decoded row key with the current text of the named (family, qualifier) cells.

    ``columns`` maps an output column to its (family, qualifier); a missing
    cell is null; a row key that holds only other cells has a row of nulls.
    """
    def newest(family: str, qualifier: str) -> Column:
        cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        return decode_utf8(F.max(F.when(cell, F.struct("version", "value")))["value"])

    keyed = cells.withColumn("row_key", decode_utf8(F.col("row_key")))
    return keyed.groupBy("row_key").agg(*[newest(*cell).alias(name) for name, cell in columns.items()])


def cell_versions(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key and version with the bytes written to each of the named cells; of different values, the largest."""
    wanted = [(F.col("family") == family) & (F.col("qualifier") == qualifier) for family, qualifier in columns.values()]
    return cells.where(reduce(Column.__or__, wanted)).groupBy("row_key", "version").agg(
        *(F.max(F.when(cell, F.col("value"))).alias(name) for name, cell in zip(columns, wanted)))


def values_before(cells: DataFrame, moments: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """The rows of ``moments`` with the text that the named cells held right before each one's ``version``.

    ``moments`` has ``row_key`` and ``version`` beside its own columns. Both tables are merged in order of
    version, so each row key is passed once however many moments ask about it. Versions equal to a
    moment's own are not before it.
    """
    events = cell_versions(cells, columns).withColumn("moment", F.lit(None)).unionByName(
        moments.select("row_key", "version", F.struct(*moments.columns).alias("moment")), allowMissingColumns=True)
    earlier = Window.partitionBy("row_key").orderBy("version").rangeBetween(Window.unboundedPreceding, -1)
    found = events.select("moment", *(F.last(name, ignorenulls=True).over(earlier).alias(name) for name in columns))
    return found.where("moment IS NOT NULL").select("moment.*", *(decode_utf8(F.col(name)).alias(name) for name in columns))


def history(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Per row key and version of the named cells, the text of each from then (``valid_from``) to the next version (``valid_to``)."""
    periods = cell_versions(cells, columns)
    order = Window.partitionBy("row_key").orderBy("version")
    return periods.select(
        "row_key", F.col("version").alias("valid_from"), F.lead("version").over(order).alias("valid_to"),
        *(decode_utf8(F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))).alias(name) for name in columns))
