"""City-share remarks as SQL expressions and session functions.

A remark describes a group of clicks by the shares of its leading cities,
for example ``A 50.00%,B 30.00%，其他 20.00%``.  The logic is written once,
as Spark SQL text: :func:`register_remark_functions` installs it as named
temporary functions for SQL, and :func:`share_remark` wraps the same text as
a DataFrame column.  Either way it is evaluated in the JVM, once per group,
over an array of at most one entry per city.

Shares are ``count / total * 100`` evaluated in doubles, in that order.  Two
text styles exist:

* ``"fixed"``: two decimals, rounded half up from the exact binary value of
  the double (not from its shortest decimal spelling), ``name pct%`` items
  joined by ``,``, the rest after a full-width comma.
* ``"raw"``: the double's shortest round-trip spelling (``50.0``,
  ``96.875``, ``5.0E-4``), ``namepct%`` items joined by ``, ``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts of the two remark styles: the label of the summed rest ("other"), the
# separator between named cities, and the separator before the rest (a
# full-width comma in the fixed style); a space follows the rest's label.
OTHER_LABEL = "其他"
FIXED_ITEM_SEPARATOR = ","
FIXED_REST_SEPARATOR = "，"
RAW_ITEM_SEPARATOR = ", "
RAW_REST_SEPARATOR = ", "
# The label a click without a city name is counted under.
NULL_CITY_LABEL = "null"

# Names of the session functions installed by register_remark_functions.
REMARK_FUNCTION = "city_remark"
RAW_REMARK_FUNCTION = "city_remark_raw"

# Type of the per-group city counts the remark reads.
CITY_COUNTS_TYPE = "ARRAY<STRUCT<label: STRING, n: BIGINT>>"

# 2**27 + 1: Dekker's constant that splits a double into two 26-bit halves.
_SPLITTER = "134217729.0D"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def percent_sql(count: str, total: str) -> str:
    """``count / total * 100`` in doubles."""
    return f"(CAST({count} AS DOUBLE) / CAST({total} AS DOUBLE) * 100.0D)"


def two_decimal_sql(value: str) -> str:
    """Text of a non-negative double rounded half up to two decimals.

    The rounding follows the exact binary value: ``0.025`` is stored just
    above 0.025 and prints ``0.03``, while a double stored just below a
    ``.xx5`` boundary rounds down even when its shortest spelling ends in 5.
    ``value * 100`` is split into its rounded double and its exact error
    (Dekker's two-product); only an exact ``.5`` fraction needs the error.
    """
    v = f"({value})"
    hundredfold = f"({v} * 100.0D)"
    scaled = f"({_SPLITTER} * {v})"
    high = f"({scaled} - ({scaled} - {v}))"
    error = f"(({high} * 100.0D - {hundredfold}) + ({v} - {high}) * 100.0D)"
    whole = f"FLOOR({hundredfold})"
    frac = f"({hundredfold} - CAST({whole} AS DOUBLE))"
    cents = f"({whole} + IF({frac} > 0.5D OR ({frac} = 0.5D AND {error} >= 0.0D), 1, 0))"
    return f"concat(CAST(FLOOR({cents} / 100) AS STRING), '.', lpad(CAST({cents} % 100 AS STRING), 2, '0'))"


def shortest_double_sql(value: str) -> str:
    """Shortest round-trip text of a double, Java style (``50.0``, ``5.0E-4``)."""
    return f"CAST({value} AS STRING)"


def _percent_text_sql(count: str, total: str, style: str) -> str:
    pct = percent_sql(count, total)
    if style == "fixed":
        return two_decimal_sql(pct)
    if style == "raw":
        return shortest_double_sql(pct)
    raise ValueError(f"unknown remark style {style!r}")


def ordered_cities_sql(city_counts: str) -> str:
    """City counts ordered by count descending, then label by code point."""
    return (
        f"transform(sort_array(transform({city_counts}, c -> named_struct('neg', -c.n, 'label', c.label))), "
        f"c -> named_struct('label', c.label, 'n', -c.neg))"
    )


def remark_sql(city_counts: str, total: str, style: str = "fixed", named: int = 2,
               other_label: str = OTHER_LABEL) -> str:
    """SQL text of a remark over ``ARRAY<STRUCT<label, n>>`` city counts.

    The first ``named`` cities appear by name; from ``named + 1`` cities on,
    the summed rest follows under ``other_label``.
    """
    if style == "fixed":
        item = f"concat(c.label, ' ', {_percent_text_sql('c.n', total, style)}, '%')"
        separator, rest_prefix = FIXED_ITEM_SEPARATOR, f"{FIXED_REST_SEPARATOR}{other_label} "
    elif style == "raw":
        item = f"concat(c.label, {_percent_text_sql('c.n', total, style)}, '%')"
        separator, rest_prefix = RAW_ITEM_SEPARATOR, f"{RAW_REST_SEPARATOR}{other_label} "
    else:
        raise ValueError(f"unknown remark style {style!r}")
    ordered = ordered_cities_sql(city_counts)
    leading = f"slice({ordered}, 1, {int(named)})"
    named_text = f"array_join(transform({leading}, c -> {item}), {_lit(separator)})"
    leading_sum = f"aggregate({leading}, 0L, (acc, c) -> acc + c.n)"
    rest = f"({total} - {leading_sum})"
    rest_text = f"concat({_lit(rest_prefix)}, {_percent_text_sql(rest, total, style)}, '%')"
    return f"IF(size({city_counts}) > {int(named)}, concat({named_text}, {rest_text}), {named_text})"


def register_remark_functions(spark: SparkSession) -> None:
    """Install ``city_remark`` and ``city_remark_raw`` as session SQL functions.

    Both take the group's city counts and its total, so SQL calls them on a
    group's aggregated state: ``city_remark(collect_list(named_struct('label',
    city, 'n', n)), sum(n))``.
    """
    for name, style in ((REMARK_FUNCTION, "fixed"), (RAW_REMARK_FUNCTION, "raw")):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(city_counts {CITY_COUNTS_TYPE}, total BIGINT) "
            f"RETURNS STRING RETURN {remark_sql('city_counts', 'total', style)}"
        )


def city_label(city_name: Column) -> Column:
    """The label a city is counted under; a missing name reads ``null``."""
    return F.coalesce(city_name, F.lit(NULL_CITY_LABEL))


def share_remark(city_counts: str, total: str, style: str = "fixed", named: int = 2,
                 other_label: str = OTHER_LABEL) -> Column:
    """Remark column over the named city-counts and total columns."""
    return F.expr(remark_sql(f"`{city_counts}`", f"`{total}`", style, named, other_label))
