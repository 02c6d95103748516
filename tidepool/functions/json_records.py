"""Typed fields from JSON-lines text, with JSON types checked exactly.

Each line is parsed into a VARIANT (JVM-side).  A line is a record only when
the whole line is one JSON object; a field is taken only when its JSON type
matches, so ``"age": "35"`` (a string) gives no age while ``34`` and ``34.5`` do.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant types that are JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


_REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"
# Only JSON whitespace may follow the object's closing brace.
_ENDS_WITH_OBJECT = r"\}[ \t\r\n]*$"


def parse_json_line(line: Column) -> Column:
    """The line as a VARIANT object, or null unless the whole line is one JSON object.

    The parser stops after the first complete value and ignores what
    follows, so the line is parsed as the one element of ``[line]``: garbage
    between values then fails to parse, a second value makes a second
    element, and only whitespace may follow the closing brace.

    Of a field that an object repeats, the last value counts; the session is
    set to parse such objects.
    """
    SparkSession.active().conf.set(_REPEATED_FIELDS, "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    single = F.variant_get(wrapped, "$[1]", "variant").isNull()
    element = F.variant_get(wrapped, "$[0]", "variant")
    is_object = F.coalesce(F.schema_of_variant(element).startswith("OBJECT"), F.lit(False))
    return F.when(line.rlike(_ENDS_WITH_OBJECT) & single & is_object, element)


def is_json_object(parsed: Column) -> Column:
    """True where :func:`parse_json_line` found an object."""
    return parsed.isNotNull()


def _field(parsed: Column, name: str) -> Column:
    return F.variant_get(parsed, f"$.{name}", "variant")


def json_string_field(parsed: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else null."""
    field = _field(parsed, name)
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.variant_get(field, "$", "string"))


def json_number_field(parsed: Column, name: str) -> Column:
    """Field ``name`` as a double when it is a JSON number (integer or fractional), else null."""
    field = _field(parsed, name)
    return F.when(F.schema_of_variant(field).rlike(_NUMBER_TYPE), F.variant_get(field, "$", "double"))
