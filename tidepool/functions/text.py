"""Text column builders: tokens, UTF-8 decoding and comma-joined records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space (U+0020).

    An empty line gives one empty token and a line of only spaces gives none;
    otherwise trailing spaces are dropped first, and leading or doubled
    spaces give empty tokens.  Tabs, ``\\r`` and other blanks are ordinary
    characters, and no case or Unicode normalization is applied.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def decode_utf8(data: Column) -> Column:
    """Bytes decoded as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def comma_line(*cols: Column) -> Column:
    """Values as text joined by ``,`` without quoting; a null renders as ``null``."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])
