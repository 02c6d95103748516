"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import space_tokens
from tidepool.operators.ranking import top_k_by_histogram


def tokens(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (``word``) of every line, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(space_tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "value", keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word, per ``keys`` if given, as ``count``.

    Counting is a hash aggregate with map-side partial counts, so frequent
    words are combined inside each task before the shuffle.
    """
    return tokens(lines, line_col, keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Words of rank at most ``k`` by count, ties included, with ``rank``."""
    return top_k_by_histogram(counts, "count", k).select("word", "count", "rank")


def copied_files(lines: DataFrame) -> DataFrame:
    """Files whose numbered lines are all equal to another file's: ``file_name, copy_set, files, lines``.

    ``copy_set`` is the smallest name in the set. A file is known by the sum of its lines' SHA-256
    digests, taken in four parts, so its lines are never gathered.
    """
    digest = F.sha2(F.concat_ws(":", F.col("line_no").cast("string"), F.col("value")), 256)
    parts = [F.conv(F.substring("digest", at, 16), 16, 10).cast("decimal(20,0)") for at in (1, 17, 33, 49)]
    files = (lines.select("file_name", digest.alias("digest")).groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(part).alias(f"sum{i}") for i, part in enumerate(parts)]))
    same = ["lines", *[f"sum{i}" for i in range(len(parts))]]
    sets = files.groupBy(*same).agg(F.min("file_name").alias("copy_set"), F.count(F.lit(1)).alias("files")).where("files > 1")
    return files.join(sets, same).select("file_name", "copy_set", "files", "lines")


def search_index(lines: DataFrame) -> DataFrame:
    """Per word and file: ``occurrences``, ``files_with_word`` and ``weight`` (term frequency times inverse document frequency).

    A line that stands in the table twice counts once.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    files = lines.select("file_name").distinct().count()
    postings = word_count(lines, "value", ("file_name",)).withColumnRenamed("count", "occurrences")
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("files_with_word"))
    return (postings.join(spread, "word")
            .select("word", "file_name", "occurrences", "files_with_word",
                    (F.col("occurrences") * F.log(F.lit(files) / F.col("files_with_word"))).alias("weight")))
