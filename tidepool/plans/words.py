"""Word counts over text files and text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.words import copied_files, search_index
from tidepool.operators.words import top_words as top_words_of
from tidepool.operators.words import word_count
from tidepool.sources.files import read_text_lines
from tidepool.sources.tables import read_table


def batch_word_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Occurrences of each word over every line of every file below ``input_dir``."""
    return word_count(read_text_lines(spark, input_dir)).select("word", "count")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the ``text_lines`` table, ties included, with their rank."""
    counts = word_count(read_table(spark, tables_dir, "text_lines"))
    return top_words_of(counts, k)


def copied_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files that landed more than once under different names, since their words are counted again."""
    return copied_files(read_table(spark, tables_dir, "text_lines"))


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the files that hold it, weighted by how well the word tells files apart."""
    return search_index(read_table(spark, tables_dir, "text_lines"))
