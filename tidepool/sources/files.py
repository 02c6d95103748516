"""File sources and sinks: text lines, JSON lines, Parquet and any named format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Only "\n" ends a line, so a lone carriage return stays part of the text.
LINE_SEPARATOR = "\n"


def read_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row (``value``) per line of every file below ``path``, nested folders included.

    ``with_file`` adds ``file_path``, the full path of the file holding the line.
    """
    df = (spark.read.option("lineSep", LINE_SEPARATOR).option("recursiveFileLookup", "true")
          .text(path))
    if with_file:
        df = df.select("value", df["_metadata.file_path"].alias("file_path"))
    return df


def write_text_lines(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write the single string column of ``df`` as lines; fails if ``path`` exists by default.

    One file is written per non-empty partition (per value of ``partition_by``).
    """
    writer = df.write.mode(mode).option("lineSep", LINE_SEPARATOR)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    sampling_ratio: float = 1.0) -> DataFrame:
    """Records of JSON-lines files; the schema is inferred unless given (which skips a pass).

    ``sampling_ratio`` is the fraction of lines inference looks at.
    """
    reader = (spark.read.option("lineSep", LINE_SEPARATOR).option("recursiveFileLookup", "true")
              .option("samplingRatio", str(float(sampling_ratio))))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_format(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None,
                **options: str) -> DataFrame:
    """Load ``path`` with a named data source; Parquet when no format is given.

    A ``schema`` keeps columns that a format such as JSON does not store when they are null.
    """
    return spark.read.format(fmt).options(**options).load(path, schema=schema)


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as Parquet; by default each run adds its rows again."""
    df.write.mode(mode).parquet(path)
