"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (one Parquet file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
