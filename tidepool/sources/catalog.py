"""Catalog tables: exposing Parquet folders by name and reading tables by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import table_path


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_parquet_tables(spark: SparkSession, database: str, tables_dir: str, names: Iterable[str],
                            database_location: str | None = None) -> None:
    """Create ``database`` if needed and an external table per name over ``tables_dir``.

    The tables point at the existing Parquet files; nothing is copied. An
    external table of that name over another folder is replaced; a managed
    one, which owns its data, is an error.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{location}")
    for name in names:
        path = table_path(tables_dir, name).replace("'", "\\'")
        table = f"{_quote(database)}.{_quote(name)}"
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and owns its data")
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None,
                       use_database: bool = False) -> DataFrame:
    """Resolve a table through the catalog by name and return all its rows.

    With ``use_database`` the bare name is resolved after switching to
    ``database``; the session's current database is restored either way.
    """
    if database is None:
        return spark.table(name)
    if not use_database:
        return spark.table(f"{_quote(database)}.{_quote(name)}")
    previous = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentDatabase(database)
        return spark.table(_quote(name))
    finally:
        spark.catalog.setCurrentDatabase(previous)
