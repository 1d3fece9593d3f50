"""Reading the raw source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_TABLES


class Sources(Mapping):
    """The raw tables of both sources, by name, each a lazy DataFrame."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables swapped, for example a stream in place of a table."""
        return Sources(self.spark, {**self._tables, **tables})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Source B is optional: a business may have source A alone.
OPTIONAL = tuple(name for name in SOURCE_TABLES if name.startswith("br_"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read as Parquet with its declared schema.

    A table that only some exports contain (see OPTIONAL) reads as an empty
    table of that schema; any other must exist, so a wrong folder fails
    instead of reading as a business without sales.
    """
    try:
        return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(folder, name))
    except AnalysisException as err:
        if name in OPTIONAL and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], SOURCE_TABLES[name])
        raise


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """All raw tables of a folder holding ``<name>.parquet`` for each table."""
    return Sources(spark, {name: read_table(spark, folder, name) for name in SOURCE_TABLES})
