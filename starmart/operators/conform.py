"""Conforming two differently shaped sources into one set of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.coerce import whole_number
from starmart.functions.text import first_word, last_word

# Keys of the second source are shifted past the first source's largest key by this gap.
KEY_GAP = 1000


def select_as(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Project to target names: ``{target: source column or expression}``."""
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def column_fallback(df: DataFrame, candidates: list[str], default: Column | None = None) -> Column:
    """The first candidate column that exists in ``df``'s schema, else ``default``.

    Decided once from the schema (exports name the same field differently),
    not row by row: an existing column with NULL values stays NULL.
    """
    for name in candidates:
        if name in df.columns:
            return F.col(name)
    return default if default is not None else F.lit(None)


def union_sources(first: DataFrame, second: DataFrame, source_col: str | None = None) -> DataFrame:
    """Append the second source's rows to the first's, by column name."""
    if source_col:
        first = first.withColumn(source_col, F.lit("A"))
        second = second.withColumn(source_col, F.lit("B"))
    return first.unionByName(second)


def conform_contacts(a_contacts: DataFrame, b_contacts: DataFrame, kind: str, key: str,
                     offset: Column) -> DataFrame:
    """Customers or suppliers of both sources in one shape.

    Source B's text IDs are kept only when they are whole numbers (shifted by
    ``offset``); its ContactName is split into the first and the last word.
    """
    a = select_as(a_contacts.where(F.col("kind") == kind), {
        key: "id", "Company": "company", "FirstName": "first_name", "LastName": "last_name",
        "City": "city", "CountryRegion": "country_region"})
    b_kind = b_contacts.where(F.col("Kind") == kind).withColumn("_id", whole_number("ID"))
    b = select_as(b_kind.where(F.col("_id").isNotNull()), {
        key: F.col("_id") + offset, "Company": "CompanyName",
        "FirstName": first_word(F.col("ContactName")), "LastName": last_word(F.col("ContactName")),
        "City": "City", "CountryRegion": "Country"})
    return union_sources(a, b).where(F.col(key).isNotNull())
