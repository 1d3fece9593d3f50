"""Customers that merged sources hold more than once, under one master record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_folder


def plain(text: str) -> Column:
    """A text's letters and digits, lower-cased; NULL when it has none."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def customer_matches(customers: DataFrame) -> DataFrame:
    """Each customer's master, the smallest id that a chain of matches leads to, and the size of its group.

    Customers match when company and country agree, or first name, last name
    and city. No pairs are formed: every value that customers agree in names
    its smallest master so far, and they take the smallest of these, until
    none changes. Masters are followed to their own master in each pass, so
    long chains shrink fast.
    """
    shared_folder(customers.sparkSession)
    agree = [("Company", "CountryRegion"), ("FirstName", "LastName", "City")]
    keys = F.array(*[F.when(sum((plain(c).isNull().cast("int") for c in columns), F.lit(0)) == 0,
                            F.struct(F.lit(k).alias("rule"), F.array(*map(plain, columns)).alias("values")))
                     for k, columns in enumerate(agree)])
    held = (customers.select(F.col("CustomerID").alias("id"), F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull()).distinct().checkpoint())
    masters = held.select("id", F.col("id").alias("master")).distinct().checkpoint()
    total, before = _total(masters), None
    while total != before:
        named = held.join(masters, "id")
        least = named.groupBy("key").agg(F.min("master").alias("least"))
        nearer = held.join(least, "key").groupBy("id").agg(F.min("least").alias("master")).checkpoint()
        onward = nearer.select(F.col("id").alias("master"), F.col("master").alias("next"))
        masters = nearer.join(onward, "master").select("id", F.col("next").alias("master")).checkpoint()
        total, before = _total(masters), total
    found = customers.select("CustomerID").join(masters.withColumnRenamed("id", "CustomerID"), "CustomerID", "left").select(
        "CustomerID", F.coalesce("master", "CustomerID").alias("MasterID"))
    sizes = found.groupBy("MasterID").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes, "MasterID").select("CustomerID", "MasterID", "members").orderBy("CustomerID")


def _total(masters: DataFrame):
    """Falls whenever a master changes, as masters only get smaller."""
    return masters.agg(F.sum(F.col("master").cast("decimal(38,0)"))).first()[0]
