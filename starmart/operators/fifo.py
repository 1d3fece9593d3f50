"""Gross margin with sold units costed first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"


def _running(df: DataFrame, units: str, group: list[str], order: list[str]) -> DataFrame:
    """Add ``begin`` and ``end``: the units of the group before a row and with it."""
    so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("end", F.sum(units).over(so_far)).withColumn("begin", F.col("end") - F.col(units))


def cost_layers(purchases: DataFrame) -> DataFrame:
    """Units bought as layers of one cost in a product's queue: (ProductKey, UnitCost, begin, end).

    Purchases of one time and cost are one layer. Places in the queue are
    counted per month first and then within each month, so that no task sorts
    more than one month of a product.
    """
    layers = (purchases.where("Quantity > 0")
              .groupBy("ProductKey", F.trunc("CreationDate", "month").alias("month"), "CreationDate", "UnitCost")
              .agg(F.sum("Quantity").alias("units")))
    months = _running(layers.groupBy("ProductKey", "month").agg(F.sum("units").alias("bought")), "bought", ["ProductKey"], ["month"])
    within = _running(layers, "units", ["ProductKey", "month"], ["CreationDate", "UnitCost"])
    return (within.join(months.select("ProductKey", "month", F.col("begin").alias("before")), ["ProductKey", "month"])
            .select("ProductKey", "UnitCost", (F.col("before") + F.col("begin")).alias("begin"), (F.col("before") + F.col("end")).alias("end")))


def fifo_margin(sales: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, first-in-first-out cost and margin per product and year.

    Units leave the queue in order of sale, so a year's sales take one stretch
    of it, and its cost follows from the layers that the stretch overlaps.
    Units sold beyond all that was bought have no cost, and their year no margin.
    """
    sold = (sales.where("Quantity > 0").groupBy("ProductKey", F.year("OrderDate").alias("Year"))
            .agg(F.sum("Quantity").alias("units"), F.coalesce(F.sum("TotalRevenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    years = _running(sold, "units", ["ProductKey"], ["Year"])
    bought = cost_layers(purchases).withColumnsRenamed({"begin": "first", "end": "last"})
    taken = F.least("end", "last") - F.greatest("begin", "first")
    costs = (years.select("ProductKey", "Year", "begin", "end").join(bought, "ProductKey").where(taken > 0)
             .groupBy("ProductKey", "Year")
             .agg(F.sum(taken).alias("costed_units"), F.sum((taken * F.col("UnitCost")).cast(MONEY)).cast(MONEY).alias("cost")))
    names = products.select(F.col("ProductID").alias("ProductKey"), "ProductName")

    def or_zero(column: str, kind: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast(kind).alias(column)

    return (sold.join(costs, ["ProductKey", "Year"], "left").join(names, "ProductKey", "left")
            .select("ProductKey", "Year", "ProductName", "units", "revenue", or_zero("costed_units", "bigint"), or_zero("cost", MONEY),
                    F.when(F.col("costed_units") == F.col("units"), F.col("revenue") - F.col("cost")).cast(MONEY).alias("margin"))
            .orderBy("ProductKey", "Year"))
