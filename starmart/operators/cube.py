"""The cube's measure groups, date drill-down, drill-across and stored summaries.

Facts are first reduced to cells at the finest grain a query needs (a
partial aggregate runs on every task before the shuffle); dimensions are
joined to those cells, and attributes are grouped last.
Calculated measures (Freight With Tax) are computed on each final cell's own
sums, so they are not additive, exactly as the cube defines them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import cell_freight_with_tax
from starmart.operators.ranking import rank_within

# Additive sales measures: name -> (aggregate over lines, re-aggregate over cells).
SALES_MEASURES = ["Quantity", "UnitPrice", "Discount", "TaxRate", "TotalRevenue", "FreightCost",
                  "SalesCount", "OrderCount"]
PURCHASE_MEASURES = ["Quantity", "UnitCost", "TotalPurchaseCost", "PurchaseCount"]


def sales_cells(fact: DataFrame, grain: Sequence[Column | str]) -> DataFrame:
    """Sum the additive sales measures of fact lines to ``grain``.

    Rates and discounts are summed as decimals (exact, so the result does
    not depend on partitioning), then typed as doubles.
    """
    return fact.groupBy(*grain).agg(
        F.sum("Quantity").cast("bigint").alias("Quantity"),
        F.sum("UnitPrice").cast("decimal(38,4)").alias("UnitPrice"),
        F.sum(F.col("Discount").cast("decimal(20,8)")).alias("Discount"),
        F.sum(F.col("TaxRate").cast("decimal(20,8)")).alias("TaxRate"),
        F.sum("TotalRevenue").cast("decimal(38,4)").alias("TotalRevenue"),
        F.sum("FreightCost").cast("decimal(38,4)").alias("FreightCost"),
        F.count(F.lit(1)).alias("SalesCount"),
        F.count("TotalRevenue").alias("OrderCount"))


def resum_sales(grouped: GroupedData, *further: Column) -> DataFrame:
    """Re-aggregate grouped sales cells (a plain grouping or a cube) with ``further`` aggregates."""
    return grouped.agg(
        *further,
        F.sum("Quantity").cast("bigint").alias("Quantity"),
        F.sum("UnitPrice").cast("decimal(38,4)").alias("UnitPrice"),
        F.sum("Discount").alias("Discount"),
        F.sum("TaxRate").alias("TaxRate"),
        F.sum("TotalRevenue").cast("decimal(38,4)").alias("TotalRevenue"),
        F.sum("FreightCost").cast("decimal(38,4)").alias("FreightCost"),
        F.sum("SalesCount").cast("bigint").alias("SalesCount"),
        F.sum("OrderCount").cast("bigint").alias("OrderCount"))


def finish_sales(cells: DataFrame) -> DataFrame:
    """Type the summed rates as doubles and add the calculated Freight With Tax."""
    return cells.withColumns({
        "Discount": F.col("Discount").cast("double"),
        "TaxRate": F.col("TaxRate").cast("double"),
        "FreightWithTax": cell_freight_with_tax("FreightCost"),
    })


def purchase_cells(fact: DataFrame, grain: Sequence[Column | str]) -> DataFrame:
    return fact.groupBy(*grain).agg(
        F.sum("Quantity").cast("bigint").alias("Quantity"),
        F.sum("UnitCost").cast("decimal(38,4)").alias("UnitCost"),
        F.sum("TotalPurchaseCost").cast("decimal(38,4)").alias("TotalPurchaseCost"),
        F.count(F.lit(1)).alias("PurchaseCount"))


def resum_purchases(grouped: GroupedData, *further: Column) -> DataFrame:
    return grouped.agg(
        *further,
        F.sum("Quantity").cast("bigint").alias("Quantity"),
        F.sum("UnitCost").cast("decimal(38,4)").alias("UnitCost"),
        F.sum("TotalPurchaseCost").cast("decimal(38,4)").alias("TotalPurchaseCost"),
        F.sum("PurchaseCount").cast("bigint").alias("PurchaseCount"))


_ROLLUP_LEVELS = {0: "date", 1: "month", 3: "quarter", 7: "year", 15: "all"}


def _level_name(gid: Column) -> Column:
    expr = None
    for code, name in _ROLLUP_LEVELS.items():
        expr = (F.when(gid == code, F.lit(name)) if expr is None else expr.when(gid == code, F.lit(name)))
    return expr


def date_rollup(day_cells: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """Roll day-level cells up Year > Quarter > Month > Date with a subtotal at each level."""
    with_parts = day_cells.withColumns({"Year": F.trunc("Date", "year"), "Quarter": F.trunc("Date", "quarter"),
                                        "Month": F.trunc("Date", "month")})
    out = with_parts.rollup("Year", "Quarter", "Month", "Date").agg(
        F.grouping_id().alias("_gid"), *measures)
    return out.withColumn("level", _level_name(F.col("_gid"))).drop("_gid")


def cube_date_rollup(fact: DataFrame) -> DataFrame:
    days = fact.groupBy(F.to_date("OrderDate").alias("Date")).agg(
        F.sum("TotalRevenue").alias("TotalRevenue"), F.count(F.lit(1)).alias("SalesCount"),
        F.sum("FreightCost").alias("FreightCost"))
    out = date_rollup(days, [F.sum("TotalRevenue").cast("decimal(38,4)").alias("TotalRevenue"),
                             F.sum("SalesCount").cast("bigint").alias("SalesCount"),
                             F.sum("FreightCost").cast("decimal(38,4)").alias("FreightCost")])
    return (out.withColumn("FreightWithTax", cell_freight_with_tax("FreightCost"))
            .select("level", "Year", "Quarter", "Month", "Date", "TotalRevenue", "SalesCount", "FreightCost",
                    "FreightWithTax")
            .orderBy("Year", "Quarter", "Month", "Date"))


def cube_purchase_date_rollup(fact: DataFrame) -> DataFrame:
    days = purchase_cells(fact, [F.to_date("CreationDate").alias("Date")])
    out = date_rollup(days, [F.sum("Quantity").cast("bigint").alias("Quantity"),
                             F.sum("UnitCost").cast("decimal(38,4)").alias("UnitCost"),
                             F.sum("TotalPurchaseCost").cast("decimal(38,4)").alias("TotalPurchaseCost"),
                             F.sum("PurchaseCount").cast("bigint").alias("PurchaseCount")])
    return out.select("level", "Year", "Quarter", "Month", "Date", *PURCHASE_MEASURES).orderBy(
        "Year", "Quarter", "Month", "Date")


def cube_drill_across(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sales and purchase measures per (product, month), each fact aggregated on its own.

    The two aggregates are stacked and grouped once more, so a missing side
    stays NULL and lines are never multiplied by a pairing.
    """
    s = sales.groupBy(F.col("ProductKey").alias("ProductID"),
                      F.trunc(F.to_date("OrderDate"), "month").alias("Month")).agg(
        F.sum("TotalRevenue").cast("decimal(38,4)").alias("SalesRevenue"),
        F.sum("Quantity").cast("bigint").alias("SalesQuantity"),
        F.count(F.lit(1)).alias("SalesCount"))
    p = purchases.groupBy(F.col("ProductKey").alias("ProductID"),
                          F.trunc(F.to_date("CreationDate"), "month").alias("Month")).agg(
        F.sum("TotalPurchaseCost").cast("decimal(38,4)").alias("PurchaseCost"),
        F.sum("Quantity").cast("bigint").alias("PurchaseQuantity"),
        F.count(F.lit(1)).alias("PurchaseCount"))
    both = s.unionByName(p, allowMissingColumns=True)
    return (both.groupBy("ProductID", "Month").agg(
        *[F.sum(c).alias(c) for c in ["SalesRevenue", "SalesQuantity", "SalesCount", "PurchaseCost",
                                      "PurchaseQuantity", "PurchaseCount"]])
        .select("ProductID", "Month", F.col("SalesRevenue").cast("decimal(38,4)").alias("SalesRevenue"),
                F.col("SalesQuantity").cast("bigint").alias("SalesQuantity"),
                F.col("SalesCount").cast("bigint").alias("SalesCount"),
                F.col("PurchaseCost").cast("decimal(38,4)").alias("PurchaseCost"),
                F.col("PurchaseQuantity").cast("bigint").alias("PurchaseQuantity"),
                F.col("PurchaseCount").cast("bigint").alias("PurchaseCount"))
        .orderBy("ProductID", "Month"))


def cube_members(dims: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Members of each dimension by key with their captions, numbered within the dimension.

    ``dims`` maps a dimension name to (table, key column, caption column).
    Numbering uses a distributed sort, since a dimension can be large.
    """
    parts = [t.select(F.lit(name).alias("dimension"), F.col(k).cast("bigint").alias("member_key"),
                      F.col(c).cast("string").alias("caption"))
             for name, (t, k, c) in dims.items()]
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    ranked = rank_within(allm, ["dimension"], [F.asc_nulls_first("member_key")], "position")
    return ranked.withColumn("position", F.col("position").cast("bigint"))


def attribute_members(dims: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct values of each listed attribute of each dimension, as text, with the number of rows that have them.

    Each dimension is read once: its rows are turned into (attribute, value)
    pairs that every task counts before the shuffle. NULL is a member too.
    """
    parts = [table.select(F.lit(name).alias("dimension"), F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("member")) for a in attributes])))
        .groupBy("dimension", "attribute", "member").agg(F.count(F.lit(1)).alias("members"))
        for name, (table, attributes) in dims.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("dimension", "attribute", "member")


LINES_IN_A_TASK = 400_000  # most lines that a task should join, sort or sum


def tasks_for(spark: SparkSession, lines: int) -> int | None:
    """How many tasks should share about this many lines; None if the session's shuffle partitions are enough."""
    tasks = -(-lines // LINES_IN_A_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def sales_summary(fact: DataFrame, lines: int = 0) -> DataFrame:
    """The stored sales summary: additive measures at (Month, Product, Customer, Employee).

    ``lines`` is about how many lines there are: with many, more tasks than
    the session's number of shuffle partitions share them.
    """
    grain = ["Month", "ProductKey", "CustomerKey", "EmployeeKey"]
    fact = fact.withColumn("Month", F.trunc(F.to_date("OrderDate"), "month"))
    if tasks := tasks_for(fact.sparkSession, lines):
        fact = fact.repartition(tasks, *grain)
    cells = sales_cells(fact, grain)
    return cells.withColumns({"Discount": F.col("Discount").cast("double"),
                              "TaxRate": F.col("TaxRate").cast("double")})


def purchase_summary(fact: DataFrame) -> DataFrame:
    """The stored purchase summary at (Month, Product, Supplier, Employee)."""
    return purchase_cells(fact, [F.trunc(F.to_date("CreationDate"), "month").alias("Month"),
                                 "ProductKey", "SupplierKey", "EmployeeKey"])
