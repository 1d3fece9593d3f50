"""Buying and selling decisions: what to reorder, which suppliers are late, what sells together, who buys most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.integrity import with_surrogate_key

BASKET = 256  # products of an order that are paired in one piece; larger orders are split


def reorder_list(stock: DataFrame) -> DataFrame:
    """Products still sold whose stock, with what is on order, is at or below their reorder level."""
    return (stock.where(~F.coalesce("discontinued", F.lit(False)) & (F.col("on_hand") + F.col("on_order") <= F.col("ReorderLevel")))
            .select("ProductID", "ProductName", "on_hand", "on_order", "ReorderLevel").orderBy("ProductID"))


def purchase_lead_times(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Mean calendar days from creation to the expected and the received date per supplier, and its late lines."""
    created, expected, received = (F.to_date(c) for c in ("CreationDate", "ExpectedDate", "ReceivedDate"))
    per_supplier = deliveries.groupBy("SupplierKey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ExpectedDate").alias("expected_lines"),
        F.avg(F.date_diff(expected, created)).alias("expected_days"),
        F.count("ReceivedDate").alias("received_lines"),
        F.avg(F.date_diff(received, created)).alias("received_days"),
        F.count_if(received > expected).alias("late_lines"))
    names = suppliers.select(F.col("SupplierID").alias("SupplierKey"), "Company")
    return (per_supplier.join(names, "SupplierKey", "left")
            .select("SupplierKey", "Company", *per_supplier.columns[1:]).orderBy("SupplierKey"))


def product_pairs(baskets: DataFrame, piece: int = BASKET) -> DataFrame:
    """(a, b, orders): how many orders hold both products, for each pair a < b that shares an order.

    The products of an order are gathered in pieces of about ``piece``. Most
    orders are one piece and are paired where they are; the pieces of a larger
    order meet two by two, so no task has to hold or pair all of it.
    """
    order = ["source", "OrderID"]
    large = (baskets.groupBy(*order).count().where(F.col("count") > piece)
             .select(*order, F.ceil(F.col("count") / piece).alias("pieces")))
    pieces = (baskets.join(large, order, "left")
              .groupBy(*order, "pieces", F.pmod(F.xxhash64("ProductID"), F.coalesce("pieces", F.lit(1))).alias("piece"))
              .agg(F.collect_list("ProductID").alias("products")))
    whole = pieces.where(F.col("pieces").isNull()).select(F.col("products").alias("left"), F.col("products").alias("right"))
    split = pieces.where(F.col("pieces").isNotNull())
    met = split.select(*order, F.col("products").alias("left")).join(split.select(*order, F.col("products").alias("right")), order)
    return (whole.unionByName(met.select("left", "right"))
            .select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b"))
            .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")))


def bought_together(baskets: DataFrame, most: int = 5) -> DataFrame:
    """For each product, the ``most`` others that share the most orders with it, and their share of its orders."""
    pairs = product_pairs(baskets)
    both_ways = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("ProductID"), F.col("b").alias("OtherID"), "orders"),
        F.struct(F.col("b").alias("ProductID"), F.col("a").alias("OtherID"), "orders"))))
    best_first = Window.partitionBy("ProductID").orderBy(F.desc("orders"), "OtherID")
    top = both_ways.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    held = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("held"))
    return (top.join(held, "ProductID")
            .select("ProductID", "rank", "OtherID", "orders", (F.col("orders") / F.col("held")).alias("share"))
            .orderBy("ProductID", "rank"))


def customer_segments(sales: DataFrame, customers: DataFrame, best: int = 5) -> DataFrame:
    """Customers scored from ``best`` to 1 by how recently, how often and for how much they buy.

    A score tells how large a part of all customers is strictly better, so
    equal figures share a score. All three figures are ranked in one
    distributed sort.
    """
    figures = sales.groupBy("CustomerKey", F.to_date("OrderDate").alias("day")).agg(F.sum("TotalRevenue").alias("revenue")).groupBy(
        "CustomerKey").agg(F.max("day").alias("last_order"), F.count(F.lit(1)).alias("order_days"),
                           F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    scored = {"recency": F.unix_date("last_order"), "frequency": F.col("order_days"), "value": F.col("revenue")}
    rows = figures.select("*", F.inline(F.array(*[
        F.struct(F.lit(name).alias("figure"), c.cast("decimal(38,4)").alias("amount")) for name, c in scored.items()])))
    ranked = with_surrogate_key(rows.orderBy("figure", F.desc("amount")), "place")
    firsts = ranked.groupBy("figure", "amount").agg(F.min("place").alias("first"))
    starts = ranked.groupBy("figure").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("customers"))

    def score(name: str) -> Column:
        return F.max(F.when(F.col("figure") == name, F.col("score"))).cast("int").alias(name)

    scores = (ranked.join(firsts, ["figure", "amount"]).join(starts, "figure")
              .withColumn("score", best - F.floor(best * (F.col("first") - F.col("start")) / F.col("customers")))
              .groupBy(*figures.columns).agg(*[score(name) for name in scored]))
    names = customers.select(F.col("CustomerID").alias("CustomerKey"), "Company")
    return (scores.join(names, "CustomerKey", "left")
            .select("CustomerKey", "Company", "last_order", "order_days", "revenue", *scored).orderBy("CustomerKey"))
