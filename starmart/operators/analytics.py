"""Analyses across both facts: margins, growth, activity, spend rankings, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import rank_within

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _money(c: str):
    return F.sum(c).cast("decimal(38,4)")


def category_margin_by_year(sales: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue against purchase cost per (calendar year, product category), with the margin.

    Each fact is reduced to (year, product) cells before the product join;
    the two sides are stacked and grouped, so a NULL category is its own
    member and a side without lines counts 0.
    """
    p = products.select(F.col("ProductID").alias("ProductKey"), "Category")
    s = (sales.groupBy(F.year("OrderDate").cast("int").alias("Year"), "ProductKey")
         .agg(_money("TotalRevenue").alias("revenue"))
         .join(p, "ProductKey", "left").select("Year", "Category", "revenue",
                                              F.lit(None).cast("decimal(38,4)").alias("cost")))
    c = (purchases.groupBy(F.year("CreationDate").cast("int").alias("Year"), "ProductKey")
         .agg(_money("TotalPurchaseCost").alias("cost"))
         .join(p, "ProductKey", "left").select("Year", "Category",
                                              F.lit(None).cast("decimal(38,4)").alias("revenue"), "cost"))
    both = s.unionByName(c).groupBy("Year", "Category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,4)").alias("cost"))
    return both.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)")).orderBy(
        "Year", "Category")


def revenue_by_country_year(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, lines and distinct buying customers per customer country and year.

    Lines are first reduced to (customer, year) cells, so the distinct count
    is a plain count of cells per (country, year).
    """
    cells = sales.groupBy("CustomerKey", F.year("OrderDate").cast("int").alias("Year")).agg(
        F.sum("TotalRevenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    c = customers.select(F.col("CustomerID").alias("CustomerKey"), "CountryRegion")
    return (cells.join(c, "CustomerKey", "left").groupBy("CountryRegion", "Year")
            .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.count("CustomerKey").cast("bigint").alias("customers"))
            .orderBy("CountryRegion", "Year"))


def category_revenue_growth(view: DataFrame) -> DataFrame:
    """Revenue per (category, year) against the same category's revenue the year before."""
    cur = (view.where(F.col("Category").isNotNull()).groupBy("Category", "Year")
           .agg(_money("TotalRevenue").alias("revenue")))
    prev = cur.select("Category", (F.col("Year") + 1).alias("Year"), F.col("revenue").alias("prior_revenue"))
    out = cur.join(prev, ["Category", "Year"], "left")
    growth = F.when(F.col("prior_revenue").isNull() | (F.col("prior_revenue") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("revenue") - F.col("prior_revenue")).cast("double") * 100.0
                   / F.col("prior_revenue").cast("double"))
    return out.select("Category", "Year", "revenue", "prior_revenue", growth.alias("growth_pct")).orderBy(
        "Category", "Year")


def employee_activity(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per employee member: sales lines and revenue, purchase lines and cost.

    Every non-NULL employee key of a fact line is a member (a source
    employee or its placeholder), so the keys themselves list the members
    with activity.
    """
    s = sales.where(F.col("EmployeeKey").isNotNull()).groupBy("EmployeeKey").agg(
        F.count(F.lit(1)).alias("sales_lines"), F.sum("TotalRevenue").alias("sales_revenue"))
    p = purchases.where(F.col("EmployeeKey").isNotNull()).groupBy("EmployeeKey").agg(
        F.count(F.lit(1)).alias("purchase_lines"), F.sum("TotalPurchaseCost").alias("purchase_cost"))
    both = s.unionByName(p, allowMissingColumns=True).groupBy(F.col("EmployeeKey").alias("EmployeeID")).agg(
        F.coalesce(F.sum("sales_lines"), F.lit(0)).cast("bigint").alias("sales_lines"),
        F.coalesce(F.sum("sales_revenue"), F.lit(0)).cast("decimal(38,4)").alias("sales_revenue"),
        F.coalesce(F.sum("purchase_lines"), F.lit(0)).cast("bigint").alias("purchase_lines"),
        F.coalesce(F.sum("purchase_cost"), F.lit(0)).cast("decimal(38,4)").alias("purchase_cost"))
    return both.orderBy("EmployeeID")


def supplier_spend_by_year(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Spend per (supplier, year), ranked within the year by cost (ties by supplier key).

    A year holds every supplier, so the ranking uses a distributed sort
    rather than a window partitioned by year.
    """
    cells = purchases.groupBy("SupplierKey", F.year("CreationDate").cast("int").alias("Year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").cast("bigint").alias("quantity"),
        _money("TotalPurchaseCost").alias("cost"))
    s = suppliers.select(F.col("SupplierID").alias("SupplierKey"), "Company")
    labelled = cells.join(s, "SupplierKey", "left")
    ranked = rank_within(labelled, ["Year"], [F.desc("cost"), F.asc("SupplierKey")], "rank")
    return ranked.select("SupplierKey", "Year", "Company", "lines", "quantity", "cost", "rank")


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month (1% standard error)."""
    return (sales.groupBy(F.year("OrderDate").cast("int").alias("Year"), F.month("OrderDate").cast("int").alias("Month"))
            .agg(F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("customers_estimate"))
            .orderBy("Year", "Month"))


def approx_freight_quantiles(sales: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Freight-cost quantiles from a mergeable sketch (rank error at most 1/accuracy)."""
    qs = list(quantiles)
    agg = sales.where(F.col("FreightCost").isNotNull()).agg(
        F.percentile_approx(F.col("FreightCost").cast("double"), qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("freight"))
    return (agg.where(F.col("_v").isNotNull()).select(F.explode(pairs).alias("_p"))
            .select(F.col("_p.q").cast("double").alias("q"), F.col("_p.freight").cast("double").alias("freight")))


def customer_cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and buying customers per cohort (calendar year of a customer's first order) and year.

    Lines are reduced to (customer, year) cells first; the first-order year
    is the smallest year of a customer's cells, so no second pass over the
    lines is needed.
    """
    cells = sales.groupBy("CustomerKey", F.year("OrderDate").cast("int").alias("Year")).agg(
        F.sum("TotalRevenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    firsts = cells.groupBy("CustomerKey").agg(F.min("Year").alias("Cohort"))
    return (cells.join(firsts, "CustomerKey", "inner").groupBy("Cohort", "Year")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
                 F.sum("lines").cast("bigint").alias("lines"))
            .select("Cohort", "Year", "customers", "revenue", "lines").orderBy("Cohort", "Year"))


def category_mix_by_country(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each product category's share of revenue per customer country and year.

    Lines are reduced to (customer, product, year) cells before the two label
    joins; NULL country and NULL category are their own members.
    """
    cells = sales.groupBy("CustomerKey", "ProductKey", F.year("OrderDate").cast("int").alias("Year")).agg(
        F.sum("TotalRevenue").alias("revenue"))
    c = customers.select(F.col("CustomerID").alias("CustomerKey"), "CountryRegion")
    p = products.select(F.col("ProductID").alias("ProductKey"), "Category")
    by = (cells.join(c, "CustomerKey", "left").join(p, "ProductKey", "left")
          .groupBy("CountryRegion", "Year", "Category").agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue")))
    totals = by.groupBy("CountryRegion", "Year").agg(F.sum("revenue").alias("_total"))
    return (by.join(totals.withColumnRenamed("CountryRegion", "_c").withColumnRenamed("Year", "_y"),
                    [by["CountryRegion"].eqNullSafe(F.col("_c")), by["Year"] == F.col("_y")], "inner")
            .select("CountryRegion", "Year", "Category", "revenue",
                    F.coalesce(F.try_divide(F.col("revenue").cast("double") * 100.0, F.col("_total").cast("double")),
                               F.lit(0.0)).alias("share_pct"))
            .orderBy("CountryRegion", "Year", "Category"))
