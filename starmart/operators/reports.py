"""Dashboard reports over the sales view.

Every report takes the sales view (after ``report_filter``) and returns a small
result. Counts of "orders" are counts of order lines: the fact has no order id.
An order's freight sits on each of its lines, so freight sums count it once
per line. Rankings break ties by label so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import FREIGHT_TAX_THRESHOLD, ratio_pct
from starmart.functions.text import date_text, money_text, percent_text
from starmart.operators.ranking import with_position

ALL_CATEGORIES = "All"
HISTOGRAM_BINS = 50


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")


def _lines(view: DataFrame) -> Column:
    """Line count of a group: rows of a line view, or summed ``_lines`` of a cell view."""
    if "_lines" in view.columns:
        return F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint")
    return F.count(F.lit(1))


def _high(c: str = "FreightCost") -> Column:
    return F.col(c) >= FREIGHT_TAX_THRESHOLD


def report_filter(view: DataFrame, years: Iterable[int] = (), category: str = ALL_CATEGORIES) -> DataFrame:
    """Keep the chosen years (none chosen keeps all) and one category (or 'All').

    The category is matched exactly, case and spaces included; NULL
    categories only pass 'All'.
    """
    years = [int(y) for y in years]
    if years:
        view = view.where(year_ranges("OrderDate", years) if "OrderDate" in view.columns
                          else F.col("Year").isin(years))
    if category != ALL_CATEGORIES:
        view = view.where(F.col("Category") == F.lit(category))
    return view


def year_ranges(ts: str, years: Iterable[int]) -> Column:
    """``year(ts) IN years`` written as timestamp ranges, which reach the Parquet scan
    as pushed predicates (row groups outside the years are skipped)."""
    cond = F.lit(False)
    for y in sorted(set(int(v) for v in years)):
        lo = F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{y + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
        cond = cond | ((F.col(ts) >= lo) & (F.col(ts) < hi))
    return cond


def kpi_summary(view: DataFrame) -> DataFrame:
    """Revenue, lines, delivered lines and rate, average line value, high-freight
    lines and freight tax; all 0 on no rows."""
    agg = view.agg(
        _money_sum("TotalRevenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("IsDelivered"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.count_if(_high()).alias("high_freight_orders"),
        _money_sum("FreightTax").alias("freight_tax"))
    return agg.select(
        "total_revenue", "total_orders", "delivered_orders",
        ratio_pct("delivered_orders", "total_orders").alias("delivery_rate"),
        F.coalesce(F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")),
                   F.lit(0.0)).alias("avg_order_value"),
        "high_freight_orders", "freight_tax")


def revenue_by_year(view: DataFrame) -> DataFrame:
    return (view.groupBy("Year")
            .agg(_money_sum("TotalRevenue").alias("Revenue"), F.count(F.lit(1)).alias("Orders"))
            .orderBy("Year"))


def revenue_by_month(view: DataFrame) -> DataFrame:
    """Revenue per month, in calendar order (never by month name)."""
    return (view.groupBy("Year", "Month")
            .agg(F.first("MonthName").alias("MonthName"), _money_sum("TotalRevenue").alias("TotalRevenue"))
            .orderBy("Year", "Month"))


def revenue_by_category(view: DataFrame) -> DataFrame:
    return (view.where(F.col("Category").isNotNull()).groupBy("Category")
            .agg(_money_sum("TotalRevenue").alias("Revenue"), _lines(view).alias("Orders"))
            .orderBy(F.desc("Revenue"), F.asc("Category")))


def filter_options(view: DataFrame) -> DataFrame:
    """Years (ascending) and categories ('All' first, then code-point order) on offer.

    Both lists are distinct values of low-cardinality attributes, so the final
    numbering runs over a handful of rows.
    """
    years = (view.select(F.col("Year")).where(F.col("Year").isNotNull()).distinct()
             .select(F.lit("year").alias("filter"), F.col("Year").cast("string").alias("value"),
                     F.col("Year").alias("_order_num"), F.lit(None).cast("string").alias("_order_text")))
    cats = (view.select("Category").where(F.col("Category").isNotNull()).distinct()
            .select(F.lit("category").alias("filter"), F.col("Category").alias("value"),
                    F.lit(1).alias("_order_num"), F.col("Category").alias("_order_text")))
    all_row = (view.sparkSession.range(1).select(F.lit("category").alias("filter"), F.lit(ALL_CATEGORIES).alias("value"),
                                    F.lit(0).alias("_order_num"), F.lit(None).cast("string").alias("_order_text")))
    w = Window.partitionBy("filter").orderBy("_order_num", "_order_text")
    return (years.unionByName(cats).unionByName(all_row)
            .select("filter", "value", F.row_number().over(w).cast("int").alias("position"))
            .orderBy("filter", "position"))


def default_years(view: DataFrame, n: int = 3) -> DataFrame:
    """The latest ``n`` years that have sales."""
    return (view.select("Year").where(F.col("Year").isNotNull()).distinct()
            .orderBy(F.desc("Year")).limit(n))


def data_summary(sales: DataFrame, purchases: DataFrame, filtered_condition: Column) -> DataFrame:
    """Counts of all sales, all purchases and filtered sales, and the order date range.

    Both views feed one aggregate through a union, so no join of one-row results is needed.
    """
    s = sales.select(F.lit(1).alias("_s"), F.lit(0).alias("_p"),
                     F.when(filtered_condition, 1).otherwise(0).alias("_f"), F.col("OrderDate").alias("_d"))
    p = purchases.select(F.lit(0).alias("_s"), F.lit(1).alias("_p"), F.lit(0).alias("_f"),
                         F.lit(None).cast("timestamp_ntz").alias("_d"))
    return s.unionByName(p).agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("all_sales"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("all_purchases"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("filtered_sales"),
        F.min("_d").alias("first_order"), F.max("_d").alias("last_order"))


def filter_condition(years: Iterable[int] = (), category: str = ALL_CATEGORIES) -> Column:
    """The report filter as one boolean expression (for counting kept rows)."""
    cond = F.lit(True)
    years = [int(y) for y in years]
    if years:
        cond = cond & F.col("Year").isin(years)
    if category != ALL_CATEGORIES:
        cond = cond & F.coalesce(F.col("Category") == F.lit(category), F.lit(False))
    return cond


def top_customers(view: DataFrame, n: int = 10) -> DataFrame:
    return (view.where(F.col("CustomerCompany").isNotNull()).groupBy(F.col("CustomerCompany").alias("Customer"))
            .agg(_money_sum("TotalRevenue").alias("Revenue"), _lines(view).alias("Orders"))
            .orderBy(F.desc("Revenue"), F.asc("Customer")).limit(n))


def top_products(view: DataFrame, n: int = 20) -> DataFrame:
    """Top product names by revenue, with quantity sold, lines and money text."""
    top = (view.where(F.col("ProductName").isNotNull()).groupBy(F.col("ProductName").alias("Product"))
           .agg(_money_sum("TotalRevenue").alias("_rev"),
                F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("QuantitySold"),
                _lines(view).alias("NumberOfOrders"))
           .orderBy(F.desc("_rev"), F.asc("Product")).limit(n))
    w = Window.orderBy(F.desc("_rev"), F.asc("Product"))  # over at most n rows
    return (top.select(F.row_number().over(w).cast("int").alias("position"), "Product",
                       money_text("_rev").alias("Revenue"), "QuantitySold", "NumberOfOrders")
            .orderBy("position"))


def recent_sales(view: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` lines, formatted for the detailed revenue table."""
    order = [F.desc_nulls_last("OrderDate"), F.desc_nulls_last("TotalRevenue"),
             F.asc_nulls_last("CustomerCompany"), F.asc_nulls_last("ProductName"),
             F.asc_nulls_last("Quantity"), F.asc_nulls_last("UnitPrice")]
    top = view.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # over at most n rows
    return (top.select(
        F.row_number().over(w).cast("int").alias("position"),
        date_text("OrderDate").alias("OrderDate"),
        "CustomerCompany", "ProductName", "Category", "Quantity",
        money_text("UnitPrice").alias("UnitPrice"), percent_text("Discount").alias("Discount"),
        money_text("TotalRevenue").alias("TotalRevenue"), "OrderStatus")
        .orderBy("position"))


def freight_summary(view: DataFrame) -> DataFrame:
    high = _high()
    return view.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(high).alias("high_freight_lines"),
        F.coalesce(F.sum(F.when(high, F.col("FreightCost"))), F.lit(0)).cast("decimal(38,4)").alias("high_freight_cost"),
        F.coalesce(F.sum(F.when(high, F.col("FreightTax"))), F.lit(0)).cast("decimal(38,4)").alias("high_freight_tax"),
        F.coalesce(F.sum(F.when(high, F.col("FreightWithTax"))), F.lit(0)).cast("decimal(38,4)")
        .alias("high_freight_with_tax"))


def freight_histogram(view: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Freight cost in ``bins`` equal-width bins between its minimum and maximum.

    Bin edges are low = lo + (bin - 1) * w and high = lo + bin * w in doubles;
    each line goes to the bin whose [low, high) holds it (the last bin also
    holds the maximum). The lines are read once, reduced to counts per
    distinct freight value; the range and the bins come from those counts.
    """
    lines = view.select(F.col("FreightCost").cast("double").alias("f")).where(F.col("f").isNotNull())
    # One pass over the lines: counts per distinct freight value (an order's freight repeats on each
    # of its lines), stored once; bounds and bins are then computed from that much smaller table.
    values = lines.groupBy("f").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    bounds = values.agg(F.min("f").alias("lo"), F.max("f").alias("hi")).first()  # one row: the range
    if bounds["lo"] is None:
        return lines.sparkSession.createDataFrame([], "bin int, low double, high double, count bigint")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    w = (hi - lo) / F.lit(float(bins))

    def low(b: Column) -> Column:
        return lo + (b - 1) * w

    def high(b: Column) -> Column:
        return lo + b * w

    n_bins = 1 if bounds["lo"] == bounds["hi"] else bins
    if n_bins == 1:
        bin_of = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((F.col("f") - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
        down = F.when((guess > 1) & (F.col("f") < low(guess)), guess - 1).otherwise(guess)
        bin_of = F.when((down < bins) & (F.col("f") >= high(down)), down + 1).otherwise(down)
    counts = values.select(bin_of.alias("bin"), "n").groupBy("bin").agg(F.sum("n").alias("count"))
    edges = lines.sparkSession.range(1, n_bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (lo if n_bins == 1 else low(F.col("id"))).alias("low"),
        (hi if n_bins == 1 else high(F.col("id"))).alias("high"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "low", "high", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def freight_tax_impact(view: DataFrame) -> DataFrame:
    high = view.where(_high())
    sums = high.agg(_money_sum("FreightCost").alias("without"), _money_sum("FreightWithTax").alias("with"))
    return sums.select(F.expr("stack(2, 'Without Tax', `without`, 'With Tax', `with`) AS (Type, Amount)"))


def high_freight_detail(view: DataFrame) -> DataFrame:
    """Every high-freight line, largest freight first, formatted.

    The number of such lines grows with the data, so positions come from a
    distributed sort rather than a single-task window.
    """
    high = view.where(_high()).select("FreightCost", "OrderDate", "CustomerCompany", "FreightTax", "FreightWithTax")
    order = [F.desc("FreightCost"), F.desc("OrderDate"), F.asc_nulls_last("CustomerCompany")]
    ranked = with_position(high, order, "position")
    return ranked.select(
        "position", date_text("OrderDate").alias("OrderDate"),
        F.col("CustomerCompany").alias("Customer"), money_text("FreightCost").alias("FreightNoTax"),
        money_text("FreightTax").alias("TaxAmount"), money_text("FreightWithTax").alias("FreightWithTax"))


def delivery_summary(view: DataFrame) -> DataFrame:
    agg = view.agg(F.count(F.lit(1)).alias("total_lines"),
                   F.coalesce(F.sum("IsDelivered"), F.lit(0)).cast("bigint").alias("delivered"))
    pct = ratio_pct("delivered", "total_lines")
    return agg.select("total_lines", "delivered", (F.col("total_lines") - F.col("delivered")).alias("not_delivered"),
                      pct.alias("delivered_pct"), (F.lit(100.0) - pct).alias("not_delivered_pct"))


def delivery_status_share(view: DataFrame) -> DataFrame:
    counts = view.groupBy(F.col("DeliveryStatus").alias("Status")).agg(F.count(F.lit(1)).alias("Count"))
    total = F.sum("Count").over(Window.partitionBy())  # over at most two rows
    return (counts.select("Status", "Count", (F.col("Count") * 100.0 / total).alias("Percent"))
            .orderBy(F.desc("Count"), F.asc("Status")))


def delivery_by_month(view: DataFrame) -> DataFrame:
    return (view.groupBy("Year", "Month", "MonthYear", "DeliveryStatus").agg(F.count(F.lit(1)).alias("Count"))
            .orderBy("Year", "Month", "DeliveryStatus").select("MonthYear", "DeliveryStatus", "Count"))


def delivery_crosstab(view: DataFrame, by: str, n: int | None = 10) -> DataFrame:
    """Delivered and undelivered lines per label, with total and rate to one decimal.

    Both status columns always exist. The rate is computed in decimals and
    rounded half-even, so 1 of 16 gives 6.2.
    """
    agg = (view.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.coalesce(F.sum("IsDelivered"), F.lit(0)).cast("bigint").alias("Delivered"),
                _lines(view).alias("Total")))
    rate = F.bround(F.col("Delivered").cast("decimal(20,0)") * 100 / F.col("Total").cast("decimal(20,0)"), 1)
    out = agg.select(by, "Delivered", (F.col("Total") - F.col("Delivered")).alias("NotDelivered"), "Total",
                     rate.cast("double").alias("DeliveryRate"))
    out = out.orderBy(F.desc("Total"), F.asc(by))
    return out.limit(n) if n else out


def delivery_rate_by_category_month(view: DataFrame) -> DataFrame:
    agg = (view.where(F.col("Category").isNotNull()).groupBy("Year", "Month", "Category")
           .agg(_lines(view).alias("lines"),
                F.coalesce(F.sum("IsDelivered"), F.lit(0)).cast("bigint").alias("delivered")))
    return agg.select("Year", "Month", "Category", "lines", "delivered",
                      ratio_pct("delivered", "lines").alias("delivery_rate")).orderBy("Year", "Month", "Category")


def ordered_vs_realised_revenue(view: DataFrame) -> DataFrame:
    agg = view.groupBy("Year").agg(
        _money_sum("TotalRevenue").alias("ordered"),
        F.coalesce(F.sum(F.when(F.col("IsDelivered") == 1, F.col("TotalRevenue"))), F.lit(0))
        .cast("decimal(38,4)").alias("realised"))
    return agg.select("Year", "ordered", "realised",
                      ratio_pct("realised", "ordered").alias("realised_pct")).orderBy("Year")


def freight_tax_row_vs_cell(view: DataFrame, rate: float = 0.10) -> DataFrame:
    """Per month: tax charged line by line against tax on the month's summed freight."""
    agg = view.groupBy("Year", "Month").agg(_money_sum("FreightCost").alias("freight"),
                                            _money_sum("FreightTax").alias("row_tax"))
    cell = F.when(F.col("freight") >= FREIGHT_TAX_THRESHOLD,
                  F.col("freight") * F.lit(rate).cast("decimal(4,2)")).otherwise(F.lit(0)).cast("decimal(38,4)")
    return (agg.withColumn("cell_tax", cell)
            .select("Year", "Month", "freight", "row_tax", "cell_tax",
                    (F.col("cell_tax") - F.col("row_tax")).cast("decimal(38,4)").alias("difference"))
            .orderBy("Year", "Month"))
