"""Entry points: one function per report or job, each taking (spark, folder).

``folder`` holds the raw source tables as ``<name>.parquet``. Every function
reads them with declared schemas, builds what it needs of the star lazily
(see ``starmart.plans.star``) and returns a DataFrame; jobs that store
results write below the session's shared checkpoint folder unless given an
explicit location. Report parameters (years, category, ...) default to the
dashboard's opening state.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.coerce import whole_number
from starmart.operators import analytics, checks, cube, fifo, forecast, purchasing, reports
from starmart.operators import cube_query as cubes
from starmart.operators.calendar import dim_date as calendar_days
from starmart.operators.views import labelled_sales_cells
from starmart.operators.views import purchases_view as _purchases_view
from starmart.operators.views import sales_view as _sales_view
from starmart.plans import load, update
from starmart.plans.star import StarBuild
from starmart.plans.stored import StoredStar
from starmart.schemas import FACT_DATES, FOREIGN_KEYS, PRIMARY_KEYS, WAREHOUSE
from starmart.session import new_run_id, work_folder
from starmart.sources import catalog, csv_exports, jdbc
from starmart.sources.store import TableStore
from starmart.sources.tables import Sources, read_sources
from starmart.streaming import sales_stream

ALL = reports.ALL_CATEGORIES
# Default slice of the sales cube: three customer countries over the last two full years.
SLICE_COUNTRIES = ("Germany", "Japan", "Canada")
SLICE_YEARS = (2023, 2024)


def star(spark: SparkSession, folder: str, **options):
    """The star behind ``folder``: read back from a published warehouse, or built
    lazily from the raw tables when ``folder`` holds source exports.

    Jobs that rebuild the load itself (facts, checks, load, streams) always
    use the raw tables via ``raw_star``.
    """
    if StoredStar.holds_warehouse(spark, folder):
        return StoredStar(spark, folder)
    return raw_star(spark, folder, **options)


def raw_star(spark: SparkSession, folder: str, **options) -> StarBuild:
    """The lazily built star over the raw tables in ``folder``."""
    return StarBuild(read_sources(spark, folder), **options)


def sales_lines_view(sb: StarBuild, *columns: str, keep_keys: bool = False) -> DataFrame:
    """The sales view without surrogate keys: what every sales report aggregates.

    Naming ``columns`` limits the view (and its dimension joins) to what a
    report reads; no names means every column.
    """
    return _sales_view(sb.sales_fact_lines, sb.dim_customer, sb.dim_product, sb.employees, keep_keys,
                       columns or None)


def purchase_lines_view(sb: StarBuild, *columns: str) -> DataFrame:
    return _purchases_view(sb.purchase_fact_lines, sb.dim_supplier, sb.dim_product, sb.employees,
                           columns or None)


# Columns of the sales view that every report may read without a dimension join.
FACT_SIDE = ["OrderDate", "Quantity", "UnitPrice", "Discount", "TotalRevenue", "FreightCost", "TaxRate",
             "OrderStatus", "Year", "Month", "MonthName", "MonthYear", "IsDelivered", "DeliveryStatus",
             "FreightTax", "FreightWithTax"]


def _label_cells(spark, folder, years=(), category=ALL, labels=(), groups=()) -> DataFrame:
    """Key cells labelled for a report grouped by labels, after the report filter.

    The year filter runs on the lines (as pushed date ranges); a category
    filter adds the product key to the cells and runs after labelling.
    """
    sb = star(spark, folder)
    lines = sb.sales_fact_lines
    years = list(years)
    if years:
        lines = lines.where(reports.year_ranges("OrderDate", years))
    wanted = list(labels) + (["Category"] if category != ALL and "Category" not in labels else [])
    cells = labelled_sales_cells(lines, sb.dim_customer, sb.dim_product, sb.employees, wanted, groups)
    return reports.report_filter(cells, (), category)


def _filtered(spark, folder, years=(), category=ALL, labels=()) -> DataFrame:
    """The sales view after the report filter, with the fact-side columns and ``labels``."""
    needed = list(labels) + (["Category"] if category != ALL and "Category" not in labels else [])
    view = sales_lines_view(star(spark, folder), *FACT_SIDE, *needed)
    return reports.report_filter(view, years, category)


# ---- dimensions, facts and views ----------------------------------------------------------

def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return raw_star(spark, folder).dim_product


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return raw_star(spark, folder).dim_customer


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return raw_star(spark, folder).dim_supplier


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    return raw_star(spark, folder).dim_employee


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return raw_star(spark, folder).fact_sales


def fact_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return raw_star(spark, folder).fact_purchases


def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    sb = raw_star(spark, folder)
    return _sales_view(sb.fact_sales, sb.dim_customer, sb.dim_product, sb.employees)


def purchases_view(spark: SparkSession, folder: str) -> DataFrame:
    sb = raw_star(spark, folder)
    return _purchases_view(sb.fact_purchases, sb.dim_supplier, sb.dim_product, sb.employees)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    sb = raw_star(spark, folder)
    return calendar_dimension(sb)


def calendar_dimension(sb: StarBuild) -> DataFrame:
    days = (sb.sales_fact_lines.select(F.col("OrderDate").alias("day"))
            .unionByName(sb.purchase_fact_lines.select(F.col("CreationDate").alias("day"))))
    return calendar_days(days, "day")


def rejected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Source B customers lost to non-numeric IDs, with the sales lines lost with them."""
    return lost_customers(read_sources(spark, folder))


def lost_customers(src: Sources) -> DataFrame:
    rejected = (src["br_contacts"].where((F.col("Kind") == "customer") & whole_number("ID").isNull())
                .select("ID", "CompanyName"))
    lines = (src["br_order_details"].select("OrderID").join(src["br_orders"].select("OrderID", "CustomerID"),
                                                             "OrderID", "inner")
             .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("sales_lines")))
    return (rejected.join(lines, rejected["ID"] == lines["CustomerID"], "left")
            .select("ID", "CompanyName", F.coalesce(F.col("sales_lines"), F.lit(0)).cast("bigint").alias("sales_lines"))
            .orderBy("ID"))


# ---- dashboard reports ---------------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.kpi_summary(_filtered(spark, folder, years, category))


def revenue_by_year(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.revenue_by_year(_filtered(spark, folder, years, category))


def revenue_by_month(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.revenue_by_month(_filtered(spark, folder, years, category))


def revenue_by_category(spark: SparkSession, folder: str, years: Iterable[int] = (),
                        category: str = ALL) -> DataFrame:
    return reports.revenue_by_category(_label_cells(spark, folder, years, category, ("Category",)))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_options(sales_lines_view(star(spark, folder), "Year", "Category"))


def default_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.default_years(sales_lines_view(star(spark, folder), "Year"))


def data_summary(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    sb = star(spark, folder)
    sales = sales_lines_view(sb, "OrderDate", "Year", *(["Category"] if category != ALL else []))
    return reports.data_summary(sales, purchase_lines_view(sb, "CreationDate"),
                                reports.filter_condition(years, category))


def dashboard_default_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for the latest three years with sales, all categories."""
    sb = star(spark, folder)
    years = [r["Year"] for r in reports.default_years(sales_lines_view(sb, "Year")).collect()]  # at most 3
    if not years:
        return reports.kpi_summary(sales_lines_view(sb, *FACT_SIDE))
    return reports.kpi_summary(reports.report_filter(sales_lines_view(sb, *FACT_SIDE), years))


def top_customers(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.top_customers(_label_cells(spark, folder, years, category, ("CustomerCompany",)))


def top_products(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.top_products(_label_cells(spark, folder, years, category, ("ProductName",)))


def recent_sales(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL,
                 n: int = 100) -> DataFrame:
    """The ``n`` newest lines, formatted.

    Candidates come from the unlabelled lines: a distributed top-``n`` by
    date and revenue, widened by every line tied with the last one on both,
    since the label tie-breaks cannot reach further. Only the candidates are
    joined to their labels and ordered in full.
    """
    sb = star(spark, folder)
    lines = sb.sales_fact_lines
    years = list(years)
    if years:
        lines = lines.where(reports.year_ranges("OrderDate", years))
    if category != ALL:
        keys = sb.dim_product.where(F.col("Category") == F.lit(category)).select(F.col("ProductID").alias("ProductKey"))
        lines = lines.join(keys, "ProductKey", "left_semi")
    top = lines.select("OrderDate", "TotalRevenue").orderBy(
        F.desc_nulls_last("OrderDate"), F.desc_nulls_last("TotalRevenue")).limit(n).collect()  # at most n rows
    if len(top) == n:
        last_revenue = top[-1]["TotalRevenue"]
        last_date = F.lit(top[-1]["OrderDate"].isoformat(sep=" ")).cast("timestamp_ntz")
        newer = F.col("OrderDate") > last_date
        same_day = F.col("OrderDate") == last_date
        if last_revenue is not None:
            same_day = same_day & (F.col("TotalRevenue") >= F.lit(last_revenue))
        lines = lines.where(newer | same_day)
    view = _sales_view(lines, sb.dim_customer, sb.dim_product, sb.employees,
                       columns=FACT_SIDE + ["CustomerCompany", "ProductName", "Category"])
    return reports.recent_sales(view, n)


def freight_summary(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.freight_summary(_filtered(spark, folder, years, category))


def freight_histogram(spark: SparkSession, folder: str, years: Iterable[int] = (),
                      category: str = ALL) -> DataFrame:
    return reports.freight_histogram(_filtered(spark, folder, years, category))


def freight_tax_impact(spark: SparkSession, folder: str, years: Iterable[int] = (),
                       category: str = ALL) -> DataFrame:
    return reports.freight_tax_impact(_filtered(spark, folder, years, category))


def high_freight_detail(spark: SparkSession, folder: str, years: Iterable[int] = (),
                        category: str = ALL) -> DataFrame:
    return reports.high_freight_detail(_filtered(spark, folder, years, category, ("CustomerCompany",)))


def delivery_summary(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.delivery_summary(_filtered(spark, folder, years, category))


def delivery_status_share(spark: SparkSession, folder: str, years: Iterable[int] = (),
                          category: str = ALL) -> DataFrame:
    return reports.delivery_status_share(_filtered(spark, folder, years, category))


def delivery_by_month(spark: SparkSession, folder: str, years: Iterable[int] = (), category: str = ALL) -> DataFrame:
    return reports.delivery_by_month(_filtered(spark, folder, years, category))


def delivery_by_employee(spark: SparkSession, folder: str, years: Iterable[int] = (),
                         category: str = ALL) -> DataFrame:
    return reports.delivery_crosstab(_label_cells(spark, folder, years, category, ("EmployeeName",)), "EmployeeName")


def delivery_by_customer(spark: SparkSession, folder: str, years: Iterable[int] = (),
                         category: str = ALL) -> DataFrame:
    return reports.delivery_crosstab(_label_cells(spark, folder, years, category, ("CustomerCompany",)),
                                     "CustomerCompany")


def delivery_rate_by_category_month(spark: SparkSession, folder: str, years: Iterable[int] = (),
                                    category: str = ALL) -> DataFrame:
    return reports.delivery_rate_by_category_month(_label_cells(spark, folder, years, category, ("Category",),
                                                                      ("Year", "Month")))


def ordered_vs_realised_revenue(spark: SparkSession, folder: str, years: Iterable[int] = (),
                                category: str = ALL) -> DataFrame:
    return reports.ordered_vs_realised_revenue(_filtered(spark, folder, years, category))


def freight_tax_row_vs_cell(spark: SparkSession, folder: str) -> DataFrame:
    return reports.freight_tax_row_vs_cell(sales_lines_view(star(spark, folder), *FACT_SIDE))


# ---- analyses across both facts ---------------------------------------------------------------

def category_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    sb = star(spark, folder)
    return analytics.category_margin_by_year(sb.sales_fact_lines, sb.purchase_fact_lines, sb.dim_product)


def revenue_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    sb = star(spark, folder)
    return analytics.revenue_by_country_year(sb.sales_fact_lines, sb.dim_customer)


def category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_revenue_growth(_label_cells(spark, folder, (), ALL, ("Category",), ("Year",)))


def employee_activity(spark: SparkSession, folder: str) -> DataFrame:
    sb = star(spark, folder)
    return analytics.employee_activity(sb.sales_fact_lines, sb.purchase_fact_lines)


def supplier_spend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    sb = star(spark, folder)
    return analytics.supplier_spend_by_year(sb.purchase_fact_lines, sb.dim_supplier)


def customer_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohort_revenue(star(spark, folder).sales_fact_lines)


def category_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    sb = star(spark, folder)
    return analytics.category_mix_by_country(sb.sales_fact_lines, sb.dim_customer, sb.dim_product)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(star(spark, folder).sales_fact_lines)


def approx_freight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_freight_quantiles(star(spark, folder).sales_fact_lines)


# ---- buying and selling ------------------------------------------------------------------------

def reorder_list(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose stock, with what is on order, has fallen to their reorder level."""
    return purchasing.reorder_list(raw_star(spark, folder).product_stock)


def purchase_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a purchase's creation to its expected and its received date, per supplier."""
    sb = raw_star(spark, folder)
    return purchasing.purchase_lead_times(sb.purchase_deliveries, sb.dim_supplier)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others most often bought in the same order."""
    return purchasing.bought_together(raw_star(spark, folder).baskets)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with sales, scored by how recently, how often and for how much they buy."""
    sb = star(spark, folder)
    return purchasing.customer_segments(sb.sales_fact_lines, sb.dim_customer)


def fifo_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per product and year, with the units sold costed first in, first out."""
    sb = star(spark, folder)
    return fifo.fifo_margin(sb.sales_fact_lines, sb.purchase_fact_lines, sb.dim_product)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units each product is expected to sell in each of the next three months, with the last three as a test."""
    return forecast.demand_forecast(star(spark, folder).sales_fact_lines)


# ---- cube ------------------------------------------------------------------------------------

def cube_query(spark: SparkSession, folder: str, group: str = "sales", attributes: Sequence[str] = ("City", "JobTitle"),
               filters: Mapping[str, Iterable] | None = None, subtotals: bool = True) -> DataFrame:
    """A measure group (``sales`` or ``purchases``) by any attributes of the dimensions its fact links to.

    ``filters`` maps attributes to allowed values; see ``starmart.operators.cube_query``.
    """
    return _cube(star(spark, folder), group, attributes, filters, subtotals)


def _cube(sb, group: str, attributes: Sequence[str], filters=None, subtotals: bool = False,
          summary: DataFrame | None = None) -> DataFrame:
    dims = {"customer": sb.dim_customer, "supplier": sb.dim_supplier, "product": sb.dim_product, "employee": sb.employees}
    facts = summary if summary is not None else sb.sales_fact_lines if group == "sales" else sb.purchase_fact_lines
    return cubes.cube_query(cubes.GROUPS[group], facts, dims, attributes, filters, subtotals, summary is not None)


def cube_query_stored(spark: SparkSession, folder: str, group: str = "purchases",
                      attributes: Sequence[str] = ("Quarter", "supplier.CountryRegion", "Category"),
                      filters: Mapping[str, Iterable] | None = None, subtotals: bool = False, cube_folder: str | None = None) -> DataFrame:
    """A cube query answered from the summaries that ``cube_process`` stored, never from the facts.

    ``cube_folder`` is where they are; without one they are stored first. Questions finer than the summary fail.
    """
    if cube_folder is None:
        cube_folder = work_folder(spark, "cube")
        cube_process(spark, folder, cube_folder)
    summary = TableStore(spark, cube_folder).read("sales_summary" if group == "sales" else "purchase_summary").drop("Year")
    out = _cube(star(spark, folder), group, attributes, filters, subtotals, summary)
    return out.withColumnRenamed("supplier_CountryRegion", "SupplierCountry")


def cube_sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year, product category and employee; lines without an employee are the Unknown member."""
    return _cube(star(spark, folder), "sales", ("Year", "Category", "EmployeeID", "employee.LastName")).withColumnRenamed(
        "employee_LastName", "Employee")


def cube_purchase_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by year, product category and supplier."""
    return _cube(star(spark, folder), "purchases", ("Year", "Category", "SupplierID", "supplier.Company")).withColumnRenamed(
        "supplier_Company", "Supplier")


def cube_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at all eight combinations of year, category and customer country and their All level."""
    return _cube(star(spark, folder), "sales", ("Year", "Category", "CountryRegion"), subtotals=True).select(
        "Year", "Category", "CountryRegion", "level", "TotalRevenue", "SalesCount", "FreightCost", "FreightWithTax")


def cube_date_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return cube.cube_date_rollup(star(spark, folder).sales_fact_lines)


def cube_purchase_date_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return cube.cube_purchase_date_rollup(star(spark, folder).purchase_fact_lines)


def cube_slice(spark: SparkSession, folder: str, countries: Iterable[str] = SLICE_COUNTRIES,
               years: Iterable[int] = SLICE_YEARS) -> DataFrame:
    """Sales of the chosen customer countries and years by category and month of year; an empty set keeps nothing."""
    return _cube(star(spark, folder), "sales", ("Category", "MonthOfYear"),
                 {"CountryRegion": countries, "Year": [date(int(y), 1, 1) for y in years]})


def cube_drill_across(spark: SparkSession, folder: str) -> DataFrame:
    sb = star(spark, folder)
    return cube.cube_drill_across(sb.sales_fact_lines, sb.purchase_fact_lines)


def cube_members(spark: SparkSession, folder: str) -> DataFrame:
    sb = raw_star(spark, folder)
    return cube.cube_members({
        "customer": (sb.dim_customer, "CustomerID", "Company"),
        "supplier": (sb.dim_supplier, "SupplierID", "Company"),
        "product": (sb.dim_product, "ProductID", "ProductName"),
        "employee": (sb.dim_employee, "EmployeeID", "LastName"),
    })


def cube_attribute_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every descriptive attribute of the cube's dimensions, to browse and filter by."""
    sb = star(spark, folder)
    person = ("FirstName", "LastName", "City", "CountryRegion")
    return cube.attribute_members({
        "customer": (sb.dim_customer, person),
        "supplier": (sb.dim_supplier, person),
        "product": (sb.dim_product, ("ProductCode", "Category", "StandardCost", "ListPrice", "ReorderLevel")),
        "employee": (sb.dim_employee, ("Company", "FirstName", "JobTitle")),
    })


def cube_sales_lines(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """The sales fact as its own cube dimension: each sales key with its three foreign keys.

    ``where`` is an optional filter over those four columns.
    """
    lines = raw_star(spark, folder).fact_sales.select("SalesKey", "CustomerKey", "EmployeeKey", "ProductKey")
    return lines.where(where) if where is not None else lines


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the six warehouse tables as the load builds them."""
    sb = raw_star(spark, folder)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in {
        "dim_product": sb.dim_product, "dim_customer": sb.dim_customer, "dim_supplier": sb.dim_supplier,
        "dim_employee": sb.dim_employee, "fact_sales": sb.sales_fact_lines,
        "fact_purchases": sb.purchase_fact_lines}.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.orderBy("table")


def cube_key_check(spark: SparkSession, folder: str) -> DataFrame:
    sb = raw_star(spark, folder)
    return cube_key_violations(sb, loaded_days(sb))


def loaded_days(sb: StarBuild) -> DataFrame:
    """The calendar over the loaded lines' days, from the stored keys instead of the lines."""
    days = sb.line_keys.where(F.col("column").isin("OrderDate", "CreationDate") & (F.col("loaded") > 0))
    return calendar_days(days.select(F.date_from_unix_date(F.col("key").cast("int")).alias("day")), "day")


def cube_key_violations(sb: StarBuild, calendar: DataFrame) -> DataFrame:
    return checks.cube_key_check(
        {"dim_product": (sb.dim_product, "ProductID"), "dim_customer": (sb.dim_customer, "CustomerID"),
         "dim_supplier": (sb.dim_supplier, "SupplierID"), "dim_employee": (sb.dim_employee, "EmployeeID")},
        calendar, sb.line_keys.where(F.col("loaded") > 0),
        {**{bound: dim for bound, (dim, _) in FOREIGN_KEYS.items()},
         ("fact_sales", "OrderDate"): "dim_date", ("fact_purchases", "CreationDate"): "dim_date"})


# ---- load checks -------------------------------------------------------------------------------

def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    sb = raw_star(spark, folder)
    sb.checkpoint_lines()
    return checks.constraint_check(sb.tables())


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values without a member, before the load repairs them."""
    sb = raw_star(spark, folder)
    dims = {"dim_customer": sb.customer_members, "dim_supplier": sb.supplier_members, "dim_product": sb.product_members,
            "dim_employee": sb.employees.select("EmployeeID")}
    bindings = {bound: dim for bound, (dim, _) in FOREIGN_KEYS.items()}
    return checks.orphan_keys(sb.line_keys, bindings, dims).orderBy("fact", "column")


def coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    return checks.coercion_failures(read_sources(spark, folder))


def line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line accounted for: joined, dropped for each reason, or loaded."""
    sb = raw_star(spark, folder)
    src = sb.src
    raw = (src["hq_order_details"].select(F.lit("sales").alias("fact"), F.lit("A").alias("source"))
           .unionByName(src["br_order_details"].select(F.lit("sales").alias("fact"), F.lit("B").alias("source")))
           .unionByName(src["hq_purchase_details"].select(F.lit("purchases").alias("fact"),
                                                          F.lit("A").alias("source")))
           .select("fact", "source", F.lit("raw").alias("reason")))
    joined = (sb.sales_classified.select(F.lit("sales").alias("fact"), "source", "reason")
              .unionByName(sb.purchases_classified.select(F.lit("purchases").alias("fact"), "source", "reason"))
              .withColumn("reason", F.coalesce("reason", F.lit("loaded"))))
    # a source without lines has its row too
    every = spark.createDataFrame([("sales", "A"), ("sales", "B"), ("purchases", "A")], "fact string, source string")
    counts = raw.unionByName(joined).unionByName(every.withColumn("reason", F.lit("none"))).groupBy("fact", "source").agg(
        F.count_if(F.col("reason") == "raw").alias("raw_lines"),
        F.count_if(~F.col("reason").isin("raw", "none")).alias("joined_lines"),
        F.count_if(F.col("reason") == "orphan_party").alias("dropped_party"),
        F.count_if(F.col("reason") == "orphan_product").alias("dropped_product"),
        F.count_if(F.col("reason") == "incomplete").alias("dropped_incomplete"),
        F.count_if(F.col("reason") == "loaded").alias("loaded"))
    return counts.orderBy(F.desc("fact"), "source")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Closing figures of a load: line count, total and average revenue, taxed lines."""
    fact = star(spark, folder).sales_fact_lines
    agg = fact.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.coalesce(F.sum("TotalRevenue"), F.lit(0)).cast("decimal(38,4)").alias("total_revenue"),
                   F.count_if(F.col("TaxRate") > 0).alias("taxed_orders"))
    return agg.select("total_orders", "total_revenue",
                      F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double"))
                      .alias("avg_revenue"), "taxed_orders")


def dropped_lines(sb: StarBuild) -> DataFrame:
    """Every line the load drops after the header join, with the first failing reason."""
    s = sb.sales_classified.where(F.col("reason").isNotNull()).select(
        F.lit("sales").alias("fact"), "source", "reason", F.col("OrderDate").alias("line_date"),
        F.col("CustomerKey").alias("party_key"), F.col("EmployeeKey").alias("employee_key"),
        F.col("ProductKey").alias("product_key"), F.col("Quantity").alias("quantity"))
    p = sb.purchases_classified.where(F.col("reason").isNotNull()).select(
        F.lit("purchases").alias("fact"), "source", "reason", F.col("CreationDate").alias("line_date"),
        F.col("SupplierKey").alias("party_key"), F.col("EmployeeKey").alias("employee_key"),
        F.col("ProductKey").alias("product_key"), F.col("Quantity").alias("quantity"))
    return s.unionByName(p)


# ---- jobs that store results ----------------------------------------------------------------------

def load_warehouse(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Read both sources, build and check the star, and publish the six tables.

    ``warehouse`` is the warehouse folder (default: a new folder below the
    shared checkpoint folder). The B customers rejected for non-numeric IDs
    are stored beside the tables as ``rejected_customers``, and every dropped
    line with its reason as ``quarantine``, in the same commit.
    """
    return load_sources(spark, read_sources(spark, folder), warehouse or work_folder(spark, "warehouse"))


def load_sources(spark: SparkSession, sources: Sources, warehouse: str) -> DataFrame:
    """The load of ``load_warehouse`` from source tables at hand."""
    sb = StarBuild(sources)
    sb.checkpoint_lines()
    return load.load_warehouse(spark, sb, warehouse, side_outputs=_side_outputs(sb))


def _side_outputs(sb: StarBuild) -> dict[str, DataFrame]:
    return {"rejected_customers": lost_customers(sb.src), "quarantine": dropped_lines(sb)}


def warehouse_catalog(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the warehouse, publish its six tables by name for plain SQL, and describe every column.

    The names are views in the session's current database. They follow every later load into ``warehouse``.
    """
    warehouse = warehouse or work_folder(spark, "warehouse")
    load_warehouse(spark, folder, warehouse)
    catalog.publish(spark, warehouse, WAREHOUSE, by_year=FACT_DATES)
    return catalog.data_dictionary(spark, WAREHOUSE)


def load_from_csv(spark: SparkSession, csv_folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the warehouse from CSV exports alone, under either of the names that source B gives its columns.

    Returns (table, rows, amount): rows as written, and the summed revenue or purchase cost of a fact.
    """
    target = warehouse or work_folder(spark, "warehouse")
    loaded = load_sources(spark, csv_exports.csv_sources(spark, csv_folder), target)
    store = TableStore(spark, target)
    money = "decimal(38,4)"
    amounts = [store.read(fact).agg(F.coalesce(F.sum(column), F.lit(0)).cast(money).alias("amount")).select(F.lit(fact).alias("table"), "amount")
               for fact, column in (("fact_sales", "TotalRevenue"), ("fact_purchases", "TotalPurchaseCost"))]
    return loaded.select("table", "rows").join(amounts[0].unionByName(amounts[1]), "table", "left")


def update_warehouse(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Apply new and changed rows of the sources to a published warehouse; returns its sales fact afterwards.

    Years without changes keep their files; see ``starmart.plans.update``.
    """
    sb = raw_star(spark, folder)
    update.update_warehouse(spark, sb, warehouse, _side_outputs(sb))
    return TableStore(spark, warehouse).read("fact_sales")


def warehouse_refresh_changes(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Replace a published warehouse by a new load; per table, rows cleared, loaded, removed and added."""
    before = StoredStar(spark, warehouse).tables()
    load_warehouse(spark, folder, warehouse)
    return update.table_changes(before, StoredStar(spark, warehouse).tables())


def reload_after_stop(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Run the load again over a warehouse that may hold an earlier or stopped run.

    Without an explicit warehouse, a first load is run into a new folder and
    the reload follows it there, so the result shows a rerun replacing
    earlier content.
    """
    target = warehouse
    if target is None:
        target = work_folder(spark, "warehouse")
        load_warehouse(spark, folder, target).collect()
    return load_warehouse(spark, folder, target)


def report_refresh(spark: SparkSession, folder: str, years: Iterable[int] | None = None,
                   category: str = ALL, out: str | None = None) -> DataFrame:
    """Every sales report for one filter choice, each stored as its own table."""
    sb = star(spark, folder)
    return load.report_refresh(spark, sales_lines_view(sb), purchase_lines_view(sb),
                               out or work_folder(spark, "reports"), years, category)


def cube_process(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check cube keys, then store the calendar and both measure-group summaries."""
    sb = raw_star(spark, folder)
    sb.checkpoint_lines()
    calendar = loaded_days(sb)
    return load.cube_process(spark, sb, calendar, cube_key_violations(sb, calendar),
                             out or work_folder(spark, "cube"))


def cube_materialize(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the sales summary at (Month, Product, Customer, Employee) and read it back."""
    sb = star(spark, folder)
    return load.cube_materialize(spark, sb.sales_fact_lines, out or work_folder(spark, "cube"), sb.sales_line_count)


def quarantine_dropped_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store every line the load drops, with the reason, and read the quarantine back."""
    return load.quarantine(spark, dropped_lines(raw_star(spark, folder)), out or work_folder(spark, "quarantine"))


# ---- streams -------------------------------------------------------------------------------------

def _run_stream(start, spark: SparkSession, folder: str, job: str, stream_folder: str | None,
                out: str | None, checkpoint: str | None) -> str:
    root = work_folder(spark, job) if out is None or checkpoint is None else None
    out = out or f"{root}/out"
    checkpoint = checkpoint or f"{root}/checkpoint"
    query = start(spark, read_sources(spark, folder), stream_folder or folder, out, checkpoint)
    query.awaitTermination()
    return out


def stream_sales_load(spark: SparkSession, folder: str, stream_folder: str | None = None,
                      out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Load order lines arriving as files in ``stream_folder`` (default: ``folder``) into the fact.

    Runs until the files present are processed; with the same ``out`` and
    ``checkpoint`` a later call resumes after the last processed file.
    Returns the fact as loaded so far.
    """
    out = _run_stream(sales_stream.start_sales_load, spark, folder, "stream_sales_load", stream_folder, out,
                      checkpoint)
    return sales_stream.streamed_fact(spark, out)


def stream_revenue_by_month(spark: SparkSession, folder: str, stream_folder: str | None = None,
                            out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Monthly revenue kept current over the line stream; returns the latest result."""
    out = _run_stream(sales_stream.start_revenue_by_month, spark, folder, "stream_revenue_by_month",
                      stream_folder, out, checkpoint)
    return sales_stream.latest_result(spark, out, "Year int, Month int, MonthName string, TotalRevenue decimal(38,4)").orderBy("Year", "Month")


def stream_kpi_summary(spark: SparkSession, folder: str, stream_folder: str | None = None,
                       out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Headline sales figures kept current over the line stream; returns the latest result."""
    out = _run_stream(sales_stream.start_kpi_summary, spark, folder, "stream_kpi_summary", stream_folder, out,
                      checkpoint)
    empty = reports.kpi_summary(sales_lines_view(raw_star(spark, folder), *FACT_SIDE).where("false"))
    latest = sales_stream.latest_result(spark, out, empty.schema)
    return empty if latest.isEmpty() else latest  # before the first line arrives, all figures are 0


# ---- exports and databases -------------------------------------------------------------------------

def csv_export_ingest(spark: SparkSession, csv_folder: str, folder: str) -> DataFrame:
    """Read the CSV exports in ``csv_folder`` and compare them with the tables in ``folder``.

    Returns (table, rows, intact) for each export found; exports that are
    missing are skipped.
    """
    exports = csv_exports.read_csv_exports(spark, csv_folder)
    originals = read_sources(spark, folder)
    parts = [csv_exports.round_trip_report(name, df, originals[name]) for name, df in exports.items()]
    if not parts:
        return spark.createDataFrame([], "table string, rows bigint, intact boolean")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table")


DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def warehouse_jdbc_round_trip(spark: SparkSession, folder: str, url: str | None = None,
                              properties: dict[str, str] | None = None, partitions: int = 4) -> DataFrame:
    """Append the six warehouse tables to a database in batches of 1,000 rows and read them back.

    ``url`` names the database; by default an in-memory embedded database
    private to this process (no server, no port) is created for the run.
    Each table is read back through ``partitions`` parallel range queries on
    its key. Returns (table, rows_written, rows_read, intact).
    """
    if url is None:
        url = f"jdbc:derby:memory:starmart_{new_run_id().replace('-', '_')};create=true"
        properties = {**DERBY_DRIVER, **(properties or {})}
    props = properties or {}
    sb = raw_star(spark, folder)
    results = []
    for name, df in sb.tables().items():
        key = PRIMARY_KEYS[name]
        jdbc.write_table(df, url, name, props)
        lo, hi = jdbc.key_bounds(df, key)
        back = jdbc.read_table(spark, url, name, key, lo, hi, partitions, props).select(*df.columns)
        written = df.agg(F.count(F.lit(1)).alias("rows_written")).first()["rows_written"]
        report = csv_exports.round_trip_report(name, back, df).first()
        results.append((name, written, report["rows"], bool(report["intact"])))
    return spark.createDataFrame(results, "table string, rows_written bigint, rows_read bigint, intact boolean")
