"""The warehouse load and the jobs that store results: reports, cube, quarantine.

``load_warehouse`` builds the six tables, checks every constraint before the
first write, and publishes all six together (see ``TableStore``), so a rerun
after a finished or stopped run leaves exactly one clean result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks, cube, reports
from starmart.plans.star import StarBuild
from starmart.schemas import FACT_DATES, WAREHOUSE, WAREHOUSE_TABLES, struct_type
from starmart.session import stored
from starmart.sources.store import TableStore


class ConstraintViolation(RuntimeError):
    """The built tables break a warehouse constraint; nothing was written."""


def stop_on_violations(tables: Mapping[str, DataFrame]) -> None:
    violations = checks.constraint_check(tables).where(F.col("violations") > 0).collect()
    if violations:
        detail = ", ".join(f"{r['table']}.{r['column']} {r['rule']}: {r['violations']}" for r in violations)
        raise ConstraintViolation(f"load stopped before writing: {detail}")


def load_warehouse(spark: SparkSession, sb: StarBuild, warehouse: str,
                   side_outputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build, check and publish the six warehouse tables; return (table, rows, status)."""
    store = TableStore(spark, warehouse)
    store.ensure(WAREHOUSE, by_year=FACT_DATES)
    tables = sb.tables(by_date=True)  # facts numbered once over stored lines; check and write reuse it
    stop_on_violations(tables)
    ordered = {name: tables[name].select(*struct_type(WAREHOUSE[name]).fieldNames())
               for name in WAREHOUSE_TABLES}
    rows = store.write({**ordered, **(side_outputs or {})}, by_year=FACT_DATES)
    result = [(name, rows[name], "loaded") for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(result, "table string, rows bigint, status string")


REPORTS = ["kpi_summary", "revenue_by_year", "revenue_by_month", "revenue_by_category", "top_customers",
           "top_products", "recent_sales", "freight_summary", "freight_histogram", "freight_tax_impact",
           "high_freight_detail", "delivery_summary", "delivery_status_share", "delivery_by_month",
           "delivery_by_employee", "delivery_by_customer", "filter_options", "data_summary"]


def report_refresh(spark: SparkSession, sales: DataFrame, purchases: DataFrame, out: str,
                   years: Iterable[int] | None = None, category: str = reports.ALL_CATEGORIES) -> DataFrame:
    """Compute every sales report for one filter choice and store each as its own table.

    ``sales`` and ``purchases`` are the two views; they are stored once,
    so the raw sources are read once per run however many reports follow.
    ``years=None`` means the default: the latest three years with sales.
    """
    sales = stored(sales, "views")
    purchases = stored(purchases, "views")
    if years is None:
        years = [r["Year"] for r in reports.default_years(sales).collect()]  # at most three values
    years = list(years)
    kept = reports.report_filter(sales, years, category)
    built = {
        "kpi_summary": reports.kpi_summary(kept),
        "revenue_by_year": reports.revenue_by_year(kept),
        "revenue_by_month": reports.revenue_by_month(kept),
        "revenue_by_category": reports.revenue_by_category(kept),
        "top_customers": reports.top_customers(kept),
        "top_products": reports.top_products(kept),
        "recent_sales": reports.recent_sales(kept),
        "freight_summary": reports.freight_summary(kept),
        "freight_histogram": reports.freight_histogram(kept),
        "freight_tax_impact": reports.freight_tax_impact(kept),
        "high_freight_detail": reports.high_freight_detail(kept),
        "delivery_summary": reports.delivery_summary(kept),
        "delivery_status_share": reports.delivery_status_share(kept),
        "delivery_by_month": reports.delivery_by_month(kept),
        "delivery_by_employee": reports.delivery_crosstab(kept, "EmployeeName"),
        "delivery_by_customer": reports.delivery_crosstab(kept, "CustomerCompany"),
        "filter_options": reports.filter_options(sales),
        "data_summary": reports.data_summary(sales, purchases, reports.filter_condition(years, category)),
    }
    rows = TableStore(spark, out).write(built)
    return spark.createDataFrame([(name, rows[name]) for name in REPORTS], "report string, rows bigint")


class CubeKeyViolation(RuntimeError):
    """Cube processing stopped: a dimension key or date relationship is broken."""


def cube_process(spark: SparkSession, sb: StarBuild, calendar: DataFrame, key_check: DataFrame,
                 out: str) -> DataFrame:
    """Check dimension keys; if clean, store the calendar and both measure-group summaries."""
    bad = key_check.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['dimension']}.{r['attribute']} {r['rule']}: {r['violations']}" for r in bad)
        raise CubeKeyViolation(f"cube processing stopped: {detail}")
    sales = cube.sales_summary(sb.sales_fact_lines, sb.sales_line_count).withColumn("Year", F.year("Month"))
    purchases = cube.purchase_summary(sb.purchase_fact_lines).withColumn("Year", F.year("Month"))
    rows = TableStore(spark, out).write(
        {"dim_date": calendar, "sales_summary": sales, "purchase_summary": purchases},
        partition_by={"sales_summary": ["Year"], "purchase_summary": ["Year"]})
    return spark.createDataFrame([(n, rows[n]) for n in ("dim_date", "sales_summary", "purchase_summary")],
                                 "object string, rows bigint")


def cube_materialize(spark: SparkSession, fact: DataFrame, out: str, lines: int = 0) -> DataFrame:
    """Store the sales summary partitioned by year and return it as read back.

    Coarser cube queries re-sum this table instead of the fact; Freight With
    Tax is computed after re-summing and never stored.
    """
    store = TableStore(spark, out)
    summary = cube.sales_summary(fact, lines).withColumn("Year", F.year("Month"))
    store.write({"sales_summary": summary}, partition_by={"sales_summary": ["Year"]})
    return store.read("sales_summary").drop("Year")


def quarantine(spark: SparkSession, dropped: DataFrame, out: str) -> DataFrame:
    """Store the dropped lines as the quarantine table (replacing its content) and read it back."""
    store = TableStore(spark, out)
    store.write({"quarantine": dropped})
    return store.read("quarantine")
