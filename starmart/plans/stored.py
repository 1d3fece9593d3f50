"""The star as published by the load, read back for reports and cube queries.

``StoredStar`` offers the attributes of ``StarBuild`` that reports and cube
queries read, backed by the warehouse tables instead of the raw sources, so
every job runs unchanged over a loaded warehouse. The stored facts are
clustered by date, so the report filter's date ranges skip files and row
groups at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import member_keys
from starmart.schemas import WAREHOUSE_TABLES
from starmart.sources.store import TableStore


class StoredStar:
    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.store = TableStore(spark, warehouse)

    @staticmethod
    def holds_warehouse(spark: SparkSession, folder: str) -> bool:
        """True when ``folder`` is a warehouse with all six tables published."""
        current = TableStore(spark, folder).current()
        return all(name in current for name in WAREHOUSE_TABLES)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.store.read("dim_product")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.store.read("dim_customer")

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self.store.read("dim_supplier")

    @cached_property
    def dim_employee(self) -> DataFrame:
        return self.store.read("dim_employee")

    @property
    def employees(self) -> DataFrame:
        """Members used for labels; stored placeholders carry their own labels."""
        return self.dim_employee

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.store.read("fact_sales")

    @cached_property
    def fact_purchases(self) -> DataFrame:
        return self.store.read("fact_purchases")

    @cached_property
    def sales_line_count(self) -> int:
        return self.fact_sales.count()

    @property
    def sales_fact_lines(self) -> DataFrame:
        return self.fact_sales

    @property
    def purchase_fact_lines(self) -> DataFrame:
        return self.fact_purchases

    @cached_property
    def customer_members(self) -> DataFrame:
        return member_keys(self.dim_customer, "CustomerID")

    @cached_property
    def product_members(self) -> DataFrame:
        return member_keys(self.dim_product, "ProductID")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}
