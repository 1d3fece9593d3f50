"""Updating a warehouse year by year, refresh changes, and loading from CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.schemas import WAREHOUSE_TABLES
from starmart.sources.store import TableStore
from starmart.sources.tables import read_sources

from tests.conftest import rows_of, sf_dir
from tests.test_load import _content


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


def test_update_writes_only_changed_years(spark, tmp_path, folder):
    sources, warehouse = read_sources(spark, folder), str(tmp_path)
    orders = sources["hq_orders"]
    status = F.when(F.year("order_date") == 2023, F.lit(None)).otherwise(F.col("status_id"))
    earlier = sources.replace(hq_orders=orders.where("order_date IS NULL OR year(order_date) != 2024").withColumn("status_id", status))
    jobs.load_sources(spark, earlier, warehouse)
    store = TableStore(spark, warehouse)
    before = {p["year"]: p["path"] for p in store.parts("fact_sales")}
    fact = jobs.update_warehouse(spark, folder, warehouse)
    after = {p["year"]: p["path"] for p in store.parts("fact_sales")}
    assert {y for y in after if after[y] != before.get(y)} == {2023, 2024}
    assert _content(fact, "fact_sales") == _content(jobs.raw_star(spark, folder).sales_fact_lines, "fact_sales")
    assert fact.select("SalesKey").distinct().count() == fact.count()
    assert rows_of(store.read("dim_employee").collect()) == rows_of(jobs.dim_employee(spark, folder).collect())
    commits = store.current()
    jobs.update_warehouse(spark, folder, warehouse)
    assert store.current() == commits


def test_refresh_changes_add_up(spark, tmp_path, folder):
    sources, warehouse = read_sources(spark, folder), str(tmp_path)
    jobs.load_sources(spark, sources.replace(br_contacts=sources["br_contacts"].where("Kind != 'employee'")), warehouse)
    rows = {r["table"]: r for r in jobs.warehouse_refresh_changes(spark, folder, warehouse).collect()}
    assert list(rows) == WAREHOUSE_TABLES
    assert all(r["cleared"] - r["removed"] == r["loaded"] - r["added"] for r in rows.values())
    assert rows["dim_employee"]["added"] > 0 and rows["dim_product"]["added"] == 0
    again = jobs.warehouse_refresh_changes(spark, folder, warehouse).collect()
    assert all(r["removed"] == r["added"] == 0 < r["loaded"] for r in again)
