"""Warehouse tables by name: later loads show by themselves, unfinished ones never do."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.schemas import WAREHOUSE, WAREHOUSE_TABLES

from tests.builders import contact_a, line_a, order_a, product_a, ts, write_sources


@pytest.fixture()
def names(spark):
    yield WAREHOUSE_TABLES
    for name in WAREHOUSE_TABLES:
        spark.sql(f"DROP VIEW IF EXISTS {name}")


def shop(spark, folder, lines):
    return write_sources(
        spark, str(folder), hq_contacts=[contact_a("customer", 1, city=""), contact_a("customer", 2, city=None)], hq_products=[product_a(1)],
        hq_orders=[order_a(1, ts("2023-01-01"), 1, None), order_a(2, ts("2024-01-01"), 2, None)],
        hq_order_details=[line_a(k, 1 + k % 2, 1, qty=k) for k in range(lines)])


def test_names_follow_the_latest_complete_load(spark, tmp_path, names):
    warehouse = str(tmp_path / "warehouse")
    described = {(r["table"], r["column"]): tuple(r)[3:] for r in jobs.warehouse_catalog(spark, shop(spark, tmp_path / "a", 3), warehouse).collect()}
    assert described["fact_sales", "OrderDate"] == ("timestamp_ntz", 3, 0, 2)
    assert described["fact_sales", "EmployeeKey"] == ("bigint", 3, 3, 0)
    assert described["dim_customer", "City"] == ("string", 2, 1, 1)
    assert described["fact_purchases", "UnitCost"] == ("decimal(18,4)", 0, 0, 0)
    assert len(described) == sum(len(spark.table(name).columns) for name in WAREHOUSE)

    total = "SELECT count(*), sum(Quantity), count(City) FROM fact_sales JOIN dim_customer ON CustomerKey = CustomerID"
    assert tuple(spark.sql(total).first()) == (3, 3, 2)
    jobs.load_warehouse(spark, shop(spark, tmp_path / "b", 5), warehouse)
    assert tuple(spark.sql(total).first()) == (5, 10, 3)

    for part in ("fact_sales/run=99999999999999999999-stopped/_year=2023", "dim_customer/run=99999999999999999999-stopped"):
        spark.table(part.split("/")[0]).write.parquet(f"{warehouse}/{part}")  # what a load leaves that stops before its commit
    assert tuple(spark.sql(total).first()) == (5, 10, 3)
