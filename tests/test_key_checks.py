"""Key checks: one row per fact column, from one pass over each fact's lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.integrity import key_counts

from tests.builders import (contact_a, line_a, order_a, product_a, purchase_line, purchase_order, ts, write_sources)
from tests.conftest import sf_dir


def test_cube_key_check_names_fact_and_column(spark):
    rows = jobs.cube_key_check(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 20 and all(r["violations"] == 0 for r in rows)
    assert {(r["dimension"], r["attribute"]) for r in rows if r["rule"] == "missing_member"} == {
        ("dim_date", "fact_sales.OrderDate"), ("dim_customer", "fact_sales.CustomerKey"),
        ("dim_employee", "fact_sales.EmployeeKey"), ("dim_product", "fact_sales.ProductKey"),
        ("dim_date", "fact_purchases.CreationDate"), ("dim_supplier", "fact_purchases.SupplierKey"),
        ("dim_employee", "fact_purchases.EmployeeKey"), ("dim_product", "fact_purchases.ProductKey")}


def test_orphan_keys_by_fact_column(spark, tmp_path):
    folder = write_sources(
        spark, str(tmp_path / "orphans"), hq_contacts=[contact_a("customer", 1), contact_a("supplier", 1)], hq_products=[product_a(1)],
        hq_orders=[order_a(1, ts("2023-01-01"), 1, 7), order_a(2, ts("2023-01-02"), 8, None)],
        hq_order_details=[line_a(1, 1, 1), line_a(2, 1, 5), line_a(3, 2, 5), line_a(4, 2, 4)],
        hq_purchase_orders=[purchase_order(1, 1, "7.0")], hq_purchase_details=[purchase_line(1, 1, 1)])
    found = {(r["fact"], r["column"]): (r["missing_keys"], r["lines"], r["smallest"])
             for r in jobs.orphan_keys(spark, folder).collect()}
    assert found == {("fact_sales", "CustomerKey"): (1, 2, [8]), ("fact_sales", "EmployeeKey"): (1, 2, [7]),
                     ("fact_sales", "ProductKey"): (2, 3, [4, 5]), ("fact_purchases", "SupplierKey"): (0, 0, []),
                     ("fact_purchases", "EmployeeKey"): (1, 1, [7]), ("fact_purchases", "ProductKey"): (0, 0, [])}


def test_keys_of_all_columns_come_from_one_scan_of_the_lines(spark):
    lines = jobs.raw_star(spark, sf_dir("sf0.001")).sales_classified
    keys = key_counts(lines, "fact_sales", {c: F.col(c) for c in ("CustomerKey", "EmployeeKey", "ProductKey")})
    plan = keys._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ReadSchema: struct<order_id:bigint,product_id:bigint>") == 1
    assert plan.count("ReadSchema: struct<OrderID:bigint,ProductID:bigint>") == 1
