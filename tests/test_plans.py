"""Plan shape: no Python in the hot path, no pair-producing joins, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from starmart import jobs

from tests.conftest import sf_dir

LAZY_JOBS = [
    "revenue_by_year", "revenue_by_month", "revenue_by_category", "kpi_summary", "top_customers",
    "top_products", "recent_sales", "freight_summary", "freight_tax_impact", "delivery_summary",
    "delivery_status_share", "delivery_by_month", "delivery_by_employee", "delivery_by_customer",
    "delivery_rate_by_category_month", "ordered_vs_realised_revenue", "freight_tax_row_vs_cell",
    "category_margin_by_year", "revenue_by_country_year", "category_revenue_growth", "employee_activity",
    "approx_distinct_customers_by_month", "approx_freight_quantiles", "cube_sales_measures",
    "cube_purchase_measures", "cube_subtotals", "cube_date_rollup", "cube_purchase_date_rollup",
    "cube_slice", "cube_drill_across", "dim_date", "orphan_keys", "coercion_failures", "line_reconciliation",
    "load_summary", "data_summary", "filter_options", "dashboard_default_kpis", "rejected_customers",
    "customer_cohort_revenue", "category_mix_by_country",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_pair_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIR_JOINS if n in plan]


def test_year_filter_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.kpi_summary(spark, sf_dir("sf0.001"), years=[2023], category="Dairy"))
    orders = [line for line in plan.splitlines() if "hq_orders.parquet" in line]
    assert orders
    assert "GreaterThanOrEqual(order_date,2023-01-01T00:00)" in orders[0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", orders[0]).group(1)
    assert "notes" not in schema and "ship_name" not in schema
    products = [line for line in plan.splitlines() if "hq_products.parquet" in line]
    assert any("EqualTo(category,Dairy)" in line for line in products)


def test_unused_dimensions_are_not_joined(spark):
    plan = _plan(jobs.revenue_by_year(spark, sf_dir("sf0.001")))
    assert "br_categories.parquet" in plan  # products are still checked for orphans
    assert "hq_order_status.parquet" in plan
    contact_scans = [line for line in plan.splitlines() if "hq_contacts.parquet" in line]
    assert all("company" not in line for line in contact_scans)  # no customer labels read
