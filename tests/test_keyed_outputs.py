"""Queries without their own reference SQL: keyed facts and views, stored report and cube outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import cube
from starmart.reference_sql import star_ctes
from starmart.sources.store import TableStore

from tests.conftest import assert_same_rows, duck, rows_of, sf_dir

KEYED = {
    "fact_sales": ("SalesKey", "fact_sales"),
    "fact_purchases": ("PurchaseKey", "fact_purchases"),
    "sales_view": ("SalesKey", "sales_view"),
    "purchases_view": ("PurchaseKey", "purchases_view"),
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keyed_outputs_match_the_star_statement_and_keys_are_dense(spark, name):
    folder = sf_dir("odd")
    key, cte = KEYED[name]
    result = getattr(jobs, name)(spark, folder)
    cols = [c for c in result.columns if c != key]
    expected = duck(folder).execute(star_ctes() + f"\nSELECT {', '.join(cols)} FROM {cte}").fetchall()
    assert_same_rows(result, expected, columns=cols)
    keys = sorted(r[0] for r in result.select(key).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_cube_sales_lines_are_the_fact_keys(spark):
    folder = sf_dir("sf0.001")
    lines = jobs.cube_sales_lines(spark, folder)
    assert lines.columns == ["SalesKey", "CustomerKey", "EmployeeKey", "ProductKey"]
    assert lines.count() == jobs.fact_sales(spark, folder).count()
    some = jobs.cube_sales_lines(spark, folder, F.col("EmployeeKey").isNull()).count()
    assert some == jobs.fact_sales(spark, folder).where(F.col("EmployeeKey").isNull()).count()


def test_report_refresh_stores_each_report(spark, tmp_path):
    folder = sf_dir("sf0.001")
    out = str(tmp_path / "reports")
    counts = {r["report"]: r["rows"] for r in jobs.report_refresh(spark, folder, years=[2023], out=out).collect()}
    store = TableStore(spark, out)
    assert rows_of(store.read("revenue_by_month").collect()) == rows_of(
        jobs.revenue_by_month(spark, folder, [2023]).collect())
    assert rows_of(store.read("kpi_summary").collect()) == rows_of(jobs.kpi_summary(spark, folder, [2023]).collect())
    assert rows_of(store.read("top_customers").collect()) == rows_of(
        jobs.top_customers(spark, folder, [2023]).collect())
    assert counts["filter_options"] == jobs.filter_options(spark, folder).count()
    assert set(counts) == set(reports_names())


def reports_names():
    from starmart.plans.load import REPORTS
    return REPORTS


def test_cube_process_stores_the_calendar_and_both_summaries(spark, tmp_path):
    folder = sf_dir("sf0.001")
    out = str(tmp_path / "cube")
    counts = {r["object"]: r["rows"] for r in jobs.cube_process(spark, folder, out).collect()}
    sb = jobs.raw_star(spark, folder)
    assert counts["dim_date"] == jobs.dim_date(spark, folder).count()
    assert counts["sales_summary"] == cube.sales_summary(sb.sales_fact_lines).count()
    assert counts["purchase_summary"] == cube.purchase_summary(sb.purchase_fact_lines).count()
    stored = TableStore(spark, out).read("sales_summary")
    assert "Year" in stored.columns  # partitioned by the year of Month
    assert stored.agg(F.sum("SalesCount")).first()[0] == sb.sales_fact_lines.count()
