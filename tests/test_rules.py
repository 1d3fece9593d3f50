"""Load and report rules on a small made-up world of both sources."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException
from starmart.functions.measures import line_revenue
from starmart import jobs
from starmart.operators import reports

from tests.builders import (contact_a, contact_b, line_a, line_b, order_a, order_b, product_a, product_b,
                            purchase_line, purchase_order, ts, write_sources)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("world"))
    return write_sources(
        spark, folder,
        hq_contacts=[contact_a("customer", 1, "Alpha", country="Spain"), contact_a("customer", 9, "Nine"),
                     contact_a("supplier", 1, "Supply"), contact_a("employee", 1, "Head Office", "Lee", "Ann"),
                     contact_a("employee", 2, "Head Office", "Roe", "Bo")],
        hq_products=[product_a(1, "Widget", "Cat"), product_a(2, "Gadget", None)],
        hq_orders=[order_a(100, ts("2023-03-01 17:03:55"), 1, 1, fee=600.0, status=2),
                   order_a(101, ts("2024-01-02 00:00:00"), 9, None, fee=100.0, status=3),
                   order_a(102, ts("2024-01-03 00:00:00"), 1, 77, status=2)],
        hq_order_details=[line_a(1, 100, 1, 2, 10.0, 0.1), line_a(2, 101, 2, 1, 5.0, None),
                          line_a(3, 102, 999, 1, 5.0, 0.0)],
        br_contacts=[contact_b("customer", "1", "Beta", "Cy Dee"), contact_b("customer", "KQZRA", "Lost Co"),
                     contact_b("employee", "1", last="Ito", first="Ken", title="Rep")],
        br_categories=[(1, "BCat", None)],
        br_products=[product_b(1, "Widget")],
        br_orders=[order_b(500, "1", 1, "2023-06-01 00:00:00.000000", "1,234.50", "shipped "),
                   order_b(501, "KQZRA", 1, "06/02/2023", "20.00", None)],
        br_order_details=[line_b(500, 1, "10.0000", 3, ""), line_b(501, 1, "5.0000", 1, "0.15")],
        hq_purchase_orders=[purchase_order(1, 1, None)],
        hq_purchase_details=[purchase_line(1, 1, 1, 4, 2.5)],
    )


def test_source_b_keys_shift_past_source_a(spark, world):
    customers = {r["CustomerID"]: r["Company"] for r in jobs.dim_customer(spark, world).collect()}
    assert customers == {1: "Alpha", 9: "Nine", 1010: "Beta"}
    products = {r["ProductID"] for r in jobs.dim_product(spark, world).collect()}
    assert products == {1, 2, 1003}


def test_fact_lines_and_drops(spark, world):
    rows = jobs.fact_sales(spark, world).orderBy("OrderDate").collect()
    assert [(r["CustomerKey"], r["EmployeeKey"], r["ProductKey"]) for r in rows] == [
        (1, 1, 1), (1010, 1003, 1003), (9, None, 2)]
    assert sorted(r["SalesKey"] for r in rows) == [1, 2, 3]
    assert rows[0]["TotalRevenue"] == Decimal("18.0000") and rows[0]["TaxRate"] == 0.10
    b = rows[1]
    assert b["FreightCost"] is None and b["Discount"] == 0.0 and b["OrderStatus"] == "shipped "
    assert rows[2]["OrderStatus"] == "Closed" and rows[2]["Discount"] == 0.0
    reasons = {(r["source"], r["reason"]): r for r in jobs.quarantine_dropped_lines(spark, world)
               .select("source", "reason").collect()}
    assert set(reasons) == {("A", "orphan_product"), ("B", "incomplete")}


def test_placeholders_cover_dropped_lines_and_missing_creators(spark, world):
    employees = {r["EmployeeID"]: (r["Company"], r["LastName"]) for r in jobs.dim_employee(spark, world).collect()}
    assert employees[77] == ("Unknown", "ID_77")
    assert employees[0] == ("Unknown", "ID_0")
    assert employees[1003][1] == "Ito"
    assert set(employees) == {1, 2, 1003, 77, 0}
    purchases = jobs.fact_purchases(spark, world).collect()
    assert [r["EmployeeKey"] for r in purchases] == [0]


def test_null_category_counts_in_kpis_but_not_by_category(spark, world):
    kpi = jobs.kpi_summary(spark, world).first()
    assert kpi["total_orders"] == 3
    assert kpi["delivered_orders"] == 2
    assert kpi["high_freight_orders"] == 1
    assert kpi["freight_tax"] == Decimal("60.0000")
    cats = [r["Category"] for r in jobs.revenue_by_category(spark, world).collect()]
    assert None not in cats and set(cats) == {"Cat", "BCat"}


def test_no_rows_after_filter(spark, world):
    kpi = jobs.kpi_summary(spark, world, years=[1999]).first()
    assert kpi["total_orders"] == 0 and kpi["total_revenue"] == 0 and kpi["delivery_rate"] == 0.0
    assert jobs.revenue_by_year(spark, world, years=[1999]).count() == 0
    summary = jobs.delivery_summary(spark, world, years=[1999]).first()
    assert (summary["delivered_pct"], summary["not_delivered_pct"]) == (0.0, 100.0)


def test_crosstab_keeps_both_status_columns(spark, world):
    rows = jobs.delivery_by_employee(spark, world, years=[2023]).collect()
    assert {r["EmployeeName"]: (r["Delivered"], r["NotDelivered"]) for r in rows} == {
        "Ann Lee": (1, 0), "Ken Ito": (1, 0)}


def test_rate_rounds_half_even(spark):
    view = spark.createDataFrame([("E", 1 if i == 0 else 0) for i in range(16)], "EmployeeName string, IsDelivered int")
    assert reports.delivery_crosstab(view, "EmployeeName").first()["DeliveryRate"] == 6.2


def test_ties_at_the_cut_go_to_the_smaller_label(spark):
    view = spark.createDataFrame([("Bravo", Decimal("5")), ("Alpha", Decimal("5")), ("Charlie", Decimal("1"))],
                                 "CustomerCompany string, TotalRevenue decimal(18,4)")
    assert [r["Customer"] for r in reports.top_customers(view, 1).collect()] == ["Alpha"]


def test_time_of_day_joins_its_calendar_day(spark, world):
    days = jobs.cube_date_rollup(spark, world).where(F.col("level") == "date").collect()
    assert dt.date(2023, 3, 1) in {r["Date"] for r in days}
    cal = jobs.dim_date(spark, world)
    assert cal.count() == (dt.date(2024, 1, 2) - dt.date(2023, 2, 1)).days + 1


def test_rejected_customers_show_their_lines(spark, world):
    rows = jobs.rejected_customers(spark, world).collect()
    assert [(r["ID"], r["sales_lines"]) for r in rows] == [("KQZRA", 1)]


def test_source_b_unshifted_when_a_is_empty(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path), br_contacts=[contact_b("customer", "1", "Beta")])
    assert [r["CustomerID"] for r in jobs.dim_customer(spark, folder).collect()] == [1]


def test_missing_source_tables_add_nothing(spark, tmp_path):
    folder = write_sources(
        spark, str(tmp_path), skip=("br_orders", "br_order_details", "br_contacts"),
        hq_contacts=[contact_a("customer", 1), contact_a("employee", 1)],
        hq_products=[product_a(1)],
        hq_orders=[order_a(1, ts("2023-01-01 00:00:00"), 1, 1)],
        hq_order_details=[line_a(1, 1, 1, 2, 10.0, 0.0)])
    assert jobs.fact_sales(spark, folder).count() == 1
    assert jobs.dim_customer(spark, folder).count() == 1


def test_wrong_folder_fails_and_leaves_the_warehouse_alone(spark, world, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    jobs.load_warehouse(spark, world, warehouse=warehouse).collect()
    before = jobs.kpi_summary(spark, warehouse).collect()
    for job in (jobs.kpi_summary, lambda s, f: jobs.load_warehouse(s, f, warehouse=warehouse)):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            job(spark, str(tmp_path / "nowhere")).collect()
    assert jobs.kpi_summary(spark, warehouse).collect() == before


def test_sources_and_tables_without_lines_are_still_counted(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path), hq_contacts=[contact_a("customer", 1)])
    lines = jobs.line_reconciliation(spark, folder).collect()
    assert [(r["fact"], r["source"], r["raw_lines"], r["joined_lines"]) for r in lines] == [
        ("sales", "A", 0, 0), ("sales", "B", 0, 0), ("purchases", "A", 0, 0)]
    assert {r["table"]: r["rows"] for r in jobs.table_counts(spark, folder).collect()} == {
        "dim_customer": 1, "dim_employee": 0, "dim_product": 0, "dim_supplier": 0, "fact_purchases": 0, "fact_sales": 0}


def test_revenue_is_rounded_once(spark):
    """1.0001 x (1 - 0.5005) is 0.49954995: rounding it to seven places first would give 0.4996."""
    row = spark.sql("SELECT 1.0001 AS price, 1 AS quantity, 0.5005 AS discount").select(
        line_revenue("price", "quantity", "discount").alias("revenue")).first()
    assert str(row["revenue"]) == "0.4995"
