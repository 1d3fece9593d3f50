"""Unusually large prices and discounts keep their exact revenue and stop no query."""

from __future__ import annotations

from decimal import Decimal

from starmart import jobs

from tests.builders import contact_b, line_b, order_b, product_b, write_sources


def test_large_discount_and_price(spark, tmp_path):
    folder = write_sources(
        spark, str(tmp_path / "large"), br_contacts=[contact_b("customer", "1")], br_products=[product_b(1)],
        br_orders=[order_b(1, "1", 1)],
        br_order_details=[line_b(1, 1, "10.0000", 1, "1500"), line_b(1, 1, "20000000000", 2, "0.5"),
                          line_b(1, 1, "1.0001", 1, "0.5005"), line_b(1, 1, "99999999999999", 2000, "0")])
    revenue = {r["UnitPrice"]: r["TotalRevenue"] for r in jobs.fact_sales(spark, folder).collect()}
    assert revenue == {Decimal("10.0000"): Decimal("-14990.0000"), Decimal("20000000000.0000"): Decimal("20000000000.0000"),
                       Decimal("1.0001"): Decimal("0.4995"), Decimal("99999999999999.0000"): None}
    assert jobs.kpi_summary(spark, folder).first()["total_orders"] == 4
