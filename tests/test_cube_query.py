"""Cube queries over any attributes, from lines and from stored summaries."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import jobs
from starmart.operators.cube_query import UnknownAttribute

from tests.builders import (contact_a, line_a, order_a, product_a, purchase_line, purchase_order, ts, write_sources)
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_sources(
        spark, str(tmp_path_factory.mktemp("shop")),
        hq_contacts=[contact_a("customer", 1, city="Bern"), contact_a("customer", 2, city=None), contact_a("supplier", 1, country="Chad"),
                     contact_a("employee", 1, job="Clerk")],
        hq_products=[product_a(1)],
        hq_orders=[order_a(1, ts("2023-01-01"), 1, 1, fee=400.0), order_a(2, ts("2024-02-01"), 2, 9, fee=200.0),
                   order_a(3, ts("2024-03-01"), 1, None, fee=None)],
        hq_order_details=[line_a(1, 1, 1, 1), line_a(2, 2, 1, 2), line_a(3, 3, 1, 4)],
        hq_purchase_orders=[purchase_order(1, 1, date="2023-02-01 10:00:00"), purchase_order(2, 1, date="2023-03-31 00:00:00")],
        hq_purchase_details=[purchase_line(1, 1, 1, 2, 5.0), purchase_line(2, 2, 1, 3, 5.0)])


def test_city_and_job_title_with_subtotals(spark, shop):
    cells = {(r["City"], r["JobTitle"], r["level"]): (r["Quantity"], r["FreightWithTax"]) for r in jobs.cube_query(spark, shop).collect()}
    assert cells == {
        ("Bern", "Clerk", 0): (1, 400), (None, "Unknown", 0): (2, 200), ("Bern", "Unknown", 0): (4, None),
        ("Bern", None, 1): (5, 400), (None, None, 1): (2, 200),
        (None, "Clerk", 2): (1, 400), (None, "Unknown", 2): (6, 200), (None, None, 3): (7, 660)}


def test_filters_and_unlinked_attributes(spark, shop):
    rows = jobs.cube_query(spark, shop, attributes=["customer.Company"], filters={"City": [None], "Year": [dt.date(2024, 1, 1)]},
                           subtotals=False).collect()
    assert [(r["customer_Company"], r["SalesCount"]) for r in rows] == [("Co", 1)]
    assert jobs.cube_query(spark, shop, attributes=[], filters={"City": ["Rome"]}, subtotals=False).count() == 0
    with pytest.raises(UnknownAttribute, match="no attribute supplier.City"):
        jobs.cube_query(spark, shop, attributes=["supplier.City"])
    with pytest.raises(UnknownAttribute, match="several dimensions"):
        jobs.cube_query(spark, shop, attributes=["LastName"])


def test_year_filter_reaches_the_scan(spark):
    plan = jobs.cube_slice(spark, sf_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(order_date,2023-01-01" in plan


def test_stored_summaries_answer_like_the_facts(spark, shop, tmp_path):
    out = str(tmp_path / "cube")
    jobs.cube_process(spark, shop, out).collect()
    stored = jobs.cube_query_stored(spark, shop, cube_folder=out)
    assert [tuple(r)[:4] for r in stored.collect()] == [(dt.date(2023, 1, 1), "Chad", "Cat", 5)]
    assert "purchase_details" not in stored._jdf.queryExecution().toString()
    folder = sf_dir("sf0.001")
    out = str(tmp_path / "cube2")
    jobs.cube_process(spark, folder, out).collect()
    for group, attributes in (("purchases", ("Quarter", "supplier.CountryRegion", "Category")), ("sales", ("MonthOfYear", "City"))):
        direct = jobs.cube_query(spark, folder, group, attributes, subtotals=False).drop("Discount", "TaxRate").collect()
        stored = jobs.cube_query_stored(spark, folder, group, attributes, cube_folder=out).drop("Discount", "TaxRate").collect()
        assert [tuple(r) for r in direct] == [tuple(r) for r in stored]
    with pytest.raises(UnknownAttribute, match="Date needs the lines"):
        jobs.cube_query_stored(spark, folder, attributes=["Date"], cube_folder=out)
