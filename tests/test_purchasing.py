"""Reorder lists, lead times, products bought together and customer scores on small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from starmart import jobs
from starmart.operators.purchasing import product_pairs

from tests.builders import (contact_a, line_a, order_a, product_a, product_b, purchase_line, purchase_order, ts, write_sources)
from tests.conftest import sf_dir


def test_pairs_of_split_orders_match_brute_force(spark):
    chance = random.Random(5)
    orders = {("A", o): chance.sample(range(40), size) for o, size in enumerate([1, 2, 3, 5, 9, 17, 40])}
    rows = [(source, o, p) for (source, o), products in orders.items() for p in products]
    want = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    baskets = spark.createDataFrame(rows, "source string, OrderID bigint, ProductID bigint")
    for piece in (4, 1000):
        got = {(r["a"], r["b"]): r["orders"] for r in product_pairs(baskets, piece).collect()}
        assert got == want


def test_equal_order_numbers_of_two_sources_are_different_orders(spark, tmp_path):
    folder = write_sources(
        spark, str(tmp_path / "shop"), hq_products=[product_a(1), product_a(2), product_a(3)], br_products=[product_b(1)],
        hq_order_details=[line_a(1, 7, 1), line_a(2, 7, 2), line_a(2, 7, 2), line_a(3, 8, 1), line_a(4, 8, 99), line_a(5, 9, 3)],
        br_order_details=[(7, 1, "1.0", 1, "0")])
    rows = [tuple(r) for r in jobs.bought_together(spark, folder).collect()]
    assert rows == [(1, 1, 2, 1, 0.5), (2, 1, 1, 1, 1.0)]


def test_stock_follows_from_purchases_and_sales(spark, tmp_path):
    gone = (*product_a(3)[:10], True, *product_a(3)[11:])
    folder = write_sources(
        spark, str(tmp_path / "shop"), hq_products=[product_a(1), product_a(2), gone], br_products=[product_b(1)],
        hq_order_details=[line_a(1, 1, 1, 4)],
        hq_purchase_details=[(*purchase_line(1, 1, 1, 6)[:6], True, None), purchase_line(2, 1, 1, 3), purchase_line(3, 1, 2, 6)])
    rows = [tuple(r) for r in jobs.reorder_list(spark, folder).collect()]
    assert rows == [(1, "Prod", 2, 3, 5), (1004, "BProd", 0, 0, 1)]  # product 2 has 6 on order, product 3 is discontinued


def test_lead_times_count_calendar_days(spark, tmp_path):
    def order(number, expected):
        return (*purchase_order(number, 1, date="2023-02-01 23:00:00")[:6], expected, *[None] * 6)

    def line(number, order_number, received):
        return (*purchase_line(number, order_number, 1)[:5], received, None, None)

    folder = write_sources(
        spark, str(tmp_path / "shop"), hq_contacts=[contact_a("supplier", 1), contact_a("supplier", 2)], hq_products=[product_a(1)],
        hq_purchase_orders=[order(1, ts("2023-02-03 01:00:00")), order(2, None)],
        hq_purchase_details=[line(1, 1, ts("2023-02-03 20:00:00")), line(2, 1, ts("2023-02-04 00:00:00")), line(3, 2, ts("2023-01-31 00:00:00")),
                             line(4, 2, None)])
    assert [tuple(r) for r in jobs.purchase_lead_times(spark, folder).collect()] == [(1, "Co", 4, 2, 2.0, 3, 4 / 3, 1)]


def test_equal_customers_share_a_score(spark, tmp_path):
    folder = write_sources(
        spark, str(tmp_path / "shop"), hq_contacts=[contact_a("customer", k) for k in range(1, 6)], hq_products=[product_a(1)],
        hq_orders=[order_a(k, ts(f"2023-01-0{min(k, 4)}"), k, None) for k in range(1, 5)] + [order_a(5, ts("2023-01-04"), 5, None)],
        hq_order_details=[line_a(k, k, 1, qty=k) for k in range(1, 6)])
    rows = {r["CustomerKey"]: (r["recency"], r["frequency"], r["value"]) for r in jobs.customer_segments(spark, folder).collect()}
    assert rows == {1: (1, 5, 1), 2: (2, 5, 2), 3: (3, 5, 3), 4: (5, 5, 4), 5: (5, 5, 5)}


def test_members_of_each_attribute_add_up_to_the_dimension(spark):
    folder = sf_dir("sf0.001")
    total = Counter()
    for r in jobs.cube_attribute_members(spark, folder).collect():
        total[r["dimension"], r["attribute"]] += r["members"]
    rows = {name: getattr(jobs, f"dim_{name}")(spark, folder).count() for name in ("customer", "supplier", "product", "employee")}
    assert {key: rows[key[0]] for key in total} == total


def test_empty_sources(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path / "shop"), hq_order_status=[])
    for job in (jobs.reorder_list, jobs.purchase_lead_times, jobs.bought_together, jobs.customer_segments, jobs.cube_attribute_members):
        assert job(spark, folder).count() == 0
