"""Small hand-built source folders for rule tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from starmart.schemas import SOURCE_TABLES

STATUSES = [(0, "New"), (1, "Invoiced"), (2, "Shipped"), (3, "Closed"), (4, "Incomplete"), (5, "On Hold")]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def contact_a(kind, id_, company="Co", last="Last", first="First", job=None, city="City", country="Land"):
    return (kind, id_, company, last, first, None, job, None, None, city, None, None, country, None)


def contact_b(kind, id_, company="BCo", contact="Bea Bee", last=None, first=None, title=None, city="BCity",
              country="BLand"):
    return (kind, id_, last, first, title, company, contact, None, None, city, None, None, country, None, None,
            None, None)


def product_a(id_, name="Prod", category="Cat", cost=1.0, price=2.0):
    return (None, id_, f"P{id_}", name, None, cost, price, 5, 10, None, False, None, category)


def product_b(id_, name="BProd", category_id=1, price=3.0):
    return (id_, name, 1, category_id, None, price, 0, 0, 1, False)


def order_a(order_id, date, customer, employee, fee=10.0, status=2):
    return (order_id, employee, customer, date, None, None, None, None, None, fee, None, None, None, status)


def line_a(id_, order_id, product, qty=1, price=10.0, discount=0.0):
    return (id_, order_id, product, qty, price, discount, None, None, None, None)


def order_b(order_id, customer, employee, date="2023-01-05 00:00:00.000000", freight="10.00", status="Shipped"):
    return (order_id, customer, employee, date, None, freight, None, None, status)


def line_b(order_id, product, price="10.0000", qty=1, discount="0"):
    return (order_id, product, price, qty, discount)


def purchase_order(po_id, supplier, created_by="1.0", date="2023-02-01 00:00:00"):
    return (po_id, supplier, created_by, None, ts(date) if isinstance(date, str) else date, 1, None, None, None,
            None, None, None, None)


def purchase_line(id_, po_id, product, qty=1, cost=5.0):
    return (id_, po_id, product, qty, cost, None, None, None)


def write_sources(spark, folder: str, skip: tuple[str, ...] = (), **tables) -> str:
    """Write every source table but ``skip`` as ``<folder>/<name>.parquet``; tables not given are empty."""
    os.makedirs(folder, exist_ok=True)
    tables.setdefault("hq_order_status", STATUSES)
    for name, ddl in SOURCE_TABLES.items():
        if name in skip:
            continue
        spark.createDataFrame(tables.get(name, []), ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
