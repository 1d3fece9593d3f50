"""The warehouse load: constraint gate, publication, reload after a stop."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans.load import ConstraintViolation
from starmart.schemas import WAREHOUSE_TABLES
from starmart.sources.store import TableStore

from tests.builders import contact_a, line_a, order_a, product_a, ts, write_sources
from tests.conftest import rows_of, sf_dir

KEYS = {"fact_sales": "SalesKey", "fact_purchases": "PurchaseKey"}


def _content(df, name):
    cols = [c for c in df.columns if c != KEYS.get(name)]
    return rows_of([tuple(r[c] for c in cols) for r in df.collect()])


def test_load_publishes_the_six_tables(spark, tmp_path):
    folder = sf_dir("sf0.001")
    result = {r["table"]: (r["rows"], r["status"]) for r in jobs.load_warehouse(spark, folder, str(tmp_path)).collect()}
    assert list(result) == WAREHOUSE_TABLES
    store = TableStore(spark, str(tmp_path))
    sb = jobs.star(spark, folder)
    for name in WAREHOUSE_TABLES:
        assert result[name] == (store.read(name).count(), "loaded")
    assert result["fact_sales"][0] == sb.sales_fact_lines.count()
    assert store.exists("rejected_customers")
    dropped = jobs.quarantine_dropped_lines(spark, folder, str(tmp_path / "q"))
    assert rows_of(store.read("quarantine").collect()) == rows_of(dropped.collect())


def test_reload_after_a_stopped_run_gives_one_clean_result(spark, tmp_path):
    folder = sf_dir("sf0.001")
    wh = str(tmp_path / "wh")
    jobs.load_warehouse(spark, folder, wh).collect()
    store = TableStore(spark, wh)
    clean = {n: _content(store.read(n), n) for n in WAREHOUSE_TABLES}
    # A stopped run: partial files of a later run that never committed.
    partial = store.read("fact_sales").limit(5)
    partial.write.parquet(os.path.join(wh, "fact_sales", "run=99999999999999999999-stopped"))
    again = {r["table"]: r["rows"] for r in jobs.reload_after_stop(spark, folder, wh).collect()}
    for name in WAREHOUSE_TABLES:
        assert _content(store.read(name), name) == clean[name]
        assert again[name] == len(clean[name])


def test_constraint_violations_stop_the_load_before_any_write(spark, tmp_path):
    # Made-up rows: a NULL quantity, a repeated product id and a 51-character company.
    folder = write_sources(
        spark, str(tmp_path / "src"),
        hq_contacts=[contact_a("customer", 1, "C" * 51), contact_a("employee", 1)],
        hq_products=[product_a(1), product_a(1)],
        hq_orders=[order_a(1, ts("2023-01-01 00:00:00"), 1, 1)],
        hq_order_details=[line_a(1, 1, 1, None, 10.0, 0.0)])
    with pytest.raises(ConstraintViolation) as err:
        jobs.load_warehouse(spark, folder, str(tmp_path / "wh")).collect()
    text = str(err.value)
    assert "fact_sales.Quantity not_null" in text
    assert "dim_product.ProductID primary_key" in text
    assert "dim_customer.Company max_length" in text
    assert TableStore(spark, str(tmp_path / "wh")).current().keys() <= set(WAREHOUSE_TABLES)
    assert all(rows == 0 for _, rows in TableStore(spark, str(tmp_path / "wh")).current().values())


def test_reports_over_the_published_warehouse_match_the_raw_build(spark, tmp_path):
    folder = sf_dir("sf0.001")
    wh = str(tmp_path / "wh")
    jobs.load_warehouse(spark, folder, wh).collect()
    for name in ("kpi_summary", "revenue_by_month", "top_customers", "cube_subtotals", "category_margin_by_year",
                 "delivery_by_employee", "cube_sales_measures", "freight_histogram"):
        raw = getattr(jobs, name)(spark, folder).collect()
        stored = getattr(jobs, name)(spark, wh).collect()
        assert rows_of(raw) == rows_of(stored), name
    keys = [r["SalesKey"] for r in TableStore(spark, wh).read("fact_sales").orderBy("OrderDate", "SalesKey").collect()]
    assert keys == sorted(keys)  # numbered in date order
