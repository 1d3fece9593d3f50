"""First-in-first-out margins, demand forecasts, matched customers and customer versions on small made-up rows."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.operators.fifo import fifo_margin
from starmart.operators.forecast import demand_forecast
from starmart.operators.matching import customer_matches
from starmart.plans.history import customer_history, extend_history
from starmart.schemas import WAREHOUSE

from tests.builders import ts, write_sources
from tests.conftest import sf_dir

SALES = "ProductKey bigint, OrderDate timestamp_ntz, Quantity int, TotalRevenue decimal(18,4)"
PURCHASES = "ProductKey bigint, CreationDate timestamp_ntz, Quantity int, UnitCost decimal(18,4)"


def test_units_take_the_oldest_cost_first(spark):
    chance = random.Random(3)

    def day():
        return ts(f"{chance.choice((2022, 2023))}-{chance.randint(1, 12):02}-0{chance.randint(1, 9)}")

    sales = [(p, day(), chance.randint(-1, 4), Decimal(9)) for p in (1, 2, 3) for _ in range(30)]
    bought = [(p, day(), chance.randint(0, 5), Decimal(chance.randint(1, 9))) for p in (1, 2) for _ in range(10 + 20 * p)]
    want = {}
    for p in (1, 2, 3):
        costs = [c for _, _, c in sorted((d, c, c) for q, d, n, c in bought if q == p for _ in range(n))]
        years = [d.year for d in sorted(d for q, d, n, _ in sales if q == p for _ in range(max(n, 0)))]
        for year in set(years):
            taken = [costs[k] if k < len(costs) else None for k, y in enumerate(years) if y == year]
            known = [c for c in taken if c is not None]
            revenue = 9 * sum(q == p and d.year == year and n > 0 for q, d, n, _ in sales)
            want[p, year] = (len(taken), revenue, len(known), sum(known), revenue - sum(known) if len(known) == len(taken) else None)
    products = spark.createDataFrame([(1, "One")], "ProductID bigint, ProductName string")
    rows = fifo_margin(spark.createDataFrame(sales, SALES), spark.createDataFrame(bought, PURCHASES), products).collect()
    assert {(r[0], r[1]): tuple(r)[3:] for r in rows} == want
    assert {r["ProductName"] for r in rows} == {"One", None}


def _forecast(spark, rows):
    return {(r[0], r[1]): (r[2], r[3]) for r in demand_forecast(spark.createDataFrame(rows, SALES)).collect()}


def test_forecasts_know_only_earlier_months(spark):
    steady = [(1, ts(f"{y}-{m:02}-05"), 4, None) for y in (2022, 2023) for m in range(1, 13)]
    late = [(2, ts("2023-12-31"), 7, None)]
    before, after = _forecast(spark, steady + late), _forecast(spark, steady[:-1] + [(1, ts("2023-12-05"), 900, None)] + late)
    assert before[1, date(2023, 12, 1)] == (4.0, 4) and before[1, date(2024, 3, 1)] == (4.0, None)
    assert (2, date(2023, 12, 1)) not in before and before[2, date(2024, 1, 1)][0] is not None
    assert after[1, date(2023, 12, 1)] == (4.0, 900)
    assert len(before) == 9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_month_a_year_earlier(spark, scale):
    sales = jobs.raw_star(spark, sf_dir(scale)).sales_fact_lines
    units = {(r[0], r[1]): r[2] for r in sales.selectExpr("ProductKey", "trunc(OrderDate, 'month') m", "Quantity").groupBy(
        "ProductKey", "m").sum("Quantity").collect()}
    tests = [r for r in demand_forecast(sales).collect() if r["actual"] is not None]
    ours = sum(abs(r["forecast"] - r["actual"]) for r in tests)
    naive = sum(abs(units.get((r["ProductKey"], r["Month"].replace(year=r["Month"].year - 1)), 0) - r["actual"]) for r in tests)
    assert tests and ours <= naive


def test_chains_of_matches_share_a_master(spark):
    rows = [(1, "Café Ü", "A", "B", "X", "Land"), (2, "café-ü ", "C", "D", "Y", "LAND"), (3, None, "c", "d.", "y", None),
            (4, "Cafe U", "E", "F", "Z", "Land"), (5, "...", None, "F", "Z", "Land"), (6, "!", "E", None, "Z", "Land")]
    chain = [(100 + k, f"Co {k // 2}", f"N{(k + 1) // 2}", "L", "C", "Q") for k in range(40)]
    got = {r[0]: (r[1], r[2]) for r in customer_matches(spark.createDataFrame(rows + chain, WAREHOUSE["dim_customer"])).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)} | {100 + k: (100, 40) for k in range(40)}


def test_versions_of_customers_over_loads(spark, tmp_path):
    def load(*rows):
        return spark.createDataFrame([(k, None, "F", "L", city, "Land") for k, city in rows], WAREHOUSE["dim_customer"])

    root, days = str(tmp_path / "history"), [date(2021, 1, 1), date(2022, 1, 1), date(2023, 1, 1)]
    extend_history(spark, root, load((1, "Old"), (2, None), (3, "C")), days[0])
    extend_history(spark, root, load((1, "New"), (2, None)), days[1])
    for _ in range(2):  # a repeated load changes nothing
        extend_history(spark, root, load((1, "New"), (2, None), (3, "C")), days[2])
    with pytest.raises(ValueError):
        extend_history(spark, root, load((1, "Other")), days[1])
    sales = spark.createDataFrame([(1, ts("2021-12-31 23:00:00"), Decimal(2)), (1, ts("2022-01-01"), Decimal(3)), (3, ts("2022-05-05"), Decimal(5)),
                                   (2, ts("2020-01-01"), Decimal(7)), (2, ts("2025-01-01"), None)],
                                  "CustomerKey bigint, OrderDate timestamp_ntz, TotalRevenue decimal(18,4)")
    rows = [(r["CustomerID"], r["ValidFrom"], r["ValidTo"], r["City"], r["lines"], r["revenue"]) for r in customer_history(spark, root, sales).collect()]
    assert rows == [(1, days[0], days[1], "Old", 1, 2), (1, days[1], None, "New", 1, 3), (2, days[0], None, None, 1, 0),
                    (3, days[0], days[1], "C", 0, 0), (3, days[2], None, "C", 0, 0)]


def test_empty_sources(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path / "shop"), hq_order_status=[])
    assert jobs.fifo_margin(spark, folder).count() == jobs.demand_forecast(spark, folder).count() == 0
    assert customer_matches(jobs.dim_customer(spark, folder)).count() == 0
