"""Laws that hold between queries, and the distributed numbering helpers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.integrity import with_surrogate_key
from starmart.operators.ranking import rank_within, with_position

from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("odd")


def test_every_raw_line_is_accounted_for(spark, folder):
    rec = jobs.line_reconciliation(spark, folder).collect()
    sb = jobs.star(spark, folder)
    for r in rec:
        assert r["joined_lines"] == r["dropped_party"] + r["dropped_product"] + r["dropped_incomplete"] + r["loaded"]
    loaded = {r["fact"]: 0 for r in rec}
    for r in rec:
        loaded[r["fact"]] += r["loaded"]
    assert loaded["sales"] == sb.sales_fact_lines.count()
    assert loaded["purchases"] == sb.purchase_fact_lines.count()
    dropped = jobs.quarantine_dropped_lines(spark, folder).groupBy("fact", "source", "reason").count().collect()
    by = {(r["fact"], r["source"], r["reason"]): r["count"] for r in dropped}
    for r in rec:
        assert by.get((r["fact"], r["source"], "orphan_party"), 0) == r["dropped_party"]
        assert by.get((r["fact"], r["source"], "orphan_product"), 0) == r["dropped_product"]
        assert by.get((r["fact"], r["source"], "incomplete"), 0) == r["dropped_incomplete"]


def test_no_orphan_survives(spark, folder):
    checks = jobs.constraint_check(spark, folder).where(F.col("rule") == "foreign_key").collect()
    assert all(r["violations"] == 0 for r in checks)


def test_subtotals_add_up(spark, folder):
    cells = jobs.cube_subtotals(spark, folder)
    total = cells.where(F.col("level") == 7).first()
    for level in range(7):
        s = cells.where(F.col("level") == level).agg(F.sum("TotalRevenue"), F.sum("SalesCount")).first()
        assert (s[0], s[1]) == (total["TotalRevenue"], total["SalesCount"])
    days = jobs.cube_date_rollup(spark, folder)
    for level in ("date", "month", "quarter", "year"):
        s = days.where(F.col("level") == level).agg(F.sum("TotalRevenue")).first()[0]
        assert s == days.where(F.col("level") == "all").first()["TotalRevenue"]


def test_stored_summary_resums_to_the_cube(spark, tmp_path, folder):
    summary = jobs.cube_materialize(spark, folder, str(tmp_path))
    sb = jobs.star(spark, folder)
    p = sb.dim_product.select(F.col("ProductID").alias("ProductKey"), "Category")
    resummed = (summary.join(p, "ProductKey", "left")
                .groupBy(F.trunc("Month", "year").alias("Year"), "Category", F.col("EmployeeKey").alias("EmployeeID"))
                .agg(F.sum("TotalRevenue").alias("rev"), F.sum("SalesCount").alias("n"), F.sum("Quantity").alias("q")))
    cube = jobs.cube_sales_measures(spark, folder).select("Year", "Category", "EmployeeID",
                                                          F.col("TotalRevenue").alias("rev"),
                                                          F.col("SalesCount").alias("n"), F.col("Quantity").alias("q"))
    assert resummed.exceptAll(cube).count() == 0 and cube.exceptAll(resummed).count() == 0


def test_surrogate_keys_are_dense(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("v", F.col("id") % 13).repartition(5, "v")
    keys = [r[0] for r in with_surrogate_key(df, "k").select("k").collect()]
    assert sorted(keys) == list(range(1, 5001))


def test_positions_and_ranks_follow_the_sort(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in (5, 3, 9, 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = rank_within(df, ["g"], [F.desc("v")], "rank").collect()
    for g in ("a", "b", None):
        mine = sorted((r["rank"], r["v"]) for r in ranked if r["g"] == g)
        assert [x[0] for x in mine] == [1, 2, 3, 4] and [x[1] for x in mine] == [9, 5, 3, 3]
    pos = with_position(df, [F.asc("v"), F.asc_nulls_first("g")]).collect()
    assert [r["position"] for r in pos] == list(range(1, 13))
    assert [r["v"] for r in pos] == sorted(r[1] for r in rows)


def test_estimates_are_within_their_bounds(spark, folder):
    sales = jobs.star(spark, folder).sales_fact_lines
    exact = {(r["y"], r["m"]): r["n"] for r in sales.groupBy(F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m"))
             .agg(F.count_distinct("CustomerKey").alias("n")).collect()}
    for r in jobs.approx_distinct_customers_by_month(spark, folder).collect():
        n = exact[(r["Year"], r["Month"])]
        assert abs(r["customers_estimate"] - n) <= 0.05 * n
    values = sorted(float(r[0]) for r in sales.where(F.col("FreightCost").isNotNull()).select("FreightCost").collect())
    n = len(values)
    for r in jobs.approx_freight_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["freight"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


def test_kpis_split_by_category_add_up(spark, folder):
    total = jobs.kpi_summary(spark, folder).first()
    cats = [r["Category"] for r in jobs.revenue_by_category(spark, folder).collect()]
    parts = sum((jobs.kpi_summary(spark, folder, category=c).first()["total_revenue"] for c in cats), Decimal(0))
    null_part = jobs.sales_view(spark, folder).where(F.col("Category").isNull()).agg(
        F.coalesce(F.sum("TotalRevenue"), F.lit(0))).first()[0]
    assert parts + null_part == total["total_revenue"]


@pytest.mark.parametrize("years,category", [((), "All"), ((2023, 2024), "All"), ((2022,), "Dairy")])
def test_label_reports_over_key_cells_equal_reports_over_lines(spark, years, category):
    from starmart.operators import reports
    folder = sf_dir("sf0.001")
    lines = jobs._filtered(spark, folder, years, category,
                           ("CustomerCompany", "ProductName", "Category", "EmployeeName"))
    pairs = [
        (jobs.top_customers, reports.top_customers(lines)),
        (jobs.top_products, reports.top_products(lines)),
        (jobs.revenue_by_category, reports.revenue_by_category(lines)),
        (jobs.delivery_by_employee, reports.delivery_crosstab(lines, "EmployeeName")),
        (jobs.delivery_by_customer, reports.delivery_crosstab(lines, "CustomerCompany")),
        (jobs.delivery_rate_by_category_month, reports.delivery_rate_by_category_month(lines)),
    ]
    for job, expected in pairs:
        assert job(spark, folder, years, category).collect() == expected.collect(), job.__name__


@pytest.mark.parametrize("years,category", [((), "All"), ((2023,), "All"), ((2022, 2024), "Dairy"), ((1999,), "All")])
def test_recent_sales_candidates_give_the_full_answer(spark, folder, years, category):
    from starmart.operators import reports
    full = reports.recent_sales(jobs._filtered(spark, folder, years, category,
                                               ("CustomerCompany", "ProductName", "Category")))
    assert jobs.recent_sales(spark, folder, years, category).collect() == full.collect()
