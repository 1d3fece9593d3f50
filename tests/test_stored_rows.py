"""Rows that jobs keep for later steps are stored by column, and lines are summed to few cells."""

from __future__ import annotations

import re

import pytest

from starmart import jobs
from starmart.operators import cube
from starmart.operators.integrity import with_surrogate_key
from tests.conftest import sf_dir


def test_numbered_rows_are_stored_by_column(spark, capsys):
    rows = spark.range(50).selectExpr("id", "id * 2 as twice").repartition(3)
    numbered = with_surrogate_key(rows, "key")
    assert sorted(r["key"] for r in numbered.select("key").collect()) == list(range(1, 51))
    numbered.select("key").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan and "twice" not in plan


@pytest.mark.parametrize("query", [jobs.cube_sales_measures, jobs.cube_subtotals, jobs.cube_slice])
def test_cubes_sum_lines_by_attributes(spark, capsys, query):
    query(spark, sf_dir("sf0.001")).explain()
    sums = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(keys=[" in line and "sum(" in line]
    assert sums and not any("Key#" in line.split("functions=")[0] for line in sums)


def test_classified_lines_are_stored_by_column(spark, capsys):
    sb = jobs.raw_star(spark, sf_dir("sf0.001"))
    sb.checkpoint_lines()
    sb.sales_fact_lines.select("EmployeeKey").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan and "FreightCost" not in plan


def test_many_lines_are_summed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cube, "LINES_IN_A_TASK", 10)
    fact = jobs.raw_star(spark, sf_dir("sf0.001")).sales_fact_lines
    few, many = cube.sales_summary(fact), cube.sales_summary(fact, 200)
    assert many.rdd.getNumPartitions() == 20
    assert few.exceptAll(many).count() == 0 and few.count() == many.count()


def test_many_lines_are_joined_and_sorted_by_more_tasks(spark, capsys, monkeypatch):
    few = jobs.raw_star(spark, sf_dir("sf0.001"))
    few_lines, few_fact = few.sales_lines_a(), few.fact_sales_by_date
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(cube, "LINES_IN_A_TASK", few.src["hq_order_details"].count() // (3 * parts))
    many = jobs.raw_star(spark, sf_dir("sf0.001"))
    lines, fact = many.sales_lines_a(), many.fact_sales_by_date
    lines.explain()
    tasks = re.search(r"hashpartitioning\(order_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert int(tasks[1]) >= 3 * parts
    assert lines.exceptAll(few_lines).count() == 0 and lines.count() == few_lines.count()
    assert fact.drop("SalesKey").exceptAll(few_fact.drop("SalesKey")).count() == 0 and fact.count() == few_fact.count()
    dates = [r["OrderDate"] for r in fact.orderBy("SalesKey").select("OrderDate").collect()]
    assert dates == sorted(dates)
