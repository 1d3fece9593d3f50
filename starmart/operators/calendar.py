"""The calendar dimension: one row per day with its year, quarter and month attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_attributes(day: Column) -> dict[str, Column]:
    """Year, Quarter and Month (as their first days) and the day's positions in them."""
    quarter_start = F.trunc(day, "quarter")
    return {
        "Year": F.trunc(day, "year"),
        "Quarter": quarter_start,
        "Month": F.trunc(day, "month"),
        "DayOfYear": F.dayofyear(day).cast("int"),
        "DayOfQuarter": (F.datediff(day, quarter_start) + 1).cast("int"),
        "DayOfMonth": F.dayofmonth(day).cast("int"),
        "MonthOfYear": F.month(day).cast("int"),
        "MonthOfQuarter": ((F.month(day) - 1) % 3 + 1).cast("int"),
        "QuarterOfYear": F.quarter(day).cast("int"),
    }


def dim_date(days: DataFrame, column: str = "day") -> DataFrame:
    """Every day from the earliest to the latest of ``days[column]``, inclusive.

    The span is one row with two dates; exploding it yields one row per
    calendar day, so the work is bounded by the calendar span, not the data.
    """
    span = days.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi"))
    d = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("Date"))
    return d.select("Date", *[c.alias(n) for n, c in date_attributes(F.col("Date")).items()])
