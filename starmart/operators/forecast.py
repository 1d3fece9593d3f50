"""Monthly demand forecasts per product, by the method that did best on the months before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 3  # months forecast at a time
HISTORY = 12  # months that a forecast looks back


def _methods(ahead: Column) -> dict[str, Column]:
    """Expected units ``ahead`` months after the last known one, by method, from ``past`` (units by months back)."""
    def units(back: Column) -> Column:
        return F.coalesce(F.element_at("past", back), F.lit(0).cast("bigint"))

    months = F.sort_array(F.transform(F.sequence(F.lit(1), F.least(F.lit(HISTORY), F.col("age"))), units))
    mean = F.aggregate(months, F.lit(0).cast("bigint"), lambda total, x: total + x) / F.size(months)
    median = (F.get(months, F.floor((F.size(months) - 1) / 2).cast("int")) + F.get(months, F.floor(F.size(months) / 2).cast("int"))) / 2
    year_ago = units(F.lit(HISTORY) + 1 - ahead).cast("double")
    return {"median": median, "mean": mean, "year_ago": year_ago, "seasonal": (median + year_ago) / 2}


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Expected units per product for the three months after the last sale, and for the last three as a test.

    Each forecast knows only the months before its first one. Of several simple
    methods, all products use the one with the least absolute error over the
    three months before that. ``actual`` holds the units sold in a test month.
    """
    index = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    monthly = sales.groupBy("ProductKey", index.alias("m")).agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
    latest = monthly.agg(F.max("m")).first()[0] or 0
    tried, test, coming = (latest + 1 - HORIZON * k for k in (2, 1, 0))

    back = F.col("start") - F.col("m")
    known = (monthly.withColumn("start", F.explode(F.array(*map(F.lit, (tried, test, coming))))).where(back > 0)
             .groupBy("ProductKey", "start")
             .agg(F.max(back).alias("age"),
                  F.map_from_entries(F.collect_list(F.when(back <= HISTORY, F.struct(back, "units")))).alias("past")))
    ahead = known.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    methods = _methods(F.col("ahead"))
    actual = F.when(F.col("start") < coming, F.coalesce("units", F.lit(0).cast("bigint")))
    rows = (ahead.select("ProductKey", "start", (F.col("start") + F.col("ahead") - 1).alias("m"), *[c.alias(n) for n, c in methods.items()])
            .join(monthly, ["ProductKey", "m"], "left").withColumn("actual", actual))

    errors = rows.where(F.col("start") < coming).groupBy("start").agg(*[F.sum(F.abs(F.col(n) - F.col("actual"))).alias(n) for n in methods])
    best = {r["start"] + HORIZON: min(methods, key=lambda n: r[n]) for r in errors.collect()}  # two rows
    forecast = F.when(F.col("start") == test, F.col(best.get(test, "median"))).otherwise(F.col(best.get(coming, "median")))
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return (rows.where(F.col("start") >= test)
            .select("ProductKey", month.alias("Month"), forecast.alias("forecast"), "actual").orderBy("ProductKey", "Month"))
