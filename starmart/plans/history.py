"""Versions of each customer over successive loads, and sales under the version of their day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import WAREHOUSE
from starmart.sources.store import TableStore

TABLE = "customer_history"
SCHEMA = f"{WAREHOUSE['dim_customer']}, ValidFrom date, ValidTo date"


def extend_history(spark: SparkSession, root: str, customers: DataFrame, day: date) -> None:
    """Record the customers of the load of ``day`` in the history stored under ``root``.

    Open versions whose customer is missing or changed end on that day; new and
    changed customers begin a version. Without changes nothing is written.
    Versions that ended are stored by the year of their end and never
    rewritten. Loads must come in order of their days.
    """
    store = TableStore(spark, root)
    store.ensure({TABLE: SCHEMA}, by_year={TABLE: "ValidTo"})
    held = store.read(TABLE, years=[None])
    columns = customers.columns
    now = customers.select(F.struct(*columns).alias("now"))
    both = held.select(F.struct(*columns).alias("was"), "ValidFrom").join(now, F.col("was").eqNullSafe(F.col("now")), "full")
    both = both.select("*", F.col("was").isNotNull().alias("held"), F.col("now").isNotNull().alias("present")).checkpoint()
    changed, last = both.agg(F.count_if(~F.col("held") | ~F.col("present")), F.max("ValidFrom")).first()
    if not changed:
        return
    if last is not None and day <= last:
        raise ValueError(f"the history already holds a load of {last}; {day} does not come after it")
    ends = F.when(~F.col("present"), F.lit(day))
    versions = both.select(F.coalesce("was", "now").alias("row"), F.coalesce("ValidFrom", F.lit(day)).alias("ValidFrom"), ends.alias("ValidTo"))
    ended = [p for p in store.parts(TABLE) if p["year"] is not None]
    store.write({TABLE: versions.select("row.*", "ValidFrom", "ValidTo")}, by_year={TABLE: "ValidTo"}, keep={TABLE: ended})


def customer_history(spark: SparkSession, root: str, sales: DataFrame) -> DataFrame:
    """Every stored version with the number and revenue of the sales lines of its days."""
    versions = TableStore(spark, root).read(TABLE)
    days = (sales.groupBy(F.col("CustomerKey").alias("CustomerID"), F.to_date("OrderDate").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("TotalRevenue").alias("revenue")))
    inside = (F.col("day") >= F.col("ValidFrom")) & (F.col("ValidTo").isNull() | (F.col("day") < F.col("ValidTo")))
    sold = (versions.select("CustomerID", "ValidFrom", "ValidTo").join(days, "CustomerID").where(inside)
            .groupBy("CustomerID", "ValidFrom").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    others = [c for c in versions.columns if c not in ("CustomerID", "ValidFrom", "ValidTo")]
    return (versions.join(sold, ["CustomerID", "ValidFrom"], "left")
            .select("CustomerID", "ValidFrom", "ValidTo", *others, F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue")).orderBy("CustomerID", "ValidFrom"))
