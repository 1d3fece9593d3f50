"""Published warehouse tables under their names in the session's catalog, for plain SQL.

Each name is a view that looks up the latest commit whenever it is queried, so
later loads show without publishing again, and a load that is running or
stopped never does. The commit is compared with the folder names of the stored
versions, so only the files of the current one are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import struct_type
from starmart.sources.store import COMMITS, YEAR


def publish(spark: SparkSession, root: str, schemas: Mapping[str, str], by_year: Iterable[str] = ()) -> None:
    """Create or replace one view per table of the store in ``root``; ``by_year`` lists those stored by year.

    A name that belongs to a table, not a view, is an error.
    """
    root = root.rstrip("/")
    commits = _files(f"{root}/{COMMITS}")
    for name, ddl in schemas.items():
        columns = ", ".join(f"`{c}`" for c in struct_type(ddl).fieldNames())
        if name in by_year:
            # a file without rows, in no commit: a fact without lines has no other file to show its columns
            spark.createDataFrame([], ddl).coalesce(1).write.mode("ignore").parquet(f"{root}/{name}/run=none/{YEAR}=0")
            current = (f"array_contains((SELECT max_by(parts.path, run) FROM {commits} WHERE table = '{name}'), "
                       f"concat('{name}/run=', run, '/{YEAR}=', {YEAR}))")
        else:
            current = f"CAST(run AS STRING) = (SELECT max(run) FROM {commits} WHERE table = '{name}')"
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM {_files(f'{root}/{name}')} WHERE {current}")


def _files(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def data_dictionary(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Every column of the named tables: its position, type, rows, NULLs and number of different values.

    A table is read once: its rows become (position, value) pairs, which every
    task counts before the shuffle.
    """
    listed, counted = [], []
    for name in names:
        table = spark.table(name)
        fields = list(enumerate(table.schema.fields, 1))
        listed += [(name, k, f.name, f.dataType.simpleString()) for k, f in fields]
        values = [(F.col(f"`{f.name}`") + 0.0 if f.dataType.typeName() == "double" else F.col(f"`{f.name}`")) for _, f in fields]  # -0.0 is 0.0
        pairs = F.array(*[F.struct(F.lit(k).alias("position"), v.cast("string").alias("value")) for (k, _), v in zip(fields, values)])
        counted.append(table.select(F.inline(pairs)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
                       .groupBy(F.lit(name).alias("table"), "position").agg(
                           F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                           F.count("value").alias("distinct_values")))
    columns = spark.createDataFrame(listed, "table string, position int, column string, type string")
    return (columns.join(reduce(DataFrame.unionByName, counted), ["table", "position"], "left")
            .fillna(0, ["rows", "nulls", "distinct_values"])
            .select("table", "position", "column", "type", "rows", "nulls", "distinct_values").orderBy("table", "position"))
