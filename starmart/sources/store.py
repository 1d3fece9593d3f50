"""A folder of tables that are replaced and published together.

Each write puts the tables into new version folders (``<root>/<table>/
run=<id>``) and, only after all of them are written, appends one commit
record per table to ``<root>/_commits``. Readers take each table's latest
committed version. A run stopped at any point therefore leaves no visible
partial table: its folders are never committed, and a rerun writes new
ones. A table written by year is a list of parts, one folder per year, and a
later version may keep parts of an earlier one. Old versions stay in place for
readers still using them; removing them is left to the storage retention
policy, which must spare folders that the latest commit lists.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import new_run_id

COMMITS = "_commits"
COMMIT = "table string, run string, rows bigint, schema string, parts array<struct<year: int, path: string, rows: bigint>>"
YEAR = "_year"
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a date


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, run: str) -> str:
        return f"{self.root}/{name}/run={run}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.root}/{COMMITS}")
        except Exception as err:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _latest(self) -> dict[str, Row]:
        """The latest commit record of each table: one small row per table."""
        commits = self._commits()
        if commits is None:
            return {}
        latest = commits.groupBy("table").agg(F.max_by(F.struct(*commits.columns), "run").alias("c"))
        return {r["table"]: r["c"] for r in latest.collect()}

    def current(self) -> dict[str, tuple[str, int]]:
        """Latest committed (run, rows) of each table."""
        return {name: (r["run"], r["rows"]) for name, r in self._latest().items()}

    def exists(self, name: str) -> bool:
        return name in self.current()

    def read(self, name: str, years: Sequence[int] | None = None) -> DataFrame:
        """The latest version of a table; ``years`` limits one written by year to some of its parts."""
        latest = self._latest().get(name)
        if latest is None:
            raise KeyError(f"table {name} has no committed version under {self.root}")
        if latest["parts"] is None:
            return self.spark.read.parquet(self._path(name, latest["run"]))
        schema = StructType.fromJson(json.loads(latest["schema"]))
        paths = [f"{self.root}/{p['path']}" for p in latest["parts"] if years is None or p["year"] in years]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def parts(self, name: str) -> list | None:
        """The parts (year, path, rows) of a table written by year; None for any other table."""
        return self._latest()[name]["parts"]

    def write(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None,
              by_year: Mapping[str, str] | None = None, keep: Mapping[str, Sequence] | None = None) -> dict[str, int]:
        """Write every table as a new version, then publish them all in one commit.

        ``by_year`` names the date column of tables to be stored in one part per
        year. ``keep`` lists parts of their earlier versions that stay in use.
        """
        run = new_run_id()
        partition_by, by_year, keep = partition_by or {}, by_year or {}, keep or {}
        records = []
        for name, df in tables.items():
            path, schema, parts = self._path(name, run), df.schema.json(), None
            columns = partition_by.get(name)
            if name in by_year:
                df, columns = df.withColumn(YEAR, F.year(by_year[name])).sortWithinPartitions(YEAR, by_year[name]), [YEAR]
            writer = df.write.mode("errorifexists")
            (writer.partitionBy(*columns) if columns else writer).parquet(path)
            written = self.spark.read.schema(df.schema).parquet(path)
            if name in by_year:
                found = written.groupBy(YEAR).count().orderBy(YEAR).collect()  # one row per year
                parts = [tuple(p) for p in keep.get(name, ())]
                parts += [(r[YEAR], f"{name}/run={run}/{YEAR}={NO_YEAR if r[YEAR] is None else r[YEAR]}", r["count"]) for r in found]
            records.append((name, run, written.count() if parts is None else sum(p[2] for p in parts), schema, parts))
        record = self.spark.createDataFrame(records, COMMIT)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return {r[0]: r[2] for r in records}

    def ensure(self, schemas: Mapping[str, str], by_year: Mapping[str, str] | None = None) -> list[str]:
        """Create each missing table, empty, with its declared schema; keep existing ones. ``by_year`` is as for ``write``."""
        current = self.current()
        missing = {n: s for n, s in schemas.items() if n not in current}
        if missing:
            self.write({n: self.spark.createDataFrame([], s) for n, s in missing.items()}, by_year=by_year)
        return sorted(missing)
