"""CSV exports and the JDBC round trip."""

from __future__ import annotations

import os

from starmart import jobs


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_jdbc_round_trip_is_intact(spark, tmp_path):
    result = {r["table"]: r for r in jobs.warehouse_jdbc_round_trip(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()}
    assert len(result) == 6
    for row in result.values():
        assert row["intact"] and row["rows_written"] == row["rows_read"]
