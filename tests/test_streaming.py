"""Streams of line files: same result as the batch load, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from starmart import jobs

from tests.conftest import rows_of, sf_dir

LINE_TABLES = ("hq_order_details", "br_order_details")


def _split(folder: str, out: str, parts: int) -> list[list[str]]:
    """Cut each line table into ``parts`` files, in file order; returns the files per part."""
    os.makedirs(out, exist_ok=True)
    batches = [[] for _ in range(parts)]
    for table in LINE_TABLES:
        data = pq.read_table(f"{folder}/{table}.parquet")
        step = -(-data.num_rows // parts)
        for i in range(parts):
            path = f"{out}/{table}-{i:03d}.parquet.pending"
            pq.write_table(data.slice(i * step, step), path)
            batches[i].append(path)
    return batches


def _release(paths):
    for p in paths:
        os.rename(p, p[: -len(".pending")])


def test_stream_revenue_and_kpis_match_batch(spark, tmp_path):
    folder = sf_dir("sf0.001")
    stream = str(tmp_path / "incoming")
    parts = _split(folder, stream, 3)
    out, ck = str(tmp_path / "rev"), str(tmp_path / "rev_ck")
    _release(parts[0])
    jobs.stream_revenue_by_month(spark, folder, stream, out, ck).collect()
    _release(parts[1] + parts[2])
    got = jobs.stream_revenue_by_month(spark, folder, stream, out, ck)
    assert rows_of(got.collect()) == rows_of(jobs.revenue_by_month(spark, folder).collect())
    kpi = jobs.stream_kpi_summary(spark, folder, stream, str(tmp_path / "kpi"), str(tmp_path / "kpi_ck"))
    assert rows_of(kpi.collect()) == rows_of(jobs.kpi_summary(spark, folder).collect())


def test_results_before_the_first_line_file(spark, tmp_path):
    empty = str(tmp_path / "nothing")
    os.makedirs(empty)
    folder = sf_dir("sf0.001")
    assert jobs.stream_revenue_by_month(spark, folder, stream_folder=empty).count() == 0
    row = jobs.stream_kpi_summary(spark, folder, stream_folder=empty).first()
    assert row["total_orders"] == 0 and row["total_revenue"] == 0
