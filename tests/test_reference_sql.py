"""Each query with reference SQL matches DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.reference_sql import reference_sql

from tests.conftest import assert_same_rows, duck, sf_dir

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return sf_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, con, name):
    result = getattr(jobs, name)(spark, folder)
    expected = con.execute(reference_sql()[name]).fetchall()
    assert_same_rows(result, expected)
