"""Every query with reference SQL returns the same rows as that SQL, on the shared and the odd tables."""

from __future__ import annotations

import pytest

from metroflow import jobs
from metroflow.reference_sql import reference_sql
from tests.support import duck_rows, same_multiset, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = str(data_root / folder)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want_cols, want = duck_rows(data_dir, SQL[name])
    assert got_cols == want_cols
    ok, why = same_multiset(got, want)
    assert ok, why
