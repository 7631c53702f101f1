"""Every job with expected-result SQL returns exactly the rows the SQL returns (as a multiset)."""

from __future__ import annotations

import pytest

from crease.jobs import batch, expected_sql, expected_sql_names, records, streams

from .oracle import diff, spark_rows, sql_rows, sql_types

# Two scales of the test tables, their odd copy, and the small hand-built tables.
SOURCES = ["sf0.01", "odd", "handmade"]


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, data_root, request, name, source):
    if source == "handmade":
        source_dir = request.getfixturevalue("handmade_root")
    else:
        source_dir = f"{data_root}/{source}"
    job = next(getattr(module, name) for module in (batch, records, streams) if hasattr(module, name))
    result = job(spark, source_dir)
    cols, actual = spark_rows(result)
    want_cols, expected = sql_rows(source_dir, expected_sql(name))
    assert cols == want_cols
    assert result.dtypes == sql_types(source_dir, expected_sql(name))
    assert actual == expected, diff(expected, actual)
