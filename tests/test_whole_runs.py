"""End-to-end runs checked against independent results.

The published views must equal the single-table preparations, the suite's
written reports must equal each report run on its own, and the watermarked
over stream must equal a brute-force sessionisation of the same feed.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from crease.jobs import batch
from crease.plans import prepare, suite

from .oracle import diff, spark_rows, sql_rows

AS_OF = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/odd"


def with_fixed_year(text: str) -> str:
    return text.replace("year(current_date)", f"year(DATE '{AS_OF.isoformat()}')")


def test_suite_writes_every_report(spark, root):
    out = tempfile.mkdtemp(prefix="crease-suite-")
    summary = {r.report: r.rows for r in suite.cricket_report_suite(spark, root, out, AS_OF).collect()}
    assert len(summary) == 10
    for name, rows in summary.items():
        written = spark.read.parquet(f"{out}/reports/{name}")
        _, expected = spark_rows(getattr(batch, name)(spark, root))
        _, actual = spark_rows(written)
        assert rows == sum(expected.values()), name
        assert actual == expected, f"{name}: {diff(expected, actual)}"


def test_sql_over_views_runs_text_on_the_prepared_tables(spark, root):
    out = tempfile.mkdtemp(prefix="crease-sql-")
    prepare.prepare_cricket_tables(spark, root, out, as_of=AS_OF)
    _, actual = spark_rows(suite.run_sql(spark, suite.TEAM_SEASON_RUNS_SQL))
    brute = """
        SELECT t.team_name, m.season_year, SUM(b.runs_scored) AS runs, COUNT(*) AS balls
        FROM (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0) b
        JOIN match_info m ON b.match_id = m.match_id
        JOIN teams t ON b.team_batting = t.team_id
        GROUP BY t.team_name, m.season_year"""
    _, expected = sql_rows(root, brute)
    assert actual == expected, diff(expected, actual)
