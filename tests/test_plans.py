"""Physical-plan checks: pushdown, pruning, map-side combining, top-k, no Python on rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from crease.jobs import batch

HEADLINE = [
    "season_batting",
    "powerplay_economy",
    "batting_in_wins",
    "venue_scores",
    "dismissal_counts",
    "running_total",
    "innings_totals",
    "season_top_batters",
    "deliveries_without_lineup",
    "upsert_latest_deliveries",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_or_cartesian_product(spark, root, name):
    plan = plan_of(getattr(batch, name)(spark, root))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


@pytest.mark.parametrize("name", ["season_batting", "powerplay_economy", "batting_in_wins", "venue_scores"])
def test_reports_filter_at_the_scan_and_combine_before_joining(spark, root, name):
    plan = plan_of(getattr(batch, name)(spark, root))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for f in ("IsNotNull(wides)", "IsNotNull(noballs)", "EqualTo(wides,0)", "EqualTo(noballs,0)"):
        assert f in pushed
    assert "Window" not in plan
    assert "partial_" in plan
    scan = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "ball_ts" not in scan and "feed_ts" not in scan


def test_running_total_windows_over_per_over_sums(spark, root):
    plan = plan_of(batch.running_total(spark, root))
    tree = plan.split("\n\n")[0]
    window_at = tree.index("Window")
    assert "HashAggregate" in tree[window_at:]


@pytest.mark.parametrize("name", ["most_economical", "top_scorers_in_wins"])
def test_leaderboards_are_top_k(spark, root, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(batch, name)(spark, root))


def test_season_ranking_limits_before_the_shuffle(spark, root):
    assert "WindowGroupLimit" in plan_of(batch.season_top_batters(spark, root))


def test_fitted_values_use_a_scalar_subquery_not_a_join(spark, root):
    plan = plan_of(batch.fitted_values(spark, root))
    assert "Join" not in plan.split("===== Subqueries =====")[0]


def _tree(plan: str) -> list[str]:
    return plan.split("\n\n")[0].splitlines()


def _windows_over_raw_rows(lines: list[str]) -> list[str]:
    """Window operators with no aggregate below them (a window over raw rows)."""
    bad = []
    for i, line in enumerate(lines):
        if "Window" not in line or "WindowGroupLimit" in line:
            continue
        depth = len(line) - len(line.lstrip(" :|+-"))
        below = []
        for deeper in lines[i + 1:]:
            if len(deeper) - len(deeper.lstrip(" :|+-")) <= depth:
                break
            below.append(deeper)
        if not any("HashAggregate" in b for b in below):
            bad.append(line.strip())
    return bad


def _batch_jobs():
    import inspect

    return sorted(
        name
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and not name.startswith("_")
    )


@pytest.mark.parametrize("name", _batch_jobs())
def test_every_job_windows_only_aggregated_rows(spark, data_root, name):
    plan = plan_of(getattr(batch, name)(spark, f"{data_root}/sf0.001"))
    assert _windows_over_raw_rows(_tree(plan)) == []
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_window_check_flags_a_window_over_raw_rows(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from crease.sources.tables import CricketSource

    balls = CricketSource(spark, f"{data_root}/sf0.001").deliveries()
    raw = balls.withColumn(
        "n", F.sum("runs_scored").over(Window.partitionBy("match_id", "innings_no").orderBy("over_id"))
    )
    assert _windows_over_raw_rows(_tree(plan_of(raw)))
