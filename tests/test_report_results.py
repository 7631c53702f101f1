"""Toss reports worked out by hand on match sheets made up for the tests."""

from __future__ import annotations

import pytest

from crease.operators import matches


@pytest.fixture(scope="module")
def sheets(spark):
    rows = [
        (1, "A", "B", "A", "A", "bat"),
        (2, "A", "B", "B", "A", "field"),
        (3, "A", "B", "A", None, "bat"),
        (4, "A", "B", "A", "A", None),
        (5, "B", "A", "B", "B", "bat"),
    ]
    return spark.createDataFrame(
        rows, "match_id long, team1 string, team2 string, toss_winner string, match_winner string, toss_name string"
    )


def test_toss_outcomes_need_a_recorded_decision(sheets):
    found = [(r.match_id, r.match_outcome) for r in matches.toss_outcomes(sheets).collect()]
    assert found == [(1, "Won"), (2, "Lost"), (3, "Lost"), (5, "Won")]


def test_toss_outcome_counts(sheets):
    counts = matches.toss_outcome_counts(matches.toss_outcomes(sheets)).collect()
    assert sorted(map(tuple, counts)) == [("A", "Lost", 1), ("A", "Won", 1), ("B", "Lost", 1), ("B", "Won", 1)]


def test_toss_conversion_counts_tosses_won_by_the_first_team(sheets):
    assert [tuple(r) for r in matches.toss_conversion(sheets).collect()] == [("A", 3, 2), ("B", 1, 1)]
