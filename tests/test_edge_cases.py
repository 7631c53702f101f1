"""Hand-worked results on the small fixture tables, including sort orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import deliveries as d
from crease.operators import matches as m
from crease.operators import players as p
from crease.plans import prepare, reports

from . import fixtures as fx


@pytest.fixture(scope="module")
def t(spark):
    return dict(
        balls=fx.deliveries(spark),
        matches=fx.matches(spark),
        players=fx.players(spark),
        lineups=fx.lineups(spark),
    )


def ball_ids(df):
    return sorted((r.over_id, r.ball_id) for r in df.select("over_id", "ball_id").collect())


def test_lbw_is_taken_before_the_legal_filter(t):
    assert ball_ids(d.lbw_deliveries(t["balls"])) == [(2, 1)]


def test_legal_drops_no_balls_and_null_wides(t):
    assert ball_ids(d.legal_deliveries(t["balls"])) == [(1, 1), (1, 2), (2, 1), (2, 2), (7, 1)]


def test_innings_totals(t):
    row = d.innings_totals(d.legal_deliveries(t["balls"])).collect()
    assert [tuple(r) for r in row] == [(1, 1, 14, 2.8)]


def test_running_total_is_the_over_end_total(t):
    out = d.add_running_total(d.legal_deliveries(t["balls"])).orderBy("over_id", "ball_id")
    assert [r.running_total_runs for r in out.collect()] == [10, 10, 13, 13, 14]


def test_running_total_keeps_every_row_and_column(t):
    legal = d.legal_deliveries(t["balls"])
    out = d.add_running_total(legal)
    assert out.columns == legal.columns + ["running_total_runs"]
    assert out.count() == legal.count()


def test_high_impact_needs_more_than_six_or_a_wicket(t):
    out = d.flag_high_impact(d.legal_deliveries(t["balls"])).orderBy("over_id", "ball_id")
    assert [r.high_impact for r in out.collect()] == [False, False, True, True, False]


def test_prepared_deliveries_have_boolean_flags(t):
    out = prepare.prepare_deliveries(t["balls"]).orderBy("over_id", "ball_id").collect()
    assert [r.bowler_wicket for r in out] == [False, False, True, None, False]
    assert [r.high_impact for r in out] == [False, False, True, True, False]


def test_match_enrichment(t):
    out = prepare.prepare_matches(t["matches"]).orderBy("match_id").collect()
    assert [(r.year, r.month, r.day) for r in out] == [(2010, 4, 18), (None, None, None), (2010, 5, 1)]
    assert [r.win_margin_category for r in out] == ["High", "Low", "Medium"]
    assert [r.toss_match_winner for r in out] == ["Yes", "No", "Yes"]


def test_player_preparation(t):
    out = p.prepare_players(t["players"]).orderBy("player_id").collect()
    assert [r.player_name for r in out] == ["a rao", "a rao", "dsouzale"]
    assert [r.batting_hand for r in out] == ["Left-hand bat", "left-hand bat", "unknown"]
    assert [r.bowling_skill for r in out] == ["unknown"] * 3
    assert [r.batting_style for r in out] == ["Right-Handed", "Left-Handed", "Right-Handed"]


def test_name_cleaning_laws(spark):
    # Made-up names with spaces, accents and punctuation.
    names = ["  O'Neil  Jr. ", "ÉLODIE-ÖZ", "mc  DONALD", None]
    df = spark.createDataFrame([(n,) for n in names], "player_name string")
    once = p.clean_player_names(df)
    twice = p.clean_player_names(once)
    upper = p.clean_player_names(df.select(F.upper("player_name").alias("player_name")))
    got = [r.player_name for r in once.collect()]
    assert got == ["  oneil  jr ", "lodiez", "mc  donald", None]
    assert [r.player_name for r in twice.collect()] == got
    assert [r.player_name for r in upper.collect()] == got


def test_fill_unknown_replaces_only_real_nulls(spark):
    df = spark.createDataFrame(
        [("", "N/A"), (None, None)], "batting_hand string, bowling_skill string"
    )
    out = [tuple(r) for r in p.fill_unknown_skills(df).collect()]
    assert out == [("", "N/A"), ("unknown", "unknown")]


def test_lineup_enrichment(t):
    out = p.prepare_lineups(t["lineups"], as_of=dt.date(2024, 1, 1)).orderBy("player_id").collect()
    assert [r.veteran_status for r in out] == ["Veteran", "Non-Veteran", "Non-Veteran"]
    assert [r.years_since_debut for r in out] == [14, 14, 14]


def test_season_batting_merges_equal_cleaned_names(t):
    out = reports.season_batting(t["balls"], t["matches"], t["lineups"], t["players"])
    assert [tuple(r) for r in out.collect()] == [("a rao", 2010, 14)]


def test_powerplay_economy_counts_non_null_flags(t):
    out = reports.powerplay_economy(t["balls"], t["lineups"], t["players"])
    assert [tuple(r) for r in out.collect()] == [("dsouzale", 3.25, 3)]


def test_toss_outcomes(t):
    out = m.toss_outcomes(t["matches"]).collect()
    assert [(r.match_id, r.match_outcome) for r in out] == [(1, "Won"), (2, "Lost")]


def test_batting_in_wins(t):
    out = reports.batting_in_wins(t["balls"], t["matches"], t["lineups"], t["players"])
    assert [tuple(r) for r in out.collect()] == [("a rao", 2.8, 5)]


def test_venue_scores(t):
    out = reports.venue_scores(t["balls"], t["matches"])
    assert [tuple(r) for r in out.collect()] == [("Park", 14.0, 14)]


def test_dismissal_counts_keep_placeholder_text(t):
    out = d.dismissal_counts(t["balls"])
    assert sorted(tuple(r) for r in out.collect()) == [("N/A", 1), ("lbw", 1)]


def test_toss_conversion_ignores_tosses_won_by_team2(t):
    out = m.toss_conversion(t["matches"])
    assert [tuple(r) for r in out.collect()] == [("Reds", 2, 1)]


def test_toss_outcome_counts(t):
    out = m.toss_outcome_counts(m.toss_outcomes(t["matches"]))
    assert sorted(tuple(r) for r in out.collect()) == [("Reds", "Lost", 1), ("Reds", "Won", 1)]


def test_repeated_lineup_rows_multiply_like_the_join(spark, t):
    doubled = t["lineups"].unionByName(t["lineups"].where("player_id = 1"))
    out = reports.season_batting(t["balls"], t["matches"], doubled, t["players"])
    # Player 1's 10 runs count twice, player 2's 4 once.
    assert [tuple(r) for r in out.collect()] == [("a rao", 2010, 24)]


def test_report_sort_orders(spark):
    rows = [("b", 2.0, 1), ("a", 2.0, 3), ("c", None, 5), ("d", 1.0, 0)]
    df = spark.createDataFrame(rows, "player_name string, avg_runs_per_ball double, total_wickets long")
    top = reports.most_economical(df, k=3).collect()
    assert [r.player_name for r in top] == ["d", "a", "b"]
    wins = df.select(
        "player_name", F.col("avg_runs_per_ball").alias("avg_runs_in_wins"),
        F.col("total_wickets").alias("innings_played"),
    )
    assert [r.player_name for r in reports.top_scorers_in_wins(wins, k=4).collect()] == ["a", "b", "d", "c"]


def test_season_top_batters_ranks_within_season(spark):
    rows = [("x", 2010, 5), ("y", 2010, 9), ("z", 2010, None), ("w", 2010, 9), ("v", 2011, 1)]
    df = spark.createDataFrame(rows, "player_name string, season_year int, total_runs long")
    out = reports.season_top_batters(df, k=3).orderBy("season_year", "rank").collect()
    assert [(r.season_year, r.rank, r.player_name) for r in out] == [
        (2010, 1, "w"), (2010, 2, "y"), (2010, 3, "x"), (2011, 1, "v"),
    ]
