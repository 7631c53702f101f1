"""Operators on match sheets: date parts, margin bands and toss analysis.

Match sheets are one row per match, tiny next to the deliveries; all of
these are narrow projections or small aggregations. Team names are compared
exactly: case and white space matter, and NULL never equals anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import (
    HIGH_MARGIN,
    MEDIUM_MARGIN,
    exactly_equal,
    win_margin_band,
)


def add_date_parts(matches: DataFrame) -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` of ``match_date``; NULL stays NULL."""
    return matches.withColumns(
        {
            "year": F.year("match_date"),
            "month": F.month("match_date"),
            "day": F.dayofmonth("match_date"),
        }
    )


def band_win_margin(
    matches: DataFrame, medium: int = MEDIUM_MARGIN, high: int = HIGH_MARGIN
) -> DataFrame:
    """Add ``win_margin_category``: High, Medium or Low.

    ``win_type`` is ignored, so margins in runs and in wickets band alike, and
    a NULL margin (no result, tie) is Low.
    """
    return matches.withColumn("win_margin_category", win_margin_band("win_margin", medium, high))


def flag_toss_winner(matches: DataFrame) -> DataFrame:
    """Add ``toss_match_winner``: Yes when the toss winner won the match, else No."""
    return matches.withColumn(
        "toss_match_winner",
        F.when(exactly_equal("toss_winner", "match_winner"), "Yes").otherwise("No"),
    )


def toss_outcomes(matches: DataFrame) -> DataFrame:
    """Sheets with a recorded toss decision, with ``match_outcome`` Won or Lost.

    A sheet with no winner counts as Lost. Sorted by ``match_id``.
    """
    return (
        matches.where(F.col("toss_name").isNotNull())
        .select(
            "match_id",
            "toss_winner",
            "toss_name",
            "match_winner",
            F.when(exactly_equal("toss_winner", "match_winner"), "Won")
            .otherwise("Lost")
            .alias("match_outcome"),
        )
        .orderBy("match_id")
    )


def toss_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Count ``toss_outcomes`` rows per toss winner and outcome: the toss-impact chart data."""
    return (
        outcomes.where(F.col("toss_winner").isNotNull())
        .groupBy("toss_winner", "match_outcome")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def toss_conversion(matches: DataFrame) -> DataFrame:
    """For sheets where ``team1`` won the toss, matches and wins per ``team1``.

    Tosses won by ``team2`` are ignored, so ``matches_played`` counts tosses
    won while listed first. Sorted by wins, most first.
    """
    return (
        matches.where(exactly_equal("toss_winner", "team1"))
        .groupBy("team1")
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            F.count_if(exactly_equal("toss_winner", "match_winner")).alias("wins_after_toss"),
        )
        .orderBy(F.col("wins_after_toss").desc(), "team1")
    )


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    """Per toss decision text, matches and how many the toss winner won."""
    return (
        matches.where(F.col("toss_name").isNotNull())
        .groupBy("toss_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(exactly_equal("toss_winner", "match_winner")).alias("toss_winner_won"),
        )
    )


def team_season_record(matches: DataFrame) -> DataFrame:
    """Matches played, won and without result per team and season.

    Each sheet counts once for ``team1`` and once for ``team2``. The two sides
    are stacked with ``stack`` in one pass over the sheets, not a union of
    two scans.
    """
    sides = matches.select(
        F.expr("stack(2, team1, team2) AS team"),
        "season_year",
        "match_winner",
    )
    return sides.groupBy("team", "season_year").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(exactly_equal("match_winner", "team")).alias("won"),
        F.count_if(F.col("match_winner").isNull()).alias("no_result"),
    )


def head_to_head_results(matches: DataFrame) -> DataFrame:
    """Results per pair of teams, whichever side was listed first.

    ``team_a`` is the smaller name in binary order. A sheet naming the same
    team twice forms a pair with itself.
    """
    pairs = matches.select(
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
        "match_winner",
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(exactly_equal("match_winner", "team_a")).alias("team_a_wins"),
        F.count_if(exactly_equal("match_winner", "team_b")).alias("team_b_wins"),
        F.count_if(F.col("match_winner").isNull()).alias("no_result"),
    )


def win_margin_band_counts(matches: DataFrame) -> DataFrame:
    """Match sheets per season, win type and margin band (NULL win type is its own group)."""
    return (
        band_win_margin(matches)
        .groupBy("season_year", "win_type", "win_margin_category")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def player_of_match_awards(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per exact name text."""
    return (
        matches.where(F.col("manofmach").isNotNull())
        .groupBy("manofmach")
        .agg(F.count(F.lit(1)).alias("awards"))
    )
