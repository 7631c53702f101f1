"""Operators on players and line-ups.

Name cleaning, skill filling and batting style follow the report
definitions to the letter, including the parts that look like mistakes:
names are not trimmed, and the ``left`` test is case-sensitive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import VETERAN_AGE, batting_style, clean_name, veteran_status


def clean_player_names(players: DataFrame) -> DataFrame:
    """Rewrite ``player_name``: keep ASCII letters, digits and spaces, then lower-case.

    Different players whose cleaned names are equal merge in name-keyed
    reports; that is how the reports are defined.
    """
    return players.withColumn("player_name", clean_name("player_name"))


def fill_unknown_skills(players: DataFrame) -> DataFrame:
    """Replace NULL ``batting_hand`` and ``bowling_skill`` with ``unknown``.

    Only real NULLs are replaced; empty strings and placeholder text stay.
    """
    return players.fillna("unknown", subset=["batting_hand", "bowling_skill"])


def add_batting_style(players: DataFrame) -> DataFrame:
    """Add ``batting_style`` from the (already filled) ``batting_hand``."""
    return players.withColumn("batting_style", batting_style("batting_hand"))


def prepare_players(players: DataFrame) -> DataFrame:
    """Cleaned names, filled skills and batting style, in the published order."""
    return add_batting_style(fill_unknown_skills(clean_player_names(players)))


def flag_veterans(lineups: DataFrame, min_age: int = VETERAN_AGE) -> DataFrame:
    """Add ``veteran_status``: Veteran from ``min_age`` on match day, else Non-Veteran."""
    return lineups.withColumn("veteran_status", veteran_status("age_as_on_match", min_age))


def add_years_since_debut(lineups: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Add ``years_since_debut``: the year of ``as_of`` minus the row's ``season_year``.

    Despite the name this uses the row's own season, not the player's first.
    ``as_of`` defaults to the run date; pass a fixed date for repeatable output.
    """
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return lineups.withColumn(
        "years_since_debut", (F.year(today) - F.col("season_year")).cast("int")
    )


def prepare_lineups(lineups: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Veteran status and years since the row's season, in the published order."""
    return add_years_since_debut(flag_veterans(lineups), as_of)


def player_appearances(lineups: DataFrame) -> DataFrame:
    """Matches played and first and last season per player id, from line-ups.

    Distinct matches are counted by grouping on ``(player_id, match_id)``
    first, so the count needs no per-player set in memory.
    """
    per_match = (
        lineups.where(F.col("player_id").isNotNull())
        .groupBy("player_id", "match_id")
        .agg(F.min("season_year").alias("lo"), F.max("season_year").alias("hi"))
    )
    return per_match.groupBy("player_id").agg(
        F.count("match_id").alias("matches"),
        F.min("lo").alias("first_season"),
        F.max("hi").alias("last_season"),
    )


def duplicate_lineup_rows(lineups: DataFrame) -> DataFrame:
    """Players listed more than once in one match's line-up, with their row count."""
    return (
        lineups.groupBy("match_id", "player_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
