"""The standard report set and the chart tables drawn from it.

Each report joins legal deliveries to match sheets, line-ups and players.
Written as plain SQL, a report joins every delivery first and aggregates
after; here each report aggregates the deliveries per ``(match_id, player)``
(or per match) *before* the joins. Sums and counts distribute over the join, so the result
is the same, repeated line-up or match rows multiplying exactly as they do
in the join-first plan, but the shuffle carries one row per player and match
instead of one per ball, and a hot match is combined map-side rather than
sent to one reducer.

Reports group by the cleaned player name, so different players whose
cleaned names are equal merge; that is how these reports are defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import (
    POWERPLAY_LAST_OVER,
    VETERAN_AGE,
    batting_style,
    clean_name,
    safe_ratio,
    veteran_status,
)
from crease.operators.deliveries import legal_deliveries, powerplay_deliveries

LINEUP_KEY = ["match_id", "player_id"]


def _names(players: DataFrame) -> DataFrame:
    return players.select("player_id", clean_name("player_name").alias("player_name"))


def _per_player(balls: DataFrame, role: str) -> DataFrame:
    """Per ``(match_id, player)`` sums of the given deliveries, ``role`` being striker or bowler."""
    return balls.groupBy("match_id", F.col(role).alias("player_id")).agg(
        F.sum("runs_scored").alias("runs"),
        F.count("runs_scored").alias("scored"),
        F.count("bowler_wicket").alias("flagged"),
        F.count(F.lit(1)).alias("balls"),
    )


def season_batting(
    balls: DataFrame,
    matches: DataFrame,
    lineups: DataFrame,
    players: DataFrame,
    ordered: bool = True,
) -> DataFrame:
    """Total bat runs per cleaned batter name and season.

    The season comes from the match sheet. Every batter is returned, not just
    the top scorers. Sorted by season, then runs (most first), then name,
    unless ``ordered`` is false (for callers that rank or aggregate further).
    """
    per_batter = _per_player(legal_deliveries(balls), "striker")
    joined = (
        per_batter.join(matches.select("match_id", "season_year"), "match_id")
        .join(lineups.select(*LINEUP_KEY), LINEUP_KEY)
        .join(_names(players), "player_id")
    )
    totals = joined.groupBy("player_name", "season_year").agg(F.sum("runs").alias("total_runs"))
    if not ordered:
        return totals
    return totals.orderBy("season_year", F.col("total_runs").desc(), "player_name")


def season_top_batters(season_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest run totals of each season, ranked 1 to ``k``.

    Ties in runs break by name; NULL totals rank last. ``row_number`` under a
    ``<= k`` filter lets Spark keep only each task's top ``k`` per season
    before the shuffle.
    """
    order = Window.partitionBy("season_year").orderBy(
        F.col("total_runs").desc_nulls_last(), F.col("player_name").asc()
    )
    ranked = season_rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "season_year", "rank", "player_name", "total_runs"
    )


def powerplay_economy(
    balls: DataFrame,
    lineups: DataFrame,
    players: DataFrame,
    last_over: int = POWERPLAY_LAST_OVER,
    min_balls: int = 1,
    by: tuple[str, ...] = (),
    ordered: bool = True,
) -> DataFrame:
    """Mean bat runs per legal powerplay ball and a wicket-flag count per bowler name.

    ``total_wickets`` counts non-NULL ``bowler_wicket`` values, 0s included,
    so it counts flagged balls rather than wickets. ``by`` adds line-up
    columns (such as ``season_year``) to the grouping. Sorted by mean, then
    ``total_wickets`` (most first), then name, unless ``ordered`` is false.
    """
    per_bowler = _per_player(powerplay_deliveries(balls, last_over), "bowler")
    joined = per_bowler.join(lineups.select(*LINEUP_KEY, *by), LINEUP_KEY).join(
        _names(players), "player_id"
    )
    economy = (
        joined.groupBy("player_name", *by)
        .agg(
            safe_ratio(F.sum("runs"), F.sum("scored")).alias("avg_runs_per_ball"),
            F.sum("flagged").alias("total_wickets"),
            F.sum("balls").alias("_balls"),
        )
        .where(F.col("_balls") >= min_balls)
        .drop("_balls")
    )
    if not ordered:
        return economy
    return economy.orderBy(
        F.col("avg_runs_per_ball").asc(), F.col("total_wickets").desc(), "player_name"
    )


def most_economical(economy: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bowler names with the lowest powerplay mean, NULL means last.

    Ties break by ``total_wickets`` (most first), then name. Planned as a
    top-k, so no full sort happens.
    """
    return economy.orderBy(
        F.col("avg_runs_per_ball").asc_nulls_last(),
        F.col("total_wickets").desc(),
        F.col("player_name").asc(),
    ).limit(k)


def batting_in_wins(
    balls: DataFrame, matches: DataFrame, lineups: DataFrame, players: DataFrame
) -> DataFrame:
    """Mean bat runs per ball faced, per batter name, in matches the batter's team won.

    ``innings_played`` counts joined rows, that is balls faced. Line-ups are
    reduced to winning sides before they meet the deliveries. Sorted by mean
    ascending, then name.
    """
    winners = (
        lineups.select(*LINEUP_KEY, "player_team")
        .join(matches.select("match_id", "match_winner"), "match_id")
        .where(F.col("match_winner") == F.col("player_team"))
        .select(*LINEUP_KEY)
    )
    per_batter = _per_player(legal_deliveries(balls), "striker")
    joined = per_batter.join(winners, LINEUP_KEY).join(_names(players), "player_id")
    return (
        joined.groupBy("player_name")
        .agg(
            safe_ratio(F.sum("runs"), F.sum("scored")).alias("avg_runs_in_wins"),
            F.sum("balls").alias("innings_played"),
        )
        .orderBy(F.col("avg_runs_in_wins").asc(), "player_name")
    )


def top_scorers_in_wins(in_wins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` batter names with the highest mean in won matches, NULL means last."""
    return in_wins.orderBy(
        F.col("avg_runs_in_wins").desc_nulls_last(), F.col("player_name").asc()
    ).limit(k)


def match_totals(balls: DataFrame, matches: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Bat runs per ``(match_id, *by, venue_name)`` over legal deliveries.

    A repeated match sheet doubles the total, as the join-first plan does;
    matches without a legal delivery are absent.
    """
    per_match = legal_deliveries(balls).groupBy("match_id", *by).agg(
        F.sum("runs_scored").alias("runs")
    )
    return (
        per_match.join(matches.select("match_id", "venue_name"), "match_id")
        .groupBy("match_id", *by, "venue_name")
        .agg(F.sum("runs").alias("total_runs"))
    )


def venue_scores(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean and highest match total per venue, across both innings and without extras.

    Sorted by the mean, highest first, then venue.
    """
    return (
        match_totals(balls, matches)
        .groupBy("venue_name")
        .agg(
            F.avg("total_runs").alias("average_score"),
            F.max("total_runs").alias("highest_score"),
        )
        .orderBy(F.col("average_score").desc(), "venue_name")
    )


def venue_innings_averages(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean innings total per venue and innings number, with the number of innings."""
    return (
        match_totals(balls, matches, by=("innings_no",))
        .groupBy("venue_name", "innings_no")
        .agg(
            F.avg("total_runs").alias("average_runs"),
            F.count(F.lit(1)).alias("innings"),
        )
    )


def venue_boundaries(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Fours, sixes and legal balls per venue and season, with the boundary share of balls.

    Each legal delivery joins its match sheet (repeated sheets multiply, as in
    every report); deliveries are first counted per match so only one row per
    match meets the join.
    """
    per_match = legal_deliveries(balls).groupBy("match_id").agg(
        F.count_if(F.col("runs_scored") == 4).alias("fours"),
        F.count_if(F.col("runs_scored") == 6).alias("sixes"),
        F.count(F.lit(1)).alias("balls"),
    )
    return (
        per_match.join(matches.select("match_id", "venue_name", "season_year"), "match_id")
        .groupBy("venue_name", "season_year")
        .agg(
            F.sum("fours").alias("fours"),
            F.sum("sixes").alias("sixes"),
            F.sum("balls").alias("legal_balls"),
        )
        .withColumn(
            "boundary_share", (F.col("fours") + F.col("sixes")) / F.col("legal_balls")
        )
    )


def season_batting_by_player(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Bat runs and balls faced per batter id and season, so namesakes stay apart."""
    per_batter = _per_player(legal_deliveries(balls), "striker")
    return (
        per_batter.join(matches.select("match_id", "season_year"), "match_id")
        .groupBy(F.col("player_id").alias("striker"), "season_year")
        .agg(F.sum("runs").alias("total_runs"), F.sum("balls").alias("balls_faced"))
    )


def batting_style_runs(balls: DataFrame, lineups: DataFrame, players: DataFrame) -> DataFrame:
    """Bat runs and balls faced by left- and right-handed batters."""
    per_batter = _per_player(legal_deliveries(balls), "striker")
    styles = players.select(
        "player_id",
        batting_style(F.coalesce(F.col("batting_hand"), F.lit("unknown"))).alias("batting_style"),
    )
    joined = per_batter.join(lineups.select(*LINEUP_KEY), LINEUP_KEY).join(styles, "player_id")
    return joined.groupBy("batting_style").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls")
    )


def veteran_run_share(
    balls: DataFrame, lineups: DataFrame, min_age: int = VETERAN_AGE
) -> DataFrame:
    """Bat runs and balls faced by veteran and non-veteran batters per line-up season."""
    per_batter = _per_player(legal_deliveries(balls), "striker")
    status = lineups.select(
        *LINEUP_KEY,
        "season_year",
        veteran_status("age_as_on_match", min_age).alias("veteran_status"),
    )
    return (
        per_batter.join(status, LINEUP_KEY)
        .groupBy("season_year", "veteran_status")
        .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    )


def deliveries_without_lineup(balls: DataFrame, lineups: DataFrame) -> DataFrame:
    """Deliveries whose striker or bowler has no line-up row for that match.

    The reports' inner joins drop such deliveries silently; this lists them
    per ``(match_id, role, player_id)`` with their count. Both roles come from
    one scan (``stack``), are counted per player and match, and only then
    anti-joined to the line-up keys.
    """
    roles = balls.select(
        "match_id", F.expr("stack(2, 'striker', striker, 'bowler', bowler) AS (role, player_id)")
    )
    counted = roles.groupBy("match_id", "role", "player_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    listed = lineups.select(*LINEUP_KEY)
    return counted.join(listed, LINEUP_KEY, "left_anti").select(
        "match_id", "role", "player_id", "deliveries"
    )


__all__ = [
    "batting_in_wins",
    "batting_style_runs",
    "deliveries_without_lineup",
    "match_totals",
    "most_economical",
    "powerplay_economy",
    "season_batting",
    "season_batting_by_player",
    "season_top_batters",
    "top_scorers_in_wins",
    "venue_boundaries",
    "venue_innings_averages",
    "venue_scores",
    "veteran_run_share",
]
