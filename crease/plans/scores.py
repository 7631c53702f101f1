"""Scorecards, standings, careers and other records kept per ball after corrections.

The feed re-sends balls and corrects them. Every function here takes balls as
``corrected`` leaves them, one record each, and reduces them before joining
anything, so a match with very many balls is combined where it is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import clean_name, is_legal, legal_flag
from crease.operators.dedupe import latest_per_key
from crease.schemas import BALL_KEY

BALL_ORDER = ["ball_ts", "over_id", "ball_id"]
INNINGS = ["match_id", "innings_no"]
POINTS_PER_WIN, POINTS_PER_NO_RESULT = 2, 1
FORM_INNINGS = 10


def corrected(balls: DataFrame) -> DataFrame:
    """One record per ball: the latest published, ties going to the greatest in its columns."""
    return latest_per_key(balls, BALL_KEY, "feed_ts")


def _total(*columns: str) -> Column:
    """The sum over all rows of some columns, NULLs and no rows as 0."""
    return F.coalesce(F.sum(reduce(lambda a, b: a + b, (F.coalesce(c, F.lit(0)) for c in columns))), F.lit(0)).cast("long")


def innings_scores(balls: DataFrame, *by: str) -> DataFrame:
    """Runs with extras, wickets and legal balls per innings and batting team (and ``by``)."""
    return balls.groupBy(*INNINGS, "team_batting", *by).agg(
        _total("runs_scored", "extra_runs").alias("runs"),
        F.count("player_out").alias("wickets"),
        F.sum(legal_flag()).alias("legal_balls"),
    )


def match_scorecards(balls: DataFrame) -> DataFrame:
    """One line per batter of each innings: runs, balls faced, fours, sixes and how the batter got out.

    Batters who never faced a ball are listed with zeros. Who is out more than
    once keeps the last dismissal.
    """
    out = F.struct(*BALL_ORDER, F.lower(F.trim("out_type")).alias("how_out"), F.when(F.col("bowler_wicket") == 1, F.col("bowler")).alias("out_bowler"))
    roles = F.array(*[
        F.struct(F.col(c).alias("batter"), F.lit(c).alias("role"), *[F.when(F.lit(c == "player_out"), out).alias("out")])
        for c in ("striker", "non_striker", "player_out")
    ])
    seen = balls.select(*INNINGS, "runs_scored", is_legal().alias("legal"), F.inline(roles)).filter("batter is not null")
    facing = F.col("role") == "striker"
    cards = seen.groupBy(*INNINGS, "batter").agg(
        F.coalesce(F.sum(F.when(facing, F.col("runs_scored"))), F.lit(0)).alias("runs"),
        F.count_if(facing & F.col("legal")).alias("balls_faced"),
        F.count_if(facing & (F.col("runs_scored") == 4)).alias("fours"),
        F.count_if(facing & (F.col("runs_scored") == 6)).alias("sixes"),
        F.max("out").alias("out"),
        F.count_if(F.col("role") != "player_out").alias("batted"),
    )
    return cards.filter("batted > 0").select(*INNINGS, "batter", "runs", "balls_faced", "fours", "sixes", "out.how_out", "out.out_bowler")


def season_standings(balls: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """League table of each season: results, points, net run rate and position of every team.

    A win gives two points and a match without result one. The net run rate is
    runs per six legal balls when batting less the same when bowling, NULL for a
    team that has not done both. Teams are matched by their exact names.
    """
    sheets = matches.distinct().select("season_year", "match_winner", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team"))
    won, undecided = F.count_if(F.col("match_winner") == F.col("team")), F.count_if(F.col("match_winner").isNull())
    table = sheets.groupBy("season_year", "team").agg(F.count("*").alias("played"), won.alias("won"), undecided.alias("no_result"))

    sides = F.array(*[F.struct(F.col(f"team_{side}").alias("team_id"), F.lit(side).alias("side")) for side in ("batting", "bowling")])
    per_side = balls.groupBy("season", "team_batting", "team_bowling").agg(_total("runs_scored", "extra_runs").alias("runs"), F.sum(legal_flag()).alias("legal"))
    per_side = per_side.select("season", "runs", "legal", F.inline(sides)).join(teams.select("team_id", "team_name"), "team_id")

    def rate(side: str) -> Column:
        runs, legal = (F.sum(F.when(F.col("side") == side, F.col(c))) for c in ("runs", "legal"))
        return F.when(legal > 0, 6 * runs / legal)

    rates = per_side.groupBy(F.col("season").alias("season_year"), F.col("team_name").alias("team")).agg((rate("batting") - rate("bowling")).alias("net_run_rate"))
    table = table.join(rates, ["season_year", "team"], "left")
    table = table.withColumn("points", POINTS_PER_WIN * F.col("won") + POINTS_PER_NO_RESULT * F.col("no_result"))
    order = Window.partitionBy("season_year").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"), "team")
    return table.select("season_year", "team", "played", "won", "no_result", "points", "net_run_rate", F.row_number().over(order).alias("position"))


def reconcile_match_results(balls: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Each match sheet with both teams' runs in the feed, and whether its winner made more.

    ``verdict`` is ``no_result`` without a winner, ``no_score`` if a team has no
    balls, ``level`` at equal runs, then ``agrees`` or ``differs``.
    """
    runs = balls.groupBy("match_id", "team_batting").agg(_total("runs_scored", "extra_runs").alias("runs"))
    names = teams.select(F.col("team_id").alias("team_batting"), "team_name")
    runs = runs.join(names, "team_batting").groupBy("match_id", "team_name").agg(F.sum("runs").alias("runs"))
    sheets = matches.distinct()
    for side in ("team1", "team2"):
        own = runs.select("match_id", F.col("team_name").alias(side), F.col("runs").alias(f"{side}_runs"))
        sheets = sheets.join(own, ["match_id", side], "left")
    ahead = F.when(F.col("team1_runs") > F.col("team2_runs"), F.col("team1")).otherwise(F.col("team2"))
    verdict = (
        F.when(F.col("match_winner").isNull(), "no_result")
        .when(F.col("team1_runs").isNull() | F.col("team2_runs").isNull(), "no_score")
        .when(F.col("team1_runs") == F.col("team2_runs"), "level")
        .when(F.col("match_winner") == ahead, "agrees")
        .otherwise("differs")
    )
    return sheets.select("match_sk", "match_id", "match_winner", "team1_runs", "team2_runs", verdict.alias("verdict"))


def batter_bowler_matchups(balls: DataFrame) -> DataFrame:
    """Legal balls, runs and dismissals of every batter against every bowler faced."""
    out = (F.col("bowler_wicket") == 1) & (F.col("player_out") == F.col("striker"))
    return balls.groupBy("striker", "bowler").agg(
        F.sum(legal_flag()).alias("balls"), _total("runs_scored").alias("runs"), F.count_if(out).alias("dismissals")
    )


def partnership_runs(balls: DataFrame) -> DataFrame:
    """Runs and legal balls of each batting pair, numbered in the order the pairs came together.

    Each pair is reduced to its totals and its first ball before pairs are
    numbered, so the window holds the pairs of an innings and not its balls.
    """
    pair = [F.least("striker", "non_striker").alias("batter_a"), F.greatest("striker", "non_striker").alias("batter_b")]
    pairs = balls.groupBy(*INNINGS, *pair).agg(
        F.min(F.struct(*BALL_ORDER)).alias("first"), _total("runs_scored", "extra_runs").alias("runs"), F.sum(legal_flag()).alias("legal_balls")
    )
    number = F.row_number().over(Window.partitionBy(*INNINGS).orderBy("first", "batter_a", "batter_b"))
    return pairs.select(*INNINGS, "batter_a", "batter_b", number.alias("partnership_no"), "runs", "legal_balls")


def player_careers(balls: DataFrame, players: DataFrame, lineups: DataFrame) -> DataFrame:
    """Matches, awards, runs, wickets and averages of every player, zeros for who never played.

    The name comes from the player's newest record. An average is NULL only
    where it would divide by 0.
    """
    named = players.groupBy("player_id").agg(F.max_by("player_name", "player_sk").alias("player_name"))
    appeared = lineups.groupBy("player_id", "match_id").agg(F.max("is_manofthematch").alias("award"))
    appeared = appeared.groupBy("player_id").agg(F.count("*").alias("matches"), F.count_if("award").alias("awards"))
    # One reduction for all three parts a player can have in a ball.
    parts = balls.groupBy("striker", "bowler", "player_out").agg(
        _total("runs_scored").alias("runs"), _total("runs_scored", "bowler_extras").alias("conceded"),
        F.count_if(F.col("bowler_wicket") == 1).alias("wickets"), F.count("*").alias("balls"),
    )
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("striker").alias("player_id"), F.col("runs").alias("runs"), none.alias("dismissals"), none.alias("wickets"), none.alias("runs_conceded")),
        F.struct(F.col("player_out").alias("player_id"), none.alias("runs"), F.col("balls").alias("dismissals"), none.alias("wickets"), none.alias("runs_conceded")),
        F.struct(F.col("bowler").alias("player_id"), none.alias("runs"), none.alias("dismissals"), F.col("wickets").alias("wickets"), F.col("conceded").alias("runs_conceded")),
    )
    totals = ["runs", "dismissals", "wickets", "runs_conceded"]
    played = parts.select(F.inline(roles)).groupBy("player_id").agg(*[F.sum(c).alias(c) for c in totals])
    careers = named.join(appeared, "player_id", "left").join(played, "player_id", "left").fillna(0, ["matches", "awards", *totals])
    return careers.select(
        "player_id", clean_name("player_name").alias("player_name"), "matches", "awards", "runs", "dismissals",
        F.try_divide("runs", "dismissals").alias("batting_average"), "wickets", "runs_conceded",
        F.try_divide("runs_conceded", "wickets").alias("bowling_average"),
    )


def batter_form(balls: DataFrame, innings: int = FORM_INNINGS) -> DataFrame:
    """Each batter's mean runs over the ``innings`` innings before each innings, across seasons."""
    own = balls.groupBy(*INNINGS, "striker").agg(F.min("ball_ts").alias("started_at"), _total("runs_scored").alias("runs"))
    before = Window.partitionBy("striker").orderBy("started_at", *INNINGS).rowsBetween(-innings, -1)
    return own.select(
        *INNINGS, "striker", "started_at", "runs", F.count("*").over(before).cast("int").alias("innings_before"), F.avg("runs").over(before).alias("form_runs")
    )


def delivery_mart(balls: DataFrame, matches: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every ball once, with season, venue, team names and cleaned player names beside it.

    Each side table is reduced to one row per key first, the one with the
    greatest surrogate key, so no ball is multiplied; one without a partner stays, with NULLs.
    """

    def newest(table: DataFrame, key: str, surrogate: str, *columns: str) -> DataFrame:
        return table.groupBy(key).agg(F.max(F.struct(surrogate, *columns)).alias("row")).select(key, *[f"row.{c}" for c in columns])

    mart = balls.join(newest(matches, "match_id", "match_sk", "season_year", "venue_name"), "match_id", "left")
    named_teams = newest(teams, "team_id", "team_sk", "team_name")
    for side in ("batting", "bowling"):
        mart = mart.join(named_teams.select(F.col("team_id").alias(f"team_{side}"), F.col("team_name").alias(f"{side}_team")), f"team_{side}", "left")
    named_players = newest(players, "player_id", "player_sk", "player_name").withColumn("player_name", clean_name("player_name"))
    for role, name in (("striker", "batter_name"), ("bowler", "bowler_name")):
        mart = mart.join(named_players.select(F.col("player_id").alias(role), F.col("player_name").alias(name)), role, "left")
    return mart.select(
        *BALL_KEY, "season_year", "venue_name", "batting_team", "bowling_team", "striker", "batter_name", "bowler", "bowler_name", "runs_scored", "extra_runs", "out_type"
    )


def delivery_change_log(balls: DataFrame) -> DataFrame:
    """One row per value that a later record of a ball changed, with the old and the new value as text.

    Takes the raw feed. Exact repeats are one version; versions follow each
    other by publishing time, ties by their columns, NULL lowest.
    """
    rest = [c for c in balls.columns if c not in BALL_KEY and c != "feed_ts"]
    versions = balls.distinct().select(*BALL_KEY, F.struct("feed_ts", *rest).alias("now"))
    order = Window.partitionBy(*BALL_KEY).orderBy("now")
    versions = versions.select(*BALL_KEY, "now", F.row_number().over(order).alias("version"), F.lag("now").over(order).alias("old")).filter("version > 1")
    values = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(f"now.{c}").cast("string").alias("new_value"))
        for c in rest
    ])
    changed = versions.select(*BALL_KEY, "version", F.col("now.feed_ts").alias("published_at"), F.inline(F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))))
    return changed.select(*BALL_KEY, "version", "published_at", "column_name", "old_value", "new_value")
