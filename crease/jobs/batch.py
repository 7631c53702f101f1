"""Batch jobs: one function per job, each taking a session and a source folder.

A source folder holds the raw tables as Parquet files named
``ball_by_ball``, ``match_info``, ``players``, ``player_match``, ``teams``
and ``car_models``. Jobs that write tables put them in a fresh folder under
the session's shared checkpoint root and return the written table read
back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import approx, deliveries, matches, players, quality, regression
from crease.operators.dedupe import dedupe_rows, merge_latest, time_bucket
from crease.plans import prepare, reports, suite
from crease.schemas import BALL_KEY, DELIVERY_COLUMNS
from crease.session import run_folder
from crease.sources.sinks import publish, write_table
from crease.sources.tables import CricketSource

# ---------------------------------------------------------------- loading


def load_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read deliveries with the declared schema, turn the 0/1 flags into booleans, write them."""
    loaded = deliveries.normalise_flags(CricketSource(spark, source_dir).read("deliveries", True))
    table = write_table(loaded, f"{run_folder(spark, 'load_deliveries')}/deliveries")
    return table.select(
        "match_id", "innings_no", "over_id", "ball_id", "striker", "bowler",
        "runs_scored", "extra_runs", "wides", "noballs", "out_type", "lbw", "bowler_wicket",
    )


def _load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    typed = CricketSource(spark, source_dir).read(table, declared=True)
    return write_table(typed, f"{run_folder(spark, 'load_' + table)}/{table}")


def load_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bind the 17-column match schema by position and write the typed match table."""
    return _load(spark, source_dir, "matches")


def load_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read players with their schema and write the typed player table unchanged."""
    return _load(spark, source_dir, "players")


def load_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bind the 22-column line-up schema by position and write the typed line-up table."""
    return _load(spark, source_dir, "lineups")


def load_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the team list and publish it unchanged as the ``team`` view."""
    return publish(CricketSource(spark, source_dir).read("teams", declared=True), "team")


# ------------------------------------------------------ checks and dedupe


def validate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted deliveries to a clean table and rejected ones, with reason, to quarantine.

    Both are partitions of one table written in a single pass.
    """
    src = CricketSource(spark, source_dir)
    checked = quality.check_deliveries(src.deliveries(), src.matches())
    _, bad = quality.write_checked(checked, f"{run_folder(spark, 'validate_deliveries')}/deliveries")
    return bad.select("match_id", "innings_no", "over_id", "ball_id", "feed_ts", "reason")


def validate_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted match sheets to a clean table and rejected ones to quarantine."""
    checked = quality.check_matches(CricketSource(spark, source_dir).matches())
    _, bad = quality.write_checked(checked, f"{run_folder(spark, 'validate_matches')}/matches")
    return bad.select("match_sk", "match_id", "reason")


def dedupe_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the distinct delivery records: exact re-sent copies removed."""
    unique = dedupe_rows(CricketSource(spark, source_dir).deliveries())
    return write_table(unique, f"{run_folder(spark, 'dedupe_deliveries')}/deliveries")


def dedupe_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the distinct match sheets, so each match appears once before joins."""
    unique = dedupe_rows(CricketSource(spark, source_dir).matches())
    return write_table(unique, f"{run_folder(spark, 'dedupe_matches')}/matches")


def upsert_latest_deliveries(
    spark: SparkSession, source_dir: str, hours: int = 24 * 30, run: str | None = None
) -> DataFrame:
    """Merge all delivery records into a table holding the latest-published record per ball.

    The table is in the folder ``run``, by default a new one; an existing one is merged into.
    One part of it holds ``hours`` hours of play: a busy feed wants 1, a small archive more.
    """
    target = f"{run or run_folder(spark, 'upsert_latest_deliveries')}/latest"
    balls = CricketSource(spark, source_dir).deliveries()
    merged = merge_latest(balls, target, BALL_KEY, "feed_ts", bucket=time_bucket("ball_ts", hours))
    return merged.select(*DELIVERY_COLUMNS)


# ------------------------------------------------------------ deliveries


def legal_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legal deliveries only: wides and no-balls dropped."""
    return deliveries.legal_deliveries(CricketSource(spark, source_dir).deliveries())


def lbw_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries flagged leg-before-wicket, from the raw table."""
    return deliveries.lbw_deliveries(CricketSource(spark, source_dir).deliveries())


def powerplay_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legal deliveries of overs 1 to 6."""
    return deliveries.powerplay_deliveries(CricketSource(spark, source_dir).deliveries())


def running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each legal delivery with the innings' bat runs through the end of its over."""
    legal = deliveries.legal_deliveries(CricketSource(spark, source_dir).deliveries())
    return deliveries.add_running_total(legal).select(
        "match_id", "innings_no", "over_id", "ball_id", "ball_ts", "runs_scored",
        "running_total_runs",
    )


def high_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each legal delivery flagged high impact or not."""
    legal = deliveries.legal_deliveries(CricketSource(spark, source_dir).deliveries())
    return deliveries.flag_high_impact(legal).select(
        "match_id", "innings_no", "over_id", "ball_id", "ball_ts", "runs_scored",
        "extra_runs", "bowler_wicket", "high_impact",
    )


def innings_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and mean bat runs per innings over legal deliveries."""
    legal = deliveries.legal_deliveries(CricketSource(spark, source_dir).deliveries())
    return deliveries.innings_totals(legal)


def over_by_over_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bat runs per over and the innings total through each over."""
    legal = deliveries.legal_deliveries(CricketSource(spark, source_dir).deliveries())
    return deliveries.over_runs(legal)


def innings_extras_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extras conceded per innings, by kind."""
    return deliveries.innings_extras_breakdown(CricketSource(spark, source_dir).deliveries())


def team_innings_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard line per innings: runs with extras, wickets and legal balls."""
    return deliveries.team_innings_scores(CricketSource(spark, source_dir).deliveries())


def bowler_season_wickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wickets, deliveries and legal balls per bowler and season."""
    return deliveries.bowler_season_wickets(CricketSource(spark, source_dir).deliveries())


def high_impact_by_bowler(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-impact and total legal deliveries per bowler."""
    return deliveries.high_impact_by_bowler(CricketSource(spark, source_dir).deliveries())


def dismissal_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legal deliveries per exact dismissal type, most frequent first."""
    counts = deliveries.dismissal_counts(CricketSource(spark, source_dir).deliveries())
    return counts.orderBy(F.col("frequency").desc(), "out_type")


def dismissal_counts_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legal deliveries per season and exact dismissal type."""
    balls = CricketSource(spark, source_dir).deliveries()
    return deliveries.dismissal_counts(balls, by=("season",))


def batter_strike_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, balls, fours, sixes and strike rate per batter id and season."""
    return deliveries.batter_strike_rates(CricketSource(spark, source_dir).deliveries())


def bowler_economy_by_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs conceded per over per bowler in the powerplay, middle and death overs."""
    return deliveries.bowler_economy_by_phase(CricketSource(spark, source_dir).deliveries())


def fielder_dismissals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catches, run-outs and stumpings per fielder."""
    return deliveries.fielder_dismissals(CricketSource(spark, source_dir).deliveries())


def team_powerplay_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs and wickets per innings in the powerplay overs."""
    return deliveries.team_powerplay_scores(CricketSource(spark, source_dir).deliveries())


def bowler_extras_conceded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wides, no-balls and extra runs charged per bowler and season."""
    return deliveries.bowler_extras_conceded(CricketSource(spark, source_dir).deliveries())


def prepare_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched delivery table and publish it as ``ball_by_ball``."""
    enriched = prepare.prepare_deliveries(CricketSource(spark, source_dir).deliveries())
    written = write_table(enriched, f"{run_folder(spark, 'prepare_deliveries')}/ball_by_ball")
    return publish(written, "ball_by_ball")


# --------------------------------------------------------------- matches


def match_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and day of each match sheet's date."""
    m = matches.add_date_parts(CricketSource(spark, source_dir).matches())
    return m.select("match_sk", "match_id", "match_date", "year", "month", "day")


def win_margin_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each match sheet's winning margin banded High, Medium or Low."""
    m = matches.band_win_margin(CricketSource(spark, source_dir).matches())
    return m.select("match_sk", "match_id", "win_type", "win_margin", "win_margin_category")


def toss_winner_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the toss winner also won the match, per sheet."""
    m = matches.flag_toss_winner(CricketSource(spark, source_dir).matches())
    return m.select("match_sk", "match_id", "toss_winner", "match_winner", "toss_match_winner")


def prepare_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched match table and publish it as ``match``."""
    enriched = prepare.prepare_matches(CricketSource(spark, source_dir).matches())
    written = write_table(enriched, f"{run_folder(spark, 'prepare_matches')}/match")
    return publish(written, "match")


def toss_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sheet with a toss decision, whether the toss winner won."""
    return matches.toss_outcomes(CricketSource(spark, source_dir).matches())


def toss_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toss outcomes counted per toss winner and outcome."""
    outcomes = matches.toss_outcomes(CricketSource(spark, source_dir).matches())
    return matches.toss_outcome_counts(outcomes)


def toss_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches and wins per team1 on sheets where team1 won the toss."""
    return matches.toss_conversion(CricketSource(spark, source_dir).matches())


def toss_decision_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the toss winner won, per toss decision."""
    return matches.toss_decision_outcomes(CricketSource(spark, source_dir).matches())


def team_season_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played, won and no-result per team and season."""
    return matches.team_season_record(CricketSource(spark, source_dir).matches())


def head_to_head_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results per pair of teams."""
    return matches.head_to_head_results(CricketSource(spark, source_dir).matches())


def win_margin_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheets per season, win type and margin band."""
    return matches.win_margin_band_counts(CricketSource(spark, source_dir).matches())


def player_of_match_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player-of-the-match awards per name."""
    return matches.player_of_match_awards(CricketSource(spark, source_dir).matches())


# ------------------------------------------------------ players, line-ups


def clean_player_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player names reduced to ASCII letters, digits and spaces, lower-cased."""
    p = players.clean_player_names(CricketSource(spark, source_dir).players())
    return p.select("player_sk", "player_id", "player_name")


def fill_unknown_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing batting hand and bowling skill replaced with ``unknown``."""
    p = players.fill_unknown_skills(CricketSource(spark, source_dir).players())
    return p.select("player_sk", "player_id", "batting_hand", "bowling_skill")


def batting_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player classified left- or right-handed from the filled batting hand."""
    p = players.add_batting_style(
        players.fill_unknown_skills(CricketSource(spark, source_dir).players())
    )
    return p.select("player_sk", "player_id", "batting_hand", "batting_style")


def prepare_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned player table and publish it as ``player``."""
    cleaned = players.prepare_players(CricketSource(spark, source_dir).players())
    written = write_table(cleaned, f"{run_folder(spark, 'prepare_players')}/player")
    return publish(written, "player")


def veteran_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line-up row labelled Veteran or Non-Veteran."""
    lu = players.flag_veterans(CricketSource(spark, source_dir).lineups())
    return lu.select("player_match_sk", "match_id", "player_id", "age_as_on_match", "veteran_status")


def years_since_debut(
    spark: SparkSession, source_dir: str, as_of: date | str | None = None
) -> DataFrame:
    """Each line-up row with the years since its season, as of ``as_of`` (default today)."""
    lu = players.add_years_since_debut(CricketSource(spark, source_dir).lineups(), as_of)
    return lu.select("player_match_sk", "match_id", "player_id", "season_year", "years_since_debut")


def prepare_lineups(
    spark: SparkSession, source_dir: str, as_of: date | str | None = None
) -> DataFrame:
    """Write the enriched line-up table and publish it as ``player_match``."""
    enriched = players.prepare_lineups(CricketSource(spark, source_dir).lineups(), as_of)
    written = write_table(enriched, f"{run_folder(spark, 'prepare_lineups')}/player_match")
    return publish(written, "player_match")


def player_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches and first and last season per player id."""
    return players.player_appearances(CricketSource(spark, source_dir).lineups())


def duplicate_lineup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players listed more than once in one match's line-up."""
    return players.duplicate_lineup_rows(CricketSource(spark, source_dir).lineups())


# --------------------------------------------------------------- reports


def season_batting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bat runs per batter name and season."""
    src = CricketSource(spark, source_dir)
    return reports.season_batting(src.deliveries(), src.matches(), src.lineups(), src.players())


def season_top_batters(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` batter names by runs in each season."""
    src = CricketSource(spark, source_dir)
    totals = reports.season_batting(
        src.deliveries(), src.matches(), src.lineups(), src.players(), ordered=False
    )
    return reports.season_top_batters(totals, k)


def powerplay_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Powerplay mean runs per ball and wicket-flag count per bowler name."""
    src = CricketSource(spark, source_dir)
    return reports.powerplay_economy(src.deliveries(), src.lineups(), src.players())


def powerplay_economy_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Powerplay economy per bowler name and line-up season."""
    src = CricketSource(spark, source_dir)
    econ = reports.powerplay_economy(
        src.deliveries(), src.lineups(), src.players(), by=("season_year",), ordered=False
    )
    return econ.select("player_name", "season_year", "avg_runs_per_ball", "total_wickets")


def most_economical(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most economical powerplay bowler names."""
    return reports.most_economical(powerplay_economy(spark, source_dir))


def batting_in_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean runs per ball faced per batter name in matches their team won."""
    src = CricketSource(spark, source_dir)
    return reports.batting_in_wins(src.deliveries(), src.matches(), src.lineups(), src.players())


def top_scorers_in_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten batter names with the highest mean in won matches."""
    return reports.top_scorers_in_wins(batting_in_wins(spark, source_dir))


def venue_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and highest match total per venue."""
    src = CricketSource(spark, source_dir)
    return reports.venue_scores(src.deliveries(), src.matches())


def venue_innings_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean innings total per venue and innings number."""
    src = CricketSource(spark, source_dir)
    return reports.venue_innings_averages(src.deliveries(), src.matches())


def venue_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fours, sixes and boundary share of legal balls per venue and season."""
    src = CricketSource(spark, source_dir)
    return reports.venue_boundaries(src.deliveries(), src.matches())


def season_batting_by_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bat runs and balls faced per batter id and season."""
    src = CricketSource(spark, source_dir)
    return reports.season_batting_by_player(src.deliveries(), src.matches())


def batting_style_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bat runs and balls faced by left- and right-handed batters."""
    src = CricketSource(spark, source_dir)
    return reports.batting_style_runs(src.deliveries(), src.lineups(), src.players())


def veteran_run_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bat runs and balls by veteran status and season."""
    src = CricketSource(spark, source_dir)
    return reports.veteran_run_share(src.deliveries(), src.lineups())


def deliveries_without_lineup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries whose striker or bowler has no line-up row for the match."""
    src = CricketSource(spark, source_dir)
    return reports.deliveries_without_lineup(src.deliveries(), src.lineups())


# ------------------------------------------------------ fits and sketches


def linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of mpg on horsepower over all car models."""
    cars = CricketSource(spark, source_dir).cars()
    return regression.linear_fit(cars, x="hp", y="mpg")


def linear_fit_by_cylinders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mpg-on-horsepower line per cylinder count."""
    cars = CricketSource(spark, source_dir).cars()
    return regression.linear_fit(cars, x="hp", y="mpg", by=["cyl"])


def fitted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each car model's mpg predicted by the horsepower line."""
    cars = CricketSource(spark, source_dir).cars()
    return regression.fitted_values(cars, x="hp", y="mpg", keep=["model_id"])


def fit_equation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The horsepower line labelled as an equation."""
    fit = linear_fit(spark, source_dir).select("intercept", "slope")
    return regression.add_equation(fit)


def over_run_trend_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, the trend line of bat runs per legal ball against the over number."""
    legal = deliveries.legal_deliveries(CricketSource(spark, source_dir).deliveries())
    return regression.linear_fit(legal, x="over_id", y="runs_scored", by=["season"])


def approx_distinct_batters_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct batters per season."""
    return approx.approx_distinct_batters_per_season(CricketSource(spark, source_dir).deliveries())


def approx_venue_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile match total per venue."""
    src = CricketSource(spark, source_dir)
    return approx.approx_venue_score_quantiles(src.deliveries(), src.matches())


# ------------------------------------------------------------ end to end


def prepare_cricket_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepare, write and publish all five tables; one row per published table."""
    out = run_folder(spark, "prepare_cricket_tables")
    return prepare.table_summary(prepare.prepare_cricket_tables(spark, source_dir, out))


def cricket_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole workload: prepared tables, seven reports and three chart tables."""
    return suite.cricket_report_suite(spark, source_dir, run_folder(spark, "cricket_report_suite"))


def sql_over_views(
    spark: SparkSession, source_dir: str, text: str = suite.TEAM_SEASON_RUNS_SQL
) -> DataFrame:
    """Publish the prepared tables as views, then run SQL ``text`` over them; nothing is written."""
    for table, df in prepare.prepare_all(CricketSource(spark, source_dir)).items():
        publish(df, prepare.VIEW_NAMES[table])
    return suite.run_sql(spark, text)
