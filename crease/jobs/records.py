"""Jobs over corrected deliveries: scorecards, standings, careers and the tables analysts query.

Like all jobs, each takes a session and a source folder. Tables are written to a
fresh folder under the session's shared checkpoint root and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import quality
from crease.operators.profile import profile_tables
from crease.plans import scores
from crease.schemas import TABLE_FILES
from crease.session import run_folder, settings, sorted_records
from crease.sources.delivery_csv import read_delivery_csv
from crease.sources.sinks import write_table
from crease.sources.tables import CricketSource


def _balls(spark: SparkSession, source_dir: str) -> DataFrame:
    return scores.corrected(CricketSource(spark, source_dir).deliveries())


def _write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    with settings(spark, sorted_records(spark)):
        return write_table(df, f"{run_folder(spark, name)}/{name}")


def match_scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set unusable records aside, apply corrections and write the batting scorecards."""
    src, run = CricketSource(spark, source_dir), run_folder(spark, "match_scorecards")
    clean, _ = quality.write_checked(quality.check_deliveries(src.deliveries(), src.matches()), f"{run}/deliveries")
    with settings(spark, sorted_records(spark)):
        balls = write_table(scores.corrected(clean), f"{run}/corrected")
    return write_table(scores.match_scorecards(balls), f"{run}/scorecards")


def season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the league table of each season."""
    src = CricketSource(spark, source_dir)
    return _write(spark, scores.season_standings(_balls(spark, source_dir), src.matches(), src.teams()), "season_standings")


def reconcile_match_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare recorded winners with the feed's runs and write the sheets that differ to a review table."""
    src, run = CricketSource(spark, source_dir), run_folder(spark, "reconcile_match_results")
    checked = scores.reconcile_match_results(_balls(spark, source_dir), src.matches(), src.teams())
    checked = write_table(checked, f"{run}/checked")
    write_table(checked.filter("verdict = 'differs'"), f"{run}/review")
    return checked


def batter_bowler_matchups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of every batter against every bowler faced."""
    return scores.batter_bowler_matchups(_balls(spark, source_dir))


def partnership_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs added by each batting pair, in the order the pairs came together."""
    return scores.partnership_runs(_balls(spark, source_dir))


def player_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the career record of every player."""
    src = CricketSource(spark, source_dir)
    return _write(spark, scores.player_careers(_balls(spark, source_dir), src.players(), src.lineups()), "player_careers")


def batter_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batter's form going into every innings."""
    return scores.batter_form(_balls(spark, source_dir))


def delivery_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide table of corrected balls with match, team and player names."""
    src = CricketSource(spark, source_dir)
    return _write(spark, scores.delivery_mart(_balls(spark, source_dir), src.matches(), src.players(), src.teams()), "delivery_mart")


def delivery_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every value that the feed changed after a ball was first published."""
    return _write(spark, scores.delivery_change_log(CricketSource(spark, source_dir).deliveries()), "delivery_change_log")


def profile_cricket_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeats, missing and distinct values of every column of the five raw tables."""
    src = CricketSource(spark, source_dir)
    return profile_tables({TABLE_FILES[t]: src.read(t) for t in ("deliveries", "matches", "players", "lineups", "teams")})


def import_delivery_csv(spark: SparkSession, *folders: str) -> DataFrame:
    """Read delivery CSV files of any flag spelling into one typed table and write it."""
    return _write(spark, read_delivery_csv(spark, *folders), "import_delivery_csv")
