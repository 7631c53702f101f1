"""The whole workload end to end, and SQL over the published tables.

``cricket_report_suite`` prepares and publishes the five tables, then
writes the seven reports and the three chart tables from the written
prepared tables. ``run_sql`` runs any SQL text over the published views.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.deliveries import dismissal_counts
from crease.operators.matches import toss_conversion, toss_outcome_counts, toss_outcomes
from crease.plans.prepare import PreparedTables, prepare_cricket_tables
from crease.plans.reports import (
    batting_in_wins,
    most_economical,
    powerplay_economy,
    season_batting,
    top_scorers_in_wins,
    venue_scores,
)
from crease.sources.sinks import write_tables

# A report over the published views: bat runs and balls per batting team and season.
TEAM_SEASON_RUNS_SQL = """
SELECT t.team_name, m.season_year, SUM(b.runs_scored) AS runs, COUNT(*) AS balls
FROM ball_by_ball b
JOIN match m ON b.match_id = m.match_id
JOIN team t ON b.team_batting = t.team_id
GROUP BY t.team_name, m.season_year
"""


def report_set(tables: PreparedTables) -> dict[str, DataFrame]:
    """The seven reports over prepared tables."""
    balls, matches = tables.deliveries, tables.matches
    lineups, players = tables.lineups, tables.players
    return {
        "season_batting": season_batting(balls, matches, lineups, players),
        "powerplay_economy": powerplay_economy(balls, lineups, players),
        "toss_outcomes": toss_outcomes(matches),
        "batting_in_wins": batting_in_wins(balls, matches, lineups, players),
        "venue_scores": venue_scores(balls, matches),
        "dismissal_counts": dismissal_counts(balls).orderBy(F.col("frequency").desc(), "out_type"),
        "toss_conversion": toss_conversion(matches),
    }


def chart_set(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three chart tables, each derived from a report."""
    return {
        "most_economical": most_economical(reports["powerplay_economy"]),
        "top_scorers_in_wins": top_scorers_in_wins(reports["batting_in_wins"]),
        "toss_outcome_counts": toss_outcome_counts(reports["toss_outcomes"]),
    }


def cricket_report_suite(
    spark: SparkSession, source_dir: str, out_dir: str, as_of: date | str | None = None
) -> DataFrame:
    """Prepare, publish and write every report; returns one row per report with its row count."""
    tables = prepare_cricket_tables(spark, source_dir, f"{out_dir}/tables", as_of)
    written = write_tables(report_set(tables), f"{out_dir}/reports")
    written |= write_tables(chart_set(written), f"{out_dir}/reports")
    summary = None
    for name, report in written.items():
        row = report.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text over the published views (``ball_by_ball``, ``match``, ``player``...)."""
    return spark.sql(text)
