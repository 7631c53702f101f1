"""Preparing the five cricket tables the reports read, and publishing them for SQL.

Preparation order: deliveries are cut to legal balls,
given the running total and the high-impact flag; match sheets get date
parts, margin band and toss flag; players get cleaned names, filled skills
and batting style; line-ups get veteran status and years since the row's
season; teams pass through. Each prepared table is written once and the
published view reads the written files, so SQL over the views never
recomputes the preparation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.deliveries import (
    add_running_total,
    flag_high_impact,
    legal_deliveries,
    normalise_flags,
)
from crease.operators.matches import add_date_parts, band_win_margin, flag_toss_winner
from crease.operators.players import prepare_lineups, prepare_players
from crease.sources.sinks import publish, write_tables
from crease.sources.tables import CricketSource

# Names the prepared tables are published under, as the report SQL expects.
VIEW_NAMES = {
    "deliveries": "ball_by_ball",
    "matches": "match",
    "players": "player",
    "lineups": "player_match",
    "teams": "team",
}


def prepare_deliveries(balls: DataFrame) -> DataFrame:
    """Legal deliveries with boolean flags, ``running_total_runs`` and ``high_impact``."""
    legal = normalise_flags(legal_deliveries(balls))
    return flag_high_impact(add_running_total(legal))


def prepare_matches(matches: DataFrame) -> DataFrame:
    """Match sheets with date parts, margin band and toss-winner flag."""
    return flag_toss_winner(band_win_margin(add_date_parts(matches)))


@dataclass
class PreparedTables:
    """The five prepared tables, each read back from where it was written."""

    deliveries: DataFrame
    matches: DataFrame
    players: DataFrame
    lineups: DataFrame
    teams: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "deliveries": self.deliveries,
            "matches": self.matches,
            "players": self.players,
            "lineups": self.lineups,
            "teams": self.teams,
        }


def prepare_all(source: CricketSource, as_of: date | str | None = None) -> dict[str, DataFrame]:
    """The five prepared tables as lazy DataFrames, not yet written."""
    return {
        "deliveries": prepare_deliveries(source.deliveries()),
        "matches": prepare_matches(source.matches()),
        "players": prepare_players(source.players()),
        "lineups": prepare_lineups(source.lineups(), as_of),
        "teams": source.teams(),
    }


def write_and_publish(tables: dict[str, DataFrame], out_dir: str) -> PreparedTables:
    """Write each prepared table under ``out_dir`` and publish it under its SQL name.

    The five writes are independent and run as concurrent jobs.
    """
    written = write_tables({VIEW_NAMES[t]: df for t, df in tables.items()}, out_dir)
    return PreparedTables(
        **{t: publish(written[VIEW_NAMES[t]], VIEW_NAMES[t]) for t in tables}
    )


def prepare_cricket_tables(
    spark: SparkSession, source_dir: str, out_dir: str, as_of: date | str | None = None
) -> PreparedTables:
    """Load the five raw tables, prepare them in order, write them and publish the views."""
    return write_and_publish(prepare_all(CricketSource(spark, source_dir), as_of), out_dir)


def table_summary(prepared: PreparedTables) -> DataFrame:
    """One row per published table: its SQL name and row count."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(VIEW_NAMES[table]).alias("table"), "rows"
        )
        for table, df in prepared.as_dict().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
