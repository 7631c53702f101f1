"""Small hand-built cricket tables with the odd rows the reports must get right.

All names, teams and numbers are made up for the tests. Columns not given a
value are NULL, with the full declared schema, so the operators see the
same shapes as with real tables.
"""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import (
    CAR_SCHEMA,
    DELIVERY_SCHEMA,
    LINEUP_SCHEMA,
    MATCH_SCHEMA,
    PLAYER_SCHEMA,
    TEAM_SCHEMA,
)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2010, 4, 18, 14, minute, second)


# Seven deliveries of match 1, innings 1, all bowled by player 3:
# a no-ball (row 3), an lbw (row 4), a NULL wicket flag (row 5), placeholder
# dismissal text (row 6) and a NULL wides value (row 7).
DELIVERY_ROWS = [
    dict(over_id=1, ball_id=1, striker=1, runs_scored=4, extra_runs=0, wides=0, noballs=0, lbw=0, bowler_wicket=0, out_type=None),
    dict(over_id=1, ball_id=2, striker=1, runs_scored=6, extra_runs=0, wides=0, noballs=0, lbw=0, bowler_wicket=0, out_type=None),
    dict(over_id=1, ball_id=3, striker=1, runs_scored=4, extra_runs=1, wides=0, noballs=1, lbw=0, bowler_wicket=0, out_type=None),
    dict(over_id=2, ball_id=1, striker=1, runs_scored=0, extra_runs=0, wides=0, noballs=0, lbw=1, bowler_wicket=1, out_type="lbw"),
    dict(over_id=2, ball_id=2, striker=2, runs_scored=3, extra_runs=4, wides=0, noballs=0, lbw=0, bowler_wicket=None, out_type=None),
    dict(over_id=7, ball_id=1, striker=2, runs_scored=1, extra_runs=0, wides=0, noballs=0, lbw=0, bowler_wicket=0, out_type="N/A"),
    dict(over_id=7, ball_id=2, striker=2, runs_scored=2, extra_runs=0, wides=None, noballs=0, lbw=0, bowler_wicket=0, out_type=None),
]


def deliveries(spark: SparkSession) -> DataFrame:
    rows = []
    for i, r in enumerate(DELIVERY_ROWS):
        rows.append(
            dict(
                match_id=1, innings_no=1, bowler=3, team_batting=1, team_bowling=2, season=2010,
                ball_ts=ts(i), feed_ts=ts(i, 30), match_date=dt.date(2010, 4, 18), **r,
            )
        )
    return frame(spark, DELIVERY_SCHEMA, rows)


def matches(spark: SparkSession) -> DataFrame:
    base = dict(team1="Reds", team2="Blues", season_year=2010, venue_name="Park", outcome_type="Result")
    rows = [
        dict(match_sk=1, match_id=1, match_date=dt.date(2010, 4, 18), toss_winner="Reds", toss_name="bat", match_winner="Reds", win_margin=100, **base),
        dict(match_sk=2, match_id=2, match_date=None, toss_winner="Reds", toss_name="field", match_winner=None, win_margin=None, **base),
        dict(match_sk=3, match_id=3, match_date=dt.date(2010, 5, 1), toss_winner="Blues", toss_name=None, match_winner="Blues", win_margin=50, **base),
    ]
    return frame(spark, MATCH_SCHEMA, rows)


def players(spark: SparkSession) -> DataFrame:
    rows = [
        dict(player_sk=1, player_id=1, player_name="A. Rao", batting_hand="Left-hand bat", country_name="X"),
        dict(player_sk=2, player_id=2, player_name="A Rao", batting_hand="left-hand bat", country_name="X"),
        dict(player_sk=3, player_id=3, player_name="D'Souza-Lée", batting_hand=None, country_name="X"),
    ]
    return frame(spark, PLAYER_SCHEMA, rows)


def lineups(spark: SparkSession) -> DataFrame:
    rows = [
        dict(player_match_sk=1, match_id=1, player_id=1, player_team="Reds", opposit_team="Blues", season_year=2010, age_as_on_match=35),
        dict(player_match_sk=2, match_id=1, player_id=2, player_team="Reds", opposit_team="Blues", season_year=2010, age_as_on_match=34),
        dict(player_match_sk=3, match_id=1, player_id=3, player_team="Blues", opposit_team="Reds", season_year=2010, age_as_on_match=None),
    ]
    return frame(spark, LINEUP_SCHEMA, rows)


def teams(spark: SparkSession) -> DataFrame:
    rows = [
        dict(team_sk=1, team_id=1, team_name="Reds", team_short_code="RED"),
        dict(team_sk=2, team_id=2, team_name="Blues", team_short_code="BLU"),
    ]
    return frame(spark, TEAM_SCHEMA, rows)


def cars(spark: SparkSession) -> DataFrame:
    # Made-up car models: a NULL mpg, a NULL hp, and a cylinder group with one point.
    rows = [
        dict(model_id=1, model_name="A", mpg=30.0, cyl=4, hp=60.0),
        dict(model_id=2, model_name="B", mpg=25.0, cyl=4, hp=90.0),
        dict(model_id=3, model_name="C", mpg=None, cyl=6, hp=120.0),
        dict(model_id=4, model_name="D", mpg=18.0, cyl=6, hp=None),
        dict(model_id=5, model_name="E", mpg=15.0, cyl=8, hp=200.0),
        dict(model_id=6, model_name="E", mpg=16.5, cyl=6, hp=150.0),
    ]
    base = dict(disp=1.0, drat=1.0, wt=1.0, qsec=1.0, vs=0, am=0, gear=4, carb=1)
    return frame(spark, CAR_SCHEMA, [{**base, **r} for r in rows])


def write_source(spark: SparkSession, folder: str) -> str:
    """Write the fixture tables into ``folder`` as single Parquet files named like real tables."""
    staging = tempfile.mkdtemp(prefix="crease-fixture-")
    # UTC-adjusted microsecond timestamps, as in the real tables.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    for df, name in [
        (deliveries(spark), "ball_by_ball"),
        (matches(spark), "match_info"),
        (players(spark), "players"),
        (lineups(spark), "player_match"),
        (teams(spark), "teams"),
        (cars(spark), "car_models"),
    ]:
        df.coalesce(1).write.parquet(f"{staging}/{name}")
        (part,) = glob.glob(f"{staging}/{name}/part-*.parquet")
        shutil.copyfile(part, f"{folder}/{name}.parquet")
    return folder
