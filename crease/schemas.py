"""Declared schemas of the five cricket tables and the car-model sample.

Loaders bind these schemas by position, the way a CSV reader with a declared
schema does, so a file whose header uses other names still loads into the
names below. The column spellings ``manofmach`` and ``opposit_*`` are the
published ones and are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ID = LongType()
_INT = IntegerType()
_STR = StringType()

# One row per delivery record as published by the scoring feed (36 columns).
DELIVERY_SCHEMA = _schema(
    [
        ("match_id", _ID),
        ("over_id", _INT),
        ("ball_id", _INT),
        ("innings_no", _INT),
        ("team_batting", _ID),
        ("team_bowling", _ID),
        ("striker_batting_position", _INT),
        ("extra_type", _STR),
        ("runs_scored", _INT),
        ("extra_runs", _INT),
        ("wides", _INT),
        ("legbyes", _INT),
        ("byes", _INT),
        ("noballs", _INT),
        ("penalty", _INT),
        ("bowler_extras", _INT),
        ("out_type", _STR),
        ("caught", _INT),
        ("bowled", _INT),
        ("run_out", _INT),
        ("lbw", _INT),
        ("stumped", _INT),
        ("caught_and_bowled", _INT),
        ("hit_wicket", _INT),
        ("retired_hurt", _INT),
        ("obstructingfeild", _INT),
        ("bowler_wicket", _INT),
        ("match_date", DateType()),
        ("season", _INT),
        ("striker", _ID),
        ("non_striker", _ID),
        ("bowler", _ID),
        ("player_out", _ID),
        ("fielders", _ID),
        ("ball_ts", TimestampType()),
        ("feed_ts", TimestampType()),
    ]
)

DELIVERY_COLUMNS = DELIVERY_SCHEMA.fieldNames()

# Columns that identify one ball: a correction re-publishes the same ball.
BALL_KEY = ["match_id", "innings_no", "over_id", "ball_id", "ball_ts"]

# One row per match sheet, 17 columns in declared order.
MATCH_SCHEMA = _schema(
    [
        ("match_sk", _ID),
        ("match_id", _ID),
        ("team1", _STR),
        ("team2", _STR),
        ("match_date", DateType()),
        ("season_year", _INT),
        ("venue_name", _STR),
        ("city_name", _STR),
        ("country_name", _STR),
        ("toss_winner", _STR),
        ("match_winner", _STR),
        ("toss_name", _STR),
        ("win_type", _STR),
        ("outcome_type", _STR),
        ("manofmach", _STR),
        ("win_margin", _INT),
        ("country_id", _INT),
    ]
)

PLAYER_SCHEMA = _schema(
    [
        ("player_sk", _ID),
        ("player_id", _ID),
        ("player_name", _STR),
        ("dob", DateType()),
        ("batting_hand", _STR),
        ("bowling_skill", _STR),
        ("country_name", _STR),
    ]
)

# One line-up row per player per match, 22 columns in declared order.
LINEUP_SCHEMA = _schema(
    [
        ("player_match_sk", _ID),
        ("playermatch_key", DecimalType(10, 0)),
        ("match_id", _ID),
        ("player_id", _ID),
        ("player_name", _STR),
        ("dob", DateType()),
        ("batting_hand", _STR),
        ("bowling_skill", _STR),
        ("country_name", _STR),
        ("role_desc", _STR),
        ("player_team", _STR),
        ("opposit_team", _STR),
        ("season_year", _INT),
        ("is_manofthematch", BooleanType()),
        ("age_as_on_match", _INT),
        ("isplayers_team_won", BooleanType()),
        ("batting_status", _STR),
        ("bowling_status", _STR),
        ("player_captain", _STR),
        ("opposit_captain", _STR),
        ("player_keeper", _STR),
        ("opposit_keeper", _STR),
    ]
)

TEAM_SCHEMA = _schema(
    [
        ("team_sk", _ID),
        ("team_id", _ID),
        ("team_name", _STR),
        ("team_short_code", _STR),
    ]
)

CAR_SCHEMA = _schema(
    [
        ("model_id", _ID),
        ("model_name", _STR),
        ("mpg", DoubleType()),
        ("cyl", _INT),
        ("disp", DoubleType()),
        ("hp", DoubleType()),
        ("drat", DoubleType()),
        ("wt", DoubleType()),
        ("qsec", DoubleType()),
        ("vs", _INT),
        ("am", _INT),
        ("gear", _INT),
        ("carb", _INT),
    ]
)

# Table file names in a source folder, by logical table.
TABLE_FILES = {
    "deliveries": "ball_by_ball",
    "matches": "match_info",
    "players": "players",
    "lineups": "player_match",
    "teams": "teams",
    "cars": "car_models",
}
