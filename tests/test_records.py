"""Records over corrected balls, worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from crease.jobs import records
from crease.operators import quality
from crease.operators.profile import profile_tables
from crease.plans import reports, scores
from crease.schemas import DELIVERY_SCHEMA, LINEUP_SCHEMA, PLAYER_SCHEMA
from crease.session import PARTITIONS, RECORD_PARTITIONS, RECORD_SHUFFLE_BYTES, SCAN_BYTES, SHUFFLE_BYTES, SORTED_SCAN_BYTES, settings
from crease.sources.delivery_csv import read_delivery_csv, write_delivery_csv
from crease.sources.tables import CricketSource

from .fixtures import frame, ts
from .oracle import rows_of
from .test_skew import plan_of


def ball(minute: int, published: int = 0, **values) -> dict:
    """A ball of one innings: pair 1 and 2 bat, 9 bowls, a run is scored."""
    usual = dict(
        match_id=1, innings_no=1, over_id=1, ball_id=minute, team_batting=1, team_bowling=2, striker=1, non_striker=2, bowler=9, season=2010,
        runs_scored=1, extra_runs=0, wides=0, noballs=0, lbw=0, bowler_wicket=0, bowler_extras=0, ball_ts=ts(minute), feed_ts=ts(minute, published),
    )
    return usual | values


@pytest.fixture(scope="module")
def balls(spark):
    rows = [
        ball(1), ball(1), ball(1, 5, runs_scored=4),  # sent twice, then corrected to a four
        ball(2, runs_scored=6), ball(3, wides=1, extra_runs=1, runs_scored=0),
        ball(4, player_out=1, out_type=" Caught ", bowler_wicket=1, runs_scored=0),
        ball(5, striker=3, runs_scored=None, extra_runs=None), ball(6, striker=2, non_striker=3),
        ball(7, 5, striker=3, runs_scored=2), ball(7, 5, striker=3, runs_scored=3),  # published together: the greater row counts
    ]
    return frame(spark, DELIVERY_SCHEMA, rows)


def test_scorecard_and_partnerships_after_corrections(balls):
    latest = scores.corrected(balls)
    cards = [tuple(r)[2:] for r in scores.match_scorecards(latest).orderBy("batter").collect()]
    assert cards == [(1, 10, 3, 1, 1, "caught", 9), (2, 1, 1, 0, 0, None, None), (3, 3, 2, 0, 0, None, None)]
    pairs = [tuple(r)[2:] for r in scores.partnership_runs(latest).orderBy("partnership_no").collect()]
    assert pairs == [(1, 2, 1, 11, 3), (2, 3, 2, 4, 3)]
    assert [tuple(r) for r in scores.batter_bowler_matchups(latest).orderBy("striker").collect()] == [(1, 9, 3, 10, 1), (2, 9, 1, 1, 0), (3, 9, 2, 3, 0)]


def test_change_log_names_each_changed_value_once(balls):
    log = scores.delivery_change_log(balls).orderBy("ball_id").collect()
    assert [(r.ball_id, r.version, r.column_name, r.old_value, r.new_value) for r in log] == [(1, 2, "runs_scored", "1", "4"), (7, 2, "runs_scored", "2", "3")]


def test_csv_round_trip_keeps_every_value(spark):
    texts = [None, "", " run out ", 'say "out"', "two\nlines", "a,b", "\r\n", "\\", '"', "NULL"]
    rows = [ball(i, out_type=t, extra_type=t, lbw=i % 2, match_date=dt.date(1999, 12, 31), ball_ts=dt.datetime(2010, 1, 1, 2, 3, 4, i + 1)) for i, t in enumerate(texts)]
    table = frame(spark, DELIVERY_SCHEMA, rows)
    folder = tempfile.mkdtemp(prefix="crease-csv-") + "/csv"
    write_delivery_csv(table, folder)
    back = read_delivery_csv(spark, folder)
    same = [c for c in table.columns if c not in ("lbw", "bowler_wicket")]
    assert sorted(map(str, back.select(same).collect())) == sorted(map(str, table.select(same).collect()))
    assert sorted((r.ball_id, r.lbw) for r in back.collect()) == [(i, i % 2 == 1) for i in range(len(texts))]


def test_profile_counts_repeats_missing_and_distinct_values(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "A"), (4, "")], "n int, t string")
    found = profile_tables({"one": table, "none": table.limit(0)}).collect()
    assert sorted(map(tuple, found)) == [("one", "n", 6, 2, 0, 4), ("one", "t", 6, 2, 2, 3)]


def test_profile_counts_numbers_and_times_without_turning_them_into_text(spark):
    table = spark.createDataFrame([(1, ts(1), None), (1, ts(1), None), (None, ts(2), True)], "n int, t timestamp, b boolean")
    found = profile_tables({"one": table})
    assert sorted(map(tuple, found.collect())) == [("one", "b", 3, 1, 2, 1), ("one", "n", 3, 1, 1, 1), ("one", "t", 3, 1, 0, 2)]
    assert "as string" not in plan_of(found)


def test_known_matches_reach_the_deliveries_without_a_shuffle(spark, data_root):
    odd = CricketSource(spark, f"{data_root}/odd")
    # As for a table of matches too large for Spark to broadcast by itself.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        checked = quality.check_deliveries(odd.deliveries(), odd.matches())
        assert "SortMergeJoin" not in plan_of(checked)
    assert rows_of(checked.collect()) == rows_of(quality.check_deliveries(odd.deliveries(), odd.matches(), tasks=50).collect())


def test_corrected_balls_are_shuffled_in_small_parts(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(records, "write_table", lambda df, path: seen.append([int(spark.conf.get(k)) for k in (PARTITIONS, SHUFFLE_BYTES)]) or df)
    with settings(spark, {"spark.sql.shuffle.partitions": "8", SHUFFLE_BYTES: "128m"}):
        records.season_standings(spark, f"{data_root}/odd")
        assert spark.conf.get(SHUFFLE_BYTES) == "128m"
    assert seen == [[RECORD_PARTITIONS, RECORD_SHUFFLE_BYTES]]


def test_tables_of_corrected_balls_are_sorted_in_small_portions(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(records, "write_table", lambda df, path: seen.append(int(spark.conf.get(SCAN_BYTES))) or df)
    before = spark.conf.get(SCAN_BYTES)
    records.delivery_mart(spark, f"{data_root}/odd")
    records.season_standings(spark, f"{data_root}/odd")
    assert seen == [SORTED_SCAN_BYTES] * 2 and spark.conf.get(SCAN_BYTES) == before


def test_runs_by_batting_style_and_veterans(spark, balls):
    players = frame(spark, PLAYER_SCHEMA, [dict(player_sk=i, player_id=i, player_name=f"p{i}", batting_hand=h) for i, h in ((1, "left-hand bat"), (2, "right"), (3, None))])
    lineups = frame(spark, LINEUP_SCHEMA, [dict(player_match_sk=i, match_id=1, player_id=i, season_year=2010, age_as_on_match=a) for i, a in ((1, 35), (2, 34), (3, None))])
    by_style = {r.batting_style: (r.runs, r.balls) for r in reports.batting_style_runs(balls, lineups, players).toDF("batting_style", "runs", "balls").collect()}
    assert by_style == {"Left-Handed": (12, 5), "Right-Handed": (6, 4)}
    share = reports.veteran_run_share(balls, lineups).collect()
    assert {(r.season_year, r.veteran_status): (r.runs, r.balls) for r in share} == {(2010, "Veteran"): (12, 5), (2010, "Non-Veteran"): (6, 4)}
