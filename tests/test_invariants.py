"""Laws that tie results together, bounded-error estimates, and upsert behaviour."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from crease.jobs import batch
from crease.operators import deliveries as d
from crease.operators import quality
from crease.operators.dedupe import merge_latest, read_current
from crease.plans import reports
from crease.schemas import BALL_KEY
from crease.sources.tables import CricketSource

from .oracle import rows_of


@pytest.fixture(scope="module")
def src(spark, data_root):
    return CricketSource(spark, f"{data_root}/sf0.01")


def test_last_running_total_equals_innings_total(spark, data_root):
    root = f"{data_root}/sf0.01"
    last = (
        batch.over_by_over_runs(spark, root)
        .groupBy("match_id", "innings_no")
        .agg(F.max_by("cumulative_runs", "over_id").alias("total_runs"))
    )
    totals = batch.innings_totals(spark, root).select("match_id", "innings_no", "total_runs")
    assert rows_of(last.collect()) == rows_of(totals.collect())


def test_dismissals_by_season_sum_to_dismissals(spark, data_root):
    root = f"{data_root}/odd"
    by_season = (
        batch.dismissal_counts_by_season(spark, root)
        .groupBy("out_type")
        .agg(F.sum("frequency").alias("frequency"))
    )
    assert rows_of(by_season.collect()) == rows_of(batch.dismissal_counts(spark, root).collect())


def test_toss_outcome_counts_sum_to_outcomes_with_a_winner(spark, data_root):
    root = f"{data_root}/odd"
    counted = batch.toss_outcome_counts(spark, root).agg(F.sum("matches")).collect()[0][0]
    outcomes = batch.toss_outcomes(spark, root).where(F.col("toss_winner").isNotNull()).count()
    assert counted == outcomes


def test_validation_splits_every_row_once(spark, data_root):
    odd = CricketSource(spark, f"{data_root}/odd")
    checked = quality.check_deliveries(odd.deliveries(), odd.matches())
    total = odd.deliveries().count()
    bad = quality.rejected(checked).count()
    assert 0 < bad < total
    assert quality.accepted(checked).count() + bad == total
    clean, quarantine = quality.write_checked(checked, tempfile.mkdtemp(prefix="crease-q-") + "/t")
    assert clean.columns == odd.deliveries().columns
    assert quarantine.columns == odd.deliveries().columns + ["reason"]
    assert (clean.count(), quarantine.count()) == (total - bad, bad)
    assert rows_of(quarantine.collect()) == rows_of(quality.rejected(checked).collect())


def test_results_do_not_depend_on_partitioning(spark, src):
    balls, matches = src.deliveries(), src.matches()
    lineups, players = src.lineups(), src.players()
    plain = reports.season_batting(balls, matches, lineups, players)
    shuffled = reports.season_batting(balls.repartition(13, "bowler"), matches, lineups, players)
    assert rows_of(plain.collect()) == rows_of(shuffled.collect())


def test_approx_distinct_batters_within_five_percent(spark, data_root):
    for source in ("sf0.01", "odd", "sf0.1"):
        root = f"{data_root}/{source}"
        legal = d.legal_deliveries(CricketSource(spark, root).deliveries())
        exact = dict(
            legal.groupBy("season").agg(F.countDistinct("striker")).collect()
        )
        approx = dict(batch.approx_distinct_batters_per_season(spark, root).collect())
        assert set(approx) == set(exact)
        for season, n in exact.items():
            assert abs(approx[season] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, data_root):
    root = f"{data_root}/sf0.1"
    src = CricketSource(spark, root)
    totals = reports.match_totals(src.deliveries(), src.matches()).where("total_runs IS NOT NULL")
    by_venue: dict[str, list[int]] = {}
    for r in totals.collect():
        by_venue.setdefault(r.venue_name, []).append(r.total_runs)
    for r in batch.approx_venue_score_quantiles(spark, root).collect():
        values = sorted(by_venue[r.venue_name])
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.median_score), (0.9, r.p90_score)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_merge_latest_is_order_free_and_idempotent(spark, src):
    balls = src.deliveries().where("match_id IN (399999, 400000, 400001)")
    one = tempfile.mkdtemp(prefix="crease-merge-") + "/t"
    merge_latest(balls, one, BALL_KEY, "feed_ts", buckets=4)
    expected = rows_of(read_current(spark, one).collect())

    parts = balls.randomSplit([1.0, 1.0, 1.0], seed=7)
    many = tempfile.mkdtemp(prefix="crease-merge-") + "/t"
    for part in reversed(parts):
        merge_latest(part, many, BALL_KEY, "feed_ts", buckets=4)
    assert rows_of(read_current(spark, many).collect()) == expected

    merge_latest(parts[0], many, BALL_KEY, "feed_ts", buckets=4)
    assert rows_of(read_current(spark, many).collect()) == expected


def test_older_record_never_replaces_newer(spark, src):
    ball = src.deliveries().where("match_id = 400000").orderBy(*BALL_KEY, "feed_ts").limit(1)
    newer = ball.withColumn("runs_scored", F.lit(4)).withColumn(
        "feed_ts", F.col("feed_ts") + F.expr("INTERVAL 1 HOUR")
    )
    target = tempfile.mkdtemp(prefix="crease-merge-") + "/t"
    merge_latest(newer, target, BALL_KEY, "feed_ts")
    merge_latest(ball.withColumn("runs_scored", F.lit(1)), target, BALL_KEY, "feed_ts")
    assert [r.runs_scored for r in read_current(spark, target).collect()] == [4]


def test_compaction_keeps_rows_and_leaves_one_live_version(spark, src):
    from crease.operators.dedupe import compact, live_versions

    balls = src.deliveries().where("match_id IN (399999, 400000)")
    target = tempfile.mkdtemp(prefix="crease-compact-") + "/t"
    for part in balls.randomSplit([1.0, 1.0, 1.0], seed=3):
        merge_latest(part, target, BALL_KEY, "feed_ts", buckets=4)
    before = rows_of(read_current(spark, target).collect())
    after = rows_of(compact(spark, target).collect())
    assert after == before
    assert len(set(live_versions(spark, target).values())) == 1


def test_unfinished_merge_is_ignored(spark, src):
    from crease.operators.dedupe import live_versions

    balls = src.deliveries().where("match_id IN (399999, 400000)")
    target = tempfile.mkdtemp(prefix="crease-unfinished-") + "/t"
    merge_latest(balls, target, BALL_KEY, "feed_ts", buckets=4)
    expected = rows_of(read_current(spark, target).collect())
    # A later version with part of one bucket, whose merge never finished.
    bucket, version = min(live_versions(spark, target).items())
    part = spark.read.parquet(f"{target}/rows/_version={version}/_bucket={bucket}").limit(1)
    part.write.parquet(f"{target}/rows/_version={version + 1}/_bucket={bucket}")
    assert rows_of(read_current(spark, target).collect()) == expected
    merge_latest(balls.where("match_id = 400000"), target, BALL_KEY, "feed_ts", buckets=4)
    assert rows_of(read_current(spark, target).collect()) == expected


def test_empty_batches_change_nothing(spark, src):
    balls = src.deliveries().where("match_id = 400000")
    target = tempfile.mkdtemp(prefix="crease-empty-") + "/t"
    assert merge_latest(balls.limit(0), target, BALL_KEY, "feed_ts").count() == 0
    expected = merge_latest(balls, target, BALL_KEY, "feed_ts").count()
    assert expected > 0
    assert merge_latest(balls.limit(0), target, BALL_KEY, "feed_ts").count() == expected


def test_a_batch_rewrites_only_the_hours_it_touches(spark, src):
    from crease.operators.dedupe import live_versions, time_bucket

    target = tempfile.mkdtemp(prefix="crease-touched-") + "/t"
    balls = src.deliveries().where("match_id between 400000 and 400030")
    merge_latest(balls, target, BALL_KEY, "feed_ts", bucket=time_bucket("ball_ts"))
    before = live_versions(spark, target)
    assert len(before) > 20
    hour = balls.groupBy(time_bucket("ball_ts").alias("hour")).count().orderBy(F.desc("count"), "hour").first()["hour"]
    # 200 overs of one hour, made up from the balls bowled in it.
    batch = balls.where(time_bucket("ball_ts") == hour).crossJoin(spark.range(200)).withColumn("over_id", F.col("id").cast("int")).drop("id")
    merge_latest(batch, target, BALL_KEY, "feed_ts", bucket=time_bucket("ball_ts"))
    after = live_versions(spark, target)
    assert {b for b in after if after[b] != before.get(b)} == {hour}
