"""Streaming jobs: the delivery feed of a source folder, processed until caught up.

Each job reads ``ball_by_ball.parquet`` of the source folder as a feed,
keeps its table and progress in the folder ``run``, stops once every available
record is processed, and returns the resulting table. Called again with the
same folder, a job reads only what has arrived since, without losing or
repeating records. Without one it starts afresh in a new folder under the
session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.dedupe import time_bucket
from crease.schemas import BALL_KEY, DELIVERY_COLUMNS
from crease.session import run_folder, settings, sorted_scans
from crease.streaming import feed as f

# A glob, as the table may be one file or a folder of them.
FEED_FILES = "ball_by_ball[.]parquet"

# Matches whose live results are rewritten together; match ids grow with time. Their
# parts are dealt over a fixed number of folders, so that a long history does not mean more files.
MATCHES_PER_BUCKET = 256
MATCH_BUCKETS = 32
# Hours of play that one part of a table of balls holds: a busy feed wants 1, a small archive more.
PLAY_HOURS = 24 * 30
MATCH_RANGE = f"coalesce(cast(pmod(match_id div {MATCHES_PER_BUCKET}, {MATCH_BUCKETS}) as int), -1)"

# Keeps what a query remembers on local disk, with a bound on the memory of all its parts together.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return f.read_feed(spark, f"{source_dir}/{FEED_FILES}")


def stream_deliveries_to_table(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Ingest the feed into a delivery table, every record exactly once."""
    run = run or run_folder(spark, "stream_deliveries_to_table")
    f.append_to_table(_feed(spark, source_dir), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(*DELIVERY_COLUMNS)


def stream_dedupe_deliveries(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Pass the feed on with exact re-sent records removed."""
    run = run or run_folder(spark, "stream_dedupe_deliveries")
    with settings(spark, STATE_ON_DISK):
        f.append_to_table(f.dedupe_feed(_feed(spark, source_dir)), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(*DELIVERY_COLUMNS)


def stream_innings_totals(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Live innings totals and means of bat runs over legal deliveries."""
    run = run or run_folder(spark, "stream_innings_totals")
    stream = f.live_innings_totals(_feed(spark, source_dir))
    f.upsert_by_key(
        stream, f"{run}/table", f"{run}/checkpoint", ["match_id", "innings_no"],
        bucket=F.expr(MATCH_RANGE),
    )
    return f.read_upserted(spark, f"{run}/table").select(
        "match_id", "innings_no", "total_runs", "average_runs"
    )


def stream_dismissal_counts(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Live counts of legal deliveries per dismissal type."""
    run = run or run_folder(spark, "stream_dismissal_counts")
    stream = f.live_dismissal_counts(_feed(spark, source_dir))
    f.upsert_by_key(stream, f"{run}/table", f"{run}/checkpoint", ["out_type"], buckets=1)
    return f.read_upserted(spark, f"{run}/table").select("out_type", "frequency")


def stream_latest_deliveries(
    spark: SparkSession, source_dir: str, run: str | None = None, hours: int = PLAY_HOURS
) -> DataFrame:
    """Upsert the feed into a table of the latest-published record per ball, in parts of ``hours`` hours of play."""
    run = run or run_folder(spark, "stream_latest_deliveries")
    f.upsert_by_key(
        _feed(spark, source_dir), f"{run}/table", f"{run}/checkpoint", BALL_KEY,
        order_by="feed_ts", output_mode="append", bucket=time_bucket("ball_ts", hours),
    )
    return f.read_upserted(spark, f"{run}/table").select(*DELIVERY_COLUMNS)


def stream_live_scoreboard(spark: SparkSession, source_dir: str, run: str | None = None, hours: int = PLAY_HOURS) -> DataFrame:
    """Live score of every innings, in which a correction takes back the ball's earlier value."""
    run = run or run_folder(spark, "stream_live_scoreboard")
    f.keep_scoreboard(_feed(spark, source_dir), f"{run}/table", f"{run}/checkpoint", hours)
    return f.read_scoreboard(spark, f"{run}/table")


def stream_hourly_feed_activity(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Deliveries and bat runs per match and clock hour of play."""
    run = run or run_folder(spark, "stream_hourly_feed_activity")
    stream = f.hourly_feed_activity(_feed(spark, source_dir))
    f.upsert_by_key(
        stream, f"{run}/table", f"{run}/checkpoint", ["match_id", "window_start"],
        bucket=F.expr(MATCH_RANGE),
    )
    return f.read_upserted(spark, f"{run}/table").select(
        "match_id", "window_start", "deliveries", "runs"
    )


def stream_watermarked_over_runs(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Runs per over, emitted once event time passes the lateness threshold."""
    run = run or run_folder(spark, "stream_watermarked_over_runs")
    stream = f.watermarked_over_runs(_feed(spark, source_dir))
    # Each task then merges its balls into sessions before the shuffle, so a hot over stays small.
    merge_early = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
    with settings(spark, merge_early | sorted_scans(spark)):
        f.append_to_table(stream, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")
