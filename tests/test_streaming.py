"""Streaming jobs over a feed split into files, stopped and restarted part way.

The final tables must equal the batch results over the whole table, with no
record lost or counted twice across restarts and replays.
"""

from __future__ import annotations

import inspect
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crease.jobs import batch, streams
from crease.operators.dedupe import row_digest

from .oracle import diff, spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(data_root):
    """The sf0.01 deliveries cut into consecutive files, late rows staying last."""
    table = pq.read_table(f"{data_root}/sf0.01/ball_by_ball.parquet")
    size = -(-table.num_rows // PARTS)
    staging = tempfile.mkdtemp(prefix="crease-feed-parts-")
    paths = []
    for i in range(PARTS):
        path = f"{staging}/feed-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def same_rows(actual_df, expected_df):
    cols, actual = spark_rows(actual_df)
    want_cols, expected = spark_rows(expected_df)
    assert cols == want_cols
    assert actual == expected, diff(expected, actual)


STREAM_JOBS = [fn for name, fn in inspect.getmembers(streams, inspect.isfunction) if name.startswith("stream_")]


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda fn: fn.__name__)
def test_jobs_resume_over_a_folder_of_files(spark, data_root, job):
    # The made-up split puts rows without dismissals into the first file.
    source = tempfile.mkdtemp(prefix="crease-folder-")
    run = tempfile.mkdtemp(prefix="crease-resumed-")
    whole = f"{data_root}/sf0.001"
    balls = spark.read.parquet(f"{whole}/ball_by_ball.parquet").orderBy("ball_ts")
    balls.where("out_type IS NULL").coalesce(1).write.parquet(f"{source}/ball_by_ball.parquet")
    # What is late depends on the batches, so the watermarked job gets all rows in one.
    if job is not streams.stream_watermarked_over_runs:
        job(spark, source, run)
    balls.where("out_type IS NOT NULL").coalesce(1).write.mode("append").parquet(f"{source}/ball_by_ball.parquet")
    same_rows(job(spark, source, run), job(spark, whole))


def test_late_balls_of_a_final_over_are_dropped(spark, data_root):
    source, run = tempfile.mkdtemp(prefix="crease-late-"), tempfile.mkdtemp(prefix="crease-late-run-")
    ball = spark.read.parquet(f"{data_root}/sf0.001/ball_by_ball.parquet").where("wides = 0 AND noballs = 0").limit(1)

    def deliver(*places):
        # Made-up balls: (match, minutes after noon), one run each.
        rows = spark.createDataFrame(places, "m int, minute int")
        made = ball.crossJoin(rows).withColumns({
            "match_id": F.col("m").cast(ball.schema["match_id"].dataType),
            "runs_scored": F.lit(1).cast(ball.schema["runs_scored"].dataType),
            "ball_ts": (F.lit("2020-01-01 12:00:00").cast("timestamp") + F.make_dt_interval(mins="minute")).cast(ball.schema["ball_ts"].dataType),
        })
        made.drop("m", "minute").coalesce(1).write.mode("append").parquet(f"{source}/ball_by_ball.parquet")
        return {(r.match_id, r.runs) for r in streams.stream_watermarked_over_runs(spark, source, run).collect()}

    deliver((1, 0), (1, 1), (2, 300))
    # Match 1's over is final by now, so its third ball comes too late; match 3's is new and in time.
    deliver((1, 2), (3, 310))
    assert deliver((4, 900), (4, 901)) == {(1, 2), (2, 1), (3, 1)}


def test_live_tables_keep_few_folders_however_many_matches(spark):
    matches = spark.range(0, 1_000_000, 256).toDF("match_id").select(F.expr(streams.MATCH_RANGE).alias("bucket"))
    assert matches.distinct().count() == streams.MATCH_BUCKETS


def test_live_tables_keep_one_file_for_each_part(spark, data_root, tmp_path):
    streams.stream_innings_totals(spark, f"{data_root}/sf0.1", str(tmp_path))
    parts = list(tmp_path.glob("table/rows/*/_bucket=*"))
    assert len(parts) > 1
    assert [len(list(part.glob("*.parquet"))) for part in parts] == [1] * len(parts)


def test_resent_records_are_remembered_on_disk_by_their_digest(spark, data_root):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    run = tempfile.mkdtemp(prefix="crease-digest-") + "/run"
    try:
        streams.stream_dedupe_deliveries(spark, f"{data_root}/sf0.001", run)
        assert spark.conf.get(provider).endswith("HDFSBackedStateStoreProvider")
    finally:
        spark.conf.set(provider, before)
    with open(f"{run}/checkpoint/offsets/0") as file:
        assert "RocksDBStateStoreProvider" in file.read()


def test_digests_tell_apart_what_only_looks_alike(spark):
    rows = [(None, "a", 1), ("a", None, 1), ("null", "a", 1), ("", "a", 1), ("a, 1:a", "a", 1), ("a", "1:a, a", 1), (None, "a", None)]
    table = spark.createDataFrame(rows + rows, "a string, b string, n int")
    assert table.select(row_digest(table).alias("d")).distinct().count() == len(rows)
