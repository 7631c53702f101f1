"""Removing re-sent records and keeping the latest record of each ball.

The feed re-sends exact copies and publishes corrections: the same ball
again with other values and a later ``feed_ts``. Exact copies are removed
with a distinct over all columns; corrections are resolved by keeping, per
ball key, the record with the greatest ``feed_ts``.

The latest record is chosen with ``max`` over a struct that starts with the
ordering column and carries the rest of the row. ``max`` is an ordinary
aggregate, so Spark combines it map-side and a ball re-sent a thousand
times costs one row per task in the shuffle. Ties on the ordering column
fall to the remaining columns in struct order, so the choice never depends
on arrival order or batching.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import settings
from crease.sources.sinks import read_if_exists

# Without adaptive execution, which streams turn off for their batches, Spark ignores a request to
# rebalance rows. Each task would then write a file for every bucket.
ADAPTIVE = {"spark.sql.adaptive.enabled": "true"}


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, NULL equal to NULL."""
    return df.distinct()


def row_digest(df: DataFrame) -> F.Column:
    """The SHA-256 digest of a row's values: equal for rows equal in all columns, NULL equal to NULL."""
    # Only text could be taken for a NULL or for several values, so it follows its length.
    exact = {"timestamp": F.unix_micros, "string": lambda c: F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c))}
    values = F.struct(*[exact.get(kind, F.col)(c).alias(c) for c, kind in df.dtypes])
    return F.unhex(F.sha2(values.cast("string"), 256))


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_by``.

    Columns keep their order. Rows equal in every column collapse to one.
    """
    rest = [c for c in df.columns if c not in key and c != order_by]
    best = F.max(F.struct(order_by, *rest)).alias("_best")
    reduced = df.groupBy(*key).agg(best)
    return reduced.select(*[F.col(c) if c in key else F.col(f"_best.{c}") for c in df.columns])


def bucket_of(columns: Sequence[str], buckets: int) -> F.Column:
    """A stable hash bucket of ``columns`` in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def time_bucket(column: str, hours: int = 1) -> F.Column:
    """The number of the ``hours``-long stretch of time that a timestamp falls in."""
    return F.coalesce(F.floor(F.unix_seconds(column) / (3600 * hours)).cast("int"), F.lit(-1))


def live_versions(spark: SparkSession, target: str) -> dict[int, int]:
    """The newest finished version of each bucket of a merge target: one entry per bucket.

    A version counts once its record in ``commits`` exists, which is written
    after all its rows; what a merge that was cut short left behind is ignored.
    """
    commits = read_if_exists(spark, f"{target}/commits")
    if commits is None:
        return {}
    newest = commits.groupBy("bucket").agg(F.max("version").alias("version"))
    return {r.bucket: r.version for r in newest.collect()}


def _read_buckets(spark: SparkSession, target: str, live: dict[int, int]) -> DataFrame:
    """The rows of the given buckets in the given versions, with ``_bucket``."""
    rows = f"{target}/rows"
    folders = [f"{rows}/_version={v}/_bucket={b}" for b, v in sorted(live.items())]
    return spark.read.option("basePath", rows).parquet(*folders).drop("_version")


def _write_version(rows: DataFrame, target: str, newest: int) -> None:
    """Write ``rows`` (with ``_bucket``) as a version above ``newest``, then record it as finished.

    The clock keeps a retried write off the folder of a failed attempt. The
    rows of a bucket are brought together first, so a version has about one
    file per bucket, and more only where a bucket is large.
    """
    spark = rows.sparkSession
    version = max(time.time_ns(), newest + 1)
    folder = f"{target}/rows/_version={version}"
    with settings(spark, ADAPTIVE):
        rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
    stored = read_if_exists(spark, folder)
    if stored is not None:
        record = stored.select(F.col("_bucket").alias("bucket"), F.lit(version).alias("version")).distinct()
        # One file, which appears whole or not at all.
        record.coalesce(1).write.mode("append").parquet(f"{target}/commits")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a table written by ``merge_latest``: each bucket's newest version."""
    live = live_versions(spark, target)
    if not live:
        return spark.read.parquet(f"{target}/columns")
    return _read_buckets(spark, target, live).drop("_bucket")


def merge_latest(
    updates: DataFrame,
    target: str,
    key: Sequence[str],
    order_by: str,
    buckets: int = 64,
    bucket: F.Column | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the table at ``target``, keeping the latest row per key.

    ``bucket`` is an integer made from columns of the key that says which part
    of the table a row belongs to. Choose one that the rows of a batch share, such as
    ``time_bucket`` of the time of play: a batch then rewrites only the hours it
    touches, however old and large the table is. Without it, rows are spread over
    ``buckets`` hash buckets of the whole key.
    A merge reads the current rows of the buckets the batch touches, reduces
    them with the batch, and writes those buckets as a new version
    (``rows/_version=N/_bucket=B``), which readers use once it is finished.
    Nothing is overwritten or deleted, so a merge that fails part way
    leaves the previous version in force. A table keeps the buckets
    it was first written with, and one writer merges into a table at
    a time. Merging is idempotent and order-free: a re-run or a replayed batch
    leaves the current rows unchanged, and an older record never replaces a
    newer one. An empty batch changes nothing.

    Returns the current rows of the table after the merge.
    """
    spark = updates.sparkSession
    if read_if_exists(spark, f"{target}/columns") is None:
        # No rows, only their columns: what readers get before the first row arrives.
        spark.createDataFrame([], updates.schema).write.mode("append").parquet(f"{target}/columns")
    rows = updates.withColumn("_bucket", bucket_of(key, buckets) if bucket is None else bucket)
    live = live_versions(spark, target)
    if live:
        touched = {r["_bucket"] for r in rows.select("_bucket").distinct().collect()}
        existing = {b: v for b, v in live.items() if b in touched}
        if existing:
            rows = rows.unionByName(_read_buckets(spark, target, existing))
    # The new version goes to a folder no reader of this plan touches, and
    # the versions it reads are never changed, so the lineage is safe to
    # recompute after a lost executor; no checkpoint is needed.
    _write_version(latest_per_key(rows, key, order_by), target, max(live.values(), default=-1))
    return read_current(spark, target)


def replace_buckets(rows: DataFrame, target: str) -> None:
    """Make ``rows`` (with their ``_bucket``) the whole content of their buckets in the table at ``target``."""
    spark = rows.sparkSession
    if read_if_exists(spark, f"{target}/columns") is None:
        spark.createDataFrame([], rows.drop("_bucket").schema).write.mode("append").parquet(f"{target}/columns")
    _write_version(rows, target, max(live_versions(spark, target).values(), default=-1))


def read_buckets(spark: SparkSession, target: str, buckets: Collection[int]) -> DataFrame:
    """The current rows of some buckets of a merge target, with their ``_bucket``."""
    return _read_buckets(spark, target, {b: v for b, v in live_versions(spark, target).items() if b in buckets})


def compact(spark: SparkSession, target: str) -> DataFrame:
    """Write every current bucket of a merge target as one new version.

    Readers then take all buckets from a single version folder. Older versions
    stay on disk: removing them is up to whoever owns the storage. Returns the
    current rows.
    """
    live = live_versions(spark, target)
    if live:
        _write_version(_read_buckets(spark, target, live), target, max(live.values()))
    return read_current(spark, target)
