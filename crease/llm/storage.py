"""Written intermediate tables, rows that can be told apart, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import run_folder

ROW = "row struct<file:long,number:long>"  # what ``row_place`` gives

# Rows of one or two numbers that may be broadcast: up to 32 MB.
MAX_BROADCAST_ROWS = 2_000_000

# Lets Spark delete a query's shuffle files when it ends, instead of when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders made by ``written`` within each open ``temporary_tables``, the innermost last.
_made: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end, the tables that ``written`` makes inside, but for those it marks as results."""
    folders: list[str] = []
    token = _made.set((*_made.get(), folders))
    try:
        yield
    finally:
        _made.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str, partition_by: Sequence[str] = (), result: bool = False) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then depend on stored files rather than on the executors that
    computed them, and expensive steps run once. What was shuffled to make the
    table is deleted as soon as it is written. A ``result`` outlives the
    ``temporary_tables`` it is made in and belongs to the one around that.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'llm')}/{name}"
    scopes = _made.get()[: -1 if result else None]
    if scopes:
        scopes[-1].append(path)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` itself if it reads files row by row, else a written copy, so that ``row_place`` works on it."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return written(df, "rows", result=True)
    return df


def row_place(name: str = "row") -> F.Column:
    """Where a row is stored: its file and its number in it.

    Unlike a number given while reading, this stays the same in every scan,
    however the files are split over tasks.
    """
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number")).alias(name)


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    ``df`` should be a written table, whose count is cheap. Beyond the bound it
    is returned as it is and Spark plans a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def drop_texts(docs: DataFrame, unwanted: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and text are in ``unwanted`` (``doc_id``, ``text_hash``)."""
    keys = unwanted.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    keys = broadcast_within(written(keys, "unwanted", result=True), max_broadcast_rows)
    same = docs["doc_id"].eqNullSafe(keys["_doc_id"]) & (F.xxhash64(docs["text"]) == keys["_text_hash"])
    return docs.join(keys, same, "left_anti")
