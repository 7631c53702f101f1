"""Writing and publishing tables.

A written table cuts lineage: later steps read the files back instead of
recomputing the plan, and a lost executor costs one task, not the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    By default the write fails if ``path`` already holds data, so nothing
    written before is ever replaced; jobs write to fresh folders.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], out_dir: str, max_concurrent: int = 4
) -> dict[str, DataFrame]:
    """Write independent tables to ``out_dir/<name>`` as concurrent Spark jobs.

    Small tables leave most executor cores idle when written one after
    another; submitting up to ``max_concurrent`` writes at once lets the
    scheduler fill them. Returns each table read back, by name.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
        futures = {
            name: pool.submit(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view so SQL text can refer to it by ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def to_local(df: DataFrame, max_rows: int):
    """Hand a result to pandas, refusing results larger than ``max_rows``.

    Reduce on Spark first (aggregate, top-k); this is for chart-sized data.
    """
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; reduce it on Spark first")
    return pdf


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, for a look at a table or report."""
    return df.limit(n)
