"""Column profiles: missing and distinct values of every column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint", "boolean")


def _values(table: DataFrame) -> dict[str, tuple[bool, Column]]:
    """Each column as a value that differs wherever its values differ: a long (marked true) where one can hold it, else text."""

    def value(c: str, kind: str) -> tuple[bool, Column]:
        if kind in WHOLE_NUMBERS:
            return True, F.col(c).cast("long")
        if kind in ("date", "timestamp"):
            return True, (F.unix_date(c) if kind == "date" else F.unix_micros(c)).cast("long")
        return False, F.col(c).cast("string")

    return {c: value(c, kind) for c, kind in table.dtypes}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``row_count``, ``repeated_rows``, ``null_count`` and exact ``distinct_count`` per table and column.

    Every row is dealt into one (column, value) entry per column. Entries are
    counted where they are read, then once more per column, so a frequent value
    stays small. Numbers, dates and times are counted as numbers, which is many times faster
    than as text. Whole rows are counted apart from that.
    """
    values = {name: _values(table) for name, table in tables.items()}
    profiles = []
    for numeric in (True, False):
        names, parts = [], []
        for name, table in tables.items():
            chosen = {c: v for c, (is_number, v) in values[name].items() if is_number == numeric}
            if chosen:
                parts.append(table.select(F.posexplode(F.array(*chosen.values())).alias("place", "value")).withColumn("place", F.col("place") + len(names)))
                names += [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for c in chosen]
        if parts:
            counted = reduce(DataFrame.unionByName, parts).groupBy("place", "value").agg(F.count("*").alias("n"))
            columns = counted.groupBy("place").agg(
                F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count")
            )
            profiles.append(columns.select(F.get(F.array(*names), F.col("place")).alias("of"), "row_count", "null_count", "distinct_count").select("of.*", "row_count", "null_count", "distinct_count"))

    def repeats(name: str, table: DataFrame) -> DataFrame:
        rows = table.groupBy(*[v.alias(f"_{i}") for i, (_, v) in enumerate(values[name].values())]).agg(F.count("*").alias("n"))
        return rows.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows")).select(F.lit(name).alias("table_name"), "repeated_rows")

    repeated = reduce(DataFrame.unionByName, (repeats(n, t) for n, t in tables.items()))  # a row per table
    profile = reduce(DataFrame.unionByName, profiles).join(F.broadcast(repeated), "table_name")
    return profile.select("table_name", "column_name", "row_count", "repeated_rows", "null_count", "distinct_count")
