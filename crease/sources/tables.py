"""Reading the cricket tables.

Two ways in: Parquet (the default, with column pruning and filter pushdown
into the scan) and CSV with a header. A declared schema is always bound by
position and every value that does not fit its declared type becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.functions.columns import flag_to_bool
from crease.schemas import (
    CAR_SCHEMA,
    DELIVERY_SCHEMA,
    LINEUP_SCHEMA,
    MATCH_SCHEMA,
    PLAYER_SCHEMA,
    TABLE_FILES,
    TEAM_SCHEMA,
)


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename the first ``len(schema)`` columns to the declared names and types.

    A value that cannot be represented in its declared type becomes NULL
    (``try_cast``), which is what a permissive CSV read with a declared schema
    does. Columns beyond the declared ones are dropped.
    """
    if len(df.columns) < len(schema):
        raise ValueError(
            f"input has {len(df.columns)} columns, the declared schema needs {len(schema)}"
        )
    return df.select(
        [
            F.col(f"`{source}`").try_cast(field.dataType).alias(field.name)
            for source, field in zip(df.columns, schema.fields)
        ]
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read one table.

    ``fmt="csv"`` reads a header row; without a schema it infers types, with
    one it binds the schema by position in permissive mode. Parquet keeps the
    file's own schema unless one is declared, in which case the columns are
    bound by position as well. Reader ``options`` (``nullValue``,
    ``dateFormat``, ``mode``...) pass straight through.
    """
    if fmt == "csv":
        reader = spark.read.option("header", "true")
        for key, value in options.items():
            reader = reader.option(key, value)
        if schema is None:
            return reader.option("inferSchema", "true").csv(path)
        return reader.schema(schema).option("mode", options.get("mode", "PERMISSIVE")).csv(path)
    reader = spark.read.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path)
    return df if schema is None else bind_by_position(df, schema)


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of a logical table (``deliveries``, ``matches``...) in a source folder."""
    return f"{source_dir.rstrip('/')}/{TABLE_FILES[table]}.{fmt}"


# 0/1 columns that some CSV exports spell as true/false.
FLAGS = ("lbw", "bowler_wicket")

DECLARED = {
    "deliveries": DELIVERY_SCHEMA,
    "matches": MATCH_SCHEMA,
    "players": PLAYER_SCHEMA,
    "lineups": LINEUP_SCHEMA,
    "teams": TEAM_SCHEMA,
    "cars": CAR_SCHEMA,
}


@dataclass
class CricketSource:
    """The tables of one source folder, read lazily and on demand.

    ``fmt="parquet"`` (the default) reads ``<table>.parquet`` with the file's
    own schema. ``fmt="csv"`` reads ``<table>.csv`` files with a header row,
    always with the declared schema bound by position, so flags are 0/1
    integers, however spelled, and values that do not parse become NULL; ``csv_options``
    (``nullValue``, ``dateFormat``, ``timestampFormat``...) pass through.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    csv_options: dict[str, str] = field(default_factory=dict)

    def read(self, table: str, declared: bool = False) -> DataFrame:
        path = table_path(self.root, table, self.fmt)
        if self.fmt == "csv":
            fields = [StructField(f.name, StringType()) if f.name in FLAGS else f for f in DECLARED[table]]
            df = read_table(self.spark, path, StructType(fields), fmt="csv", **self.csv_options)
            return df.withColumns({c: flag_to_bool(c).cast("int") for c in FLAGS if c in df.columns})
        return read_table(self.spark, path, DECLARED[table] if declared else None, fmt=self.fmt)

    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    def matches(self) -> DataFrame:
        return self.read("matches")

    def players(self) -> DataFrame:
        return self.read("players")

    def lineups(self) -> DataFrame:
        return self.read("lineups")

    def teams(self) -> DataFrame:
        return self.read("teams")

    def cars(self) -> DataFrame:
        return self.read("cars")
