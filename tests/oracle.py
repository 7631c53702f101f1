"""Comparing a Spark result with expected-result SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["ball_by_ball", "match_info", "players", "player_match", "teams", "car_models"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


# DuckDB column types and the Spark types they correspond to.
DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "DECIMAL(10,0)": "decimal(10,0)",
}


def sql_types(source_dir: str, text: str) -> list[tuple[str, str]]:
    rel = duck(source_dir).sql(text)
    return [(n, DUCK_TO_SPARK.get(str(t), str(t))) for n, t in zip(rel.columns, rel.types)]


def sql_rows(source_dir: str, text: str) -> tuple[list[str], Counter]:
    cur = duck(source_dir).execute(text)
    names = [d[0] for d in cur.description]
    return names, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing from Spark: {missing}\nextra in Spark: {extra}"
