"""Least-squares fits, equation labels, and reading tables with declared schemas."""

from __future__ import annotations

import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from crease.operators import regression
from crease.schemas import DELIVERY_SCHEMA, MATCH_SCHEMA
from crease.sources.sinks import read_if_exists, to_local
from crease.sources.tables import CricketSource, read_table


def points(spark, rows):
    return spark.createDataFrame(rows, "g string, x double, y double")


def test_fit_ignores_incomplete_pairs(spark):
    df = points(spark, [("a", 1.0, 3.0), ("a", 2.0, 5.0), ("a", 3.0, 7.0), ("a", None, 1.0)])
    fit = regression.add_equation(regression.linear_fit(df, "x", "y")).collect()[0]
    assert fit.intercept == pytest.approx(1.0)
    assert fit.slope == pytest.approx(2.0)
    assert fit.n == 3
    assert fit.equation == "y = 1 + 2 x"


def test_constant_x_gives_null_fit_and_label(spark):
    df = points(spark, [("a", 1.0, 3.0), ("a", 1.0, 5.0)])
    fit = regression.add_equation(regression.linear_fit(df, "x", "y")).collect()[0]
    assert (fit.intercept, fit.slope, fit.equation, fit.n) == (None, None, None, 2)


def test_grouped_fit_keeps_groups_without_pairs(spark):
    df = points(spark, [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("b", None, 1.0), (None, 1.0, 1.0)])
    out = {r.g: (r.slope, r.n) for r in regression.linear_fit(df, "x", "y", by=["g"]).collect()}
    assert out["a"][0] == pytest.approx(2.0)
    assert out["b"] == (None, 0)
    assert out[None] == (None, 1)


def test_equation_rounding_and_signs(spark):
    df = spark.createDataFrame(
        [(31.499, -0.071), (2.5, 0.125), (-0.001, 1234567.0)], "intercept double, slope double"
    )
    got = [r.equation for r in regression.add_equation(df).collect()]
    assert got == ["y = 31.5 + -0.07 x", "y = 2.5 + 0.12 x", "y = 0 + 1234567 x"]


def test_fitted_values_use_one_fit(spark):
    df = points(spark, [("a", 1.0, 3.0), ("b", 2.0, 5.0), ("c", 3.0, 7.0), ("d", None, 9.0)])
    out = {r.g: r.fitted for r in regression.fitted_values(df, "x", "y", keep=["g"]).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["c"] == pytest.approx(7.0)


def test_declared_csv_binds_by_position_and_nulls_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    header = ",".join(f"c{i}" for i in range(len(MATCH_SCHEMA)))
    good = "1,10,Reds,Blues,2008-04-18,2008,Park,City,Land,Reds,Reds,bat,runs,Result,A B,12,1"
    bad = "2,11,Reds,Blues,4/18/2008,2008,Park,,Land,Reds,,field,,No Result,,x,1"
    with open(f"{folder}/m.csv", "w") as fh:
        fh.write("\n".join([header, good, bad]) + "\n")
    rows = read_table(spark, f"{folder}/m.csv", MATCH_SCHEMA, fmt="csv").orderBy("match_sk").collect()
    assert rows[0].team1 == "Reds" and str(rows[0].match_date) == "2008-04-18"
    assert rows[1].match_date is None and rows[1].win_margin is None
    assert rows[1].city_name is None


def test_declared_parquet_binds_by_position_with_try_cast(spark):
    df = spark.createDataFrame(
        [("12345678901", "1.5")], "a string, b string"
    )
    from pyspark.sql.types import DecimalType, StructField, StructType

    schema = StructType([StructField("k", DecimalType(10, 0)), StructField("v", DecimalType(10, 0))])
    folder = tempfile.mkdtemp(prefix="crease-pq-")
    df.write.parquet(f"{folder}/t")
    row = read_table(spark, f"{folder}/t", schema).collect()[0]
    assert row.k is None
    assert row.v == decimal.Decimal(2)


def test_inferred_csv_flags(spark):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    with open(f"{folder}/b.csv", "w") as fh:
        fh.write("lbw,out_type\n1,lbw\n0,NULL\n")
    df = read_table(spark, f"{folder}/b.csv", fmt="csv")
    assert dict(df.dtypes)["lbw"] == "int"
    assert [r.out_type for r in df.orderBy("lbw").collect()] == ["NULL", "lbw"]
    assert DELIVERY_SCHEMA["lbw"].dataType.simpleString() == "int"


def test_to_local_refuses_large_results(spark):
    df = spark.range(5)
    assert len(to_local(df, 5)) == 5
    with pytest.raises(ValueError):
        to_local(df, 4)


def test_read_if_exists(spark):
    assert read_if_exists(spark, tempfile.mkdtemp(prefix="crease-none-") + "/missing") is None


def test_preview_and_columns(spark, data_root):
    from crease.sources.sinks import preview
    from crease.sources.tables import CricketSource

    balls = CricketSource(spark, f"{data_root}/sf0.001").deliveries()
    ordered = balls.orderBy("match_id", "innings_no", "over_id", "ball_id", "ball_ts", "feed_ts")
    first = preview(ordered, 5).collect()
    assert len(first) == 5
    assert first == ordered.limit(5).collect()
    assert balls.columns == DELIVERY_SCHEMA.fieldNames()


def test_reports_read_a_folder_of_csv_tables(spark):
    """The hand-built tables written as CSV give the same reports as from Parquet."""
    from crease.plans import reports
    from crease.sources.tables import CricketSource, table_path

    from . import fixtures

    folder = tempfile.mkdtemp(prefix="crease-csvsrc-")
    for df, table in [
        (fixtures.deliveries(spark), "deliveries"),
        (fixtures.matches(spark), "matches"),
        (fixtures.players(spark), "players"),
        (fixtures.lineups(spark), "lineups"),
    ]:
        df.coalesce(1).write.option("header", "true").csv(table_path(folder, table, "csv"))
    src = CricketSource(spark, folder, fmt="csv")
    balls = src.deliveries()
    assert balls.schema == DELIVERY_SCHEMA
    out = reports.season_batting(balls, src.matches(), src.lineups(), src.players())
    assert [tuple(r) for r in out.collect()] == [("a rao", 2010, 14)]
    economy = reports.powerplay_economy(balls, src.lineups(), src.players())
    assert [tuple(r) for r in economy.collect()] == [("dsouzale", 3.25, 3)]


def test_flags_may_be_spelled_any_way(spark, data_root):
    from crease.operators.deliveries import lbw_deliveries
    from crease.plans.prepare import prepare_deliveries

    raw = CricketSource(spark, f"{data_root}/sf0.001").deliveries()
    flags = ["lbw", "bowler_wicket"]
    as_bool = raw.withColumns({c: F.col(c).cast("boolean") for c in flags})
    sources = [raw, as_bool]
    for df in (raw, as_bool):
        root = tempfile.mkdtemp(prefix="crease-flags-")
        df.write.option("header", "true").csv(f"{root}/ball_by_ball.csv")
        sources.append(CricketSource(spark, root, "csv").deliveries())
    ids = ["match_id", "innings_no", "over_id", "ball_id"]
    found = [sorted(map(tuple, lbw_deliveries(df).select(*ids).collect())) for df in sources]
    ready = [sorted(map(str, prepare_deliveries(df).select(*ids, *flags, "high_impact").collect())) for df in sources]
    assert found[0] and all(f == found[0] for f in found)
    assert ready[0] and all(r == ready[0] for r in ready)
