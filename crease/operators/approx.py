"""Bounded-error estimates: distinct batters and venue score quantiles.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so each
task summarises its share of a group in fixed memory and only the sketches
cross the shuffle, however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.deliveries import legal_deliveries
from crease.plans.reports import match_totals


def approx_distinct_batters_per_season(balls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct strikers who faced a legal ball, per season.

    ``rsd`` is the sketch's relative standard deviation; the default keeps
    estimates well inside 5% of the exact count.
    """
    return (
        legal_deliveries(balls)
        .groupBy("season")
        .agg(F.approx_count_distinct("striker", rsd).alias("batters"))
    )


def approx_venue_score_quantiles(
    balls: DataFrame, matches: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th-percentile match total per venue.

    ``percentile_approx`` returns values present among the venue's totals
    with a rank error of at most ``1 / accuracy`` of their number.
    """
    totals = match_totals(balls, matches).where(F.col("total_runs").isNotNull())
    q = F.percentile_approx("total_runs", [0.5, 0.9], accuracy)
    return (
        totals.groupBy("venue_name")
        .agg(q.alias("_q"))
        .select(
            "venue_name",
            F.col("_q")[0].alias("median_score"),
            F.col("_q")[1].alias("p90_score"),
        )
    )
