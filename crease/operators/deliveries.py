"""Operators on ball-by-ball delivery records.

Deliveries are the fact table and the only one that grows to billions of
rows, with one match able to hold a large share of them. Every operator here
is therefore either a narrow filter/projection or an aggregation that Spark
combines map-side before the shuffle, so a hot match never lands whole in one
task. The running total, defined as a window over each innings ordered by
over, is computed on per-over sums instead and joined back, with any hot
over's rows spread over several join tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import (
    POWERPLAY_LAST_OVER,
    flag_to_bool,
    is_high_impact,
    is_legal,
    legal_flag,
)

INNINGS = ["match_id", "innings_no"]
OVER = ["match_id", "innings_no", "over_id"]


def legal_deliveries(balls: DataFrame) -> DataFrame:
    """Keep legal deliveries: ``wides`` and ``noballs`` both 0.

    A NULL in either column drops the row. All later reports work on this
    subset, so runs and dismissals off wides and no-balls never count.
    """
    return balls.where(is_legal())


def lbw_deliveries(balls: DataFrame) -> DataFrame:
    """Deliveries whose ``lbw`` flag is set, taken before wides and no-balls are removed.

    Accepts the raw 0/1 flag, a boolean or its text. ``out_type`` is not consulted.
    """
    return balls.where(_is_set(balls, "lbw"))


def powerplay_deliveries(balls: DataFrame, last_over: int = POWERPLAY_LAST_OVER) -> DataFrame:
    """Legal deliveries with ``over_id <= last_over`` (no lower bound)."""
    return legal_deliveries(balls).where(F.col("over_id") <= last_over)


def normalise_flags(balls: DataFrame, flags: tuple[str, ...] = ("lbw", "bowler_wicket")) -> DataFrame:
    """Turn the dismissal flags the reports test into booleans, in place.

    Flags may be 0/1, booleans or text (see ``flag_to_bool``). What is neither
    true nor false becomes NULL, so a count of non-NULL flags still counts the 0s.
    """
    return balls.withColumns({name: flag_to_bool(name) for name in flags})


def _is_set(balls: DataFrame, flag: str) -> F.Column:
    """Whether a flag is true, tested as it is stored, so that the test reaches the file scan."""
    kind = dict(balls.dtypes)[flag]
    if kind == "boolean":
        return F.col(flag)
    return flag_to_bool(flag) if kind == "string" else F.col(flag) == 1


def flag_high_impact(balls: DataFrame) -> DataFrame:
    """Add ``high_impact``: runs plus extras above six, or a wicket credited to the bowler.

    Never NULL. Works on the raw 0/1 ``bowler_wicket`` and on its boolean form.
    """
    return balls.withColumn("high_impact", is_high_impact(_is_set(balls, "bowler_wicket")))


def _over_totals(legal: DataFrame) -> DataFrame:
    """Per over: bat runs, legal balls, and the innings total through the over's end."""
    per_over = legal.groupBy(*OVER).agg(
        F.sum("runs_scored").alias("over_runs"), F.count(F.lit(1)).alias("balls")
    )
    through_over = (
        Window.partitionBy(*INNINGS)
        .orderBy("over_id")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_over.withColumn("cumulative_runs", F.sum("over_runs").over(through_over))


def over_runs(legal: DataFrame) -> DataFrame:
    """Bat runs per over and the innings total through the end of each over.

    One row per ``(match_id, innings_no, over_id)``. The per-over sums are
    partial-aggregated before the shuffle, so the window that accumulates them
    sees at most a few dozen rows per innings however many records a match
    holds.
    """
    return _over_totals(legal).select(*OVER, "over_runs", "cumulative_runs")


def add_running_total(legal: DataFrame) -> DataFrame:
    """Add ``running_total_runs``: the innings' bat runs through the end of this ball's over.

    Every ball of an over shows the over's end total (a RANGE frame on
    ``over_id``), whatever the order of balls within it. The totals come from
    the per-over sums and are joined back on the over key. Adaptive execution
    splits an over with very many records (a re-sent hot match), and the join
    is left out where the total is not read.
    """
    back = _over_totals(legal).select(*OVER, F.col("cumulative_runs").alias("running_total_runs"))
    return legal.join(back, OVER, "left").select(*legal.columns, "running_total_runs")


def innings_totals(legal: DataFrame) -> DataFrame:
    """Total and mean bat runs per innings; extras are not included."""
    return legal.groupBy(*INNINGS).agg(
        F.sum("runs_scored").alias("total_runs"),
        F.avg("runs_scored").alias("average_runs"),
    )


def innings_extras_breakdown(balls: DataFrame) -> DataFrame:
    """Extras conceded per innings, by kind, over all deliveries.

    Each kind is summed with NULLs skipped and reads 0 when there is nothing to
    add; ``extra_runs`` keeps SQL's NULL for an all-NULL innings.
    """
    kinds = ["wides", "noballs", "legbyes", "byes", "penalty"]
    return balls.groupBy(*INNINGS).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in kinds],
        F.sum("extra_runs").alias("extra_runs"),
    )


def team_innings_scores(balls: DataFrame) -> DataFrame:
    """Scorecard line per innings and batting team, over all deliveries.

    ``runs`` adds bat runs and extras with NULLs as 0, ``wickets`` counts rows
    with a ``player_out`` and ``legal_balls`` counts legal deliveries.
    """
    return balls.groupBy("match_id", "innings_no", "team_batting").agg(
        (
            F.coalesce(F.sum("runs_scored"), F.lit(0)) + F.coalesce(F.sum("extra_runs"), F.lit(0))
        ).alias("runs"),
        F.count("player_out").alias("wickets"),
        F.sum(legal_flag()).cast("bigint").alias("legal_balls"),
    )


def bowler_season_wickets(balls: DataFrame) -> DataFrame:
    """Wickets credited to each bowler per season, with deliveries and legal balls bowled."""
    return balls.groupBy("bowler", "season").agg(
        F.count_if(F.col("bowler_wicket") == 1).alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(legal_flag()).cast("bigint").alias("legal_balls"),
    )


def high_impact_by_bowler(balls: DataFrame) -> DataFrame:
    """High-impact and total legal deliveries per bowler."""
    flagged = flag_high_impact(legal_deliveries(balls))
    return flagged.groupBy("bowler").agg(
        F.count_if("high_impact").alias("high_impact_balls"),
        F.count(F.lit(1)).alias("balls"),
    )


def dismissal_counts(balls: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Legal deliveries per exact ``out_type`` text (optionally per ``by`` columns too).

    Case and white space matter and placeholder text is its own type; only a
    real NULL is left out.
    """
    kept = legal_deliveries(balls).where(F.col("out_type").isNotNull())
    return kept.groupBy(*by, "out_type").agg(F.count(F.lit(1)).alias("frequency"))


# Match phases by over: powerplay 1-6, middle overs 7-15, death overs 16-20.
PHASES = (("powerplay", 1, 6), ("middle", 7, 15), ("death", 16, 20))


def match_phase(over: str = "over_id") -> F.Column:
    """The phase of an over: ``powerplay``, ``middle``, ``death``, or ``other`` outside 1-20."""
    expr = None
    for name, first, last in PHASES:
        test = F.col(over).between(first, last)
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr.otherwise("other")


def batter_strike_rates(balls: DataFrame) -> DataFrame:
    """Runs, legal balls faced, fours, sixes and strike rate per batter id and season.

    Strike rate is bat runs per 100 legal balls faced.
    """
    legal = legal_deliveries(balls)
    return (
        legal.groupBy("striker", "season")
        .agg(
            F.sum("runs_scored").alias("runs"),
            F.count(F.lit(1)).alias("balls"),
            F.count_if(F.col("runs_scored") == 4).alias("fours"),
            F.count_if(F.col("runs_scored") == 6).alias("sixes"),
        )
        .withColumn("strike_rate", F.col("runs") * 100.0 / F.col("balls"))
    )


def bowler_economy_by_phase(balls: DataFrame) -> DataFrame:
    """Runs conceded per six legal balls, per bowler and match phase, over all deliveries.

    Runs conceded are bat runs plus the extras charged to the bowler
    (``bowler_extras``), NULLs as 0; wides and no-balls add runs but not
    balls. ``economy`` is NULL for a phase without a legal ball.
    """
    conceded = F.coalesce(F.col("runs_scored"), F.lit(0)) + F.coalesce(F.col("bowler_extras"), F.lit(0))
    out = balls.groupBy("bowler", match_phase().alias("phase")).agg(
        F.sum(legal_flag()).cast("bigint").alias("legal_balls"),
        F.sum(conceded).cast("bigint").alias("runs_conceded"),
    )
    return out.withColumn(
        "economy", F.try_divide(F.col("runs_conceded") * 6.0, F.col("legal_balls").cast("double"))
    )


def fielder_dismissals(balls: DataFrame) -> DataFrame:
    """Catches, run-outs and stumpings credited to each fielder, over all deliveries."""
    return (
        balls.where(F.col("fielders").isNotNull())
        .groupBy(F.col("fielders").alias("fielder"))
        .agg(
            F.count_if(F.col("caught") == 1).alias("catches"),
            F.count_if(F.col("run_out") == 1).alias("run_outs"),
            F.count_if(F.col("stumped") == 1).alias("stumpings"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def team_powerplay_scores(
    balls: DataFrame, last_over: int = POWERPLAY_LAST_OVER
) -> DataFrame:
    """Runs (bat plus extras, NULLs as 0) and wickets per innings in overs 1 to ``last_over``."""
    return (
        balls.where(F.col("over_id") <= last_over)
        .groupBy("match_id", "innings_no", "team_batting")
        .agg(
            (
                F.coalesce(F.sum("runs_scored"), F.lit(0))
                + F.coalesce(F.sum("extra_runs"), F.lit(0))
            ).alias("runs"),
            F.count("player_out").alias("wickets"),
        )
    )


def bowler_extras_conceded(balls: DataFrame) -> DataFrame:
    """Wides and no-balls bowled, and extra runs charged, per bowler and season.

    Over all deliveries; ``wide_balls`` and ``no_balls`` count deliveries
    whose ``wides`` or ``noballs`` runs are positive, and the run columns
    sum those runs and ``bowler_extras`` with NULLs skipped (0 when none).
    """
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_runs")

    return balls.groupBy("bowler", "season").agg(
        F.count_if(F.col("wides") > 0).alias("wide_balls"),
        F.count_if(F.col("noballs") > 0).alias("no_balls"),
        total("wides"),
        total("noballs"),
        total("bowler_extras"),
    )
