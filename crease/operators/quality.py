"""Record checks: accept what the reports can use, quarantine the rest with a reason.

Each row gets the first rule it fails, or NULL when it passes every rule,
in a single projection, so each input row lands in exactly one of the two
outcomes. ``write_checked`` stores both in one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import exactly_equal
from crease.operators.skew import salted_left_join, split_counts
from crease.sources.sinks import write_table


# Match ids that are broadcast to the deliveries: about 64 MB.
MAX_BROADCAST_MATCHES = 2_000_000


def check_deliveries(balls: DataFrame, matches: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add ``reason`` to each delivery: the first failing rule, or NULL.

    Rules, in order: ``unknown_match`` when no match sheet has the
    ``match_id``; ``missing_value`` when runs, extras, wides or no-balls is
    NULL; ``out_of_range`` when the innings is not 1 or 2 or the over is not
    1 to 20. The known match ids are reduced to distinct keys before the
    left join, so repeated sheets cannot multiply deliveries. Up to
    ``MAX_BROADCAST_MATCHES`` of them are broadcast, and deliveries stay where they
    are read. With more, or with ``tasks`` given, deliveries are shuffled by match, and a match
    with more than an even share of them is split over as many of
    the ``tasks`` join tasks (default: the session's shuffle partitions) as
    its share amounts to.
    """
    known = matches.select("match_id").distinct().withColumn("_known", F.lit(True))
    if tasks is None and known.count() <= MAX_BROADCAST_MATCHES:
        joined = balls.join(F.broadcast(known), "match_id", "left")
    else:
        tasks = tasks or int(balls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        per_match = balls.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
        splits = split_counts(per_match, ["match_id"], "rows", tasks)
        joined = salted_left_join(balls, known, ["match_id"], splits)
    reason = (
        F.when(F.col("_known").isNull(), "unknown_match")
        .when(
            F.col("runs_scored").isNull()
            | F.col("extra_runs").isNull()
            | F.col("wides").isNull()
            | F.col("noballs").isNull(),
            "missing_value",
        )
        .when(
            ~F.coalesce(F.col("innings_no").isin(1, 2), F.lit(False))
            | ~F.coalesce(F.col("over_id").between(1, 20), F.lit(False)),
            "out_of_range",
        )
    )
    return joined.select(*balls.columns, reason.alias("reason"))


def check_matches(matches: DataFrame) -> DataFrame:
    """Add ``reason`` to each match sheet: the first failing rule, or NULL.

    ``bad_toss_winner`` when the toss winner is NULL or not exactly one of the
    two teams; else ``bad_match_winner`` when a recorded winner is not exactly
    one of them. Case and white space matter.
    """
    def one_of_teams(c: str) -> F.Column:
        return exactly_equal(c, "team1") | exactly_equal(c, "team2")

    reason = F.when(
        F.col("toss_winner").isNull() | ~one_of_teams("toss_winner"), "bad_toss_winner"
    ).when(F.col("match_winner").isNotNull() & ~one_of_teams("match_winner"), "bad_match_winner")
    return matches.withColumn("reason", reason)


def accepted(checked: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the ``reason`` column."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame) -> DataFrame:
    """Rows that failed a rule, with their ``reason``."""
    return checked.where(F.col("reason").isNotNull())


def write_checked(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows once, partitioned into ``status=clean`` and ``status=quarantine``.

    One scan of the input feeds both tables. Returns the clean table
    (without ``reason``) and the quarantine table (with it); each reads only
    its own partition.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    table = write_table(checked.withColumn("status", status), path, partition_by=["status"])
    clean = table.where(F.col("status") == "clean").drop("status", "reason")
    quarantine = table.where(F.col("status") == "quarantine").drop("status")
    return clean, quarantine
