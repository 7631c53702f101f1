"""Joining a large table to a small keyed one when a few keys are very hot.

One match can hold a large share of all deliveries, so a shuffle join on a
key can hand one task a third of the data. ``split_counts`` gives each key as
many tasks as its share of the rows deserves, and ``salted_left_join`` deals
the key's rows over them: each row gets a salt from a hash of its values, and
the small side's row for that key is repeated once per salt. A key with no
more than an even task's share keeps salt 0 and joins as usual.

The list of split keys is broadcast. Each holds more than one of ``tasks``
even shares of the rows, so there are always fewer than ``tasks`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_counts(counts: DataFrame, keys: Sequence[str], rows: str, tasks: int) -> DataFrame:
    """Keys of ``counts`` with more than an even share of the rows, and their ``splits``.

    ``rows`` names the column with each key's row count; ``splits`` is that
    count divided by the share of one of ``tasks`` tasks, rounded up.
    """
    total = counts.agg(F.sum(rows)).scalar()
    splits = F.ceil(F.col(rows) * F.lit(tasks) / total).cast("int")
    return counts.select(*keys, splits.alias("splits")).where("splits > 1")


def salted_left_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], splits: DataFrame
) -> DataFrame:
    """``big LEFT JOIN small USING (keys)``, with each key in ``splits`` spread over that many tasks.

    The salt depends only on the row's values, so a retried task deals its
    rows as before, in whatever order they arrive. ``small`` must hold at most
    a few rows per key. Output columns: those of ``big`` in order, then the
    non-key columns of ``small``.
    """
    keys = list(keys)
    flagged = F.broadcast(splits.select(*keys, F.col("splits").alias("_splits")))
    parts = F.coalesce("_splits", F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), parts).cast("int")
    salted_big = big.join(flagged, keys, "left").withColumn("_salt", salt).drop("_splits")
    salted_small = (
        small.join(flagged, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1)))
        .drop("_splits")
    )
    extra = [c for c in small.columns if c not in keys]
    return salted_big.join(salted_small, [*keys, "_salt"], "left").select(*big.columns, *extra)
