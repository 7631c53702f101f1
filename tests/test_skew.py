"""Hot keys: salting spreads them over join tasks without changing any result."""

from __future__ import annotations

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from crease.operators import deliveries as d
from crease.operators import quality
from crease.operators.skew import salted_left_join, split_counts
from crease.sources.tables import CricketSource

from .oracle import rows_of


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 0), (3, 0), (None, 5)], "k int, v int"
    )
    small = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, name string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    splits = split_counts(counts, ["k"], "n", tasks=8)
    assert [(r.k, r.splits) for r in splits.collect()] == [(1, 8)]
    salted = salted_left_join(big, small, ["k"], splits)
    plain = big.join(small, "k", "left").select("k", "v", "name")
    assert salted.columns == ["k", "v", "name"]
    assert rows_of(salted.collect()) == rows_of(plain.collect())


def test_splits_grow_with_a_keys_rows(spark):
    def splits(hot_rows):
        counts = spark.createDataFrame([("hot", hot_rows)] + [(str(i), 10) for i in range(100)], "k string, n long")
        return {r.k: r.splits for r in split_counts(counts, ["k"], "n", tasks=100).collect()}

    assert splits(10) == {}
    assert splits(100) == {"hot": 10}
    assert splits(1000) == {"hot": 50}


def test_adaptive_execution_splits_a_hot_over(spark, data_root):
    # Deliveries of one made-up over in many files, joined with low skew thresholds.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    balls = CricketSource(spark, f"{data_root}/sf0.01").deliveries()
    hot = F.when(F.col("match_id") % 2 == 0, F.lit(1))
    balls = balls.withColumns({"match_id": F.coalesce(hot, "match_id"), "innings_no": F.coalesce(hot, "innings_no"), "over_id": F.coalesce(hot, "over_id")})
    path = tempfile.mkdtemp(prefix="crease-hot-over-") + "/t"
    balls.repartition(16).write.parquet(path)
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        total = d.add_running_total(d.legal_deliveries(spark.read.parquet(path)))
        total.collect()
        assert "skew=true" in plan_of(total)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_matches_keep_the_validation_result(spark, data_root):
    odd = CricketSource(spark, f"{data_root}/odd")
    whole = quality.check_deliveries(odd.deliveries(), odd.matches(), tasks=1)
    split = quality.check_deliveries(odd.deliveries(), odd.matches(), tasks=50)
    assert rows_of(split.collect()) == rows_of(whole.collect())
