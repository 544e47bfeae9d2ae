"""Bucketed ordered scans equal plain per-key windows, whatever the bucket size."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import (
    with_last_marked_before,
    with_previous_rows,
    with_running_max_before,
)


def _rows(n=3000, seed=7):
    random.seed(seed)
    rows = []
    for i in range(n):
        # One key holds most rows, as a chatty device would.
        # A NULL key forms its own group.
        key = "hot" if random.random() < 0.6 else random.choice([None, f"k{random.randint(0, 20)}"])
        rows.append((key, random.randint(0, 500), random.choice([None, random.random()]), i))
    return rows


def test_previous_rows_match_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, v double, i int")
    order = ["t", "i"]
    for width, k in ((1, 3), (7, 3), (1000, 3), (7, 1), (1, 1)):
        got = with_previous_rows(df, ["k"], order, F.floor(F.col("t") / width), ["v", "i"], k=k)
        got = {r["i"]: [p["i"] for p in r["prev_rows"]] for r in got.collect()}
        w = Window.partitionBy("k").orderBy(*order)
        want = df.select("i", F.collect_list("i").over(w.rowsBetween(-k, -1)).alias("p")).collect()
        assert got == {r["i"]: list(r["p"]) for r in want}, (width, k)


def test_running_max_matches_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, v double, i int")
    order = ["t", "i"]
    got = with_running_max_before(df, ["k"], order, F.floor(F.col("t") / 13), "v", "m")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("i", F.max("v").over(w).alias("m"))
    assert sorted(got.select("i", "m").collect()) == sorted(want.collect())


def test_last_marked_matches_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, v double, i int")
    order = ["t", "i"]
    mark = F.when(F.col("v") > 0.9, F.col("t"))
    got = with_last_marked_before(df, ["k"], order, F.floor(F.col("t") / 11), mark, "m")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("i", F.max(mark).over(w).alias("m"))
    assert sorted(got.select("i", "m").collect()) == sorted(want.collect())


def test_exact_median_with_a_narrow_bracket(spark):
    import statistics

    from tidewater.operators.quantiles import median_with_extremes

    random.seed(11)
    rows = [("hot" if random.random() < 0.7 else f"k{random.randint(0, 5)}", random.choice([random.random(), 0.5]))
            for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v double")
    # A tiny accuracy makes the bracket narrower than these small groups.
    got = {r["k"]: r for r in median_with_extremes(df, ["k"], "v", accuracy=50).collect()}
    for key in {k for k, _ in rows}:
        values = [v for k, v in rows if k == key]
        assert got[key]["median"] == statistics.median(values)
        assert got[key]["n"] == len(values)
        assert got[key]["min"] == min(values) and got[key]["max"] == max(values)
