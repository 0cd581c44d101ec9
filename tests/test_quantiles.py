"""Exact order statistics against brute-force numpy results, through both code paths."""

import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
import pytest

from kiranalytics.operators.quantiles import linear_percentiles, values_at_positions


def sample(n, seed):
    rnd = random.Random(seed)
    vals = []
    for _ in range(n):
        r = rnd.random()
        if r < 0.3:
            vals.append(Decimal("100.00"))          # a heavy tie
        elif r < 0.4:
            vals.append(Decimal(rnd.randint(1, 5)))  # small repeated values
        else:
            vals.append(Decimal(rnd.randint(1, 10_000_000)) / 100)
    return vals


@pytest.mark.parametrize("n", [1, 2, 7, 5000])
def test_percentiles_match_numpy(spark, n):
    vals = sample(n, n)
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(28,2)")
    qs = [0.2, 0.4, 0.5, 0.6, 0.75, 0.8, 0.9, 0.95]
    row = linear_percentiles(df, "x", qs, grid=50, accuracy=500).first()
    want = np.quantile(np.array([float(v) for v in vals]), qs, method="linear")
    for i, w in enumerate(want):
        assert row[f"q{i}"] == pytest.approx(w, rel=1e-12, abs=1e-9)


def test_value_at_every_position(spark):
    vals = sample(300, 3)
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(28,2)")
    ordered = sorted(vals)
    positions = [(lambda p: (lambda n: p))(p) for p in range(0, 300, 7)]
    rows = values_at_positions(df, "x", positions, grid=20, accuracy=200).collect()
    got = {r.tid: (r.x, r.x_next) for r in rows}
    for i, p in enumerate(range(0, 300, 7)):
        assert got[i] == (ordered[p], ordered[min(p + 1, 299)])


def test_empty_input_gives_no_row(spark):
    df = spark.createDataFrame([], "x decimal(28,2)")
    assert linear_percentiles(df, "x", [0.5]).count() == 0


def test_approximate_spend_quantiles_stay_within_rank_tolerance(spark, data_root):
    import os

    from kiranalytics.plans import jobs
    from kiranalytics.sources.tables import Tables

    base = os.path.join(data_root, "sf0.01")
    spend = sorted(float(r.x) for r in Tables(spark, base).order_history.groupBy("mobile_number")
                   .agg(F.sum("total_amount").alias("x")).collect())
    n = len(spend)
    tol = max(1, 0.001 * n)
    for r in jobs.approx_spending_quantiles(spark, base).collect():
        assert r.customers == n
        ranks = [i + 1 for i, x in enumerate(spend) if x == float(r.value)]
        assert ranks and any(abs(k - r.q * n) <= tol for k in ranks)
