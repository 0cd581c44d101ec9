"""Exact order statistics without gathering all values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and a global ``row_number`` moves all rows to one partition. Neither
survives large inputs. Here:

1. The value count ``n`` is computed first (one small result).
2. An approximate quantile sketch (mergeable, built map-side)
   gives a value grid; for each wanted position the grid fixes a narrow
   value bracket that is guaranteed, by the sketch's rank-error bound, to
   contain the position. One pass counts the values below each bracket, and
   only the values inside brackets, grouped by distinct value, are ranked.

The small intermediate results (the count, the grid of ``grid + 1`` values
and one count per wanted position) are collected to the driver; they are
bounded by the parameters, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as TY

GRID = 1000           # bracket grid: a value at every 1/GRID of the ranks
ACCURACY = 10000      # sketch accuracy; rank error <= n / ACCURACY, well under n / GRID

RESULT_SCHEMA = "tid int, n bigint, x {t}, x_next {t}"


def _brackets(v: DataFrame, n: int, ps: list, grid: int, accuracy: int):
    """Per position: (lo, hi, count below lo) with lo <= x[p] and x[p + 1] <= hi."""
    g = v.agg(F.percentile_approx("v", [j / grid for j in range(grid + 1)], accuracy)).first()[0]
    out = []
    for p in ps:
        j_lo = max(int((p * grid) // n) - 2, 0)
        j_hi = min(-(-((p + 2) * grid) // n) + 2, grid)
        out.append((g[j_lo], g[j_hi]))
    below = v.agg(*[F.count_if(F.col("v") < F.lit(lo)) for lo, _ in out]).first()
    return [(lo, hi, int(below[i])) for i, (lo, hi) in enumerate(out)]


def values_at_positions(
    values: DataFrame,
    col: str,
    positions: Sequence[Callable[[int], int]],
    grid: int = GRID,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Exact values at 0-based ascending positions of a column.

    ``positions`` are functions of the value count ``n`` returning a 0-based
    position. The result has one row per position: ``tid`` (its index),
    ``n``, ``x`` = the value at the position and ``x_next`` = the value at the
    next position (the same value at the last). Nulls are ignored; with no
    values the result is empty.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    dtype = v.schema["v"].dataType
    n = v.count()
    schema = RESULT_SCHEMA.format(t=dtype.simpleString())
    if n == 0:
        return spark.createDataFrame([], schema)
    ps = [min(max(int(p(n)), 0), n - 1) for p in positions]
    brackets = _brackets(v, n, ps, grid, accuracy)
    targets = spark.createDataFrame(
        [(i, p, min(p + 1, n - 1), None if lo is None else str(lo), None if hi is None else str(hi), below)
         for i, (p, (lo, hi, below)) in enumerate(zip(ps, brackets))],
        TY.StructType([
            TY.StructField("tid", TY.IntegerType()),
            TY.StructField("p", TY.LongType()),
            TY.StructField("p_next", TY.LongType()),
            TY.StructField("lo", TY.StringType()),
            TY.StructField("hi", TY.StringType()),
            TY.StructField("below", TY.LongType()),
        ]),
    )
    lo = F.col("lo").cast(dtype)
    hi = F.col("hi").cast(dtype)
    inside = (
        v.join(F.broadcast(targets), (lo.isNull() | (F.col("v") >= lo)) & (hi.isNull() | (F.col("v") <= hi)))
        .groupBy("tid", "p", "p_next", "below", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy("tid").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = inside.withColumn("start", F.col("below") + F.coalesce(F.sum("cnt").over(w), F.lit(0)))

    def covers(p):
        return (F.col("start") <= F.col(p)) & (F.col(p) < F.col("start") + F.col("cnt"))

    return ranked.groupBy("tid").agg(
        F.lit(n).alias("n"),
        F.max(F.when(covers("p"), F.col("v"))).alias("x"),
        F.max(F.when(covers("p_next"), F.col("v"))).alias("x_next"),
    )


def linear_percentiles(values: DataFrame, col: str, qs: Sequence[float], **kw) -> DataFrame:
    """Exact linear-interpolation percentiles: one row with ``n``, ``q0``, ``q1`` ...

    For q with h = (n - 1) q, the value is x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]).
    Empty input gives no row.
    """
    positions = [(lambda q: (lambda n: math.floor((n - 1) * q)))(q) for q in qs]
    at = values_at_positions(values, col, positions, **kw)
    out = []
    for i, q in enumerate(qs):
        x = F.col("x").cast("double")
        frac = F.expr(f"(n - 1) * {q!r}D") - F.floor(F.expr(f"(n - 1) * {q!r}D"))
        val = x + frac * (F.col("x_next").cast("double") - x)
        out.append(F.max(F.when(F.col("tid") == i, val)).alias(f"q{i}"))
    return at.groupBy("n").agg(*out)
