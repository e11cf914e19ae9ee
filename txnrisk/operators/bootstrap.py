"""Poisson bootstrap of the cost-optimal threshold decision.

In a replicate every row counts as often as a Poisson(1) draw says.  A cost
depends on a legitimate row only through its grid level, and on a fraud through
its level and amount.  Rows that agree in these are counted first, and the sum
of their n draws is one Poisson(n) draw.  What is expanded over the replicates
is thus bounded by the number of different amounts, however many rows there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators.costs import GRID, exact_total, grid_level


def poisson_draws(n: Column, key: Column, replicates: int, seed: int) -> Column:
    """Array of independent Poisson(n) draws, one per replicate.

    They follow from ``key`` (a long) and ``seed`` alone, so that partitioning
    doesn't change them.
    """
    @F.pandas_udf("array<long>")
    def draw(means: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, k % (1 << 64)]).poisson(m, replicates)
                          for m, k in zip(means.tolist(), keys.tolist())])

    return draw(n, key)


def bootstrap_cost_interval(scored: DataFrame, replicates: int = 200, seed: int = 20240,
                            fp_cost: float = schema.DEFAULT_FP_COST,
                            baseline: float = schema.DEFAULT_THRESHOLD, level: float = 0.95) -> DataFrame:
    """Interval of the optimal rounded cost and of the saving over the baseline threshold.

    In each replicate the threshold is re-chosen on that replicate (least
    rounded cost, lowest threshold on ties), as the decision itself would be.
    The baseline must be a grid threshold, as rows are counted per grid step.
    """
    base_i = next((i for i, t in enumerate(GRID, 1) if math.isclose(t, baseline)), None)
    if base_i is None:
        raise ValueError(f"baseline {baseline} is not a threshold of the grid")
    groups = scored.groupBy("is_fraud", grid_level(F.col("score")).alias("level"),
                            F.when(F.col("is_fraud") == 1, F.col("amt").cast("decimal(18,2)")).alias("amt")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    draws = poisson_draws(F.col("rows"), F.xxhash64("is_fraud", "level", "amt"), replicates, seed)
    buckets = groups.select("is_fraud", "level", "amt", F.posexplode(draws).alias("b", "w")) \
        .groupBy("b", "level", "is_fraud") \
        .agg(F.sum("w").alias("n"), F.sum(F.col("amt") * F.col("w")).alias("amt_sum"))
    idx = buckets.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(GRID)))).alias("i"))
    flagged = F.col("level") >= F.col("i")
    sweep = idx.groupBy("b", "i").agg(
        F.coalesce(F.sum(F.when((F.col("is_fraud") == 1) & ~flagged, F.col("amt_sum"))), F.lit(0))
        .cast("decimal(28,2)").alias("missed_amt"),
        F.coalesce(F.sum(F.when((F.col("is_fraud") == 0) & flagged, F.col("n"))), F.lit(0))
        .cast("bigint").alias("false_positives"))
    costs = sweep.select("b", "i", F.element_at(F.array(*map(F.lit, GRID)), F.col("i")).alias("threshold"),
                         exact_total(fp_cost).alias("exact"))
    rounded = costs.withColumn("rounded", F.bround("exact", 0))
    per = rounded.groupBy("b").agg(
        F.min(F.struct("rounded", "threshold")).alias("best"),
        F.max(F.when(F.col("i") == base_i, F.col("exact"))).alias("base"))
    rep = per.select(
        "b", F.col("best.threshold").alias("t"), F.col("best.rounded").cast("double").alias("cost"),
        F.when(F.col("base") != 0, F.lit(100.0) * (F.col("base") - F.col("best.rounded")) / F.col("base"))
        .cast("double").alias("saving_pct"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return rep.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.percentile("cost", lo).alias("cost_low"), F.percentile("cost", 0.5).alias("cost_median"),
        F.percentile("cost", hi).alias("cost_high"),
        F.percentile("saving_pct", lo).alias("saving_pct_low"),
        F.percentile("saving_pct", 0.5).alias("saving_pct_median"),
        F.percentile("saving_pct", hi).alias("saving_pct_high"),
        F.mode("t").alias("modal_threshold"),
    )
