"""Running totals over a sorted key without a single-partition sort.

A plain ``Window.orderBy(x)`` sends every row to one task.  Instead:

1. each row gets an order-preserving bucket; the edges of the buckets come from
   a quantile sketch of the key, so that all hold about as many rows, however
   the keys crowd together;
2. bucket totals are summed, and an exclusive running sum over the buckets
   (at most ``groups x BUCKETS`` rows, a bounded broadcast) gives each
   bucket's offset;
3. inside each (group, bucket) a partitioned window runs the local sum, and
   the offset is added.

The result is exact; buckets only affect balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Far more buckets than tasks, so that chance evens out what each task gets.
BUCKETS = 4096


def with_bucket(df: DataFrame, order_col: str, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``_bucket``: how many of the edges between equal shares of the rows lie below the key.

    ``buckets`` is a power of two.  The search halves the edges left at each
    step, so that a row costs the logarithm of their number.
    """
    shares = F.lit([i / buckets for i in range(1, buckets)])
    edges = df.agg(F.percentile_approx(order_col, shares, 8 * buckets).alias("_edges"))
    halves = F.lit([buckets >> i for i in range(1, buckets.bit_length())])
    bucket = F.aggregate(halves, F.lit(0), lambda at, half: at + F.when(
        F.get("_edges", at + half - 1) < F.col(order_col), half).otherwise(0))
    return attach_one_row(df, edges).withColumn("_bucket", bucket).drop("_edges")


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str],
                   descending: bool = False, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``measures`` along ``order_col`` within ``keys``.

    ``df`` must hold one row per (keys, order_col).  Adds ``cum_<m>`` columns:
    the sum of ``m`` over rows at or before this one in the stated direction.
    """
    keys = list(keys)
    b = with_bucket(df, order_col)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = (Window.partitionBy(*keys).orderBy(border)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_off_{m}") for m in measures],
    )
    vorder = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(vorder)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = b.join(F.broadcast(offsets), [*keys, "_bucket"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{m}") + F.sum(m).over(inside)).alias(f"{prefix}{m}") for m in measures],
    )


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The other side of the join is a single row, which is broadcast; Spark may
    run it as a nested loop over that one row.
    """
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one").drop("_one")
