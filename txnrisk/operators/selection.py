"""Exact values at given ranks, found by counting ever narrower bands of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 4096


def values_at_ranks(rows: DataFrame, key: str, value: str, bounds: dict[object, tuple[int, int]],
                    ranks: dict[object, set[int]]) -> dict[tuple[object, int], int]:
    """The integer ``value`` at each wanted rank (from 0) among the sorted values of each group.

    ``bounds`` has the least and greatest value of each group.  A pass counts
    the values of up to BANDS equal bands wherever a rank is still open, and
    the next one looks only inside the bands that hold such a rank.  Nothing is
    sorted, and at most BANDS counts for each rank reach the Spark driver.
    Values up to 16 million apart take two passes.
    """
    # By (group, first value, number of values): each open rank, and its rank among these values.
    open_ranks = {(group, low, high - low + 1): {rank: rank for rank in ranks[group]}
                  for group, (low, high) in bounds.items()}
    found = {}
    while open_ranks:
        for group, low, size in [band for band in open_ranks if band[2] == 1]:
            found |= {(group, rank): low for rank in open_ranks.pop((group, low, size))}
        if not open_ranks:
            break
        bands = list(open_ranks)
        widths = [-(-size // BANDS) for _, _, size in bands]
        band = F.array(*[F.when(F.col(key).eqNullSafe(F.lit(group)) & F.col(value).between(low, low + size - 1), F.struct(
            F.lit(i).alias("i"), F.floor((F.col(value) - low) / width).cast("long").alias("part")))
            for i, ((group, low, size), width) in enumerate(zip(bands, widths))])
        counts = rows.select(F.explode(F.array_compact(band)).alias("at")).groupBy("at").count().collect()
        narrower: dict = {}
        for i, (group, low, size) in enumerate(bands):
            before = 0
            for part, count in sorted((r["at"]["part"], r["count"]) for r in counts if r["at"]["i"] == i):
                inside = {rank: left - before for rank, left in open_ranks[group, low, size].items()
                          if before <= left < before + count}
                if inside:
                    start = low + part * widths[i]
                    narrower.setdefault((group, start, min(widths[i], low + size - start)), {}).update(inside)
                before += count
        open_ranks = narrower
    return found
