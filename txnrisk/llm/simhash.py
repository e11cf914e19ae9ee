"""Near-duplicate groups by SimHash fingerprints.

A fingerprint is cut into segments of two bits, and each segment is replaced
by its number of set bits.  The Manhattan distance of two such count vectors
is never above the Hamming distance of the fingerprints, so fingerprints that
differ in at most ``max_bits`` bits are as close as that in the grid of count
vectors.  With the segments in ``max_bits + 3`` groups, two such vectors agree
in at least three whole groups; they share a cell in one of the smaller grids
that keep three groups.  A join per cell filters by Manhattan distance and
then by the exact one.

Counts are written in unary (0: 00, 1: 01, 2: 11), which makes the Manhattan
distance the number of differing bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.fingerprints import fingerprints
from txnrisk.llm.texts import map_rows
from txnrisk.session import new_work_dir

_EVEN_BITS = 0x5555555555555555


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, in unary, as one long."""
    low = fingerprint.bitwiseAND(F.lit(_EVEN_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(_EVEN_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def subgrid_masks(max_bits: int) -> list[int]:
    """Bit masks of all grids that keep three of ``max_bits + 3`` groups of segments."""
    groups = max_bits + 3
    edges = [2 * (32 * i // groups) for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, 3)]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ``id`` whose distinct fingerprints (``print``) differ in 1 to ``max_bits`` bits."""
    masks = F.array(*map(F.lit, subgrid_masks(max_bits)))
    cells = prints.withColumn("counts", segment_counts(F.col("print"))) \
        .select("*", F.posexplode(masks).alias("grid", "mask")) \
        .select("id", "print", "counts", "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    left, right = cells.alias("l"), cells.alias("r")
    differ = lambda c: F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}")))
    return left.join(right, (F.col("l.grid") == F.col("r.grid")) & (F.col("l.cell") == F.col("r.cell"))
                     & (F.col("l.print") < F.col("r.print")) & (differ("counts") <= max_bits)
                     & (differ("print") <= max_bits)) \
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def near_duplicates(texts: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, fingerprint (16 hex digits) and component (smallest id reachable by links) of every row.

    Texts link where their fingerprints differ in at most ``max_bits`` bits.  A
    text that is null or has no words has fingerprint zero and links like any
    other.  Equal texts share a fingerprint, so copies never multiply pairs.
    Rows with a null id get the component of their fingerprint, null if no row
    that shares it has an id.
    """
    spark = texts.sparkSession

    def make():
        return lambda ids, values: (ids, fingerprints([v or "" for v in values], shingle_words).view("<i8"))

    stored = new_work_dir(spark, "fingerprints")
    map_rows(texts.select(F.col(id_column).cast("long"), F.col(text_column)), make,
             "id long, print long").write.parquet(stored)
    rows = spark.read.parquet(stored)
    prints = rows.groupBy("print").agg(F.min("id").alias("id"))
    components = connected_components(close_pairs(prints.filter("id is not null"), max_bits))
    labels = prints.join(components, F.col("id") == F.col("node"), "left") \
        .select("print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(labels, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one(texts: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``texts`` with one row of each near-duplicate group: that of its smallest ``doc_id``.

    Rows that repeat an id count as one document, of which the least row stays.
    Rows without an id cannot be named as anyone's copy and stay.
    """
    found = near_duplicates(texts, shingle_words, max_bits)
    first = found.filter("doc_id = component_id").select("doc_id").distinct()
    kept = texts.join(first, "doc_id", "left_semi").select(*texts.columns)
    repeated = texts.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not repeated.isEmpty():
        # Only rows that share an id are compared, so that other texts stay out of the aggregate.
        least = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*texts.columns)).alias("row"))
        kept = kept.join(repeated, "doc_id", "left_anti").select(*texts.columns).union(least.select("row.*"))
    return kept.union(texts.filter("doc_id is null"))
