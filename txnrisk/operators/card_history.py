"""Per-card history features: trailing-window counts, amount z-scores, first-seen merchants, bursts.

One fleet card can hold a large share of all rows, so no operator here
gathers the rows of a card.  What a row needs to know about its card depends
only on the card and the moment of payment:

* rows are first summed up per (card, moment), before anything is shuffled;
* each card's timeline is cut into chunks of fixed length, so that a window
  sees at most one row per second of a chunk (two for trailing windows, which
  also read the previous chunk), however many rows the card has;
* totals over a card's whole history add the totals of earlier chunks;
* the result is joined back to the rows by card and moment.

A row without a card or a time has no history: its counts are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.money import MONEY

SECOND_US = 1_000_000
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY
DEFAULT_CHUNK_SECONDS = WEEK


def epoch_seconds(ts: str = "trans_date_trans_time"):
    """Wall-clock seconds since the zone-less epoch (never shifted by a session zone)."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {ts})")


def epoch_micros(ts: str = "trans_date_trans_time"):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {ts})")


def _join_moments(rows: DataFrame, moments: DataFrame, key: str, ts: str, names: Sequence[str]) -> DataFrame:
    """Adds the columns ``names`` of the row's (key, time), 0 where there are none."""
    found = moments.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), *[F.col(n).alias(f"_m_{n}") for n in names])
    joined = rows.join(found, (F.col(key) == F.col("_key")) & (F.col(ts) == F.col("_ts")), "left")
    return joined.select(*rows.columns, *[F.coalesce(F.col(f"_m_{n}"), F.lit(0)).alias(n) for n in names])


def _chunk(seconds: int) -> Column:
    return F.floor(F.col("_us") / F.lit(seconds * SECOND_US)).cast("bigint")


def trailing_counts(txn: DataFrame, windows: dict[str, int], key: str = "cc_num",
                    ts: str = "trans_date_trans_time", chunk_seconds: int | None = None,
                    sums: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """For each row, count (and optionally sum) other rows of the same key in [t - w, t).

    ``windows`` maps output name -> window length in seconds.  Rows at exactly
    t, including the row itself, are not counted.  ``sums`` maps output name ->
    (column, window seconds) for exact-cents sums over such a window.
    """
    sums = sums or {}
    longest = max([*windows.values(), *[w for _, w in sums.values()]])
    chunk = chunk_seconds or max(longest, DEFAULT_CHUNK_SECONDS)
    if chunk < longest:
        raise ValueError("chunk must be at least as long as the longest window")
    moments = txn.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum((F.col(c).cast(MONEY) * 100).cast("bigint")).alias(f"_cents_{name}") for name, (c, _) in sums.items()])
    moments = moments.withColumn("_us", epoch_micros(ts)).withColumn("_chunk", _chunk(chunk))
    # Windows of the next chunk reach back no further than the longest one.
    context = moments.withColumn("_chunk", F.col("_chunk") + 1).withColumn("_own", F.lit(False)) \
        .filter(F.col("_us") >= (F.col("_chunk") * chunk - longest) * SECOND_US)
    both = moments.withColumn("_own", F.lit(True)).unionByName(context)
    order = Window.partitionBy(key, "_chunk").orderBy("_us")

    def inside(measure: str, w: int) -> Column:
        """What lies before the moment, less what lies before its window: running sums, however many rows a window holds."""
        upto = [F.sum(measure).over(order.rangeBetween(Window.unboundedPreceding, end)) for end in (-1, -w * SECOND_US - 1)]
        return upto[0] - F.coalesce(upto[1], F.lit(0))

    totals = {name: inside("_n", w) for name, w in windows.items()}
    totals |= {name: (inside(f"_cents_{name}", w).cast("decimal(19,0)") / 100).cast(MONEY) for name, (_, w) in sums.items()}
    known = both.withColumns(totals).filter("_own")
    out = _join_moments(txn, known, key, ts, list(totals))
    return out.withColumns({name: F.col(name).cast(MONEY) for name in sums}) if sums else out


def sums_before(moments: DataFrame, key: str, measures: Sequence[str],
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Adds ``before_<m>``: the sum of each measure over strictly earlier moments of the key.

    ``moments`` has one row per key and ``_us``, the moment in microseconds.
    """
    parts = moments.withColumn("_chunk", _chunk(chunk_seconds))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(key, "_chunk").agg(*[F.sum(m).alias(m) for m in measures]).select(
        key, "_chunk", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_off_{m}") for m in measures])
    inside = Window.partitionBy(key, "_chunk").orderBy("_us").rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumns({f"_in_{m}": F.coalesce(F.sum(m).over(inside), F.lit(0)) for m in measures})
    return local.join(offsets, [key, "_chunk"]).select(
        *moments.columns, *[(F.col(f"_off_{m}") + F.col(f"_in_{m}")).alias(f"before_{m}") for m in measures])


def prior_amount_stats(txn: DataFrame, key: str = "cc_num", ts: str = "trans_date_trans_time",
                       amt: str = "amt", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Count, mean and population std of amounts of strictly earlier rows of the same key.

    Sums are exact integers of cents and cents squared, so the variance has no
    cancellation error.  Adds n_prior, prior_mean, prior_std and z.
    """
    cents = F.round(F.col(amt) * 100).cast("decimal(18,0)")
    moments = txn.groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents).cast("decimal(38,0)").alias("_c"),
        F.sum(cents * cents).cast("decimal(38,0)").alias("_c2")).withColumn("_us", epoch_micros(ts))
    names = ["before__n", "before__c", "before__c2"]
    joined = _join_moments(txn, sums_before(moments, key, ["_n", "_c", "_c2"], chunk_seconds), key, ts, names)
    n, s, s2 = F.col(names[0]).cast("bigint"), *[F.col(c).cast("decimal(38,0)") for c in names[1:]]
    var_num = (s2 * n - s * s)          # n^2 * variance, in cents^2, exact
    mean = s.cast("double") / n / 100.0
    std = F.sqrt(F.greatest(var_num.cast("double"), F.lit(0.0))) / n / 100.0
    out = joined.withColumns({
        "n_prior": n,
        "prior_mean": F.when(n > 0, mean),
        "prior_std": F.when(n >= 2, std),
    })
    out = out.withColumn("z", F.when(F.col("prior_std") > 0,
                                     (F.col(amt) - F.col("prior_mean")) / F.col("prior_std")))
    return out.drop(*names)


def first_seen_flags(txn: DataFrame, keys: Sequence[str] = ("cc_num", "merchant"),
                     ts: str = "trans_date_trans_time", name: str = "is_new_merchant") -> DataFrame:
    """1 when no row with the same keys has a strictly earlier time, else 0.

    The first time per key pair is a partially aggregated group-by; joining
    it back is a sort-merge join on the pair that adaptive execution splits
    if one pair is hot.
    """
    firsts = txn.groupBy(*keys).agg(F.min(ts).alias("_first"))
    joined = txn.join(firsts, list(keys))
    return joined.withColumn(name, (F.col(ts) == F.col("_first")).cast("int")).drop("_first")


def burst_moments(frauds: DataFrame, gap_hours: int = 72, key: str = "cc_num", ts: str = "trans_date_trans_time",
                  totals: Sequence[Column] = (), chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per key and time of a fraud, with ``burst_start``; a gap strictly over ``gap_hours`` starts a burst.

    ``totals`` are aggregates to keep per moment.  Starts are found inside each
    chunk; a chunk whose first fraud follows closely on the last one before it
    goes on with the burst that was open there.
    """
    gap = gap_hours * HOUR * SECOND_US
    moments = frauds.groupBy(key, ts).agg(F.count(F.lit(1)).alias("n_txn"), *totals) \
        .withColumn("_us", epoch_micros(ts)).withColumn("_chunk", _chunk(chunk_seconds))
    inside = Window.partitionBy(key, "_chunk").orderBy("_us")
    marked = moments.withColumn("_start", F.when(F.col("_us") - F.lag("_us").over(inside) > gap, F.col(ts)))
    along = Window.partitionBy(key).orderBy("_chunk")
    chunks = marked.groupBy(key, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.min(ts).alias("_first_ts"),
        F.max("_start").alias("_inner")).withColumn(
        "_goes_on", F.coalesce(F.col("_first") - F.lag("_last").over(along) <= gap, F.lit(False)))
    last_start = F.coalesce("_inner", F.when(~F.col("_goes_on"), F.col("_first_ts")))
    opened = F.last(last_start, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
    leading = chunks.select(key, "_chunk", F.when(F.col("_goes_on"), opened).otherwise(F.col("_first_ts")).alias("_lead"))
    found = marked.withColumn("_start", F.max("_start").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    return found.join(leading, [key, "_chunk"]).withColumn("burst_start", F.coalesce("_start", "_lead")) \
        .drop("_us", "_chunk", "_start", "_lead")


def burst_sessions(frauds: DataFrame, gap_hours: int = 72, key: str = "cc_num",
                   ts: str = "trans_date_trans_time") -> DataFrame:
    """Each key's bursts, with their span, size and exact total amount."""
    moments = burst_moments(frauds, gap_hours, key, ts, [F.sum(F.col("amt").cast(MONEY)).alias("_amt")])
    return moments.groupBy(key, "burst_start").agg(
        F.max(ts).alias("burst_end"), F.sum("n_txn").alias("n_txn"), F.sum("_amt").cast(MONEY).alias("total_amt"))


def burst_detection(frauds: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Per burst: its first alert, and the frauds and money lost before it.

    ``frauds`` carries ``alerted``.  Without an alert every fraud of the burst
    is lost; frauds in the same second as the first alert are not.
    """
    ts = "trans_date_trans_time"
    moments = burst_moments(frauds, gap_hours, ts=ts, totals=[
        F.sum(F.col("amt").cast(MONEY)).alias("_amt"), F.max("alerted").alias("_alerted")])
    burst = ["cc_num", "burst_start"]
    alerts = moments.filter("_alerted").groupBy(*burst).agg(F.min(ts).alias("first_alert"))
    lost = F.col("first_alert").isNull() | (F.col(ts) < F.col("first_alert"))
    return moments.join(alerts, burst, "left").groupBy(*burst).agg(
        F.sum("n_txn").alias("n_txn"), F.sum("_amt").cast(MONEY).alias("total_amt"),
        F.first("first_alert").alias("first_alert"),
        F.sum(F.when(lost, F.col("n_txn")).otherwise(0)).alias("n_before"),
        F.sum(F.when(lost, F.col("_amt")).otherwise(0)).cast(MONEY).alias("lost_before"))
