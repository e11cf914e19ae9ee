"""Profiling and data-quality aggregates over transactions.

Every profile is a grouped aggregate with map-side partial aggregation;
only aggregate state crosses the shuffle.  Exact quantiles count ever narrower
bands of values instead of sorting or collecting a group.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import features as feat
from txnrisk.functions.money import as_money, money_sum_if, ratio_round_half_away
from txnrisk.operators.running import attach_one_row
from txnrisk.operators.selection import values_at_ranks

def is_fraud_row() -> Column:
    return F.col("is_fraud") == 1


def n_fraud() -> Column:
    return F.count_if(is_fraud_row())


def class_balance(txn: DataFrame) -> DataFrame:
    """n_txn, n_fraud and fraud_pct (3 decimals, half away from zero)."""
    agg = txn.agg(F.count(F.lit(1)).alias("n_txn"), n_fraud().alias("n_fraud"))
    return agg.select("n_txn", "n_fraud",
                      ratio_round_half_away(F.col("n_fraud") * 100, F.col("n_txn"), 3).alias("fraud_pct"))


def rate_by_key(txn: DataFrame, key: Column, name: str) -> DataFrame:
    """n and fraud_pct per key value (all rows of the input)."""
    agg = txn.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("n"), n_fraud().alias("_f"))
    return agg.select(name, "n", ratio_round_half_away(F.col("_f") * 100, F.col("n"), 3).alias("fraud_pct"))


def top_rates(rates: DataFrame, key: str, k: int = 8) -> DataFrame:
    """The k groups with the highest rounded fraud_pct; ties by key ascending, nulls last."""
    return rates.orderBy(F.col("fraud_pct").desc(), F.col(key).asc_nulls_last()).limit(k)


def fraud_rate_by_hour(txn: DataFrame, k: int = 8) -> DataFrame:
    return top_rates(rate_by_key(txn, feat.hour_of_day(), "hr"), "hr", k)


def fraud_rate_by_category(txn: DataFrame, k: int = 8) -> DataFrame:
    return top_rates(rate_by_key(txn, F.col("category"), "category"), "category", k)


def distance_by_class(txn: DataFrame) -> DataFrame:
    """Mean planar home-to-merchant distance in degrees per class, 3 decimals."""
    d = feat.planar_distance_deg()
    return (txn.groupBy("is_fraud").agg(F.round(F.avg(d), 3).alias("avg_dist_deg"))
            .orderBy("is_fraud"))


AMOUNT_QUANTILES = {"median_amt": Fraction(1, 2), "p95_amt": Fraction(95, 100)}


def amount_by_class(txn: DataFrame) -> DataFrame:
    """Mean, median and 95th percentile of amount per class, 2 decimals, exact.

    With n sorted amounts, a quantile q lies at position q (n - 1), between the
    amounts at the whole positions around it.  Only these are looked up; what
    is computed from them has one row per class.
    """
    cents = txn.select("is_fraud", F.round(F.col("amt") * 100).cast("bigint").alias("amt_c"))
    cents = cents.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = cents.filter("amt_c IS NOT NULL").groupBy("is_fraud").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amt_c").alias("s"), F.min("amt_c").alias("lo"), F.max("amt_c").alias("hi")) \
            .orderBy("is_fraud").collect()
        places = {r["is_fraud"]: {name: q * (r["n"] - 1) for name, q in AMOUNT_QUANTILES.items()} for r in classes}
        ranks = {group: {rank for h in wanted.values() for rank in (math.floor(h), math.ceil(h))}
                 for group, wanted in places.items()}
        found = values_at_ranks(cents, "is_fraud", "amt_c", {r["is_fraud"]: (r["lo"], r["hi"]) for r in classes}, ranks)
    finally:
        cents.unpersist()
    rows = []
    for r in classes:
        group, row = r["is_fraud"], [r["is_fraud"], rounded_cents(Fraction(r["s"], r["n"]))]
        for h in places[group].values():
            low, high = found[group, math.floor(h)], found[group, math.ceil(h)]
            row.append(rounded_cents(low + (high - low) * (h - math.floor(h))))
        rows.append(row)
    return txn.sparkSession.createDataFrame(rows, "is_fraud int, mean_amt double, median_amt double, p95_amt double")


def rounded_cents(cents: Fraction) -> float:
    """Dollars of an exact number of cents, halves rounded away from zero."""
    whole = math.floor(abs(cents) + Fraction(1, 2))
    return (whole if cents >= 0 else -whole) / 100


def split_summary(current: DataFrame) -> DataFrame:
    """Rows, labelled rows, frauds and fraud rate for the train and test splits."""
    agg = current.groupBy(schema.split_label().alias("split")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("is_fraud").alias("n_labelled"),
        n_fraud().alias("n_fraud"),
    )
    splits = current.sparkSession.createDataFrame([("train", 1), ("test", 2)], "split string, _o int")
    out = F.broadcast(splits).join(agg, "split", "left").orderBy("_o")
    return out.select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
        F.coalesce("n_fraud", F.lit(0)).cast("bigint").alias("n_fraud"),
        ratio_round_half_away(F.col("n_fraud"), F.col("n_labelled"), 4).alias("fraud_rate"),
    )


def month_of(ts: str = "trans_date_trans_time") -> Column:
    return F.trunc(F.col(ts), "month").cast("date")


def monthly_fraud_trend(current: DataFrame) -> DataFrame:
    agg = current.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count("is_fraud").alias("n_labelled"),
        n_fraud().alias("n_fraud"),
        as_money(money_sum_if(is_fraud_row(), "amt")).alias("fraud_amt"),
    )
    return agg.withColumn(
        "fraud_rate", F.when(F.col("n_labelled") > 0, F.col("n_fraud") / F.col("n_labelled"))
    ).orderBy("month")


def rate_and_loss_by(labelled: DataFrame, key: Column, name: str, with_amount: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), n_fraud().alias("n_fraud")]
    if with_amount:
        aggs.append(as_money(money_sum_if(is_fraud_row(), "amt")).alias("fraud_amt"))
    out = labelled.groupBy(key.alias(name)).agg(*aggs)
    out = out.withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))
    cols = [name, "n", "n_fraud", "fraud_rate"] + (["fraud_amt"] if with_amount else [])
    return out.select(*cols)


AGE_BANDS = [(None, 25, "<25"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+")]


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


AMOUNT_BANDS = [(0, 10, "[0,10)"), (10, 50, "[10,50)"), (50, 100, "[50,100)"),
                (100, 500, "[100,500)"), (500, 1000, "[500,1000)"), (1000, None, "[1000,inf)")]


def amount_band(amt: Column) -> Column:
    expr = None
    for lo, hi, label in AMOUNT_BANDS:
        cond = amt >= lo
        if hi is not None:
            cond = cond & (amt < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def fraud_rate_by_hour_weekday(labelled: DataFrame) -> DataFrame:
    agg = labelled.groupBy(feat.day_of_week().alias("day_of_week"), feat.hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), n_fraud().alias("n_fraud"))
    return agg.withColumn("fraud_rate", F.col("n_fraud") / F.col("n")).orderBy("day_of_week", "hour")


def merchant_fraud_loss_top(labelled: DataFrame, k: int = 20) -> DataFrame:
    agg = labelled.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n_txn"), n_fraud().alias("n_fraud"),
        as_money(money_sum_if(is_fraud_row(), "amt")).alias("fraud_amt"))
    return agg.orderBy(F.col("fraud_amt").desc(), F.col("merchant").asc()).limit(k)


def card_activity_summary(current: DataFrame) -> DataFrame:
    """One profile row per card.  Distinct merchants use a (card, merchant) pre-aggregate."""
    per_merchant = current.groupBy("cc_num", "merchant").agg(
        F.min("trans_date_trans_time").alias("first_txn"),
        F.max("trans_date_trans_time").alias("last_txn"),
        F.count(F.lit(1)).alias("n_txn"),
        F.sum(F.col("amt").cast("decimal(18,2)")).alias("total_amt"),
        n_fraud().alias("n_fraud"),
        F.count_if(F.col("is_fraud").isNull()).alias("n_unlabelled"),
    )
    return per_merchant.groupBy("cc_num").agg(
        F.min("first_txn").alias("first_txn"),
        F.max("last_txn").alias("last_txn"),
        F.sum("n_txn").cast("bigint").alias("n_txn"),
        as_money(F.coalesce(F.sum("total_amt"), F.lit(0))).alias("total_amt"),
        F.sum("n_fraud").cast("bigint").alias("n_fraud"),
        F.sum("n_unlabelled").cast("bigint").alias("n_unlabelled"),
        F.count("merchant").cast("bigint").alias("n_merchants"),
    )


def category_split_counts(current: DataFrame) -> DataFrame:
    return current.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if(schema.is_train()).alias("n_train"),
        F.count_if(schema.is_test()).alias("n_test"),
    )


def category_split_coverage(current: DataFrame) -> DataFrame:
    c = category_split_counts(current)
    cov = (F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), "both")
           .when(F.col("n_train") > 0, "train_only").otherwise("test_only"))
    return c.select("category", "n_train", "n_test", cov.alias("coverage")).orderBy("category")


def null_profile(log: DataFrame) -> DataFrame:
    """Null count per column of the raw log, in one pass."""
    cols = log.columns
    agg = log.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(cols))
    long = agg.select("_n", F.expr(f"stack({len(cols)}, {pairs}) as (column_name, n_null)"))
    return long.select(
        "column_name", F.col("_n").alias("n_rows"), F.col("n_null").cast("bigint"),
        ratio_round_half_away(F.col("n_null") * 100, F.col("_n"), 4).alias("null_pct"),
    )


def holder_profile_conflicts(current: DataFrame) -> DataFrame:
    """Cards with more than one distinct holder profile (nulls equal to nulls)."""
    profile = F.struct(*[F.col(c) for c in schema.HOLDER_PROFILE_COLUMNS])
    per_profile = current.groupBy("cc_num", profile.alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per_card = per_profile.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("n_profiles"), F.sum("n").cast("bigint").alias("n_txn"))
    return per_card.filter(F.col("n_profiles") > 1)


def label_corrections(log: DataFrame) -> DataFrame:
    """Transactions whose non-null labels differ between stored versions."""
    labelled = F.when(F.col("is_fraud").isNotNull(), F.struct("ingested_at", "is_fraud"))
    agg = log.groupBy("txn_id").agg(
        F.min(labelled).alias("first"), F.max(labelled).alias("final"),
        F.min("is_fraud").alias("lo"), F.max("is_fraud").alias("hi"),
        F.count_distinct("ingested_at").alias("n_versions"),
    )
    return agg.filter(F.col("lo") != F.col("hi")).select(
        "txn_id",
        F.col("first.is_fraud").alias("first_label"), F.col("final.is_fraud").alias("final_label"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("final.ingested_at").alias("final_ingested_at"),
        "n_versions",
    )


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Ingest lag of each transaction's first stored version, per payment month."""
    first = log.groupBy("txn_id").agg(
        F.min(F.struct("ingested_at", "trans_date_trans_time")).alias("v"))
    # The wall-clock payment time is read as UTC: microseconds since the zone-less epoch.
    paid_utc = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', v.trans_date_trans_time)")
    lag_us = F.unix_micros(F.col("v.ingested_at")) - paid_utc
    lag = F.floor(lag_us / F.lit(1_000_000)).cast("bigint")
    rows = first.select(F.trunc(F.col("v.trans_date_trans_time"), "month").cast("date").alias("month"),
                        lag.alias("lag"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count_if(F.col("lag") > 3600).alias("n_late_1h"),
        F.count_if(F.col("lag") > 86400).alias("n_late_1d"),
        F.max("lag").alias("max_lag_seconds"),
    ).orderBy("month")


def orphan_scores(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Score rows whose txn_id has no row in the log, per model.

    The known ids are deduplicated first, then a left-anti join marks orphans.
    """
    known = log.select("txn_id").distinct()
    orphan = scores.select("txn_id", "model_id").join(known, "txn_id", "left_anti")
    per_model_orphan = orphan.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_orphan_rows"),
        F.count_distinct("txn_id").alias("n_orphan_txn"))
    per_model = scores.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = per_model.join(per_model_orphan, "model_id", "left")
    return out.select("model_id", "n_rows",
                      F.coalesce("n_orphan_rows", F.lit(0)).cast("bigint").alias("n_orphan_rows"),
                      F.coalesce("n_orphan_txn", F.lit(0)).cast("bigint").alias("n_orphan_txn"))


def transaction_dedup(log: DataFrame) -> DataFrame:
    """Each distinct stored row once; null equals null, versions are kept."""
    return log.dropDuplicates()


def category_vocabulary(train_current: DataFrame) -> DataFrame:
    """Distinct non-null training categories with their indicator column name and position."""
    counts = train_current.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_train"))
    # The vocabulary is small (one row per category), so one ordered window is cheap.
    w = Window.orderBy(F.col("category").asc())
    return counts.select(
        "category", F.concat(F.lit("cat_"), F.col("category")).alias("column_name"),
        F.row_number().over(w).cast("int").alias("position"), "n_train")


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of amount per category (null is one group)."""
    return current.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amt", [0.5, 0.95, 0.99], accuracy).alias("q"),
    ).select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
             F.col("q")[2].alias("p99"))


def approx_distinct_cards(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct cards per payment month."""
    return log.groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct("cc_num", rsd).alias("n_cards")).orderBy("month")


def approx_merchant_heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of all rows.

    A grouped count with map-side combining is exact and as cheap as a
    sketch here: only one partial count per merchant per task is shuffled.
    """
    counts = log.groupBy("merchant").agg(F.count(F.lit(1)).alias("est_count"))
    total = log.agg(F.count(F.lit(1)).alias("_total"))
    both = attach_one_row(counts, total)
    return both.filter(F.col("est_count") >= F.col("_total") * F.lit(min_share)).select(
        "merchant", "est_count").orderBy(F.col("est_count").desc(), "merchant")
