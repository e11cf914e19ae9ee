"""What is known about merchants: their fraud rate at a given moment, and where stolen cards had been used.

A busy merchant's rows are never gathered: they are summed up per moment
first, and running sums go through chunks of its timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.card_history import DAY, epoch_micros, sums_before


def known_merchant_rate(log: DataFrame) -> DataFrame:
    """Fraud rate of each current row's merchant, from the versions stored before the payment.

    The log is read as a list of changes: a stored version adds its payment to
    its merchant and takes the payment's former version away.  What was known
    at a payment is the sum of the changes before it, less what was known of
    the payment itself.  Versions without a label don't count.
    """
    versions = log.groupBy("txn_id", F.unix_micros("ingested_at").alias("at")).agg(
        F.max(F.struct("merchant", "is_fraud", epoch_micros().alias("paid"))).alias("v"))
    payment = Window.partitionBy("txn_id")
    whole = payment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    paid = F.max(F.struct("at", "v")).over(whole)["v"]
    known = versions.withColumn("before", F.lag("v").over(payment.orderBy("at"))).withColumn("now", paid).withColumn(
        "self", F.max(F.when(F.col("at") < F.col("now.paid"), F.struct("at", "v"))).over(whole)["v"]).withColumn(
        "is_current", F.col("at") == F.max("at").over(whole))

    def change(version, sign):
        return F.struct(version["merchant"].alias("merchant"), F.lit(sign).alias("n"), (version["is_fraud"] * sign).alias("f"))

    changes = known.select("at", F.explode(F.array(change(F.col("v"), 1), change(F.col("before"), -1))).alias("c")) \
        .filter("c.f is not null").select("c.merchant", F.col("at").alias("_us"), "c.n", "c.f")
    own = F.coalesce((F.col("self.merchant") == F.col("now.merchant")) & F.col("self.is_fraud").isNotNull(), F.lit(False))
    rows = known.filter("is_current").select(
        "txn_id", F.col("now.merchant").alias("merchant"), F.col("now.paid").alias("_us"),
        own.cast("int").alias("own_n"), F.when(own, F.col("self.is_fraud")).otherwise(0).alias("own_f"))
    asked = rows.select("merchant", "_us", F.lit(0).alias("n"), F.lit(0).alias("f"))
    moments = changes.unionByName(asked).groupBy("merchant", "_us").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    at_payment = sums_before(moments, "merchant", ["n", "f"], DAY).select("merchant", "_us", "before_n", "before_f")
    n, f = F.col("before_n") - F.col("own_n"), F.col("before_f") - F.col("own_f")
    return rows.join(at_payment, ["merchant", "_us"]).select(
        "txn_id", "merchant", n.alias("n_known"), f.alias("n_known_fraud"), F.when(n > 0, f / n).alias("known_rate"))


def common_purchase_points(current: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where cards had paid in the ``days`` before their first fraud, with the share of their cards."""
    ts = F.col("trans_date_trans_time")
    first = current.filter("is_fraud = 1").groupBy("cc_num").agg(F.min(ts).alias("_fraud"))
    start = F.col("_fraud") - F.make_dt_interval(F.lit(days))
    exposed = F.coalesce((ts >= start) & (ts < F.col("_fraud")), F.lit(False))
    cards = current.join(first, "cc_num", "left").groupBy("merchant", "cc_num").agg(F.max(exposed).alias("_exposed"))
    return cards.groupBy("merchant").agg(
        F.count_if("_exposed").alias("n_compromised"), F.count(F.lit(1)).alias("n_cards")) \
        .filter("n_compromised > 0").withColumn("share", F.col("n_compromised") / F.col("n_cards"))
