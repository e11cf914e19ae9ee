"""Structured Streaming jobs over the ingest log and the score feed.

Each job reads a folder of Parquet files as a stream and handles every
micro-batch in ``foreachBatch``.  A job may stop at any point: the restarted
stream replays the batch, and every step then gives the same tables.

* State is only ever appended to (:class:`CurrentStateTable`,
  :class:`PaymentDays`); reading resolves it to current versions.
* Outputs are updated one payment day, or one day of a card, at a time.  The
  days to recompute follow from the keys of the batch, not from what the state
  did not hold yet, so a replay recomputes them too.

Late rows are simply rows whose payment day is old; the day they touch is
recomputed, so counts stay exact however late a row arrives.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.money import MONEY, money_sum_if
from txnrisk.operators.card_history import DAY, trailing_counts
from txnrisk.session import checkpoint_root, stored_table
from txnrisk.sources.tables import current_transactions, newest_versions, usable_score
from txnrisk.streaming.state_table import CurrentStateTable

CARD_TXN_SCHEMA = (
    "txn_id bigint, trans_date_trans_time timestamp_ntz, cc_num bigint, merchant string, "
    "category string, amt double, first string, last string, gender string, street string, "
    "city string, state string, zip int, lat double, long double, city_pop bigint, job string, "
    "dob date, trans_num string, unix_time bigint, merch_lat double, merch_long double, "
    "is_fraud int, ingested_at timestamp")
TXN_SCORES_SCHEMA = "txn_id bigint, model_id string, score double, scored_at timestamp"


def file_stream(spark: SparkSession, source_dir: str, ddl: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def payment_stream(spark: SparkSession, source_dir: str, columns: list[str], files_per_trigger: int) -> DataFrame:
    """The log as a stream of a few columns.

    They are picked here, as a batch handed to ``foreachBatch`` reads every column of its stream each time it is used.
    """
    return file_stream(spark, source_dir, CARD_TXN_SCHEMA, files_per_trigger).select(*columns)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def day_of(ts: str = "trans_date_trans_time"):
    return F.to_date(F.col(ts))


class PaymentDays:
    """Current versions of transactions, found by where they were placed: on which day, or on which card and day.

    Every place that any version of a transaction names gets the newest version,
    so a few places can be resolved without reading the others.
    """

    def __init__(self, spark: SparkSession, path: str, columns: list[str], by_card: bool = False):
        self.spark, self.path = spark, path
        self.columns = [*columns, "ingested_at"]
        self.places = {"day": day_of()} | ({"card": F.col("cc_num")} if by_card else {})
        types = dict(c.split() for c in CARD_TXN_SCHEMA.split(", ")) | {"day": "date", "card": "bigint"}
        self.ddl = ", ".join(f"{c} {types[c]}" for c in [*self.columns, *self.places]) + ", batch bigint, month string"

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch; return the places it touches."""
        incoming = batch.filter("txn_id is not null").select(*self.columns, *[c.alias(n) for n, c in self.places.items()])
        known = stored_table(self.spark, self.path, self.ddl).drop("batch", "month") \
            .join(incoming.select("txn_id"), "txn_id", "left_semi")
        newest = F.max(F.struct("ingested_at", *[c for c in self.columns if c not in ("txn_id", "ingested_at")]))
        rows = incoming.unionByName(known).groupBy("txn_id").agg(
            newest.alias("_v"), F.collect_set(F.struct(*self.places)).alias("_places")).select("txn_id", "_v.*", F.inline("_places"))
        own = f"{self.path}/batch={batch_id}"
        # All tasks write: gathered by month, most of a batch would be one file, written and read by one task.
        rows.withColumn("month", month_of("day")).write.mode("append").partitionBy("month").parquet(own)
        return stored_table(self.spark, own, self.ddl).select(*self.places).distinct()

    def read(self, days: list[date], places: DataFrame | None = None) -> DataFrame:
        """Current rows paid on ``days``, with their place; if ``places`` are given, only the rows there."""
        months = sorted({f"m{d:%Y-%m}" for d in days})
        rows = stored_table(self.spark, self.path, self.ddl).filter(F.col("month").isin(months) & F.col("day").isin(days))
        if places is not None:
            rows = at_places(rows, places)
        newest = newest_versions(rows, ["txn_id", *self.places], "ingested_at", self.columns)
        return newest.filter(reduce(and_, [c.eqNullSafe(F.col(n)) for n, c in self.places.items()]))


def at_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    return rows.join(places, reduce(and_, [rows[n].eqNullSafe(places[n]) for n in places.columns]), "left_semi")


def days_of(places: DataFrame) -> list[date]:
    return [r["day"] for r in places.select("day").distinct().collect()]


def month_of(day: str):
    # The letter keeps partition discovery from reading the label as a date.
    return F.concat(F.lit("m"), F.date_format(day, "yyyy-MM"))


def replace_days(rows: DataFrame, days: list[date], path: str) -> None:
    """Put ``rows`` in the place of what ``path`` holds for ``days``.

    A day that is left without rows gets one row of nulls, which readers skip.
    """
    touched = rows.sparkSession.createDataFrame([(d,) for d in days], "day date")
    touched.join(rows, "day", "left").hint("rebalance", F.col("day")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(path)


def run_current_state(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Upsert every micro-batch of the log into the current-state table; return the table."""
    table = CurrentStateTable(spark, f"{work_dir}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    _run(file_stream(spark, source_dir, CARD_TXN_SCHEMA, files_per_trigger), handle, f"{work_dir}/_stream")
    return table.read() if table.exists() else spark.createDataFrame([], CARD_TXN_SCHEMA)


HOURLY_COLUMNS = ["txn_id", "trans_date_trans_time", "amt", "is_fraud"]


def hourly_counts(rows: DataFrame) -> DataFrame:
    fraud = F.col("is_fraud") == 1
    hour = F.date_trunc("hour", F.col("trans_date_trans_time")).cast("timestamp_ntz")
    return rows.groupBy(hour.alias("hour_start"), "day").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count("is_fraud").alias("n_labelled"),
        F.count_if(fraud).alias("n_fraud"),
        money_sum_if(fraud, "amt").cast(MONEY).alias("fraud_amt"))


HOURLY_SCHEMA = ("hour_start timestamp_ntz, n_txn bigint, n_labelled bigint, n_fraud bigint, "
                 "fraud_amt decimal(18,2), day date")


def run_hourly_fraud_monitor(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Hourly payments, labelled rows, frauds and fraud amount by payment hour, kept in place."""
    checkpoint_root(spark)
    payments = PaymentDays(spark, f"{work_dir}/by_day", HOURLY_COLUMNS)
    out_path = f"{work_dir}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = days_of(payments.merge(batch, batch_id))
        replace_days(hourly_counts(payments.read(days)), days, out_path)

    _run(payment_stream(spark, source_dir, payments.columns, files_per_trigger), handle, f"{work_dir}/_stream")
    return stored_table(spark, out_path, HOURLY_SCHEMA).filter("hour_start is not null").drop("day")


VELOCITY_COLUMNS = ["txn_id", "cc_num", "trans_date_trans_time", "amt"]
VELOCITY_SCHEMA = ("txn_id bigint, cc_num bigint, trans_date_trans_time timestamp_ntz, n_prev_24h bigint, "
                   "amt_prev_24h decimal(18,2), batch bigint")


def run_card_velocity(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Per-card 24-hour count and spend before each payment, kept up to date as rows stream in.

    A changed payment on day d can alter counts of its card on d and d + 1, so
    those are recomputed, with the card's day before as context.  Recomputed
    counts are appended, and the latest batch that counted a payment holds.
    """
    payments = PaymentDays(spark, f"{work_dir}/by_card", VELOCITY_COLUMNS, by_card=True)
    out_path = f"{work_dir}/velocity"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = payments.merge(batch, batch_id)
        days = sorted({d + timedelta(days=i) for d in days_of(touched) for i in (-1, 0, 1)})
        context, targets = [touched.select("card", F.explode(F.array(*[F.date_add("day", i) for i in shifts])).alias("day"))
                            for shifts in ((-1, 0, 1), (0, 1))]
        counted = trailing_counts(payments.read(days, context), {"n_prev_24h": DAY}, sums={"amt_prev_24h": ("amt", DAY)})
        at_places(counted, targets).select("txn_id", "cc_num", "trans_date_trans_time", "n_prev_24h", "amt_prev_24h") \
            .write.mode("append").parquet(f"{out_path}/batch={batch_id}")

    _run(payment_stream(spark, source_dir, payments.columns, files_per_trigger), handle, f"{work_dir}/_stream")
    return newest_versions(stored_table(spark, out_path, VELOCITY_SCHEMA), ["txn_id"], "batch").drop("batch")


ALERT_THRESHOLD = 0.85
QUALIFYING_SCHEMA = "txn_id bigint, score double, scored_at timestamp"
ALERT_SCHEMA = ("txn_id bigint, cc_num bigint, amt double, trans_date_trans_time timestamp_ntz, "
                "score double, scored_at timestamp")


def run_alert_feed(spark: SparkSession, score_source_dir: str, card_txn: DataFrame, work_dir: str,
                   threshold: float = ALERT_THRESHOLD, model_id: str = schema.CHAMPION_MODEL, files_per_trigger: int = 1) -> DataFrame:
    """Turn streamed champion scores into one alert per transaction, joined with payment details.

    The first qualifying score of a transaction (earliest scored_at, then the
    higher score) raises its alert; later rescores never add or change one.
    Qualifying scores are kept, so one whose transaction is not yet known is
    tried again with every batch.  Both tables are only appended to, and alerts
    only for transactions without one, so a replayed batch adds none.
    """
    alerts_path, qualifying_path = f"{work_dir}/alerts", f"{work_dir}/qualifying"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.filter((F.col("model_id") == model_id) & usable_score() & (F.col("score") >= F.lit(threshold))) \
            .select("txn_id", "score", "scored_at").write.mode("append").parquet(qualifying_path)
        first = stored_table(spark, qualifying_path, QUALIFYING_SCHEMA) \
            .join(stored_table(spark, alerts_path, ALERT_SCHEMA), "txn_id", "left_anti") \
            .groupBy("txn_id").agg(F.min_by("score", F.struct("scored_at", -F.col("score"))).alias("score"),
                                   F.min("scored_at").alias("scored_at"))
        # Only the versions of candidates are resolved, not the whole log.
        details = current_transactions(card_txn.join(first, "txn_id", "left_semi"),
                                       ["cc_num", "amt", "trans_date_trans_time"])
        first.join(details, "txn_id").select("txn_id", "cc_num", "amt", "trans_date_trans_time", "score", "scored_at") \
            .write.mode("append").parquet(alerts_path)

    _run(file_stream(spark, score_source_dir, TXN_SCORES_SCHEMA, files_per_trigger), handle, f"{work_dir}/_stream")
    return stored_table(spark, alerts_path, ALERT_SCHEMA)
