"""Reviews of the fitted model: why it alerts, how it does on a delivered export, and whether to refit it."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators import costs, ranking
from txnrisk.operators import feature_matrix as fm
from txnrisk.operators import model as M
from txnrisk.operators.profiles import class_balance
from txnrisk.operators.running import attach_one_row
from txnrisk.plans.decisions import ALERT_THRESHOLD
from txnrisk.plans.modeling import Splits, score_rows, stored_current_rows, stored_splits
from txnrisk.session import new_work_dir
from txnrisk.sources import csv_files, csv_lines
from txnrisk.sources import tables as T


def reason_codes(rows: DataFrame, model: M.LogisticModel, threshold: float) -> DataFrame:
    """For each alert, one row per model input: how much it moved the score, the greatest first."""
    parts = [F.struct((-c).alias("order"), F.lit(name).alias("input"), c.alias("contribution"))
             for name, c in model.contributions().items()]
    alerts = rows.withColumn("score", model.score()).filter(F.col("score") >= F.lit(threshold))
    ranked = alerts.select("txn_id", "score", F.posexplode(F.array_sort(F.array(*parts))).alias("place", "part"))
    return ranked.select("txn_id", "part.input", "score", "part.contribution", (F.col("place") + 1).alias("rank"))


def alert_reason_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explain every alert that the fitted model raises in the test period."""
    s = stored_splits(spark, base_dir)
    return reason_codes(s.test, M.fit_logistic(s.train), ALERT_THRESHOLD)


def evaluate_delivery(train: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Fit on ``train``, then judge the model on raw export lines, as one row.

    Writes to ``out_dir``: the lines that could be parsed, the others with a
    reason, the class balance of both frames, and the score table, from which
    the result is computed.  Lines equal in all named columns count once.
    """
    spark = lines.sparkSession
    parsed, _ = csv_lines.ingest_landing(lines, f"{out_dir}/transactions", f"{out_dir}/quarantine")
    s = Splits(train, parsed.select(*schema.EXPORT_COLUMNS).distinct())
    class_balance(s.train).withColumn("frame", F.lit("train")).unionByName(
        class_balance(s.test).withColumn("frame", F.lit("test"))).write.parquet(f"{out_dir}/balance")
    csv_files.write_score_table(score_rows(s.test, M.fit_logistic(s.train), keys=()), f"{out_dir}/scores")
    scored = csv_files.read_score_table(spark, f"{out_dir}/scores")
    found = attach_one_row(ranking.ranking_metrics(scored), costs.cost_reduction(scored))
    return found.select(
        F.coalesce("n", F.lit(0)).alias("n_test"), F.coalesce("n_fraud", F.lit(0)).alias("n_fraud"),
        "pr_auc", "roc_auc", "optimal_threshold", "optimal_cost", "baseline_cost")


def delivered_export_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn on the stored train period and judge the model on the delivered export lines."""
    train = stored_current_rows(spark, base_dir).filter(schema.is_train())
    return evaluate_delivery(train, T.txn_csv_lines(spark, base_dir), new_work_dir(spark, "delivery"))


def _known_at(log: DataFrame, day: date) -> DataFrame:
    """Payments before ``day``, as the log had them when it began in UTC."""
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    known = T.current_transactions(log.filter(F.col("ingested_at") < F.lit(start)), fm.FEATURE_SOURCE_COLUMNS)
    return known.filter(F.col("trans_date_trans_time") < F.lit(day).cast("timestamp_ntz"))


def retraining_backtest(log: DataFrame, first_month: date) -> DataFrame:
    """Each month's alerting cost with a model refitted on its first day, and with one fitted at ``first_month``.

    A fit sees only what was stored before its day.  Months are fitted one
    after another; scores are stored per month and priced together.
    """
    spark = log.sparkSession
    root = new_work_dir(spark, "backtest")
    current = T.current_transactions(log, fm.FEATURE_SOURCE_COLUMNS)
    month = F.trunc("trans_date_trans_time", "month").cast("date")
    fm.with_numeric_features(current.filter(fm.model_ready(current))).withColumn("month", month) \
        .filter(F.col("month") >= F.lit(first_month)).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")

    def fit(day):
        """The model and its number of rows; no model where the rows lack a class."""
        path = f"{root}/train-{day}"
        known = _known_at(log, day)
        fm.with_numeric_features(known.filter(fm.model_ready(known))).write.parquet(path)
        train = spark.read.parquet(path)
        counts = {r["is_fraud"]: r["count"] for r in train.groupBy("is_fraud").count().collect()}
        return M.fit_logistic(train) if len(counts) == 2 else None, sum(counts.values())

    frozen = fit(first_month)
    for day in [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]:
        for policy, (model, n_train) in {"frozen": frozen, "refit": frozen if day == first_month else fit(day)}.items():
            score = model.score() if model else F.lit(None).cast("double")
            rows.filter(F.col("month") == F.lit(day)).select(
                "month", F.lit(policy).alias("policy"), F.lit(n_train).cast("bigint").alias("n_train"), "amt", "is_fraud",
                score.alias("score")).write.mode("append").parquet(f"{root}/scores")
    ddl = "month date, policy string, n_train bigint, amt double, is_fraud int, score double"
    from txnrisk.session import stored_table
    scored = stored_table(spark, f"{root}/scores", ddl)
    by = ["month", "policy", "n_train"]
    quality = ranking.ranking_metrics(scored.filter("score is not null"), by).select(*by, "pr_auc")
    flag = F.col("score") >= F.lit(ALERT_THRESHOLD)
    lost = F.when((F.col("is_fraud") == 1) & ~flag, F.col("amt").cast("decimal(18,2)")) \
        .when((F.col("is_fraud") == 0) & flag, F.lit(schema.DEFAULT_FP_COST).cast("decimal(18,2)")).otherwise(0)
    cost = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"), F.when(F.count("score") > 0, F.sum(lost)).cast("double").alias("total_cost"))
    return cost.join(quality, by, "left").select(*by, "n_test", "pr_auc", "total_cost")


def retraining_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether monthly refitting beats keeping the fit of July 2020."""
    return retraining_backtest(T.card_txn(spark, base_dir), date(2020, 7, 1))
