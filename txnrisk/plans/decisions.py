"""Decision jobs: ranking quality and cost-optimal alerting on deployed model scores.

Each job reads the tables from ``base_dir`` and works on the champion
model's latest usable score for labelled, current test-split transactions
(or every period, where stated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators import costs, ranking
from txnrisk.sources import tables as T

ALERT_THRESHOLD = 0.85      # threshold used by the operational reports


def champion_test_scores(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    return T.scored_test_set(T.card_txn(spark, base_dir), T.txn_scores(spark, base_dir),
                             schema.CHAMPION_MODEL, extra)


def _scored(spark, base_dir, extra=()):
    return champion_test_scores(spark, base_dir, extra).select("txn_id", "amt", "is_fraud", "score", *extra)


def flag_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champion test scores with the alert flag at 0.5."""
    s = _scored(spark, base_dir)
    return costs.flag_transactions(s, schema.DEFAULT_THRESHOLD).select(
        "txn_id", "amt", "is_fraud", "score", "flag")


def cost_at_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.cost_at_threshold(_scored(spark, base_dir), schema.DEFAULT_THRESHOLD,
                                   schema.DEFAULT_FP_COST)


def threshold_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.threshold_sweep(_scored(spark, base_dir)).orderBy("threshold")


def optimal_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.optimal_threshold(costs.threshold_sweep(_scored(spark, base_dir)))


def cost_reduction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.cost_reduction(_scored(spark, base_dir))


def cost_curves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.cost_curves(_scored(spark, base_dir), T.fp_cost_scenarios(spark, base_dir)) \
        .orderBy("fp_cost", "threshold")


def cost_sensitivity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.cost_sensitivity(_scored(spark, base_dir), T.fp_cost_scenarios(spark, base_dir)) \
        .orderBy("fp_cost")


def optimal_threshold_cost_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.optimal_threshold_cost_range(_scored(spark, base_dir)).orderBy("threshold")


def confusion_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.confusion_matrix(_scored(spark, base_dir))


def classification_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.classification_report(_scored(spark, base_dir))


def average_precision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.average_precision(_scored(spark, base_dir))


def roc_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.roc_auc(_scored(spark, base_dir))


def precision_recall_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.precision_recall_curve(_scored(spark, base_dir))


def roc_curve_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.roc_curve_points(_scored(spark, base_dir))


def recall_at_alert_budget_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.recall_at_alert_budget(_scored(spark, base_dir), 0.01)


def score_calibration_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.score_calibration_bins(_scored(spark, base_dir))


def alert_volume_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = champion_test_scores(spark, base_dir)
    day = F.to_date(F.col("trans_date_trans_time"))
    return costs.alert_volume(s, day, "day", ALERT_THRESHOLD).orderBy("day")


def top_missed_frauds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _scored(spark, base_dir, ("cc_num", "category"))
    return costs.top_missed_frauds(s, ALERT_THRESHOLD, 20).select(
        "txn_id", "cc_num", "category", "amt", "score")


def _all_period_scores(spark, base_dir):
    return T.scored_rows(T.card_txn(spark, base_dir), T.txn_scores(spark, base_dir),
                         schema.CHAMPION_MODEL)


def cost_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _all_period_scores(spark, base_dir)
    month = F.trunc(F.col("trans_date_trans_time"), "month").cast("date")
    return costs.cost_by_period(s, month, "month", ALERT_THRESHOLD).orderBy("month")


def rolling_threshold_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.rolling_threshold_backtest(_all_period_scores(spark, base_dir)).orderBy("month")


def champion_challenger_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models on the same labelled test rows that both scored usably."""
    log, scores = T.card_txn(spark, base_dir), T.txn_scores(spark, base_dir)
    cur = T.current_transactions(log, ["trans_date_trans_time", "amt", "is_fraud"])
    test = cur.filter(schema.is_test() & F.col("is_fraud").isNotNull())
    models = [schema.CHAMPION_MODEL, schema.SHADOW_MODEL]
    latest = T.latest_scores(scores.filter(F.col("model_id").isin(models)))
    usable = latest.filter(T.usable_score())
    both = usable.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_m")).filter(
        F.col("_m") == len(models)).select("txn_id")
    rows = test.join(both, "txn_id").join(usable, "txn_id").select(
        "model_id", "txn_id", "amt", "is_fraud", "score")
    metrics = ranking.ranking_metrics(rows, ["model_id"]).select("model_id", "n", "pr_auc")
    best = costs.optimal_threshold(costs.threshold_sweep(rows, by=["model_id"]), ["model_id"])
    return metrics.join(best.select("model_id", F.col("threshold").alias("optimal_threshold"),
                                    F.col("total_cost_usd").alias("optimal_cost")), "model_id") \
        .orderBy("model_id")


def bootstrap_cost_interval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% Poisson-bootstrap interval of the optimal cost and saving on champion test scores."""
    from txnrisk.operators.bootstrap import bootstrap_cost_interval
    return bootstrap_cost_interval(_scored(spark, base_dir))


def threshold_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheapest alert threshold of each merchant category, beside the global one."""
    return costs.threshold_by_category(_scored(spark, base_dir, ("category",)))


def alert_precision_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of alerts that are fraud, by hour of day."""
    return costs.alert_precision_by_hour(champion_test_scores(spark, base_dir), ALERT_THRESHOLD)


def label_delay_adjusted_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerting cost of the test period over payments whose label can no longer change."""
    log = T.card_txn(spark, base_dir)
    first = log.groupBy("txn_id").agg(F.min("ingested_at").alias("first_stored"))
    return costs.settled_cost(_scored(spark, base_dir).join(first, "txn_id"),
                              log.agg(F.max("ingested_at").alias("as_of")), ALERT_THRESHOLD)


def score_file_costs(spark: SparkSession, scores_path: str, thresholds, fp_cost: float, table_path: str) -> DataFrame:
    """Price handed-off score files at the given thresholds, write the threshold table and return it."""
    from txnrisk.sources.csv_files import read_score_table, write_threshold_table
    sweep = costs.threshold_sweep(read_score_table(spark, scores_path), fp_cost, thresholds=thresholds)
    write_threshold_table(sweep, table_path)
    return costs.mark_optimal(sweep, "total_cost_usd")


def score_file_cost_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the champion's score files, then price them alone at 0.01, 0.02 and so on to 0.99."""
    from txnrisk.session import new_work_dir
    from txnrisk.sources.csv_files import write_score_table
    root = new_work_dir(spark, "score-files")
    write_score_table(champion_test_scores(spark, base_dir), f"{root}/scores")
    return score_file_costs(spark, f"{root}/scores", [i / 100 for i in range(1, 100)], schema.DEFAULT_FP_COST,
                            f"{root}/threshold_table")


def cost_threshold_report(spark: SparkSession, scored: DataFrame, scenarios: DataFrame, out_dir: str):
    """Write the threshold cost table, the optimum against 0.5, and the optimum per scenario.

    Returns (table, summary, sensitivity).  The table is the 19-row sweep at
    15 dollars per false alarm with the cheapest row marked; it is written
    as one CSV in threshold order with the money headers ending in ``_$``.
    ``scored`` needs amt, is_fraud and score only, as in a handed-off score table.
    """
    from txnrisk.sources.csv_files import write_threshold_table
    sweep = costs.mark_optimal(costs.threshold_sweep(scored), "total_cost_usd")
    write_threshold_table(sweep.drop("is_optimal"), f"{out_dir}/threshold_table")
    summary = costs.cost_reduction(scored)
    summary.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    sensitivity = costs.cost_sensitivity(scored, scenarios)
    sensitivity.write.mode("errorifexists").parquet(f"{out_dir}/sensitivity")
    return sweep, spark.read.parquet(f"{out_dir}/summary"), spark.read.parquet(f"{out_dir}/sensitivity")


def cost_threshold_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from txnrisk.session import new_work_dir
    table, _, _ = cost_threshold_report(spark, _scored(spark, base_dir), T.fp_cost_scenarios(spark, base_dir),
                                        new_work_dir(spark, "cost-report"))
    return table.orderBy("threshold")
