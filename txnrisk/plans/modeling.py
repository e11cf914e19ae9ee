"""Feature, model and drift jobs.

The model is learned from the training split only (vocabulary, scaling,
class weights, coefficients) and then applied to later rows as a column
expression.  Fitted state is small and collected to the Spark driver;
row-level data never is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import features as feat
from txnrisk.operators import costs, drift, ranking
from txnrisk.operators import feature_matrix as fm
from txnrisk.operators import model as M
from txnrisk.operators.boosted_trees import fit_boosted_trees
from txnrisk.operators.card_history import DAY, HOUR, WEEK, trailing_counts
from txnrisk.session import new_work_dir
from txnrisk.sources import tables as T

VELOCITY_WINDOWS = {"n_1h": HOUR, "n_24h": DAY, "n_7d": WEEK}


def current_rows(spark: SparkSession, base_dir: str, cols) -> DataFrame:
    return T.current_transactions(T.card_txn(spark, base_dir), cols)


def _feature_job(spark, base_dir, cols, exprs):
    cur = current_rows(spark, base_dir, cols)
    return cur.select("txn_id", *[e.alias(n) for n, e in exprs.items()])


def log_amount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, ["amt"], {"log_amt": feat.log_amount()})


def log_city_population_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, ["city_pop"], {"log_city_pop": feat.log_city_population()})


def time_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, ["trans_date_trans_time"], {
        "hour": feat.hour_of_day(), "is_night": feat.is_night(), "day_of_week": feat.day_of_week()})


def merchant_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, ["lat", "long", "merch_lat", "merch_long"],
                        {"dist_km": feat.haversine_km()})


def customer_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, ["trans_date_trans_time", "dob"], {"age": feat.age_years()})


# ------------------------------------------------------------------ training data

class Splits:
    """Model-ready rows of an earlier and a later period, with their numeric features."""

    def __init__(self, train: DataFrame, test: DataFrame):
        self.train = fm.with_numeric_features(train.filter(fm.model_ready(train)))
        self.test = fm.with_numeric_features(test.filter(fm.model_ready(test)))


def stored_current_rows(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """Current rows with the columns a model needs, stored so that its many passes resolve the log once."""
    path = new_work_dir(spark, "model-rows")
    current_rows(spark, base_dir, [*fm.FEATURE_SOURCE_COLUMNS, *extra]).write.parquet(path)
    return spark.read.parquet(path)


def split_by_time(current: DataFrame) -> Splits:
    return Splits(current.filter(schema.is_train()), current.filter(schema.is_test()))


def stored_splits(spark: SparkSession, base_dir: str) -> Splits:
    return split_by_time(stored_current_rows(spark, base_dir))


def category_one_hot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-vocabulary indicators for every current transaction."""
    cur = current_rows(spark, base_dir, ["trans_date_trans_time", "category"])
    vocab = fm.learn_vocabulary(cur.filter(schema.is_train()))
    return cur.select("txn_id", *[c.alias(n) for n, c in fm.one_hot(cur, vocab).items()])


def align_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split features built with the test split's own categories, forced onto training columns."""
    current = stored_current_rows(spark, base_dir)
    s = split_by_time(current)
    test_vocabulary = fm.learn_vocabulary(current.filter(schema.is_test()))
    return fm.align_features(fm.feature_matrix(s.test, test_vocabulary, ["txn_id"]),
                             fm.feature_names(fm.learn_vocabulary(s.train)), ["txn_id"])


def feature_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input for every model-ready current row of both periods."""
    current = stored_current_rows(spark, base_dir)
    ready = current.filter(fm.model_ready(current)).withColumn("split", schema.split_label())
    return fm.feature_matrix(ready, fm.learn_vocabulary(split_by_time(current).train), ["txn_id", "split", "is_fraud"])


def standardization_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fm.scaling_frame(spark, fm.learn_scaling(stored_splits(spark, base_dir).train))


def class_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fm.class_weights(split_by_time(current_rows(spark, base_dir, fm.FEATURE_SOURCE_COLUMNS)).train)


def fit_logistic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fit_logistic(stored_splits(spark, base_dir).train).coefficient_frame(spark)


def top_coefficients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.top_coefficients(M.fit_logistic(stored_splits(spark, base_dir).train), spark)


def score_rows(rows: DataFrame, model: M.LogisticModel, keys=("txn_id",)) -> DataFrame:
    return rows.select(*keys, "amt", "is_fraud", model.score().alias("score"))


def train_score_export(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Fit on the train split, score the test split and write the score table.

    Returns (scores, balance, path): scores keyed by txn_id, the class balance
    of both splits (also written, to ``balance`` beside the scores), and the
    folder that holds the headed CSV score table in ``scores``.
    """
    from txnrisk.operators.profiles import split_summary
    from txnrisk.sources.csv_files import write_score_table
    current = stored_current_rows(spark, base_dir)
    s = split_by_time(current)
    scores = score_rows(s.test, M.fit_logistic(s.train))
    path = out_dir or new_work_dir(spark, "scores")
    write_score_table(scores, f"{path}/scores")
    split_summary(current).write.parquet(f"{path}/balance")
    return scores, spark.read.parquet(f"{path}/balance"), path


def train_score_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    scores, _, _ = train_score_export(spark, base_dir)
    return scores


def evaluation_row(scored: DataFrame, n_label="n_test") -> DataFrame:
    """Ranking quality and the cost-optimal decision of one score table, as one row."""
    metrics = ranking.ranking_metrics(scored)
    red = costs.cost_reduction(scored)
    from txnrisk.operators.running import attach_one_row
    out = attach_one_row(metrics, red)
    rate = F.col("n_fraud") / F.col("n")
    return out.select(
        F.col("n").cast("bigint").alias(n_label), rate.alias("fraud_rate"), "pr_auc", "roc_auc",
        (F.col("pr_auc") / rate).alias("lift"),
        "optimal_threshold", "optimal_cost", "baseline_cost", "reduction_pct")


def out_of_time(train: DataFrame, test: DataFrame) -> DataFrame:
    """Learn on ``train``, score ``test``, store the scores, then decide on them.

    Both frames hold transactions, from the stored tables or from exported
    files.  The scores are read back from the shared working folder, so the
    decision never recomputes the model.
    """
    spark = train.sparkSession
    s = Splits(train, test)
    path = new_work_dir(spark, "oot-scores")
    score_rows(s.test, M.fit_logistic(s.train), keys=()).write.parquet(path)
    return evaluation_row(spark.read.parquet(path))


def out_of_time_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn on the earlier period of the stored payments and judge the model on the later one."""
    current = stored_current_rows(spark, base_dir)
    return out_of_time(current.filter(schema.is_train()), current.filter(schema.is_test()))


def _model_summary(scored: DataFrame, label: str) -> DataFrame:
    """Quality and cost of one model; the scores are stored first, so no metric runs the model again."""
    path = new_work_dir(scored.sparkSession, "model-scores")
    scored.select("amt", "is_fraud", "score").write.parquet(path)
    scored = scored.sparkSession.read.parquet(path)
    metrics = ranking.ranking_metrics(scored)
    best = costs.optimal_threshold(costs.threshold_sweep(scored))
    from txnrisk.operators.running import attach_one_row
    out = attach_one_row(metrics, best)
    return out.select(F.lit(label).alias("model"), F.col("n").cast("bigint").alias("n_test"),
                      "pr_auc", "roc_auc", F.col("threshold").alias("optimal_threshold"),
                      F.col("total_cost_usd").alias("optimal_cost"))


def velocity_challenger_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base model against one with per-card trailing counts, both priced on the test split."""
    current = stored_current_rows(spark, base_dir, ["cc_num"])
    counts = trailing_counts(current.select("txn_id", "cc_num", "trans_date_trans_time"), VELOCITY_WINDOWS)
    path = new_work_dir(spark, "velocity-rows")
    current.join(counts.select("txn_id", *VELOCITY_WINDOWS), "txn_id").write.parquet(path)
    s = split_by_time(spark.read.parquet(path))
    base = score_rows(s.test, M.fit_logistic(s.train))
    velocity = score_rows(s.test, M.fit_logistic(s.train, [*schema.NUMERIC_FEATURES, *VELOCITY_WINDOWS]))
    return _model_summary(base, "base").unionByName(_model_summary(velocity, "velocity"))


def gbt_challenger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A class-weighted boosted-tree challenger on the same features, compared in dollars."""
    s = stored_splits(spark, base_dir)
    logistic = M.fit_logistic(s.train)
    trees = fit_boosted_trees(s.train, schema.NUMERIC_FEATURES, logistic.vocabulary, logistic.class_weights)
    scored = s.test.select("txn_id", "amt", "is_fraud", trees.score().alias("score"))
    return _model_summary(score_rows(s.test, logistic), "logistic").unionByName(_model_summary(scored, "gbt"))


# ------------------------------------------------------------------ drift

PSI_FEATURES = ["log_amt", "hour", "dist_km", "age", "log_city_pop"]


PSI_SOURCE_COLUMNS = ["trans_date_trans_time", "amt", "lat", "long", "merch_lat", "merch_long", "dob", "city_pop"]


def feature_psi(rows: DataFrame, features) -> DataFrame:
    """PSI of each feature column, test period against train, on the deciles of the train period.

    Null where a period has no value of the feature.
    """
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in features)
    long = rows.select(schema.split_label().alias("split"), *features) \
        .select("split", F.expr(f"stack({len(features)}, {pairs}) AS (feature, value)")) \
        .filter(F.col("value").isNotNull())
    edges = drift.decile_edges(long.filter(F.col("split") == "train"), ["feature"])
    binned = long.join(F.broadcast(edges), "feature").select(
        "feature", "split", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("bin"))
    psi = drift.psi_by_group(binned, ["feature"], "split", "train", 10).filter(F.col("split") == "test")
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return names.join(psi, "feature", "left").select("feature", "psi").orderBy("feature")


def _with_psi_features(rows: DataFrame) -> DataFrame:
    columns = feat.numeric_feature_columns()
    return rows.withColumns({n: columns[n] for n in PSI_FEATURES})


def feature_psi_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of each numeric feature, test split against train, on train-split decile edges."""
    return feature_psi(_with_psi_features(current_rows(spark, base_dir, PSI_SOURCE_COLUMNS)), PSI_FEATURES)


def velocity_feature_psi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of the per-card trailing counts, beside that of the numeric features."""
    current = _with_psi_features(current_rows(spark, base_dir, [*PSI_SOURCE_COLUMNS, "cc_num"]))
    features = [*VELOCITY_WINDOWS, *PSI_FEATURES]
    path = new_work_dir(spark, "velocity-features")
    # Stored, as the edges and the bins each read all values.
    trailing_counts(current, VELOCITY_WINDOWS).select("trans_date_trans_time", *features).write.parquet(path)
    return feature_psi(spark.read.parquet(path), features)


def score_psi_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly PSI of champion scores against the first month with scores."""
    log, scores = T.card_txn(spark, base_dir), T.txn_scores(spark, base_dir)
    cur = T.current_transactions(log, ["trans_date_trans_time"])
    latest = T.latest_scores(scores, schema.CHAMPION_MODEL).filter(T.usable_score())
    rows = latest.join(cur, "txn_id").select(
        F.trunc("trans_date_trans_time", "month").cast("date").alias("month"),
        F.least(F.floor(F.col("score") * 10).cast("int"), F.lit(9)).alias("bin"))
    n = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    # The reference month is one scalar.
    first_month = rows.agg(F.min("month").alias("m")).collect()[0]["m"]
    psi = drift.psi_by_group(rows.withColumn("_k", F.lit(1)), ["_k"], "month", first_month, 10)
    return psi.join(n, "month").select("month", "n", "psi").orderBy("month")
