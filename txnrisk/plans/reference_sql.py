"""Reference SQL (DuckDB dialect) stating what the profiling and decision jobs return.

Each constant is a plain, brute-force statement over views named after the
stored tables (card_txn, txn_scores, fp_cost_scenarios).  It is deliberately
naive -- full sorts, grid cross products -- so it shares no strategy with the
Spark jobs it checks.
"""

# NaN is tested through its text form: DuckDB's isnan() misses NaNs whose
# sign bit is set, and such NaNs occur among the stored scores.
CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM card_txn
  ) WHERE rn = 1
)"""

TRAIN = CURRENT + """,
train AS (
  SELECT * FROM cur
  WHERE trans_date_trans_time < TIMESTAMP '2020-06-21 00:00:00' AND is_fraud IS NOT NULL
)"""

LATEST_CHAMPION = """
lsc AS (
  SELECT txn_id, score FROM (
    SELECT txn_id, score,
           row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC) AS rn
    FROM txn_scores WHERE model_id = 'lr_balanced_v3'
  ) WHERE rn = 1
)"""

SCORED_TEST = CURRENT + "," + LATEST_CHAMPION + """,
s AS (
  SELECT c.txn_id, c.trans_date_trans_time, c.amt, c.is_fraud, c.cc_num, c.category, l.score
  FROM cur c JOIN lsc l USING (txn_id)
  WHERE c.trans_date_trans_time >= TIMESTAMP '2020-06-21 00:00:00'
    AND c.is_fraud IS NOT NULL AND l.score IS NOT NULL AND NOT lower(CAST(l.score AS VARCHAR)) LIKE '%nan%'
)"""

SCORED_ALL = CURRENT + "," + LATEST_CHAMPION + """,
s AS (
  SELECT c.txn_id, c.trans_date_trans_time, c.amt, c.is_fraud, l.score
  FROM cur c JOIN lsc l USING (txn_id)
  WHERE c.is_fraud IS NOT NULL AND l.score IS NOT NULL AND NOT lower(CAST(l.score AS VARCHAR)) LIKE '%nan%'
)"""

GRID = """
grid AS (SELECT i, i / 20.0 AS t FROM range(1, 20) r(i))"""

# Brute-force grid costs: every row against every grid threshold.
GRID_COUNTS = GRID + """,
g AS (
  SELECT grid.t AS threshold,
         count(s.txn_id) FILTER (WHERE s.is_fraud = 1 AND s.score >= grid.t) AS frauds_caught,
         count(s.txn_id) FILTER (WHERE s.is_fraud = 1 AND s.score < grid.t) AS frauds_missed,
         count(s.txn_id) FILTER (WHERE s.is_fraud = 0 AND s.score >= grid.t) AS false_positives,
         coalesce(sum(CAST(s.amt AS DECIMAL(18,2)))
                  FILTER (WHERE s.is_fraud = 1 AND s.score < grid.t), 0) AS missed
  FROM grid LEFT JOIN s ON TRUE
  GROUP BY grid.t
)"""

CLASS_BALANCE_SQL = "WITH " + TRAIN + """
SELECT count(*) AS n_txn, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       round(100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*), 3) AS fraud_pct
FROM train"""

AMOUNT_BY_CLASS_SQL = "WITH " + TRAIN + """
SELECT is_fraud,
       CAST(round(avg(CAST(amt AS DECIMAL(18,2))), 2) AS DOUBLE) AS mean_amt,
       CAST(round(CAST(quantile_cont(amt, 0.5) AS DECIMAL(38,6)), 2) AS DOUBLE) AS median_amt,
       CAST(round(CAST(quantile_cont(amt, 0.95) AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_amt
FROM train GROUP BY is_fraud ORDER BY is_fraud"""

FRAUD_RATE_BY_HOUR_SQL = "WITH " + TRAIN + """
SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hr, count(*) AS n,
       round(100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*), 3) AS fraud_pct
FROM train GROUP BY 1 ORDER BY fraud_pct DESC, hr LIMIT 8"""

FRAUD_RATE_BY_CATEGORY_SQL = "WITH " + TRAIN + """
SELECT category, count(*) AS n,
       round(100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*), 3) AS fraud_pct
FROM train GROUP BY 1 ORDER BY fraud_pct DESC, category ASC NULLS LAST LIMIT 8"""

DISTANCE_BY_CLASS_SQL = "WITH " + TRAIN + """
SELECT is_fraud,
       round(avg(sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2))), 3) AS avg_dist_deg
FROM train GROUP BY is_fraud ORDER BY is_fraud"""

SPLIT_SUMMARY_SQL = "WITH " + CURRENT + """,
sp AS (SELECT CASE WHEN trans_date_trans_time < TIMESTAMP '2020-06-21 00:00:00'
                   THEN 'train' ELSE 'test' END AS split, is_fraud FROM cur)
SELECT split, count(*) AS n_rows, count(is_fraud) AS n_labelled,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       round(count(*) FILTER (WHERE is_fraud = 1) / nullif(count(is_fraud), 0), 4) AS fraud_rate
FROM sp GROUP BY split"""

MONTHLY_FRAUD_TREND_SQL = "WITH " + CURRENT + """
SELECT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month, count(*) AS n_txn,
       count(is_fraud) AS n_labelled, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1), 0) AS fraud_amt,
       (count(*) FILTER (WHERE is_fraud = 1)) / nullif(count(is_fraud), 0) AS fraud_rate
FROM cur GROUP BY 1"""

FRAUD_RATE_BY_STATE_SQL = "WITH " + CURRENT + """
SELECT state, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1), 0) AS fraud_amt
FROM cur WHERE is_fraud IS NOT NULL GROUP BY state"""

FRAUD_RATE_BY_AGE_BAND_SQL = "WITH " + CURRENT + """,
a AS (SELECT is_fraud,
             CAST(date_diff('day', dob, CAST(trans_date_trans_time AS DATE)) AS DOUBLE) / 365.25 AS age
      FROM cur WHERE is_fraud IS NOT NULL)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
            ELSE '65+' END AS age_band,
       count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM a GROUP BY 1"""

FRAUD_RATE_BY_AMOUNT_BAND_SQL = "WITH " + CURRENT + """
SELECT CASE WHEN amt < 10 THEN '[0,10)' WHEN amt < 50 THEN '[10,50)' WHEN amt < 100 THEN '[50,100)'
            WHEN amt < 500 THEN '[100,500)' WHEN amt < 1000 THEN '[500,1000)' ELSE '[1000,inf)' END
         AS amount_band,
       count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1), 0) AS fraud_amt
FROM cur WHERE is_fraud IS NOT NULL AND amt >= 0 GROUP BY 1"""

FRAUD_RATE_BY_HOUR_WEEKDAY_SQL = "WITH " + CURRENT + """
SELECT CAST(isodow(trans_date_trans_time) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(trans_date_trans_time) AS INTEGER) AS hour,
       count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM cur WHERE is_fraud IS NOT NULL GROUP BY 1, 2"""

MERCHANT_FRAUD_LOSS_TOP_SQL = "WITH " + CURRENT + """
SELECT merchant, count(*) AS n_txn, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1), 0) AS fraud_amt
FROM cur WHERE is_fraud IS NOT NULL GROUP BY merchant
ORDER BY fraud_amt DESC, merchant ASC LIMIT 20"""

CARD_ACTIVITY_SUMMARY_SQL = "WITH " + CURRENT + """
SELECT cc_num, min(trans_date_trans_time) AS first_txn, max(trans_date_trans_time) AS last_txn,
       count(*) AS n_txn, sum(CAST(amt AS DECIMAL(18,2))) AS total_amt,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       count(*) FILTER (WHERE is_fraud IS NULL) AS n_unlabelled,
       count(DISTINCT merchant) AS n_merchants
FROM cur GROUP BY cc_num"""

CATEGORY_SPLIT_COVERAGE_SQL = "WITH " + CURRENT + """,
c AS (SELECT category,
             count(*) FILTER (WHERE trans_date_trans_time < TIMESTAMP '2020-06-21 00:00:00') AS n_train,
             count(*) FILTER (WHERE trans_date_trans_time >= TIMESTAMP '2020-06-21 00:00:00') AS n_test
      FROM cur WHERE category IS NOT NULL GROUP BY category)
SELECT category, n_train, n_test,
       CASE WHEN n_train > 0 AND n_test > 0 THEN 'both'
            WHEN n_train > 0 THEN 'train_only' ELSE 'test_only' END AS coverage
FROM c"""

CATEGORY_VOCABULARY_SQL = "WITH " + CURRENT + """,
c AS (SELECT category, count(*) AS n_train FROM cur
      WHERE trans_date_trans_time < TIMESTAMP '2020-06-21 00:00:00' AND category IS NOT NULL
      GROUP BY category)
SELECT category, 'cat_' || category AS column_name,
       CAST(row_number() OVER (ORDER BY category COLLATE "binary") AS INTEGER) AS position, n_train
FROM c"""

HOLDER_PROFILE_CONFLICTS_SQL = "WITH " + CURRENT + """
SELECT cc_num, n_profiles, n_txn FROM (
  SELECT cc_num,
         count(DISTINCT struct_pack(f := first, l := last, g := gender, s := street, c := city,
                                    st := state, z := zip, la := lat, lo := long, j := job,
                                    d := dob)) AS n_profiles,
         count(*) AS n_txn
  FROM cur GROUP BY cc_num
) WHERE n_profiles > 1"""

LABEL_CORRECTIONS_SQL = """
WITH lab AS (SELECT txn_id, ingested_at, is_fraud FROM card_txn WHERE is_fraud IS NOT NULL),
agg AS (
  SELECT txn_id, arg_min(is_fraud, ingested_at) AS first_label, arg_max(is_fraud, ingested_at) AS final_label,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS final_ingested_at,
         min(is_fraud) AS lo, max(is_fraud) AS hi
  FROM lab GROUP BY txn_id
),
nv AS (SELECT txn_id, count(DISTINCT ingested_at) AS n_versions FROM card_txn GROUP BY txn_id)
SELECT txn_id, first_label, final_label, first_ingested_at, final_ingested_at, n_versions
FROM agg JOIN nv USING (txn_id) WHERE lo <> hi"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT txn_id, trans_date_trans_time, ingested_at,
           row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn
    FROM card_txn) WHERE rn = 1
),
l AS (
  SELECT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month,
         CAST(floor((epoch_us(ingested_at) - epoch_us(trans_date_trans_time)) / 1e6) AS BIGINT) AS lag
  FROM f
)
SELECT month, count(*) AS n_txn, count(*) FILTER (WHERE lag > 3600) AS n_late_1h,
       count(*) FILTER (WHERE lag > 86400) AS n_late_1d, max(lag) AS max_lag_seconds
FROM l GROUP BY month"""

ORPHAN_SCORES_SQL = """
SELECT model_id, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM card_txn c WHERE c.txn_id = s.txn_id)) AS n_orphan_rows,
       count(DISTINCT txn_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM card_txn c WHERE c.txn_id = s.txn_id))
         AS n_orphan_txn
FROM txn_scores s GROUP BY model_id"""

SCORE_LATEST_DEDUP_SQL = """
SELECT txn_id, model_id, score, scored_at, n_rows FROM (
  SELECT txn_id, model_id, score, scored_at,
         count(*) OVER (PARTITION BY txn_id, model_id) AS n_rows,
         row_number() OVER (PARTITION BY txn_id, model_id ORDER BY scored_at DESC) AS rn
  FROM txn_scores
) WHERE rn = 1"""

TRANSACTION_DEDUP_SQL = "SELECT DISTINCT * FROM card_txn"

NULL_PROFILE_SQL = """
WITH u AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM card_txn) ON COLUMNS(*) INTO NAME column_name VALUE v),
n AS (SELECT count(*) AS n_rows FROM card_txn),
k AS (SELECT column_name, count(*) AS n_present FROM u GROUP BY column_name)
SELECT c.column_name, n.n_rows, n.n_rows - coalesce(k.n_present, 0) AS n_null,
       round(100.0 * (n.n_rows - coalesce(k.n_present, 0)) / n.n_rows, 4) AS null_pct
FROM (SELECT column_name FROM (DESCRIBE card_txn)) c CROSS JOIN n
LEFT JOIN k USING (column_name)"""

FLAG_TRANSACTIONS_SQL = "WITH " + SCORED_TEST + """
SELECT txn_id, amt, is_fraud, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS flag FROM s"""

COST_AT_THRESHOLD_SQL = "WITH " + SCORED_TEST + """
SELECT CAST(coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < 0.5), 0)
            + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= 0.5) AS DOUBLE) AS total_cost,
       CAST(coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < 0.5), 0)
            AS DOUBLE) AS missed_amount,
       count(*) FILTER (WHERE is_fraud = 0 AND score >= 0.5) AS false_positives
FROM s"""

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_TEST + "," + GRID_COUNTS + """
SELECT threshold, frauds_caught, frauds_missed, false_positives,
       CAST(round_even(missed, 0) AS DOUBLE) AS missed_fraud_usd,
       CAST(round_even(15 * false_positives, 0) AS DOUBLE) AS review_cost_usd,
       CAST(round_even(missed + 15 * false_positives, 0) AS DOUBLE) AS total_cost_usd
FROM g"""

COST_THRESHOLD_REPORT_SQL = "SELECT *, row_number() OVER (ORDER BY total_cost_usd, threshold) = 1 AS is_optimal FROM (" \
    + THRESHOLD_SWEEP_SQL + ")"

OPTIMAL_THRESHOLD_SQL = "SELECT * FROM (" + THRESHOLD_SWEEP_SQL + """
) ORDER BY total_cost_usd, threshold LIMIT 1"""

COST_REDUCTION_SQL = "WITH " + SCORED_TEST + "," + GRID_COUNTS + """,
best AS (SELECT threshold AS optimal_threshold,
                CAST(round_even(missed + 15 * false_positives, 0) AS DOUBLE) AS optimal_cost
         FROM g ORDER BY optimal_cost, threshold LIMIT 1),
base AS (SELECT coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < 0.5), 0)
                + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= 0.5) AS b FROM s)
SELECT optimal_threshold, optimal_cost, CAST(b AS DOUBLE) AS baseline_cost,
       CASE WHEN b <> 0 THEN CAST(round_even(100 * (CAST(b AS DECIMAL(28,4)) - CAST(optimal_cost AS DECIMAL(28,4)))
                                           / CAST(b AS DECIMAL(28,4)), 1) AS DOUBLE) END AS reduction_pct
FROM best, base"""

COST_CURVES_SQL = "WITH " + SCORED_TEST + "," + GRID_COUNTS + """,
c AS (SELECT f.scenario, f.fp_cost_usd AS fp_cost, g.threshold,
             g.missed + CAST(f.fp_cost_usd AS DECIMAL(18,4)) * g.false_positives AS tc
      FROM g CROSS JOIN fp_cost_scenarios f)
SELECT scenario, fp_cost, threshold, CAST(tc AS DOUBLE) AS total_cost,
       row_number() OVER (PARTITION BY scenario ORDER BY tc, threshold) = 1 AS is_optimal
FROM c"""

COST_SENSITIVITY_SQL = "WITH " + SCORED_TEST + "," + GRID_COUNTS + """,
c AS (SELECT f.scenario, f.fp_cost_usd AS fp_cost, g.threshold,
             g.missed + CAST(f.fp_cost_usd AS DECIMAL(18,4)) * g.false_positives AS tc
      FROM g CROSS JOIN fp_cost_scenarios f)
SELECT scenario, fp_cost, threshold AS optimal_threshold, CAST(tc AS DOUBLE) AS min_total_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY tc, threshold) AS rn FROM c
) WHERE rn = 1"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_TEST + """,
cells AS (SELECT a, p FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p))
SELECT a AS actual, p AS predicted,
       (SELECT count(*) FROM s WHERE s.is_fraud = cells.a
          AND (CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END) = cells.p) AS n
FROM cells"""

AVERAGE_PRECISION_SQL = "WITH " + SCORED_TEST + """,
d AS (SELECT DISTINCT score FROM s),
pts AS (
  SELECT d.score,
         (SELECT count(*) FROM s WHERE s.is_fraud = 1 AND s.score = d.score) AS p,
         (SELECT count(*) FROM s WHERE s.is_fraud = 1 AND s.score >= d.score) AS tp,
         (SELECT count(*) FROM s WHERE s.is_fraud = 0 AND s.score >= d.score) AS fp
  FROM d
),
tot AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS npos, count(*) FILTER (WHERE is_fraud = 0) AS nneg,
               count(*) AS n FROM s)
SELECT CASE WHEN npos > 0 AND nneg > 0 THEN ap END AS pr_auc,
       CASE WHEN npos > 0 AND nneg > 0 THEN npos / n END AS baseline,
       CASE WHEN npos > 0 AND nneg > 0 THEN ap / (npos / n) END AS lift
FROM (SELECT sum(p / npos * tp / (tp + fp)) AS ap FROM pts, tot), tot"""

ROC_AUC_SQL = "WITH " + SCORED_TEST + """,
pos AS (SELECT score FROM s WHERE is_fraud = 1),
neg AS (SELECT score FROM s WHERE is_fraud = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
         (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END)
          FROM pos CROSS JOIN neg) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg))
       END AS roc_auc"""

PRECISION_RECALL_CURVE_SQL = "WITH " + SCORED_TEST + """,
d AS (SELECT DISTINCT score FROM s),
tot AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS P FROM s)
SELECT d.score AS threshold,
       count(*) FILTER (WHERE s.is_fraud = 1) AS tp,
       count(*) FILTER (WHERE s.is_fraud = 0) AS fp,
       (count(*) FILTER (WHERE s.is_fraud = 1)) / count(*) AS precision,
       CASE WHEN max(tot.P) > 0 THEN (count(*) FILTER (WHERE s.is_fraud = 1)) / max(tot.P) END AS recall
FROM d JOIN s ON s.score >= d.score CROSS JOIN tot GROUP BY d.score"""

ROC_CURVE_POINTS_SQL = "WITH " + SCORED_TEST + """,
d AS (SELECT DISTINCT score FROM s),
tot AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS P, count(*) FILTER (WHERE is_fraud = 0) AS N FROM s)
SELECT d.score AS threshold,
       CASE WHEN max(tot.P) > 0 THEN (count(*) FILTER (WHERE s.is_fraud = 1)) / max(tot.P) END AS tpr,
       CASE WHEN max(tot.N) > 0 THEN (count(*) FILTER (WHERE s.is_fraud = 0)) / max(tot.N) END AS fpr
FROM d JOIN s ON s.score >= d.score CROSS JOIN tot GROUP BY d.score"""

RECALL_AT_ALERT_BUDGET_SQL = "WITH " + SCORED_TEST + """,
kk AS (SELECT CAST(ceil(0.01 * count(*)) AS BIGINT) AS k, count(*) FILTER (WHERE is_fraud = 1) AS P FROM s),
ranked AS (SELECT score, row_number() OVER (ORDER BY score DESC) AS r FROM s),
cut AS (SELECT score AS cutoff FROM ranked, kk WHERE r = kk.k)
SELECT kk.k, cut.cutoff,
       (SELECT count(*) FROM s WHERE score >= cut.cutoff) AS n_alerted,
       (SELECT count(*) FROM s WHERE score >= cut.cutoff AND is_fraud = 1) AS frauds_caught,
       (SELECT count(*) FROM s WHERE score >= cut.cutoff AND is_fraud = 1)
         / (SELECT count(*) FROM s WHERE score >= cut.cutoff) AS precision,
       CASE WHEN kk.P > 0 THEN (SELECT count(*) FROM s WHERE score >= cut.cutoff AND is_fraud = 1) / kk.P END
         AS recall,
       (SELECT coalesce(sum(CAST(amt AS DECIMAL(18,2))), 0) FROM s WHERE score >= cut.cutoff AND is_fraud = 1)
         AS caught_amt
FROM kk, cut"""

SCORE_CALIBRATION_BINS_SQL = "WITH " + SCORED_TEST + """
SELECT CAST(least(floor(10 * score), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM s GROUP BY 1"""

ALERT_VOLUME_BY_DAY_SQL = "WITH " + SCORED_TEST + """
SELECT CAST(trans_date_trans_time AS DATE) AS day, count(*) AS n_txn,
       count(*) FILTER (WHERE score >= 0.85) AS n_alerts,
       count(*) FILTER (WHERE score >= 0.85 AND is_fraud = 1) AS frauds_caught,
       count(*) FILTER (WHERE score >= 0.85 AND is_fraud = 0) AS false_alarms,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE score < 0.85 AND is_fraud = 1), 0) AS missed_amt
FROM s GROUP BY 1"""

TOP_MISSED_FRAUDS_SQL = "WITH " + SCORED_TEST + """
SELECT txn_id, cc_num, category, amt, score FROM s
WHERE is_fraud = 1 AND score < 0.85 ORDER BY amt DESC, txn_id LIMIT 20"""

COST_BY_MONTH_SQL = "WITH " + SCORED_ALL + """
SELECT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < 0.85), 0) AS missed_amt,
       count(*) FILTER (WHERE is_fraud = 0 AND score >= 0.85) AS false_positives,
       coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < 0.85), 0)
         + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= 0.85) AS total_cost
FROM s GROUP BY 1"""

ROLLING_THRESHOLD_BACKTEST_SQL = "WITH " + SCORED_ALL + "," + GRID + """,
m AS (SELECT DISTINCT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month FROM s),
mc AS (
  SELECT m.month, grid.t AS threshold,
         (SELECT coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < grid.t), 0)
                 + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= grid.t)
          FROM s WHERE CAST(date_trunc('month', trans_date_trans_time) AS DATE) = m.month) AS cost
  FROM m CROSS JOIN grid
),
best AS (SELECT month, threshold, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY cost, threshold) AS rn FROM mc) WHERE rn = 1)
SELECT cur.month, prev.threshold AS chosen_threshold, CAST(r.cost AS DOUBLE) AS realized_cost,
       CAST(cur.cost AS DOUBLE) AS best_cost, CAST(r.cost - cur.cost AS DOUBLE) AS regret
FROM best cur
JOIN best prev ON prev.month = cur.month - INTERVAL 1 MONTH
JOIN mc r ON r.month = cur.month AND r.threshold = prev.threshold"""

CHAMPION_CHALLENGER_COST_SQL = "WITH " + CURRENT + "," + GRID + """,
ls AS (SELECT txn_id, model_id, score FROM (
  SELECT txn_id, model_id, score,
         row_number() OVER (PARTITION BY txn_id, model_id ORDER BY scored_at DESC) AS rn
  FROM txn_scores WHERE model_id IN ('lr_balanced_v3', 'gbt_shadow_v1')) WHERE rn = 1
  AND score IS NOT NULL AND NOT lower(CAST(score AS VARCHAR)) LIKE '%nan%'),
both_ok AS (SELECT txn_id FROM ls GROUP BY txn_id HAVING count(*) = 2),
r AS (SELECT ls.model_id, c.txn_id, c.amt, c.is_fraud, ls.score
      FROM cur c JOIN both_ok USING (txn_id) JOIN ls USING (txn_id)
      WHERE c.trans_date_trans_time >= TIMESTAMP '2020-06-21 00:00:00' AND c.is_fraud IS NOT NULL),
d AS (SELECT DISTINCT model_id, score FROM r),
pts AS (SELECT d.model_id, d.score,
               count(*) FILTER (WHERE r.is_fraud = 1 AND r.score = d.score) AS p,
               count(*) FILTER (WHERE r.is_fraud = 1) AS tp,
               count(*) FILTER (WHERE r.is_fraud = 0) AS fp
        FROM d JOIN r ON r.model_id = d.model_id AND r.score >= d.score GROUP BY d.model_id, d.score),
tot AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS npos,
               count(*) FILTER (WHERE is_fraud = 0) AS nneg FROM r GROUP BY model_id),
ap AS (SELECT pts.model_id, sum(p / tot.npos * tp / (tp + fp)) AS a FROM pts JOIN tot USING (model_id)
       GROUP BY pts.model_id),
gc AS (SELECT tot.model_id, grid.t AS threshold,
              round_even((SELECT coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < grid.t), 0)
                                 + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= grid.t)
                          FROM r WHERE r.model_id = tot.model_id), 0) AS cost
       FROM tot CROSS JOIN grid),
best AS (SELECT model_id, threshold, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY cost, threshold) AS rn FROM gc) WHERE rn = 1)
SELECT tot.model_id, tot.n, CASE WHEN npos > 0 AND nneg > 0 THEN ap.a END AS pr_auc,
       best.threshold AS optimal_threshold, CAST(best.cost AS DOUBLE) AS optimal_cost
FROM tot JOIN ap USING (model_id) JOIN best USING (model_id)"""

THRESHOLD_BY_CATEGORY_SQL = "WITH " + SCORED_TEST + "," + GRID + """,
k AS (SELECT lower(trim(category)) AS category, amt, is_fraud, score FROM s),
cc AS (SELECT category, t, count(*) AS n,
              count(*) FILTER (WHERE is_fraud = 0 AND score >= t) AS fp,
              round_even(coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < t), 0)
                         + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= t), 0) AS cost
       FROM k CROSS JOIN grid GROUP BY category, t),
gb AS (SELECT t FROM k CROSS JOIN grid GROUP BY t
       ORDER BY round_even(coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < t), 0)
                           + 15 * count(*) FILTER (WHERE is_fraud = 0 AND score >= t), 0), t LIMIT 1),
own AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY cost, t) AS rn FROM cc)
SELECT own.category, own.n, own.t AS best_threshold, CAST(own.cost AS DOUBLE) AS best_cost, gb.t AS global_threshold,
       CAST(cc.cost AS DOUBLE) AS global_cost, cc.fp - own.fp AS extra_false_alarms
FROM own JOIN gb ON TRUE JOIN cc ON cc.category IS NOT DISTINCT FROM own.category AND cc.t = gb.t WHERE own.rn = 1"""

ALERT_PRECISION_BY_HOUR_SQL = "WITH " + SCORED_TEST + """
SELECT CAST(h AS INTEGER) AS hour, count(s.txn_id) AS n_alerts, count(s.txn_id) FILTER (WHERE is_fraud = 1) AS n_fraud,
       count(s.txn_id) FILTER (WHERE is_fraud = 1) / nullif(count(s.txn_id), 0) AS precision
FROM range(24) r(h) LEFT JOIN s ON hour(s.trans_date_trans_time) = h AND s.score >= 0.85 GROUP BY h"""

LABEL_DELAY_ADJUSTED_COST_SQL = "WITH " + SCORED_TEST + """,
a AS (SELECT max(ingested_at) AS as_of FROM card_txn),
f AS (SELECT txn_id, min(ingested_at) AS first_stored FROM card_txn GROUP BY 1),
r AS (SELECT s.*, epoch_us(as_of) - epoch_us(first_stored) >= 60 * 86400000000 AS final
      FROM s JOIN f USING (txn_id) JOIN a ON TRUE),
c AS (SELECT count(*) FILTER (WHERE final) AS n_final, count(*) FILTER (WHERE NOT final) AS n_pending,
             count(*) FILTER (WHERE final AND is_fraud = 1 AND score < 0.85) AS frauds_missed,
             count(*) FILTER (WHERE final AND is_fraud = 0 AND score >= 0.85) AS false_positives,
             coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE final AND is_fraud = 1 AND score < 0.85), 0) AS missed_amt
      FROM r)
SELECT as_of, c.*, missed_amt + 15 * false_positives AS total_cost FROM a JOIN c ON TRUE"""

SCORE_FILE_COST_REPORT_SQL = "WITH " + SCORED_TEST + """,
g AS (SELECT i / 100.0 AS threshold, count(*) FILTER (WHERE is_fraud = 1 AND score >= i / 100.0) AS frauds_caught,
             count(*) FILTER (WHERE is_fraud = 1 AND score < i / 100.0) AS frauds_missed,
             count(*) FILTER (WHERE is_fraud = 0 AND score >= i / 100.0) AS false_positives,
             coalesce(sum(CAST(amt AS DECIMAL(18,2))) FILTER (WHERE is_fraud = 1 AND score < i / 100.0), 0) AS missed
      FROM range(1, 100) r(i) LEFT JOIN s ON TRUE GROUP BY i),
t AS (SELECT threshold, frauds_caught, frauds_missed, false_positives,
             CAST(round_even(missed, 0) AS DOUBLE) AS missed_fraud_usd, CAST(15 * false_positives AS DOUBLE) AS review_cost_usd,
             CAST(round_even(missed + 15 * false_positives, 0) AS DOUBLE) AS total_cost_usd FROM g)
SELECT *, row_number() OVER (ORDER BY total_cost_usd, threshold) = 1 AS is_optimal FROM t"""

BURST_DETECTION_DELAY_SQL = "WITH " + CURRENT + "," + LATEST_CHAMPION + """,
f AS (SELECT cc_num, trans_date_trans_time AS t, CAST(amt AS DECIMAL(18,2)) AS amt,
             coalesce(score >= 0.85 AND NOT lower(CAST(score AS VARCHAR)) LIKE '%nan%', FALSE) AS alerted
      FROM cur LEFT JOIN lsc USING (txn_id) WHERE is_fraud = 1),
o AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY cc_num ORDER BY t) <= INTERVAL 72 HOURS THEN 0 ELSE 1 END AS opens FROM f),
b AS (SELECT *, sum(opens) OVER (PARTITION BY cc_num ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM o),
a AS (SELECT *, min(t) FILTER (WHERE alerted) OVER (PARTITION BY cc_num, burst) AS first_alert FROM b)
SELECT cc_num, min(t) AS burst_start, count(*) AS n_txn, sum(amt) AS total_amt, min(first_alert) AS first_alert,
       count(*) FILTER (WHERE first_alert IS NULL OR t < first_alert) AS n_before,
       coalesce(sum(amt) FILTER (WHERE first_alert IS NULL OR t < first_alert), 0) AS lost_before
FROM a GROUP BY cc_num, burst HAVING min(t) >= TIMESTAMP '2020-06-21 00:00:00'"""

KNOWN_MERCHANT_FRAUD_RATE_SQL = "WITH " + CURRENT + """,
d AS (SELECT DISTINCT txn_id, merchant, is_fraud, epoch_us(ingested_at) AS since FROM card_txn),
v AS (SELECT *, lead(since) OVER (PARTITION BY txn_id ORDER BY since) AS until FROM d),
p AS (SELECT txn_id, merchant, epoch_us(trans_date_trans_time) AS p FROM cur)
SELECT p.txn_id, p.merchant, count(v.is_fraud) AS n_known, count(*) FILTER (WHERE v.is_fraud = 1) AS n_known_fraud,
       count(*) FILTER (WHERE v.is_fraud = 1) / nullif(count(v.is_fraud), 0) AS known_rate
FROM p LEFT JOIN v ON v.merchant = p.merchant AND v.txn_id <> p.txn_id AND v.since < p.p AND (v.until IS NULL OR v.until >= p.p)
GROUP BY 1, 2"""

COMMON_PURCHASE_POINTS_SQL = "WITH " + CURRENT + """,
f AS (SELECT cc_num, min(trans_date_trans_time) AS f FROM cur WHERE is_fraud = 1 GROUP BY 1),
e AS (SELECT merchant, count(DISTINCT cc_num) AS n FROM cur JOIN f USING (cc_num)
      WHERE trans_date_trans_time < f AND trans_date_trans_time >= f - INTERVAL 30 DAYS GROUP BY 1)
SELECT merchant, e.n AS n_compromised, count(DISTINCT cc_num) AS n_cards, e.n / count(DISTINCT cc_num) AS share
FROM cur JOIN e USING (merchant) GROUP BY merchant, e.n"""

# From l (test, feature, x): stability of each feature between the periods, on deciles of the first.
PSI_OF_VALUES = """
r AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS rn, count(*) OVER (PARTITION BY feature) AS n
      FROM l WHERE NOT test),
e AS (SELECT feature, x AS edge FROM r JOIN range(1, 10) g(k) ON rn = (k * n + 9) // 10),
b AS (SELECT feature, test, (SELECT count(*) FROM e WHERE e.feature = l.feature AND e.edge < l.x) AS bin FROM l),
sh AS (SELECT f.feature, k, greatest(0.0001, count(*) FILTER (WHERE test AND bin = k) / count(*) FILTER (WHERE test)) AS a,
              greatest(0.0001, count(*) FILTER (WHERE NOT test AND bin = k) / count(*) FILTER (WHERE NOT test)) AS e
       FROM b f CROSS JOIN range(10) g(k) GROUP BY 1, 2)
SELECT feature, sum((a - e) * ln(a / e)) AS psi FROM sh GROUP BY 1"""

VELOCITY_FEATURE_PSI_SQL = "WITH " + CURRENT + """,
c AS (SELECT *, trans_date_trans_time AS t FROM cur),
w AS (SELECT *, count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS n_1h,
             count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS n_24h,
             count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS n_7d
      FROM c),
l AS (SELECT t >= TIMESTAMP '2020-06-21 00:00:00' AS test, unnest(['n_1h', 'n_24h', 'n_7d']) AS feature,
             unnest([n_1h, n_24h, n_7d]) AS x FROM w),""" + PSI_OF_VALUES

FEATURE_PSI_DRIFT_SQL = "WITH " + CURRENT + """,
f AS (SELECT trans_date_trans_time >= TIMESTAMP '2020-06-21 00:00:00' AS test,
             ln(1 + amt) AS log_amt, hour(trans_date_trans_time) AS hour, ln(1 + city_pop) AS log_city_pop,
             date_diff('day', dob, CAST(trans_date_trans_time AS DATE)) / 365.25 AS age,
             2 * 6371 * asin(sqrt(pow(sin(radians(merch_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2))) AS dist_km
      FROM cur),
v AS (SELECT test, unnest(['log_amt', 'hour', 'dist_km', 'age', 'log_city_pop']) AS feature,
             unnest([log_amt, hour, dist_km, age, log_city_pop]) AS x FROM f),
l AS (SELECT * FROM v WHERE x IS NOT NULL),""" + PSI_OF_VALUES

QUARANTINE_INVALID_TRANSACTIONS_SQL = "WITH " + CURRENT + """
SELECT txn_id, ingested_at, reason FROM (
  SELECT *, CASE WHEN is_fraud IS NULL THEN 'label_missing' WHEN amt <= 0 THEN 'amount_not_positive'
                 WHEN category IS NULL THEN 'category_missing'
                 WHEN category <> lower(trim(category)) THEN 'category_not_canonical'
                 WHEN merch_lat IS NULL OR merch_long IS NULL THEN 'merchant_geo_missing'
                 WHEN dob IS NULL THEN 'dob_missing' WHEN city_pop IS NULL THEN 'city_pop_missing' END AS reason
  FROM cur) WHERE reason IS NOT NULL"""

TIME_SPLIT_MATERIALIZE_SQL = "WITH " + CURRENT + """
SELECT *, CASE WHEN trans_date_trans_time < TIMESTAMP '2020-06-21 00:00:00' THEN 'train' ELSE 'test' END AS split FROM cur"""

APPROX_MERCHANT_HEAVY_HITTERS_SQL = """
SELECT merchant, count(*) AS est_count FROM card_txn GROUP BY merchant
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_txn)"""

SCORE_PSI_BY_MONTH_SQL = "WITH " + CURRENT + "," + LATEST_CHAMPION + """,
s AS (SELECT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month,
             len([t FOR t IN [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9] IF score >= CAST(t AS DOUBLE)]) AS bin
      FROM lsc JOIN cur USING (txn_id) WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan%'),
sh AS (SELECT month, k, count(*) AS n, greatest(0.0001, count(*) FILTER (WHERE bin = k) / count(*)) AS a
       FROM s CROSS JOIN range(10) g(k) GROUP BY 1, 2),
f AS (SELECT k, a AS e FROM sh WHERE month = (SELECT min(month) FROM s))
SELECT month, any_value(n) AS n, sum((a - e) * ln(a / e)) AS psi FROM sh JOIN f USING (k) GROUP BY month"""


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for the jobs whose result SQL can state."""
    return {
        "class_balance": CLASS_BALANCE_SQL,
        "amount_by_class": AMOUNT_BY_CLASS_SQL,
        "fraud_rate_by_hour": FRAUD_RATE_BY_HOUR_SQL,
        "fraud_rate_by_category": FRAUD_RATE_BY_CATEGORY_SQL,
        "distance_by_class": DISTANCE_BY_CLASS_SQL,
        "split_summary": SPLIT_SUMMARY_SQL,
        "monthly_fraud_trend": MONTHLY_FRAUD_TREND_SQL,
        "fraud_rate_by_state": FRAUD_RATE_BY_STATE_SQL,
        "fraud_rate_by_age_band": FRAUD_RATE_BY_AGE_BAND_SQL,
        "fraud_rate_by_amount_band": FRAUD_RATE_BY_AMOUNT_BAND_SQL,
        "fraud_rate_by_hour_weekday": FRAUD_RATE_BY_HOUR_WEEKDAY_SQL,
        "merchant_fraud_loss_top": MERCHANT_FRAUD_LOSS_TOP_SQL,
        "card_activity_summary": CARD_ACTIVITY_SUMMARY_SQL,
        "category_split_coverage": CATEGORY_SPLIT_COVERAGE_SQL,
        "category_vocabulary": CATEGORY_VOCABULARY_SQL,
        "holder_profile_conflicts": HOLDER_PROFILE_CONFLICTS_SQL,
        "label_corrections": LABEL_CORRECTIONS_SQL,
        "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
        "orphan_scores": ORPHAN_SCORES_SQL,
        "score_latest_dedup": SCORE_LATEST_DEDUP_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "flag_transactions": FLAG_TRANSACTIONS_SQL,
        "cost_at_threshold": COST_AT_THRESHOLD_SQL,
        "threshold_sweep": THRESHOLD_SWEEP_SQL,
        "optimal_threshold": OPTIMAL_THRESHOLD_SQL,
        "cost_threshold_report": COST_THRESHOLD_REPORT_SQL,
        "cost_reduction": COST_REDUCTION_SQL,
        "cost_curves": COST_CURVES_SQL,
        "cost_sensitivity": COST_SENSITIVITY_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "average_precision": AVERAGE_PRECISION_SQL,
        "roc_auc": ROC_AUC_SQL,
        "precision_recall_curve": PRECISION_RECALL_CURVE_SQL,
        "roc_curve_points": ROC_CURVE_POINTS_SQL,
        "recall_at_alert_budget": RECALL_AT_ALERT_BUDGET_SQL,
        "score_calibration_bins": SCORE_CALIBRATION_BINS_SQL,
        "alert_volume_by_day": ALERT_VOLUME_BY_DAY_SQL,
        "top_missed_frauds": TOP_MISSED_FRAUDS_SQL,
        "cost_by_month": COST_BY_MONTH_SQL,
        "rolling_threshold_backtest": ROLLING_THRESHOLD_BACKTEST_SQL,
        "champion_challenger_cost": CHAMPION_CHALLENGER_COST_SQL,
        "threshold_by_category": THRESHOLD_BY_CATEGORY_SQL,
        "alert_precision_by_hour": ALERT_PRECISION_BY_HOUR_SQL,
        "label_delay_adjusted_cost": LABEL_DELAY_ADJUSTED_COST_SQL,
        "score_file_cost_report": SCORE_FILE_COST_REPORT_SQL,
        "burst_detection_delay": BURST_DETECTION_DELAY_SQL,
        "known_merchant_fraud_rate": KNOWN_MERCHANT_FRAUD_RATE_SQL,
        "common_purchase_points": COMMON_PURCHASE_POINTS_SQL,
        "approx_merchant_heavy_hitters": APPROX_MERCHANT_HEAVY_HITTERS_SQL,
        "score_psi_by_month": SCORE_PSI_BY_MONTH_SQL,
        "feature_psi_drift": FEATURE_PSI_DRIFT_SQL,
    }
