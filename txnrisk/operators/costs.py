"""Cost-based alert decisions over a score table (amt, is_fraud, score).

A false alarm costs a fixed review fee; a missed fraud costs its amount;
a caught fraud costs nothing.  The grid sweep reads the scores once:

1. every row gets ``level`` = how many grid thresholds it reaches
   (score >= i/20), a sum of comparisons;
2. rows collapse to at most 2 x 20 (level, label) buckets holding a count
   and an exact-cents amount, with map-side partial aggregation;
3. each bucket is expanded over the 19 grid indexes and summed per index.

The false-alarm cost is applied last, so any number of cost scenarios reuse
the same counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.features import hour_of_day
from txnrisk.functions.money import MONEY, as_money, bankers_dollars, money_sum, money_sum_if
from txnrisk.operators.running import attach_one_row

GRID = tuple(i / schema.GRID_DENOMINATOR for i in range(1, schema.GRID_DENOMINATOR))


def grid_level(score: Column, thresholds: Sequence[float] = GRID) -> Column:
    """Number of thresholds t with score >= t."""
    total = F.lit(0)
    for t in thresholds:
        total = total + F.when(score >= F.lit(float(t)), 1).otherwise(0)
    return total


def flag_transactions(scored: DataFrame, threshold: float = schema.DEFAULT_THRESHOLD) -> DataFrame:
    """Adds flag = 1 when score >= threshold (the threshold is compared as given)."""
    return scored.withColumn("flag", (F.col("score") >= F.lit(float(threshold))).cast("int"))


def cost_at_threshold(scored: DataFrame, threshold: float = schema.DEFAULT_THRESHOLD,
                      fp_cost: float = schema.DEFAULT_FP_COST) -> DataFrame:
    """One row: total_cost, missed_amount, false_positives at one threshold (unrounded)."""
    flag = F.col("score") >= F.lit(float(threshold))
    agg = scored.agg(
        money_sum_if((F.col("is_fraud") == 1) & ~flag, "amt").alias("missed"),
        F.count_if((F.col("is_fraud") == 0) & flag).alias("false_positives"),
    )
    fee = F.lit(fp_cost).cast("decimal(18,4)")
    return agg.select(
        (F.col("missed") + fee * F.col("false_positives")).cast("double").alias("total_cost"),
        F.col("missed").cast("double").alias("missed_amount"),
        F.col("false_positives").cast("bigint"),
    )


def _level_buckets(scored: DataFrame, by: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    return scored.groupBy(*by, grid_level(F.col("score"), thresholds).alias("level"), "is_fraud").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("amt").alias("amt_sum"),
    )


def sweep_counts(scored: DataFrame, by: Sequence[str] = (), thresholds: Sequence[float] = GRID) -> DataFrame:
    """Per (by, threshold number i): caught, missed, false alarms, true negatives, missed amount.

    Without ``by`` an empty input still yields a zero row per threshold.
    """
    thresholds = sorted({float(t) for t in thresholds})
    buckets = _level_buckets(scored, by, thresholds)
    idx = F.explode(F.sequence(F.lit(1), F.lit(len(thresholds)))).alias("i")
    expanded = buckets.select(*by, "level", "is_fraud", "n", "amt_sum", idx)
    flagged = F.col("level") >= F.col("i")
    fraud = F.col("is_fraud") == 1
    legit = F.col("is_fraud") == 0

    def count_when(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    counts = expanded.groupBy(*by, "i").agg(
        count_when(fraud & flagged).alias("frauds_caught"),
        count_when(fraud & ~flagged).alias("frauds_missed"),
        count_when(legit & flagged).alias("false_positives"),
        count_when(legit & ~flagged).alias("true_negatives"),
        F.coalesce(F.sum(F.when(fraud & ~flagged, F.col("amt_sum"))),
                   F.lit(0).cast(MONEY)).cast("decimal(28,2)").alias("missed_amt"),
    )
    if not by:
        spark = scored.sparkSession
        grid = spark.range(1, len(thresholds) + 1).select(F.col("id").cast("int").alias("i"))
        counts = grid.join(F.broadcast(counts), "i", "left").select(
            "i",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("frauds_caught", "frauds_missed", "false_positives", "true_negatives")],
            F.coalesce(F.col("missed_amt"), F.lit(0).cast("decimal(28,2)")).alias("missed_amt"),
        )
    return counts.withColumn("threshold", F.element_at(F.array(*map(F.lit, thresholds)), F.col("i")))


def _fee(fp_cost) -> Column:
    if isinstance(fp_cost, Column):
        return fp_cost.cast("decimal(18,4)")
    return F.lit(float(fp_cost)).cast("decimal(18,4)")


def exact_total(fp_cost) -> Column:
    """Unrounded total: missed amount + fee x false alarms, as an exact decimal."""
    return F.col("missed_amt") + _fee(fp_cost) * F.col("false_positives")


def threshold_sweep(scored: DataFrame, fp_cost: float = schema.DEFAULT_FP_COST,
                    by: Sequence[str] = (), thresholds: Sequence[float] = GRID) -> DataFrame:
    """One row per threshold; money columns rounded alone, half to even."""
    counts = sweep_counts(scored, by, thresholds)
    review = _fee(fp_cost) * F.col("false_positives")
    return counts.select(
        *by,
        "threshold", "frauds_caught", "frauds_missed", "false_positives",
        bankers_dollars(F.col("missed_amt")).alias("missed_fraud_usd"),
        bankers_dollars(review).alias("review_cost_usd"),
        bankers_dollars(exact_total(fp_cost)).alias("total_cost_usd"),
    )


def optimal_threshold(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sweep row with the least rounded total; ties go to the lowest threshold."""
    w = Window.partitionBy(*by).orderBy(F.col("total_cost_usd").asc(), F.col("threshold").asc())
    return sweep.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def mark_optimal(sweep: DataFrame, cost_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds is_optimal, true on the one row per group with least cost, lowest threshold."""
    w = Window.partitionBy(*by).orderBy(F.col(cost_col).asc(), F.col("threshold").asc())
    return sweep.withColumn("is_optimal", F.row_number().over(w) == 1)


def cost_reduction(scored: DataFrame, fp_cost: float = schema.DEFAULT_FP_COST,
                   baseline: float = schema.DEFAULT_THRESHOLD) -> DataFrame:
    """Optimal grid threshold against a fixed baseline threshold, in dollars and percent.

    The optimum ranks rounded totals; the baseline cost is unrounded.
    """
    best = optimal_threshold(threshold_sweep(scored, fp_cost)).select(
        F.col("threshold").alias("optimal_threshold"),
        F.col("total_cost_usd").alias("optimal_cost"),
    )
    base = cost_at_threshold(scored, baseline, fp_cost).select(
        F.col("total_cost").alias("baseline_cost"))
    out = attach_one_row(best, base)
    b = F.col("baseline_cost").cast("decimal(28,4)")
    o = F.col("optimal_cost").cast("decimal(28,4)")
    pct = F.bround(F.lit(100) * (b - o) / b, 1).cast("double")
    return out.select("optimal_threshold", "optimal_cost", "baseline_cost",
                      F.when(F.col("baseline_cost") != 0, pct).alias("reduction_pct"))


def scenario_costs(counts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Unrounded total cost for every (scenario, grid threshold).

    ``scenarios`` is a small dimension (scenario, fp_cost_usd).  Its rows are
    gathered into one array next to the 19 count rows and expanded, so no
    join is needed.
    """
    tagged = counts.select(
        "threshold", "missed_amt", "false_positives",
        F.lit(None).cast("struct<scenario:string,fp_cost:double>").alias("_s"),
    ).unionByName(scenarios.select(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("decimal(28,2)").alias("missed_amt"),
        F.lit(None).cast("bigint").alias("false_positives"),
        F.struct(F.col("scenario"), F.col("fp_cost_usd").cast("double").alias("fp_cost")).alias("_s"),
    ))
    # Both parts are bounded (19 grid rows, a handful of scenarios): one window gathers them.
    gathered = tagged.withColumn("_all", F.collect_list("_s").over(Window.partitionBy()))
    rows = gathered.filter(F.col("threshold").isNotNull()).select(
        "threshold", "missed_amt", "false_positives", F.explode("_all").alias("_s"))
    return rows.select(
        F.col("_s.scenario").alias("scenario"),
        F.col("_s.fp_cost").alias("fp_cost"),
        "threshold",
        exact_total(F.col("_s.fp_cost")).alias("_exact"),
    )


def cost_curves(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Unrounded total cost per scenario and grid threshold, with each optimum marked."""
    costs = scenario_costs(sweep_counts(scored), scenarios)
    marked = mark_optimal(costs, "_exact", ["scenario"])
    return marked.select("scenario", "fp_cost", "threshold",
                         F.col("_exact").cast("double").alias("total_cost"), "is_optimal")


def cost_sensitivity(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario: the threshold with least unrounded cost (lowest on ties) and that cost."""
    costs = scenario_costs(sweep_counts(scored), scenarios)
    best = costs.groupBy("scenario", "fp_cost").agg(
        F.min(F.struct(F.col("_exact"), F.col("threshold"))).alias("b"))
    return best.select("scenario", "fp_cost",
                       F.col("b.threshold").alias("optimal_threshold"),
                       F.col("b._exact").cast("double").alias("min_total_cost"))


def optimal_threshold_cost_range(scored: DataFrame) -> DataFrame:
    """For each grid threshold, the false-alarm costs c >= 0 at which it is cheapest.

    Cost at c is M(t) + c F(t).  Threshold i beats a lower threshold j only
    strictly (ties go to the lower one) and a higher one weakly, which bounds
    c from below and above.  c_low and c_high are the infimum and supremum
    of that set; c_high is null when unbounded.  Works on the 19 sweep rows.
    """
    counts = sweep_counts(scored).select(
        "i", "threshold",
        F.col("missed_amt").cast("double").alias("m"),
        F.col("false_positives").cast("double").alias("f"),
    )
    line = F.struct("i", "m", "f")
    # The 19 grid rows are gathered into one array beside each row (a bounded window).
    gathered = counts.withColumn("_all", F.collect_list(line).over(Window.partitionBy()))
    inf = F.lit(float("inf"))
    m, f = F.col("m"), F.col("f")

    def lower_bound(o):
        # Lower threshold o: need m + c f < o.m + c o.f strictly (ties go to o).
        df, dm = f - o["f"], o["m"] - m
        return (F.when(df < 0, dm / df)
                .when(dm > 0, F.lit(float("-inf")))
                .otherwise(inf))            # equal lines or o always cheaper: never optimal

    def upper_bound(o):
        # Higher threshold o: need m + c f <= o.m + c o.f.
        df, dm = f - o["f"], o["m"] - m
        return (F.when(df > 0, dm / df)
                .when(dm >= 0, inf)
                .otherwise(F.lit(float("-inf"))))   # o always cheaper: never optimal

    lows = F.transform(F.filter("_all", lambda o: o["i"] < F.col("i")), lower_bound)
    highs = F.transform(F.filter("_all", lambda o: o["i"] > F.col("i")), upper_bound)
    strict_lo = F.coalesce(F.array_max(lows), F.lit(float("-inf")))
    hi = F.coalesce(F.array_min(highs), inf)
    lo = F.greatest(strict_lo, F.lit(0.0))
    b = gathered.select("threshold", strict_lo.alias("slo"), lo.alias("lo"), hi.alias("hi"))
    feasible = (F.col("slo") < inf) & (
        (F.col("lo") < F.col("hi")) | ((F.col("lo") == F.col("hi")) & (F.col("slo") < 0)))
    return b.filter(feasible).select(
        "threshold",
        F.col("lo").alias("c_low"),
        F.when(F.col("hi") < inf, F.col("hi")).alias("c_high"),
    )


def confusion_matrix(scored: DataFrame, threshold: float = schema.DEFAULT_THRESHOLD) -> DataFrame:
    """Four rows (actual, predicted, n); empty cells give 0."""
    flag = F.col("score") >= F.lit(float(threshold))
    fraud = F.col("is_fraud") == 1
    agg = scored.agg(
        F.count_if(~fraud & ~flag).alias("c00"), F.count_if(~fraud & flag).alias("c01"),
        F.count_if(fraud & ~flag).alias("c10"), F.count_if(fraud & flag).alias("c11"),
    )
    return agg.select(F.expr(
        "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (actual, predicted, n)"
    )).select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
              F.col("n").cast("bigint"))


def classification_report(scored: DataFrame, threshold: float = schema.DEFAULT_THRESHOLD,
                          digits: int = 3) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages.

    Any 0/0 is 0; metrics rounded half to even.
    """
    flag = F.col("score") >= F.lit(float(threshold))
    fraud = F.col("is_fraud") == 1
    c = scored.agg(
        F.count_if(~fraud & ~flag).alias("tn"), F.count_if(~fraud & flag).alias("fp"),
        F.count_if(fraud & ~flag).alias("fn"), F.count_if(fraud & flag).alias("tp"),
    )

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    m = c.select(
        div(tn, tn + fn).alias("p0"), div(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        div(tp, tp + fp).alias("p1"), div(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        div(tp + tn, n).alias("acc"), n.alias("n"),
    ).withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})

    def weighted(a, b):
        return div(a * F.col("s0") + b * F.col("s1"), F.col("n"))

    def row(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("bigint").alias("support"))

    col = F.col
    rows = m.select(F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", col("acc"), col("acc"), col("acc"), col("n")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
            (col("f0") + col("f1")) / 2, col("n")),
        row("weighted avg", weighted(col("p0"), col("p1")), weighted(col("r0"), col("r1")),
            weighted(col("f0"), col("f1")), col("n")),
    ).alias("r")).select(F.explode("r").alias("r"))
    return rows.select(
        F.col("r.label").alias("label"),
        F.bround("r.precision", digits).alias("precision"),
        F.bround("r.recall", digits).alias("recall"),
        F.bround("r.f1", digits).alias("f1"),
        F.col("r.support").cast("bigint").alias("support"),
    )


def cost_by_period(scored: DataFrame, period: Column, name: str,
                   threshold: float, fp_cost: float = schema.DEFAULT_FP_COST) -> DataFrame:
    """Missed amount, false alarms and total cost per period at one threshold."""
    flag = F.col("score") >= F.lit(float(threshold))
    agg = scored.groupBy(period.alias(name)).agg(
        money_sum_if((F.col("is_fraud") == 1) & ~flag, "amt").alias("missed_amt"),
        F.count_if((F.col("is_fraud") == 0) & flag).alias("false_positives"),
    )
    return agg.select(
        name, as_money(F.col("missed_amt")).alias("missed_amt"), "false_positives",
        as_money(F.col("missed_amt") + _fee(fp_cost) * F.col("false_positives")).alias("total_cost"),
    )


def alert_volume(scored: DataFrame, period: Column, name: str, threshold: float) -> DataFrame:
    """Alerts, catches, false alarms and missed fraud amount per period."""
    flag = F.col("score") >= F.lit(float(threshold))
    fraud = F.col("is_fraud") == 1
    return scored.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count_if(flag).alias("n_alerts"),
        F.count_if(fraud & flag).alias("frauds_caught"),
        F.count_if(~fraud & flag).alias("false_alarms"),
        as_money(money_sum_if(fraud & ~flag, "amt")).alias("missed_amt"),
    )


def rolling_threshold_backtest(scored: DataFrame, fp_cost: float = schema.DEFAULT_FP_COST) -> DataFrame:
    """Choose each month's threshold on the previous calendar month; price it on the month.

    One grid sweep grouped by month gives every (month, threshold) cost; the
    previous month's choice is matched by an equi-join on the month key.
    """
    month = F.trunc(F.col("trans_date_trans_time"), "month").cast("date")
    counts = sweep_counts(scored.withColumn("month", month), ["month"])
    costs = counts.select("month", "threshold", exact_total(fp_cost).alias("cost"))
    best = costs.groupBy("month").agg(F.min(F.struct("cost", "threshold")).alias("b"))
    chosen = best.select(F.add_months("month", 1).cast("date").alias("month"),
                         F.col("b.threshold").alias("chosen_threshold"))
    realized = costs.join(chosen, "month").filter(F.col("threshold") == F.col("chosen_threshold"))
    out = realized.join(best, "month")
    return out.select(
        "month", "chosen_threshold",
        F.col("cost").cast("double").alias("realized_cost"),
        F.col("b.cost").cast("double").alias("best_cost"),
        (F.col("cost") - F.col("b.cost")).cast("double").alias("regret"),
    )


def top_missed_frauds(scored: DataFrame, threshold: float, k: int = 20) -> DataFrame:
    """The k largest frauds scored below the threshold (ties by txn_id)."""
    missed = scored.filter((F.col("is_fraud") == 1) & (F.col("score") < F.lit(float(threshold))))
    return missed.orderBy(F.col("amt").desc(), F.col("txn_id").asc()).limit(k)


def threshold_by_category(scored: DataFrame, fp_cost: float = schema.DEFAULT_FP_COST) -> DataFrame:
    """Each category's cheapest threshold, beside the one that is cheapest over all rows.

    Categories that differ only in case or outer spaces are one; rows without
    a category form a group of their own.
    """
    named = scored.withColumn("category", F.lower(F.trim("category")))
    counts = sweep_counts(named, ["category"]).withColumn("_exact", exact_total(fp_cost))
    everywhere = counts.groupBy("threshold").agg(bankers_dollars(F.sum("_exact")).alias("cost")).agg(
        F.min(F.struct("cost", "threshold"))["threshold"].alias("global_threshold"))
    choice = F.struct(bankers_dollars(F.col("_exact")).alias("cost"), F.col("threshold"), F.col("false_positives"))
    best = attach_one_row(counts, everywhere).groupBy("category", "global_threshold").agg(
        F.max(F.col("frauds_caught") + F.col("frauds_missed") + F.col("false_positives") + F.col("true_negatives")).alias("n"),
        F.min(choice).alias("own"), F.max(F.when(F.col("threshold") == F.col("global_threshold"), choice)).alias("shared"))
    return best.select(
        "category", "n", F.col("own.threshold").alias("best_threshold"), F.col("own.cost").alias("best_cost"),
        "global_threshold", F.col("shared.cost").alias("global_cost"),
        (F.col("shared.false_positives") - F.col("own.false_positives")).alias("extra_false_alarms"))


def alert_precision_by_hour(scored: DataFrame, threshold: float) -> DataFrame:
    """Alerts and the share of them that is fraud, for every hour of the day."""
    alerts = scored.filter(F.col("score") >= F.lit(float(threshold)))
    found = alerts.groupBy(hour_of_day().cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("a"), F.count_if(F.col("is_fraud") == 1).alias("f"))
    hours = scored.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(found, "hour", "left").select(
        "hour", F.coalesce("a", F.lit(0)).alias("n_alerts"), F.coalesce("f", F.lit(0)).alias("n_fraud"),
        (F.col("f") / F.col("a")).alias("precision"))


def settled_cost(scored: DataFrame, as_of: DataFrame, threshold: float, settle_days: int = 60,
                 fp_cost: float = schema.DEFAULT_FP_COST) -> DataFrame:
    """Alerting cost over rows whose label has had ``settle_days`` to be corrected, as one row.

    ``scored`` carries ``first_stored``; ``as_of`` is one row with the time up
    to which the log reaches.  Days are of 24 hours in every time zone.
    """
    age = F.unix_micros("as_of") - F.unix_micros("first_stored")
    rows = attach_one_row(scored, as_of).withColumn("_final", age >= settle_days * 86_400_000_000)
    flag = F.col("score") >= F.lit(float(threshold))
    missed = F.col("_final") & (F.col("is_fraud") == 1) & ~flag
    found = rows.agg(
        F.count_if("_final").alias("n_final"), F.count_if(~F.col("_final")).alias("n_pending"),
        F.count_if(missed).alias("frauds_missed"),
        F.count_if(F.col("_final") & (F.col("is_fraud") == 0) & flag).alias("false_positives"),
        as_money(money_sum_if(missed, "amt")).alias("missed_amt"))
    total = as_money(F.col("missed_amt") + _fee(fp_cost) * F.col("false_positives"))
    return attach_one_row(found, as_of).select("as_of", *found.columns, total.alias("total_cost"))
