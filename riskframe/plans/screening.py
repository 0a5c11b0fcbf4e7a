"""Loan screening: naive Bayes and L2 logits on the charged-off labels.

Training rows drop late, grace and default loans and the known bad records;
a loan is bad when charged off and good when current or fully paid.
Iterative fits run over a persisted training table, released after the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import indicator, nan_to_null, parse_percent, safe_div
from riskframe.models.bayes import fit_naive_bayes, predict_naive_bayes
from riskframe.models.logit import predict_label
from riskframe.models.newton import newton_logit
from riskframe.operators import aggregates as agg
from riskframe.operators import features as feat
from riskframe.operators.filters import drop_missing, filter_range
from riskframe.operators.joins import exclude_keys
from riskframe.operators.labels import label_loans
from riskframe.plans.base import job_folder, load, write_table

# The seven borrower features of the screen, in model order.
SCREEN_FEATURES = ("annual_inc", "loan_inst_ratio", "dti", "inq_last_6mths", "emp_na",
                   "home_other", "pub_rec")
# Class prior of the screen (good, bad); normalised before use.
SCREEN_PRIOR = {0: 0.999, 1: 0.01}


def borrower_features(df: DataFrame) -> DataFrame:
    """The seven screen features; NULL where an input is missing or a divisor is 0."""
    return df.withColumns({
        "annual_inc": nan_to_null("annual_inc"),
        "loan_inst_ratio": safe_div("loan_amnt", "installment"),
        "dti": nan_to_null("dti"),
        "inq_last_6mths": nan_to_null("inq_last_6mths"),
        "emp_na": indicator("emp_length", "n/a"),
        "home_other": indicator("home_ownership", "OTHER"),
        "pub_rec": nan_to_null("pub_rec"),
    })


def labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged-off labels minus known bad records."""
    tape = load(spark, data_dir, "loan_tape")
    return exclude_keys(label_loans(tape, "charged_off"), load(spark, data_dir, "bad_loan_ids"))


def usable_revol(df: DataFrame) -> DataFrame:
    """Rows whose parsed revolving utilisation is a number >= 0."""
    return filter_range(df, parse_percent("revol_util"), lo=0)


def screen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return borrower_features(usable_revol(labelled_loans(spark, data_dir)))


def complete(df: DataFrame, features: Sequence[str] = SCREEN_FEATURES) -> DataFrame:
    return drop_missing(df, features)


def screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the screen: labelled, usable revol_util, no NULL feature."""
    return complete(screen_candidates(spark, data_dir))


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class feature sums and smoothed log weights of the naive Bayes screen."""
    model = fit_naive_bayes(screen_rows(spark, data_dir), "bad", SCREEN_FEATURES, 1.0, SCREEN_PRIOR)
    return model.select("class_label", "feature", "feature_sum", "theta", "log_prior")


def loan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes screen: confusion counts and screened against unscreened returns.

    Fitting is one aggregate; the collected class weights become a column
    expression, and confusion counts and both portfolio results come from
    one more aggregate over the scored rows.
    """
    rows = screen_rows(spark, data_dir)
    model = fit_naive_bayes(rows, "bad", SCREEN_FEATURES, 1.0, SCREEN_PRIOR)
    scored = feat.loan_profit(predict_naive_bayes(rows, model, SCREEN_FEATURES))
    y, p = F.col("bad"), F.col("pred")
    screened = p == 0
    out = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.sum("loan_amnt").alias("capital_all"),
        F.sum("profit").alias("profit_all"),
        F.sum(F.when(screened, F.col("loan_amnt"))).alias("capital_screened"),
        F.sum(F.when(screened, F.col("profit"))).alias("profit_screened"),
    )
    return out.select(
        "n", "tp", "tn", "fp", "fn",
        safe_div(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        safe_div("tp", F.col("tp") + F.col("fn")).alias("sensitivity"),
        safe_div("tn", F.col("tn") + F.col("fp")).alias("specificity"),
        "capital_all", "profit_all", safe_div("profit_all", "capital_all").alias("return_all"),
        "capital_screened", "profit_screened",
        safe_div("profit_screened", "capital_screened").alias("return_screened"))


def linear_probability(coefs: dict[str, float], features: Sequence[str]) -> Column:
    """Logistic probability from named coefficients; NULL when a feature is NULL."""
    eta = F.lit(coefs["intercept"])
    for f in features:
        eta = eta + F.col(f) * F.lit(coefs[f])
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def fit_l2(rows: DataFrame, label: str, names: Sequence[str], c: float = 1.0) -> dict[str, float]:
    """Coefficients of the L2 logit ``0.5*|w|^2/C + sum(log loss)`` at its exact optimum."""
    return newton_logit(rows, label, names, l2=1.0 / c)


def model_terms(spark: SparkSession, cmap: dict[str, float], names: Sequence[str]) -> DataFrame:
    rows = [("intercept", cmap["intercept"])] + [(t, cmap[t]) for t in names]
    return spark.createDataFrame(rows, "term string, estimate double")


def ridge_logit_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logit on the seven screen features, with dropped rows and in-sample confusion."""
    cand = screen_candidates(spark, data_dir)
    rows = complete(cand)
    cmap = fit_l2(rows, "bad", SCREEN_FEATURES)
    scored = cand.withColumn("pred", predict_label(linear_probability(cmap, SCREEN_FEATURES)))
    stats = scored.agg(
        F.count_if(F.col("pred").isNull()).alias("n_dropped"),
        F.count_if((F.col("bad") == 1) & (F.col("pred") == 1)).alias("tp"),
        F.count_if((F.col("bad") == 0) & (F.col("pred") == 0)).alias("tn"),
        F.count_if((F.col("bad") == 0) & (F.col("pred") == 1)).alias("fp"),
        F.count_if((F.col("bad") == 1) & (F.col("pred") == 0)).alias("fn")).first()
    return model_terms(spark, cmap, SCREEN_FEATURES).select(
        "term", "estimate", *[F.lit(stats[k]).cast("bigint").alias(k)
                              for k in ("n_dropped", "tp", "tn", "fp", "fn")])


def score_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the L2 screen logit, save it with its feature names, and score new applications.

    Applications are never used for fitting; one with a NULL feature or a
    zero instalment gets NULL scores.
    """
    out = job_folder(spark, "score_applications", out_dir)
    cmap = fit_l2(screen_rows(spark, data_dir), "bad", SCREEN_FEATURES)
    # The saved model: one row per term, the feature names with their weights.
    write_table(model_terms(spark, cmap, SCREEN_FEATURES), f"{out}/model")
    apps = borrower_features(load(spark, data_dir, "loan_applications"))
    p = linear_probability(cmap, SCREEN_FEATURES)
    scores = apps.select("app_id", p.alias("p_default")).withColumn(
        "predicted_bad", predict_label(F.col("p_default")))
    return write_table(scores, f"{out}/scores")


def indicator_design(rows: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """0/1 indicators for each non-NULL level present (NULL gives zeros)."""
    levels = [r[0] for r in rows.select(column).filter(F.col(column).isNotNull())
              .distinct().orderBy(column).collect()]
    names = [f"{column}_{lv}" for lv in levels]
    return feat.one_hot(rows, [column], {column: levels}), names


def subgrade_fit(spark: SparkSession, data_dir: str):
    design, names = indicator_design(labelled_loans(spark, data_dir), "sub_grade")
    cmap = fit_l2(design, "bad", names)
    return design, names, cmap


def ridge_logit_subgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logit of charged-off default on the sub-grade indicators."""
    _, names, cmap = subgrade_fit(spark, data_dir)
    return model_terms(spark, cmap, names)


def subgrade_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean predicted default probability and observed rate per sub-grade."""
    design, names, cmap = subgrade_fit(spark, data_dir)
    scored = design.withColumn("p", linear_probability(cmap, names))
    return agg.score_profile(scored, "sub_grade", "p", "bad")


def ridge_logit_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logit of charged-off default on employment-length indicators."""
    design, names = indicator_design(usable_revol(labelled_loans(spark, data_dir)), "emp_length")
    cmap = fit_l2(design, "bad", names)
    return model_terms(spark, cmap, names)
