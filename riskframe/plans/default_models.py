"""Multi-term default models on the prepared tape: mixed logit, LASSO, forest.

- ``mixed_logit_fit``: unpenalised logit on categorical and numeric terms,
  solved exactly by Newton's method (one aggregate per step).
- ``lasso_path`` / ``cv_lasso`` / ``lasso_selected_refit``: L1 logits on
  about sixty standardised regressors (IRLS with working sets, every
  fold-penalty fit sharing each data pass, see ``models.lasso``), a fold
  column from a hash of the loan id, the one-standard-error rule and an
  unpenalised refit.
- ``score_applications_lasso``: that LASSO applied to new applications.
- ``lift_by_score_model``: lift tables of all these models over the same loans.
- ``forest_default_model``: MLlib random forest on sub-grade indicators.
- ``compare_default_models``: ROC curves of the grade logit and the chosen
  LASSO, stacked in one table.

The design table is persisted while models are fitted and released after.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import by_level, parse_percent
from riskframe.models.forest import fit_forest
from riskframe.models.lasso import LassoFit, fit_lasso_logits
from riskframe.models.logit import predict_proba, selected_terms
from riskframe.models.newton import SeparationError, newton_logit_fit, single_level_separation
from riskframe.operators import features as feat
from riskframe.operators.sets import stack_tagged
from riskframe.operators.windows import lift_table, roc_curve
from riskframe.plans.base import job_folder, load, write_table
from riskframe.plans.grade_model import grade_rates, grade_scores
from riskframe.plans.screening import labelled_loans, linear_probability
from riskframe.plans.tape import PREPARED_CATEGORICALS, dummy_source, model_features, prepare_features, prepared

# Terms of the mixed logit: categorical (first level is the baseline) and numeric.
MIXED_CATEGORICAL = ("grade", "emp_flag", "home_ownership", "pymnt_plan")
MIXED_NUMERIC = ("dti", "fico_range_high", "inq_last_6mths", "avg_cur_bal", "mort_acc", "num_sats",
                 "loan_inst_ratio")
# Numeric regressors of the LASSO design, next to the prepared tape's indicators.
LASSO_NUMERIC = (
    "revol_util", "loan_inst_ratio", "int_rate_sq", "curr_acc_status", "hist_acc_status", "loan_amnt",
    "int_rate", "installment", "annual_inc", "dti", "delinq_2yrs", "fico_range_high", "inq_last_6mths",
    "open_acc", "pub_rec", "revol_bal", "total_acc", "collections_12_mths_ex_med", "acc_now_delinq",
    "tot_coll_amt", "tot_cur_bal", "total_rev_hi_lim", "avg_cur_bal", "chargeoff_within_12_mths",
    "mort_acc", "num_accts_ever_120_pd", "num_sats", "pct_tl_nvr_dlq", "pub_rec_bankruptcies",
    "tax_liens", "tot_hi_cred_lim",
)
# Ownership levels common enough for an indicator of their own.
LASSO_OWNERSHIP = ("MORTGAGE", "OWN", "RENT")
FOLDS = 10
PENALTIES = 20
FOLD_SEED = 17
TERM_SCHEMA = "term string, estimate double"


def _given(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() == "double":
            cond = cond & ~F.isnan(c)
    return cond


def _no_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.filter(_given(df, cols))


def _wald(spark: SparkSession, coefs: dict[str, float], cov, terms: Sequence[str]) -> DataFrame:
    rows = []
    for i, t in enumerate(terms):
        se = math.sqrt(cov[i, i]) if cov[i, i] > 0 else None
        z = coefs[t] / se if se else None
        p = math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None
        rows.append((t, coefs[t], se, z, p))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double")


def mixed_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], dict]:
    table = _no_nulls(prepared(spark, data_dir), [*MIXED_CATEGORICAL, *MIXED_NUMERIC])
    levels = feat.collect_levels(feat.fit_levels(table, MIXED_CATEGORICAL))
    levels = {c: levels.get(c, []) for c in MIXED_CATEGORICAL}
    dummies = feat.one_hot_exprs(levels, drop_first=True)
    return table.withColumns(dummies), [*dummies, *MIXED_NUMERIC], levels


def fit_mixed(design: DataFrame, terms: Sequence[str], levels: dict) -> dict[str, float] | None:
    """Coefficients of the mixed logit, or None when the estimate does not exist."""
    all_levels = feat.one_hot_exprs(levels)
    if single_level_separation(design.withColumns(all_levels), "defaulted", list(all_levels)):
        return None
    try:
        return newton_logit_fit(design, "defaulted", terms, l2=0.0)[0]
    except SeparationError:
        return None


def mixed_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit on grade, employment flag, ownership, payment plan and seven numbers.

    Empty when the maximum-likelihood estimate does not exist (separation).
    """
    coefs = fit_mixed(*mixed_design(spark, data_dir)) or {}
    return spark.createDataFrame(list(coefs.items()), TERM_SCHEMA)


@dataclass
class LassoDesign:
    """Training rows and what is needed to build the same regressors for other rows."""

    rows: DataFrame  # loan_id, label, fold and the regressors
    names: list[str]
    levels: dict[str, list[str]]
    indicators: dict[str, Column]
    edges: tuple  # of the credit-line bins


def lasso_design(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> LassoDesign:
    """Prepared loans with every categorical indicator and the numeric regressors.

    Rows with a missing numeric regressor are dropped. Only level names
    reach the driver.
    """
    table, edges = prepare_features(load(spark, data_dir, "loan_tape"))
    levels = feat.collect_levels(feat.fit_levels(table, PREPARED_CATEGORICALS))
    levels = {c: levels.get(c, []) for c in PREPARED_CATEGORICALS}
    levels["home_ownership"] = [v for v in levels["home_ownership"] if v in LASSO_OWNERSHIP]
    indicators = feat.one_hot_exprs(levels, source=dummy_source(table))
    names = [*indicators, *LASSO_NUMERIC]
    fold = F.pmod(F.xxhash64(F.col("loan_id"), F.lit(FOLD_SEED)), F.lit(folds)).cast("int")
    rows = _no_nulls(table, LASSO_NUMERIC).withColumns(indicators).select(
        "loan_id", F.col("defaulted").cast("double").alias("label"), fold.alias("fold"),
        *[F.col(c).cast("double").alias(c) for c in names])
    return LassoDesign(rows.persist(), names, levels, indicators, edges)


def penalty_grid(design: DataFrame, names: Sequence[str], count: int = PENALTIES,
                 ratio: float = 0.01) -> list[float]:
    """Log-spaced penalties from the smallest one that zeroes every slope down to ``ratio`` of it.

    That one is the largest covariance of a standardised regressor with the
    label. One aggregate gives all of them.
    """
    row = design.agg(*[F.abs(F.try_divide(F.covar_pop(c, "label"), F.stddev_pop(c))).alias(f"c{i}")
                       for i, c in enumerate(names)]).first()
    best = max((v for v in row if v is not None), default=0.0)
    return [best * ratio ** (k / max(count - 1, 1)) for k in range(count)]


def _fit_all(design: DataFrame, names: Sequence[str], penalties: Sequence[float],
             folds: int = 0) -> tuple[list[LassoFit], list[LassoFit]]:
    """Every fold-penalty fit and every whole-design fit, all sharing each data pass."""
    tasks = [(fold, reg) for reg in penalties for fold in range(folds)] + [(-1, reg) for reg in penalties]
    fits = fit_lasso_logits(design, "label", names, tasks, fold="fold" if folds else None)
    return fits[:len(penalties) * folds], fits[len(penalties) * folds:]


def lasso_path(spark: SparkSession, data_dir: str, penalties: int = PENALTIES) -> DataFrame:
    """L1 coefficients per penalty, from the largest penalty down (one row per penalty and term)."""
    design = lasso_design(spark, data_dir)
    try:
        grid = penalty_grid(design.rows, design.names, penalties)
        _, models = _fit_all(design.rows, design.names, grid)
    finally:
        design.rows.unpersist()
    rows = []
    for k, (reg, m) in enumerate(zip(grid, models)):
        rows.append((k, reg, "intercept", float(m.intercept)))
        rows += [(k, reg, t, float(v)) for t, v in zip(design.names, m.coefficients)]
    return spark.createDataFrame(rows, "penalty_index int, penalty double, term string, estimate double")


def _cross_validate(design: DataFrame, names: Sequence[str],
                    penalties: Sequence[float], folds: int = FOLDS) -> tuple[list[tuple], list[LassoFit]]:
    """Held-out deviance per penalty, the one-standard-error choice, and the whole-design fits.

    A fold's deviance is twice the mean log loss on its held-out rows; the
    standard error of a penalty's mean is the population sd over folds
    divided by sqrt(folds - 1).
    """
    cv_fits, full = _fit_all(design, names, penalties, folds)
    by_penalty: dict[float, list[float]] = {}
    for fit in cv_fits:
        if fit.held_out_rows > 0:
            by_penalty.setdefault(fit.penalty, []).append(fit.held_out_deviance / fit.held_out_rows)
    ranked = sorted(((reg, float(np.mean(v)), float(np.std(v)) / math.sqrt(max(len(v) - 1, 1)))
                     for reg, v in by_penalty.items()), key=lambda t: -t[0])
    best = min(range(len(ranked)), key=lambda i: ranked[i][1])
    limit = ranked[best][1] + ranked[best][2]
    chosen = min(i for i in range(len(ranked)) if ranked[i][1] <= limit)
    rows = [(i, float(reg), m, se, i == best, i == chosen) for i, (reg, m, se) in enumerate(ranked)]
    return rows, full


def cv_lasso(spark: SparkSession, data_dir: str, penalties: int = PENALTIES, folds: int = FOLDS) -> DataFrame:
    """Cross-validated deviance per penalty, with the best and the one-SE choice marked."""
    design = lasso_design(spark, data_dir, folds)
    try:
        rows, _ = _cross_validate(design.rows, design.names, penalty_grid(design.rows, design.names, penalties), folds)
    finally:
        design.rows.unpersist()
    return spark.createDataFrame(rows, "penalty_index int, penalty double, mean_deviance double, "
                                       "se_deviance double, is_best boolean, is_chosen boolean")


def chosen_lasso(spark: SparkSession, data_dir: str) -> tuple[LassoDesign, LassoFit]:
    """The design and the model of the chosen penalty, fitted on all its rows.

    The whole-design fits of every penalty are made in the same passes as
    the cross-validation fits, so choosing costs no further fit.
    """
    design = lasso_design(spark, data_dir)
    rows, full = _cross_validate(design.rows, design.names, penalty_grid(design.rows, design.names))
    return design, full[next(r[0] for r in rows if r[5])]


def lasso_selected_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised refit on the terms the chosen LASSO keeps, with Wald statistics.

    Where every level of a categorical is kept, its first level is dropped
    so the refit is identified. Empty when the refit's estimate does not exist.
    """
    design, model = chosen_lasso(spark, data_dir)
    try:
        terms = spark.createDataFrame([(t, float(v)) for t, v in zip(design.names, model.coefficients)], TERM_SCHEMA)
        kept = [r.term for r in selected_terms(terms).collect()]
        kept.sort(key=design.names.index)
        for c in PREPARED_CATEGORICALS:
            group = [t for t in design.names if t.startswith(f"{c}_")]
            if group and all(t in kept for t in group):
                kept.remove(group[0])
        try:
            coefs, cov, _ = newton_logit_fit(design.rows, "label", kept, l2=0.0)
        except SeparationError:
            return spark.createDataFrame(
                [], "term string, estimate double, std_error double, z_value double, p_value double")
        return _wald(spark, coefs, cov, ["intercept", *kept])
    finally:
        design.rows.unpersist()


def score_applications_lasso(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default probability of every new application by the cross-validated LASSO.

    Writes ``model`` (terms and weights), ``levels``, ``bin_edges`` and
    ``scores``. An application that lacks a number has no probability.
    """
    out = job_folder(spark, "score_applications_lasso", out_dir)
    design, model = chosen_lasso(spark, data_dir)
    design.rows.unpersist()
    weights = [("intercept", model.intercept), *zip(design.names, map(float, model.coefficients))]
    write_table(spark.createDataFrame(weights, TERM_SCHEMA).withColumn("penalty", F.lit(model.penalty)), f"{out}/model")
    write_table(spark.createDataFrame([(c, i, v) for c, found in design.levels.items() for i, v in enumerate(found)],
                                      "column_name string, level_index int, level string"), f"{out}/levels")
    write_table(spark.createDataFrame([("earliest_cr_line", *design.edges)],
                                      "column_name string, lo_day int, hi_day int"), f"{out}/bin_edges")
    new = load(spark, data_dir, "loan_applications")
    new = model_features(new.withColumn("revol_util", parse_percent("revol_util")))
    new, _ = feat.equal_width_bins(new, "earliest_cr_line", out="cr_bin", edges=design.edges)
    p = F.when(_given(new, LASSO_NUMERIC), model.score(design.names))
    return write_table(new.withColumns(design.indicators).select(
        "app_id", p.alias("p_default"), F.lit(model.penalty).alias("penalty")), f"{out}/scores")


def lift_by_model(loans: DataFrame, scores: dict[str, Column], buckets: int = 10) -> DataFrame:
    """Lift table of any default models over the same loans; ``scores`` names a column for each model."""
    stacked = loans.select("loan_id", "defaulted", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), s.alias("score")) for m, s in scores.items()])))
    return lift_table(stacked, "defaulted", "score", "loan_id", buckets, by=["model"]).select(
        "model", "bucket", "n", "n_bad", "default_rate", "lift")


def lift_by_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift tables of the grade, mixed and LASSO models over the loans that all of them can score.

    The mixed model is left out when its estimate does not exist.
    """
    rates = {r["grade"]: r["rate"] for r in grade_rates(prepared(spark, data_dir)).collect()}
    mixed, terms, levels = mixed_design(spark, data_dir)
    coefs = fit_mixed(mixed, terms, levels)
    design, model = chosen_lasso(spark, data_dir)
    design.rows.unpersist()
    table, _ = prepare_features(load(spark, data_dir, "loan_tape"), edges=design.edges)
    loans = _no_nulls(table, [*MIXED_CATEGORICAL, *MIXED_NUMERIC, *LASSO_NUMERIC]).withColumns(
        feat.one_hot_exprs(levels, drop_first=True) | design.indicators)
    scores = {"grade": by_level("grade", rates), "lasso": model.score(design.names)}
    if coefs:
        scores["mixed"] = linear_probability(coefs, terms)
    return lift_by_model(loans, scores)


def forest_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (10 trees, depth 5, seed 0) on sub-grade indicators: p_default per loan."""
    rows = labelled_loans(spark, data_dir)
    levels = [r[0] for r in rows.select("sub_grade").filter(F.col("sub_grade").isNotNull())
              .distinct().orderBy("sub_grade").collect()]
    dummies = feat.one_hot_exprs({"sub_grade": levels})
    design = rows.select("loan_id", "sub_grade", "bad", *[e.alias(n) for n, e in dummies.items()]).persist()
    try:
        model = fit_forest(design, "bad", list(dummies), max_depth=5, seed=0, trees=10)
    finally:
        design.unpersist()
    return predict_proba(model, design).select("loan_id", "sub_grade", "bad", "p_default")


def compare_default_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curves (one point per distinct score) of the grade logit and the chosen LASSO."""
    design, model = chosen_lasso(spark, data_dir)
    try:
        lasso_scores = design.rows.select(
            "loan_id", F.col("label").cast("int").alias("defaulted"), model.score(design.names).alias("score"))
        lasso_roc = roc_curve(lasso_scores, "defaulted", "score", ties="group")
        grade = grade_scores(prepared(spark, data_dir)).withColumnRenamed("p_default", "score")
        grade_roc = roc_curve(grade, "defaulted", "score", ties="group")
        out = stack_tagged({"grade_logit": grade_roc, "lasso": lasso_roc}, tag="model")
        return out.select("model", "score", "tpr", "fpr")
    finally:
        design.rows.unpersist()
