"""Checks of the default models before and after use.

How far new applications have moved from the loans the models know, how
strict a screen should be, and how well the models do on years they have not
seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import by_level, safe_div
from riskframe.models.bayes import fit_naive_bayes, naive_bayes_scores
from riskframe.models.logit import group_rates
from riskframe.operators import features as feat
from riskframe.operators.ordering import running_totals
from riskframe.plans.base import load
from riskframe.plans.screening import SCREEN_FEATURES, SCREEN_PRIOR, fit_l2, linear_probability, screen_rows
from riskframe.plans.tape import TAPE_CATEGORICALS

FITS_AT_ONCE = 4


def _null_shares(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Share of NULL or NaN per column: one aggregate, then one row per column."""
    missing = lambda c: F.col(c).isNull() | F.isnan(c) if df.schema[c].dataType.typeName() == "double" \
        else F.col(c).isNull()
    return df.agg(*[F.avg(missing(c).cast("double")).alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", out)


def _value_counts(old: DataFrame, new: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """column_name, value and how often each table has it (n_old, n_new); NULL and NaN are left out."""
    tagged = [df.select(F.lit(i).alias("_new"), *[F.col(c).cast(kind).alias(c) for c in columns])
              .unpivot(["_new"], list(columns), "column_name", "value") for i, df in enumerate((old, new))]
    values = tagged[0].union(tagged[1]).where("value IS NOT NULL")
    if kind == "double":
        values = values.where(~F.isnan("value"))
    return values.groupBy("column_name", "value").agg(
        F.count_if(F.col("_new") == 0).alias("n_old"), F.count_if(F.col("_new") == 1).alias("n_new"))


def drift(old: DataFrame, new: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per column: share of NULLs in both tables and the distance of their distributions (0 to 1).

    Numbers: the largest gap between the cumulative shares. Categories: half
    the summed gaps between the shares. NULL where a table has no value.
    """
    counts = running_totals(_value_counts(old, new, numbers, "double"), ["value"], by=["column_name"],
                            sums={"old": F.col("n_old"), "new": F.col("n_new")}, totals=True)
    steps = counts.groupBy("column_name").agg(F.max(F.abs(
        safe_div("old", "old_total") - safe_div("new", "new_total"))).alias("distance"))

    levels = _value_counts(old, new, categories, "string")
    sizes = levels.groupBy("column_name").agg(F.sum("n_old").alias("old_total"), F.sum("n_new").alias("new_total"))
    shares = levels.join(sizes, "column_name").groupBy("column_name").agg((F.sum(F.abs(
        safe_div("n_old", "old_total") - safe_div("n_new", "new_total"))) / 2).alias("distance"))

    columns = [*numbers, *categories]
    return (_null_shares(old, columns, "null_share_tape").join(_null_shares(new, columns, "null_share_new"), "column_name")
            .join(steps.union(shares), "column_name", "left"))


def drift_columns(old: DataFrame, new: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric and categorical columns that both tables have."""
    shared = [f for f in old.schema if f.name in new.columns]
    return ([f.name for f in shared if f.dataType.typeName() in ("double", "long")],
            [f.name for f in shared if f.name in TAPE_CATEGORICALS])


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new applications have moved from the originations tape, column by column."""
    tape, new = load(spark, data_dir, "loan_tape"), load(spark, data_dir, "loan_applications")
    return drift(tape, new, *drift_columns(tape, new))


def known_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the loan screen whose employment length is given, with their profit."""
    return feat.loan_profit(screen_rows(spark, data_dir).where("emp_length IS NOT NULL"))


def screen_scores(rows: DataFrame) -> dict[str, Column]:
    """Both screening models fitted on ``rows``, as columns that grow with the risk.

    naive_bayes: log-odds of bad; ridge: probability of bad. A model that
    needs both classes has NULL scores when one is missing.
    """
    classes = naive_bayes_scores(fit_naive_bayes(rows, "bad", SCREEN_FEATURES, 1.0, SCREEN_PRIOR).collect(),
                                 SCREEN_FEATURES)
    if len(classes) < 2:
        return dict.fromkeys(("naive_bayes", "ridge"), F.lit(None).cast("double"))
    return {"naive_bayes": classes[1] - classes[0],
            "ridge": linear_probability(fit_l2(rows, "bad", SCREEN_FEATURES), SCREEN_FEATURES)}


def stacked(scores: dict[str, Column]) -> Column:
    """One row per model: model and score."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("model"), s.alias("score")) for m, s in scores.items()]))


def cutoff_curve(rows: DataFrame, scores: dict[str, Column]) -> DataFrame:
    """Capital, profit and avoided bad loans when the safest 1 to 100 percent are bought."""
    scored = rows.select("loan_id", "loan_amnt", "profit", "bad", stacked(scores))
    bought = running_totals(scored, ["score", "loan_id"], by=["model"], position="n_bought", totals=True, sums={
        "capital": F.col("loan_amnt"), "sum_profit": F.col("profit"), "n_bad": F.col("bad").cast("bigint")})
    # The percents that end at this row: n_bought = percent * n / 100, rounded up.
    ends = bought.withColumns({"lo": F.expr("int(100 * (n_bought - 1) div n_bought_total) + 1"),
                               "hi": F.expr("int(100 * n_bought div n_bought_total)")}).where("lo <= hi")
    return ends.select(
        "model", F.explode(F.sequence("lo", "hi")).alias("percent"),
        F.col("n_bought").cast("bigint").alias("n_bought"), "capital", F.col("sum_profit").alias("profit"),
        safe_div("sum_profit", "capital").alias("ret"),
        (1 - safe_div("n_bad", "n_bad_total")).alias("bad_avoided"))


def screen_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, capital and avoided defaults by how many loans the screen lets through, safest first."""
    rows = known_employment(spark, data_dir).persist()
    try:
        return cutoff_curve(rows, screen_scores(rows))
    finally:
        rows.unpersist()


def ranking_power(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """auc per group: how often a bad row scores above another one, ties counting half."""
    counts = scored.groupBy(*by, "score").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("other"))
    steps = running_totals(counts, ["score"], by=by, sums={"below": F.col("other")})
    won = F.sum(F.col("bad") * (F.col("below") - F.col("other") / 2))
    return steps.groupBy(*by).agg(safe_div(won, F.sum("bad") * F.sum("other")).alias("auc"))


def backtest(rows: DataFrame) -> DataFrame:
    """Fit on the loans of all earlier issue years, score each year's, and report per year and model.

    ``rows`` have issue_year, grade, bad, profit, loan_amnt and the screen's
    features. Years whose earlier loans don't hold both classes are left out.
    """
    sizes = rows.groupBy("issue_year").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")).orderBy(
        "issue_year").collect()
    seen, bad, years = 0, 0, []
    for year in sizes:
        if 0 < bad < seen:
            years.append((year["issue_year"], seen, bad))
        seen, bad = seen + year["n"], bad + year["bad"]

    def score(year: int, n: int, n_bad: int) -> DataFrame:
        past = rows.where(F.col("issue_year") < year)
        grades = {r["grade"]: r["rate"] for r in group_rates(past, "bad", "grade").collect()}
        scores = {"grade": by_level("grade", grades, n_bad / n), **screen_scores(past)}
        return rows.where(F.col("issue_year") == year).select(
            "issue_year", F.lit(n).cast("bigint").alias("n_train"), "bad", "profit", "loan_amnt", stacked(scores))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:  # the years don't depend on each other
        tests = list(pool.map(lambda year: score(*year), years))
    if not tests:
        tests = [rows.limit(0).select("issue_year", F.lit(0).cast("bigint").alias("n_train"), "bad", "profit",
                                      "loan_amnt", F.lit("").alias("model"), F.lit(0.0).alias("score"))]
    scored = tests[0]
    for test in tests[1:]:
        scored = scored.union(test)
    # Log-odds of 0 are a probability of 0.5.
    safe = F.col("score") <= F.when(F.col("model") == "naive_bayes", 0.0).otherwise(0.5)
    by = ["issue_year", "model"]
    returns = scored.groupBy(*by).agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.sum("bad").alias("n_bad"),
        safe_div(F.sum("profit"), F.sum("loan_amnt")).alias("return_all"),
        safe_div(F.sum(F.when(safe, F.col("profit"))), F.sum(F.when(safe, F.col("loan_amnt")))).alias("return_screened"))
    return returns.join(ranking_power(scored, by), by).select(
        "issue_year", "model", "n_train", "n_test", "n_bad", "auc", "return_all", "return_screened")


def backtest_default_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking power and screened return of the default models on issue years they have not seen."""
    rows = known_employment(spark, data_dir).select(
        F.year("issue_d").alias("issue_year"), "grade", F.col("bad").cast("bigint").alias("bad"), "profit", "loan_amnt",
        *SCREEN_FEATURES).where("issue_year IS NOT NULL").persist()
    try:
        return backtest(rows)
    finally:
        rows.unpersist()
