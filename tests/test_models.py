"""Model jobs against independent pandas/NumPy computations on the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.plans import default_models, grade_model, screening

DROPPED = ("Late (16-30 days)", "Late (31-120 days)", "In Grace Period", "Default")
BAD = ("Charged Off", "Default", "Late (16-30 days)", "Late (31-120 days)")
STATUSES = ("Current", "Fully Paid", "Charged Off", "Default", "In Grace Period",
            "Late (16-30 days)", "Late (31-120 days)")
FEATURES = ["annual_inc", "loan_inst_ratio", "dti", "inq_last_6mths", "emp_na", "home_other", "pub_rec"]


def _tape(data_dir) -> pd.DataFrame:
    return duckdb.connect().execute(f"SELECT * FROM '{data_dir}/loan_tape.parquet'").fetchdf()


def _bad_ids(data_dir) -> set:
    return set(duckdb.connect().execute(f"SELECT loan_id FROM '{data_dir}/bad_loan_ids.parquet'")
               .fetchdf()["loan_id"])


def _percent(s):
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return None
    t = s.strip("% ")
    try:
        if t and all(ch.isdigit() or ch in ".+-" for ch in t):
            return float(t)
    except ValueError:
        return None
    return None


def _labelled(data_dir) -> pd.DataFrame:
    t = _tape(data_dir)
    t = t[~t["loan_status"].isin(DROPPED)]
    t = t[~t["loan_id"].isin(_bad_ids(data_dir))].copy()
    t["bad"] = (t["loan_status"] == "Charged Off").astype(float)
    return t


def _screen(data_dir) -> pd.DataFrame:
    t = _labelled(data_dir)
    t = t[t["revol_util"].map(_percent).map(lambda v: v is not None and v >= 0)].copy()
    inst = t["installment"].replace(0, np.nan)
    t["loan_inst_ratio"] = t["loan_amnt"] / inst
    t["emp_na"] = (t["emp_length"] == "n/a").astype(float)
    t["home_other"] = (t["home_ownership"] == "OTHER").astype(float)
    return t


def newton(x: np.ndarray, y: np.ndarray, l2: float) -> np.ndarray:
    x = np.column_stack([np.ones(len(y)), x])
    pen = np.full(x.shape[1], l2)
    pen[0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) + pen * w
        h = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(pen)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def _assert_terms(got, names, w, rel=1e-7):
    est = {r.term: r.estimate for r in got}
    assert set(est) == {"intercept", *names}
    for n, v in zip(["intercept", *names], w):
        assert est[n] == pytest.approx(v, rel=rel, abs=1e-12), n


def test_ridge_logit_borrower(spark, sf001):
    s = _screen(sf001)
    rows = s.dropna(subset=FEATURES)
    w = newton(rows[FEATURES].to_numpy(float), rows["bad"].to_numpy(float), 1.0)
    got = screening.ridge_logit_borrower(spark, sf001).collect()
    _assert_terms(got, FEATURES, w)
    p = 1 / (1 + np.exp(-(w[0] + rows[FEATURES].to_numpy(float) @ w[1:])))
    pred = (p > 0.5).astype(int)
    y = rows["bad"].to_numpy(int)
    r = got[0]
    assert r.n_dropped == len(s) - len(rows)
    assert (r.tp, r.tn, r.fp, r.fn) == (int(((y == 1) & (pred == 1)).sum()), int(((y == 0) & (pred == 0)).sum()),
                                        int(((y == 0) & (pred == 1)).sum()), int(((y == 1) & (pred == 0)).sum()))


def test_ridge_logit_subgrade(spark, sf001):
    t = _labelled(sf001)
    levels = sorted(t["sub_grade"].dropna().unique())
    x = np.column_stack([(t["sub_grade"] == lv).to_numpy(float) for lv in levels])
    w = newton(x, t["bad"].to_numpy(float), 1.0)
    _assert_terms(screening.ridge_logit_subgrade(spark, sf001).collect(),
                  [f"sub_grade_{lv}" for lv in levels], w)


def test_subgrade_score_profile(spark, sf001):
    t = _labelled(sf001)
    got = {r.sub_grade: r for r in screening.subgrade_score_profile(spark, sf001).collect()}
    terms = {r.term: r.estimate for r in screening.ridge_logit_subgrade(spark, sf001).collect()}
    for sg, grp in t.groupby("sub_grade"):
        r = got[sg]
        p = 1 / (1 + math.exp(-(terms["intercept"] + terms[f"sub_grade_{sg}"])))
        assert r.n == len(grp) and r.mean_p == pytest.approx(p, rel=1e-12)
        assert r.observed_rate == pytest.approx(grp["bad"].mean(), rel=1e-12)


def test_ridge_logit_emp_length(spark, sf001):
    t = _screen(sf001)
    levels = sorted(t["emp_length"].dropna().unique())
    x = np.column_stack([(t["emp_length"] == lv).to_numpy(float) for lv in levels])
    w = newton(x, t["bad"].to_numpy(float), 1.0)
    _assert_terms(screening.ridge_logit_emp_length(spark, sf001).collect(),
                  [f"emp_length_{lv}" for lv in levels], w)


def test_score_applications(spark, sf001):
    s = _screen(sf001).dropna(subset=FEATURES)
    w = newton(s[FEATURES].to_numpy(float), s["bad"].to_numpy(float), 1.0)
    apps = duckdb.connect().execute(f"SELECT * FROM '{sf001}/loan_applications.parquet'").fetchdf()
    apps["loan_inst_ratio"] = apps["loan_amnt"] / apps["installment"].replace(0, np.nan)
    apps["emp_na"] = (apps["emp_length"] == "n/a").astype(float)
    apps["home_other"] = (apps["home_ownership"] == "OTHER").astype(float)
    got = {r.app_id: r for r in screening.score_applications(spark, sf001).collect()}
    assert len(got) == len(apps)
    for _, a in apps.iterrows():
        r = got[a["app_id"]]
        xs = a[FEATURES].to_numpy(float)
        if np.isnan(xs).any():
            assert r.p_default is None and r.predicted_bad is None
        else:
            p = 1 / (1 + math.exp(-(w[0] + xs @ w[1:])))
            assert r.p_default == pytest.approx(p, rel=1e-9)
            assert r.predicted_bad == int(p > 0.5)


def _prepared(data_dir) -> pd.DataFrame:
    t = _tape(data_dir)
    ru = t["revol_util"].map(_percent)
    keep = t["dti"].notna() & ru.notna() & t["num_rev_accts"].notna() & t["loan_status"].isin(STATUSES)
    t = t[keep].copy()
    t["defaulted"] = t["loan_status"].isin(BAD).astype(int)
    return t


def test_grade_logit_summary(spark, sf001):
    t = _prepared(sf001)
    g = t.groupby("grade")["defaulted"].agg(["count", "sum"])
    rate = g["sum"] / g["count"]
    base = g.index.min()
    got = {r.term: r for r in grade_model.grade_logit_summary(spark, sf001).collect()}
    k, n = g["sum"].sum(), g["count"].sum()
    p = k / n
    null_dev = -2 * (k * math.log(p) + (n - k) * math.log1p(-p))
    res_dev = -2 * sum(kk * math.log(rr) + (nn - kk) * math.log1p(-rr)
                       for kk, nn, rr in zip(g["sum"], g["count"], rate) if 0 < rr < 1)
    v = 1 / (g["count"] * rate * (1 - rate))
    for grade in g.index:
        term = "intercept" if grade == base else f"grade_{grade}"
        r = got[term]
        logit = math.log(rate[grade] / (1 - rate[grade]))
        b0 = math.log(rate[base] / (1 - rate[base]))
        est = logit if grade == base else logit - b0
        se = math.sqrt(v[grade] if grade == base else v[grade] + v[base])
        assert r.estimate == pytest.approx(est, rel=1e-9)
        assert r.std_error == pytest.approx(se, rel=1e-9)
        assert r.p_value == pytest.approx(math.erfc(abs(est / se) / math.sqrt(2)), rel=1e-9)
        assert r.null_deviance == pytest.approx(null_dev, rel=1e-9)
        assert r.residual_deviance == pytest.approx(res_dev, rel=1e-9)
        assert r.n == n


MIXED_CAT = ["grade", "emp_flag", "home_ownership", "pymnt_plan"]
MIXED_NUM = ["dti", "fico_range_high", "inq_last_6mths", "avg_cur_bal", "mort_acc", "num_sats", "loan_inst_ratio"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_mixed_logit_fit(spark, scale):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    t = _prepared(data_dir)
    t["home_ownership"] = t["home_ownership"].replace({"ANY": "MORTGAGE"})
    t["emp_flag"] = np.where(t["emp_length"].isna(), None,
                             np.where(t["emp_length"] == "n/a", "Flag", "No_Flag"))
    t["loan_inst_ratio"] = t["loan_amnt"] / t["installment"].replace(0, np.nan)
    t = t.dropna(subset=MIXED_CAT + MIXED_NUM)
    single_class = any(grp["defaulted"].nunique() < 2 for c in MIXED_CAT for _, grp in t.groupby(c))
    got = default_models.mixed_logit_fit(spark, data_dir).collect()
    if single_class:
        assert got == []
        return
    cols, names = [], []
    for c in MIXED_CAT:
        for lv in sorted(t[c].unique())[1:]:
            cols.append((t[c] == lv).to_numpy(float))
            names.append(f"{c}_{lv}")
    x = np.column_stack(cols + [t[c].to_numpy(float) for c in MIXED_NUM])
    w = newton(x, t["defaulted"].to_numpy(float), 0.0)
    _assert_terms(got, names + MIXED_NUM, w, rel=1e-6)


def test_lasso_jobs_are_consistent(spark, sf0001):
    path = default_models.lasso_path(spark, sf0001).toPandas()
    first = path[path.penalty_index == 0]
    assert (first[first.term != "intercept"].estimate == 0).all()
    counts = path[path.term != "intercept"].assign(nz=lambda d: d.estimate != 0).groupby("penalty_index").nz.sum()
    assert counts.iloc[-1] >= counts.iloc[0]
    cv = default_models.cv_lasso(spark, sf0001).toPandas()
    assert cv.is_best.sum() == 1 and cv.is_chosen.sum() == 1
    best, chosen = cv[cv.is_best].iloc[0], cv[cv.is_chosen].iloc[0]
    assert chosen.penalty >= best.penalty
    assert chosen.mean_deviance <= best.mean_deviance + best.se_deviance + 1e-12


def test_compare_default_models(spark, sf0001):
    out = default_models.compare_default_models(spark, sf0001).toPandas()
    assert set(out.model) == {"grade_logit", "lasso"}
    for _, grp in out.groupby("model"):
        grp = grp.sort_values("score", ascending=False)
        assert grp.tpr.is_monotonic_increasing and grp.fpr.is_monotonic_increasing
        assert grp.tpr.iloc[-1] == pytest.approx(1.0) and grp.fpr.iloc[-1] == pytest.approx(1.0)


def test_application_scores_follow_the_saved_model(spark, sf001, tmp_path):
    out = default_models.score_applications_lasso(spark, sf001, str(tmp_path)).toPandas().set_index("app_id")
    model = spark.read.parquet(f"{tmp_path}/model").toPandas().set_index("term")
    apps = pd.read_parquet(f"{sf001}/loan_applications.parquet").set_index("app_id")
    assert len(out) == len(apps) and out.penalty.nunique() == 1
    assert out.p_default[apps.dti.isna() | apps.mort_acc.isna()].isna().all()
    numbers = [t for t in model.index if t in apps.columns and t != "revol_util"]
    score = model.estimate["intercept"] + (apps[numbers].astype(float) * model.estimate[numbers]).sum(axis=1)
    for grade in "ABCDEFG":
        score += (apps.grade == grade) * model.estimate.get(f"grade_{grade}", 0.0)
    others = model.estimate.drop(["intercept", *numbers, *[t for t in model.index if t.startswith("grade_")]])
    if (others == 0).all():
        scored = out.p_default.notna()
        assert np.allclose(out.p_default[scored], 1 / (1 + np.exp(-score[scored])))


def test_lift_ranks_the_same_loans_for_every_model(spark):
    loans = spark.createDataFrame([(i, i % 3 == 0, i / 100, -i / 100) for i in range(1, 48)],
                                  "loan_id long, defaulted boolean, a double, b double").withColumn(
        "defaulted", F.col("defaulted").cast("int"))
    out = default_models.lift_by_model(loans, {"up": F.col("a"), "down": F.col("b")}).toPandas()
    for model, order in (("up", range(1, 48)), ("down", range(47, 0, -1))):
        rows = out[out.model == model].sort_values("bucket")
        parts = np.array_split(np.array(order), 10)
        assert list(rows.n) == [len(p) for p in parts]
        assert list(rows.n_bad) == [int((p % 3 == 0).sum()) for p in parts]


def test_forest_recovers_grade_ordering(spark, sf001):
    out = default_models.forest_default_model(spark, sf001).toPandas()
    assert len(out) == len(_labelled(sf001))
    assert out.p_default.between(0, 1).all()
    by_grade = out.assign(grade=out.sub_grade.str[0]).groupby("grade").p_default.mean()
    assert by_grade["A"] < by_grade["G"]
