"""Early warning scores: features and outcomes by brute force, and the fit at its optimum."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import early_warning as ew


def by_hand(history: pd.DataFrame) -> dict:
    """(loan, period) to (n_late, latest, charged_off) for the live months."""
    found = {}
    for loan, rows in history.drop_duplicates(["loan_id", "period"]).groupby("loan_id"):
        status = dict(zip(rows.period, rows.period_end_lstat))
        for m, now in status.items():
            if now not in ew.LIVE:
                continue
            n_late = sum(str(s).startswith("Late (") for p, s in status.items() if p <= m)
            if any(status.get(m + i) == "Charged Off" for i in (1, 2, 3)):
                label = 1
            elif any(p >= m + 3 or (p > m and s == "Fully Paid") for p, s in status.items()):
                label = 0
            else:
                label = None
            found[loan, m] = (n_late, m == max(status), label)
    return found


def test_behaviour_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    n = 500
    history = pd.DataFrame({"loan_id": rng.integers(0, 60, n), "period": rng.integers(1, 15, n)})
    history = history.drop_duplicates().assign(period_end_lstat=lambda h: rng.choice(
        [*ew.LIVE, "Charged Off", "Fully Paid", "current", None], len(h)))
    history = pd.concat([history, history.head(50)])
    frame = spark.createDataFrame(history.astype(object).where(history.notna(), None),
                                  "loan_id bigint, period bigint, period_end_lstat string")
    tape = spark.createDataFrame([(i, 0.1, 5.0) for i in range(50)], "loan_id bigint, int_rate double, dti double")
    rows = ew.behaviour(frame, tape).collect()
    want = by_hand(history)
    assert len(rows) == len(want)
    assert {(r.loan_id, r.period): (r.n_late, r.latest, r.charged_off) for r in rows} == want
    assert all((r.dti is None) == (r.loan_id >= 50) for r in rows)


def test_scores_are_those_of_the_optimum(spark, sf001, tmp_path):
    scores = ew.early_warning_scores(spark, sf001, str(tmp_path / "run")).toPandas()
    weights = dict(map(tuple, spark.read.parquet(str(tmp_path / "run" / "model")).collect()))
    rows = ew.behaviour(*(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("loan_history", "loan_tape"))).toPandas()
    past = rows[rows.charged_off.notna()].dropna(subset=list(ew.FEATURES))
    x, y = past[list(ew.FEATURES)].to_numpy(float), past.charged_off.to_numpy(float)
    w = np.array([weights[f] for f in ew.FEATURES])
    error = 1 / (1 + np.exp(-(weights["intercept"] + x @ w))) - y
    assert abs(error.sum()) < 1e-6 and np.abs(x.T @ error + w).max() < 1e-5
    last = rows[rows.latest].set_index("loan_id")
    assert sorted(scores.loan_id) == sorted(last.index)
    known = scores.dropna().set_index("loan_id")
    chance = 1 / (1 + np.exp(-(weights["intercept"] + last.loc[known.index, list(ew.FEATURES)].to_numpy(float) @ w)))
    assert known.p_charge_off.to_numpy() == pytest.approx(chance)
    assert len(known) == last[list(ew.FEATURES)].notna().all(axis=1).sum()


def test_one_outcome_gives_no_scores(spark, tmp_path):
    spark.createDataFrame([(1, p, "Current") for p in range(1, 9)], "loan_id bigint, period bigint, period_end_lstat string") \
        .selectExpr("loan_id", "period", "date'2020-01-31' AS period_end", "period_end_lstat", "1D AS balance",
                    "1D AS amount_paid").write.parquet(str(tmp_path / "loan_history.parquet"))
    spark.createDataFrame([(1, 0.1, 2.0)], "loan_id bigint, int_rate double, dti double").write.parquet(
        str(tmp_path / "loan_tape.parquet"))
    got = ew.early_warning_scores(spark, str(tmp_path), str(tmp_path / "run")).collect()
    assert [tuple(r) for r in got] == [(1, 8, "Current", 0, None)]
