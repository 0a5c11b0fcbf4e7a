"""Ranking power by segment equals a count of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import segments, validation


def pairs_won(rows: pd.DataFrame) -> float | None:
    bad, other = (np.sort(rows.score[rows.bad == b].to_numpy()) for b in (1, 0))
    if not len(bad) or not len(other):
        return None
    won = np.searchsorted(other, bad, "left") + np.searchsorted(other, bad, "right")
    return float(won.sum() / 2 / len(bad) / len(other))


def check(got: pd.DataFrame, scored: pd.DataFrame, columns, error: float) -> None:
    found = {(r.model, r.segment_column, None if pd.isna(r.segment) else r.segment): r for r in got.itertuples()}
    assert len(found) == len(got)
    seen = 0
    for column in columns:
        for (model, segment), rows in scored.groupby(["model", column], dropna=False):
            r = found[model, column, None if pd.isna(segment) else str(segment)]
            want = pairs_won(rows)
            assert (r.n, r.n_bad) == (len(rows), rows.bad.sum())
            assert pd.isna(r.auc) if want is None else abs(r.auc - want) <= error * want + 1e-12
            seen += 1
    assert seen == len(got)


@pytest.mark.parametrize("spread", [1.0, 1e-5])
def test_segments_match_all_pairs(spark, spread):
    """With the small spread all scores share a range or two, so the sketch alone would be far off."""
    rng = np.random.default_rng(5)
    n = 900
    bad = rng.integers(0, 2, n)
    scored = pd.DataFrame({"model": rng.choice(["a", "b"], n), "bad": bad,
                           "score": 0.3 + spread * (rng.normal(size=n).round(2) + bad),
                           "x": rng.choice(["u", "U", " u", None], n), "y": np.where(bad, "only bad", "good")})
    frame = spark.createDataFrame(scored.astype(object).where(scored.notna(), None),
                                  "model string, bad bigint, score double, x string, y string")
    check(segments.segment_auc(frame, ["x", "y"]).toPandas(), scored, ["x", "y"], 0.01)


def test_score_ranges_keep_the_order(spark):
    scores = sorted([0.0, 1e-9, -1e-9, 0.2, -0.2, 0.20001, 1.0, 5e8, -5e8, 3.0, -7000.0])
    rows = spark.createDataFrame([(s,) for s in scores], "score double").orderBy("score")
    found = [r[0] for r in rows.select(segments.score_range(rows["score"])).collect()]
    assert found == sorted(found) and found[0] < found[1] < found[-1]


def test_tape_segments(spark, sf001):
    got = segments.auc_by_segment(spark, sf001).toPandas()
    grade = got[(got.model == "grade") & got.segment_column.isin(["grade", "sub_grade"])]
    assert set(grade.auc.dropna()) == {0.5}
    loans = validation.known_employment(spark, sf001)
    scores = validation.screen_scores(loans)
    scored = loans.selectExpr("*", "year(issue_d) AS issue_year").select(
        "bad", *segments.SEGMENT_COLUMNS, validation.stacked(scores)).toPandas()
    check(got[got.model != "grade"], scored, segments.SEGMENT_COLUMNS, 0.01)
