"""Tape profiles and dummies against brute-force pandas computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.models.bayes import fit_naive_bayes
from riskframe.operators.aggregates import redundancy_profile
from riskframe.plans import tape
from tests.conftest import assert_same_rows, data_root


def _tape(folder):
    path = os.path.join(data_root(), folder, "loan_tape.parquet")
    return pq.read_table(path).to_pandas(), pq.read_schema(path)


def _family(t) -> str:
    import pyarrow as pa

    if pa.types.is_integer(t) or pa.types.is_floating(t):
        return "numeric"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    return str(t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_profile(spark, folder):
    df, schema = _tape(folder)
    want = []
    for c in df.columns:
        n = int(df[c].isna().sum())
        if n:
            want.append((c, n, n / len(df)))
    got = [tuple(r) for r in tape.missing_profile(spark, os.path.join(data_root(), folder)).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redundancy_profile(spark, folder):
    df, schema = _tape(folder)
    fam = {f.name: _family(f.type) for f in schema}
    names = list(df.columns)
    want = []
    for c in names:
        col = df[c]
        if col.isna().all():
            want.append((c, "all_null", None, None))
        elif col.notna().all() and col.nunique() == 1:
            want.append((c, "constant", None, None))
    for j, b in enumerate(names):
        for a in names[:j]:
            if fam[a] != fam[b]:
                continue
            x, y = df[a], df[b]
            same_null = (x.isna() == y.isna()).all()
            both = x.notna() & y.notna()
            copy = same_null and bool((x[both] == y[both]).all())
            if copy:
                want.append((b, "copy", a, None))
            elif fam[a] == "numeric" and same_null and both.any():
                diffs = (y[both].astype(float) - x[both].astype(float)).unique()
                if len(diffs) == 1:
                    want.append((b, "offset", a, float(diffs[0])))
    got = [tuple(r) for r in tape.redundancy_profile(spark, os.path.join(data_root(), folder)).collect()]
    assert_same_rows(got, want)


def test_tape_dummies(spark, sf001):
    prepared = tape.prepared(spark, sf001, with_bins=True).select("loan_id", *tape.PREPARED_CATEGORICALS).toPandas()
    got = tape.tape_dummies(spark, sf001).toPandas()
    terms = set()
    for c in tape.PREPARED_CATEGORICALS:
        values = prepared[c].dropna().map(lambda v: str(v).lower() if isinstance(v, (bool, np.bool_)) else v)
        terms |= {f"{c}_{v}" for v in values.unique()}
    assert set(got["term"]) == terms
    assert len(got) == len(prepared) * len(terms)
    wide = got.pivot(index="loan_id", columns="term", values="value")
    for c in tape.PREPARED_CATEGORICALS:
        cols = [t for t in terms if t.startswith(f"{c}_")]
        sums = wide[cols].sum(axis=1)
        has = prepared.set_index("loan_id")[c].notna()
        assert (sums[has[has].index] == 1).all()
        assert (sums[has[~has].index] == 0).all()


def test_redundant_columns_with_nan(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, 1.0, nan, 2.0), (nan, nan, nan, nan), (3.0, 3.0, nan, 4.0)],
                               "a double, b double, c double, d double")
    assert {tuple(r)[:3] for r in redundancy_profile(df).collect()} == {("b", "copy", "a"), ("c", "constant", None)}


def test_naive_bayes_has_rows_for_a_class_without_data(spark):
    df = spark.createDataFrame([(0, 3.0, 1.0), (0, 2.0, None)], "y int, u double, v double")
    got = {tuple(r)[:3]: r["theta"] for r in fit_naive_bayes(df, "y", ["u", "v"], prior={0: 1.0, 1: 1.0})
           .select("class_label", "feature", "feature_sum", "theta").collect()}
    assert got == {(0, "u", 5.0): pytest.approx(math.log(6 / 8)), (0, "v", 1.0): pytest.approx(math.log(2 / 8)),
                   (1, "u", 0.0): pytest.approx(math.log(1 / 2)), (1, "v", 0.0): pytest.approx(math.log(1 / 2))}
