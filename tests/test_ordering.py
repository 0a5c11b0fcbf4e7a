"""Global order over range sections equals a brute-force sort, for any section count."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators.ordering import ntile_of, preview, running_totals, with_previous


def _frame(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    # One hot group holds a third of all rows; scores repeat.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 40), rnd.randint(0, 9) / 10.0, rnd.randint(0, 1))
            for i in range(n)]
    return spark.createDataFrame(rows, "k long, g long, s double, y long"), pd.DataFrame(rows, columns=list("kgsy"))


@pytest.mark.parametrize("sections", [1, 3, 16])
def test_running_totals_by_group(spark, sections):
    df, pdf = _frame(spark)
    out = running_totals(df, [F.col("s").desc(), F.col("k")], by=["g"], sums={"cy": F.col("y")},
                         num_sections=sections).toPandas().set_index("k")
    ref = pdf.sort_values(["g", "s", "k"], ascending=[True, False, True])
    ref["position"] = ref.groupby("g").cumcount() + 1
    ref["cy"] = ref.groupby("g")["y"].cumsum()
    ref = ref.set_index("k")
    assert (out.loc[ref.index, "position"] == ref["position"]).all()
    assert (out.loc[ref.index, "cy"] == ref["cy"]).all()


@pytest.mark.parametrize("sections", [1, 5])
def test_running_totals_global(spark, sections):
    df, pdf = _frame(spark, 1000)
    out = running_totals(df, ["s", "k"], num_sections=sections).toPandas().set_index("k")
    ref = pdf.sort_values(["s", "k"]).reset_index(drop=True)
    assert (out.loc[ref["k"], "position"].to_numpy() == range(1, len(ref) + 1)).all()


@pytest.mark.parametrize("sections", [1, 7])
def test_with_previous(spark, sections):
    df, pdf = _frame(spark)
    out = with_previous(df, ["s", "k"], ["g"], ["k"], num_sections=sections).toPandas().set_index("k")
    ref = pdf.sort_values(["g", "s", "k"])
    ref["prev"] = ref.groupby("g")["k"].shift(1)
    for k, prev in zip(ref["k"], ref["prev"]):
        got = out.loc[k, "prev_k"]
        assert (pd.isna(prev) and pd.isna(got)) or got == prev


def test_ntile_matches_definition(spark):
    for total in range(1, 26):
        got = [r.b for r in spark.range(1, total + 1).select(
            ntile_of(F.col("id"), F.lit(total), 10).alias("b")).orderBy("id").collect()]
        q, r = divmod(total, 10)
        sizes = [q + 1] * r + [q] * (10 - r)
        expected = [b + 1 for b, size in enumerate(sizes) for _ in range(size)]
        assert got == expected


def test_preview_shows_the_first_rows(spark):
    df, pdf = _frame(spark)
    got = [r.k for r in preview(df, [F.col("s").desc(), "k"], 7).collect()]
    assert got == pdf.sort_values(["s", "k"], ascending=[False, True]).k.head(7).tolist()
