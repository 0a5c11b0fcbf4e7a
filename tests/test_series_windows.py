"""Series windows equal pandas shifts and rolling ranges; trades never overlap."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators.windows import difference, rolling_extrema, series_window
from riskframe.plans.market import signal_table, trades


def _series(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for sid, n in (("long", 900), ("a", 7), ("b", 40)):
        for t in range(n):
            rows.append((sid, t, None if rnd.random() < 0.05 else float(rnd.randint(0, 30))))
    return spark.createDataFrame(rows, "s string, t long, v double"), pd.DataFrame(rows, columns=["s", "t", "v"])


def test_windows_match_pandas(spark):
    df, pdf = _series(spark)
    w = series_window(["s"], ["t"])
    out = rolling_extrema(df.withColumns({"lag3": F.lag("v", 3).over(w), "d": difference("v", 3, w)}),
                          "d", 9, ["s"], ["t"])
    got = out.toPandas().sort_values(["s", "t"]).reset_index(drop=True)
    ref = pdf.sort_values(["s", "t"]).reset_index(drop=True)
    ref["lag3"] = ref.groupby("s")["v"].shift(3)
    ref["d"] = ref["v"] - ref["lag3"]
    ref["roll_max"] = ref.groupby("s")["d"].transform(lambda x: x.rolling(9, min_periods=9).max())
    ref["roll_min"] = ref.groupby("s")["d"].transform(lambda x: x.rolling(9, min_periods=9).min())
    for c in ("lag3", "d", "roll_max", "roll_min"):
        pd.testing.assert_series_equal(got[c].astype(float), ref[c].astype(float), check_names=False)


def test_series_key_is_required():
    with pytest.raises(ValueError):
        series_window([], ["t"])


def test_trades_follow_one_another(spark):
    rnd, start = random.Random(3), datetime.date(2020, 1, 1)
    market = spark.createDataFrame(
        [(s, start + datetime.timedelta(days=t), 9 + t * t / 9999 + rnd.random(),  # rises ever faster: many spikes
          rnd.choice([None, float("nan"), 0.0]) if rnd.random() < 0.2 else rnd.uniform(50, 60))
         for s in ("a", "b") for t in range(1500)], "series_id string, trade_date date, vol double, price double")
    got = trades(market, hold=5).toPandas()
    days = signal_table(market, horizon=5).toPandas().sort_values(["series_id", "trade_date"])
    for series, rows in days.groupby("series_id"):
        rows, free, wealth, want = rows.reset_index(drop=True), 0, 1.0, []
        for at, row in rows.iterrows():
            if at >= free and row.signal and row.price > 0:
                free = at + 5
                left = rows.iloc[free] if free < len(rows) else None
                gross = None if left is None or pd.isna(left.price) else left.price / row.price
                wealth *= 1.0 if gross is None else gross
                want.append((len(want) + 1, row.trade_date, None if left is None else left.trade_date, gross, wealth))
        found = got[got.series_id == series].sort_values("trade_no")
        assert len(want) > 3 and list(found.trade_no) == [w[0] for w in want]
        assert list(found.entry_date) == [w[1] for w in want]
        assert [None if pd.isna(d) else d for d in found.exit_date] == [w[2] for w in want]
        assert [None if pd.isna(g) else pytest.approx(g) for g in found.gross] == [w[3] for w in want]
        assert list(found.wealth) == pytest.approx([w[4] for w in want])
