"""The choice of window lengths against a pandas version that fits every year anew."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskframe.plans import signal_search as ss
from tests.conftest import assert_same_rows


def marked(days: pd.DataFrame, delta: int, lookback: int, horizon: int) -> pd.DataFrame:
    parts = []
    for _, rows in days.groupby("series_id"):
        d = rows.vol - rows.vol.shift(delta)
        high, low = d.rolling(lookback).max(), d.rolling(lookback).min()
        parts.append(pd.DataFrame({
            "year": rows.year, "closing": rows.year.shift(-horizon), "fwd": rows.price.shift(-horizon) / rows.price,
            "signal": (high > low) & (1 + (d - low) / (high - low) * 49 == 50)}))
    rows = pd.concat(parts)
    rows = rows[rows.fwd > 0]
    return rows.assign(log=np.log(rows.fwd))


def edge(rows: pd.DataFrame, horizon: int) -> float | None:
    return (rows.log[rows.signal].mean() - rows.log.mean()) * 252 / horizon if rows.signal.any() else None


def test_search_matches_pandas(spark, sf001):
    days = pd.read_parquet(f"{sf001}/market_daily.parquet").sort_values(["series_id", "trade_date"])
    days = days[days.vol != 0].assign(year=lambda d: pd.to_datetime(d.trade_date).dt.year)
    tables = {(d, n, h): marked(days, d, n, h) for d in ss.DELTAS for n in ss.LOOKBACKS for h in ss.HORIZONS}
    want = []
    for year in sorted(days.year.unique()):
        trained = {c: edge(t[t.closing < year], c[2]) for c, t in tables.items()}
        trained = {c: e for c, e in trained.items() if e is not None}
        if trained:
            best = min(c for c, e in trained.items() if e >= max(trained.values()) - 1e-12)
            now = tables[best][tables[best].year == year]
            usual = tables[21, 252, 252]
            want.append((int(year), *best, trained[best], int(now.signal.sum()), edge(now, best[2]),
                         edge(usual[usual.year == year], 252)))
    got = [tuple(r) for r in ss.volatility_parameter_search(spark, sf001).collect()]
    assert len(want) > 10
    assert_same_rows(got, want)
