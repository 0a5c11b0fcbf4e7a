"""The portfolio, the shift test and the buy list against plain loops."""

from __future__ import annotations


import numpy as np
import pandas as pd
import pytest

from riskframe.plans import buy_list, market, strategy


def usable(price) -> bool:
    return price is not None and price == price and price > 0


def by_hand(days: pd.DataFrame, holdings: list[tuple]) -> list[tuple]:
    """Daily (n_open, ret, wealth, drawdown) of holdings (series, start, end)."""
    returns = {}
    for series, rows in days.groupby("series_id"):
        last = None
        for day, price in zip(rows.trade_date, rows.price):
            returns[series, day] = price / last - 1 if usable(price) and last else 0.0
            last = price if usable(price) else last
    wealth = top = 1.0
    out = []
    for day in sorted(days.trade_date.unique()):
        earned = [returns.get((s, day), 0.0) for s, start, end in holdings if start < day <= end]
        ret = sum(earned) / len(earned) if earned else 0.0
        wealth *= 1 + ret
        top = max(top, wealth)
        out.append((len(earned), ret, wealth, 1 - wealth / top))
    return out


def test_portfolio_matches_a_daily_loop(spark, sf001):
    got = strategy.volatility_portfolio(spark, sf001).orderBy("trade_date").toPandas()
    days = pd.read_parquet(f"{sf001}/market_daily.parquet").sort_values(["series_id", "trade_date"])
    days = days[days.vol != 0]
    ends = days.groupby("series_id").trade_date.agg(["min", "max"])
    bought = [(t.series_id, t.entry_date, t.exit_date or ends["max"][t.series_id])
              for t in market.volatility_trades(spark, sf001).collect()]
    assert len(bought) > 3
    columns = ["n_open", "ret", "wealth", "drawdown"]
    assert np.allclose(got[columns].to_numpy(float), by_hand(days, bought), atol=1e-10)
    whole = by_hand(days, list(ends.itertuples(name=None)))
    assert np.allclose(got[[f"bench_{c}" for c in columns[1:]]].to_numpy(float), [r[1:] for r in whole], atol=1e-10)


def test_shifts_match_a_loop(spark, sf001):
    got = {r.series_id: r for r in strategy.signal_shift_test(spark, sf001).collect()}
    rows = market.signal_table(spark.read.parquet(f"{sf001}/market_daily.parquet")).where(
        "score IS NOT NULL AND fwd > 0").toPandas().sort_values(["series_id", "trade_date"])
    seen = 0
    for series, part in rows.groupby("series_id"):
        logs, places = np.log(part.fwd.to_numpy()), np.flatnonzero(part.signal.to_numpy())
        if len(places):
            means = [logs[(places + s) % len(logs)].mean() for s in range(len(logs))]
            r = got[series]
            assert (r.n, r.n_signals) == (len(logs), len(places))
            assert r.geo_signal == pytest.approx(np.exp(means[0])) and r.geo_all == pytest.approx(np.exp(logs.mean()))
            assert r.p_value == pytest.approx(np.mean([m >= means[0] - 1e-12 for m in means]))
            seen += 1
    assert seen == len(got) > 0


def test_false_discovery_correction(spark):
    ps = np.random.default_rng(3).integers(1, 40, 300) / 40
    got = strategy.false_discovery(spark.createDataFrame([(float(p),) for p in ps], "p_value double")).collect()
    raw = {p: p * len(ps) / (ps <= p).sum() for p in set(ps)}
    assert sorted(r.p_value for r in got) == sorted(ps)
    assert all(r.q_value == pytest.approx(min(q for p, q in raw.items() if p >= r.p_value)) for r in got)


def test_buy_list(spark, sf001, tmp_path):
    got = buy_list.application_buy_list(spark, sf001, str(tmp_path / "run")).toPandas()
    apps = pd.read_parquet(f"{sf001}/loan_applications.parquet").set_index("app_id")
    assert sorted(got.app_id) == sorted(apps.index)
    ranked = got.dropna(subset="expected_return").sort_values("position")
    assert ranked.position.tolist() == list(range(1, len(ranked) + 1))
    assert got[got.expected_return.isna()][["position", "capital_so_far", "profit_so_far"]].isna().all(axis=None)
    want = apps.int_rate[ranked.app_id].to_numpy() * (1 - ranked.p_default) - ranked.lgd * ranked.p_default
    assert np.allclose(ranked.expected_return, want) and (np.diff(ranked.expected_return) <= 0).all()
    amount = apps.loan_amnt[ranked.app_id].to_numpy()
    assert np.allclose(ranked.capital_so_far, amount.cumsum())
    assert np.allclose(ranked.profit_so_far, (amount * ranked.expected_return).cumsum())
