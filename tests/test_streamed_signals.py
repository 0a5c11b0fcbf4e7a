"""Streamed volatility signals equal the batch job's, however the days are cut into batches."""

from __future__ import annotations

import os
import tempfile
from collections import deque

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import market
from riskframe.streaming import market as stream
from tests.conftest import assert_same_rows
from tests.test_streaming import rows


def deliver(folder: str, number: int, days: pd.DataFrame) -> None:
    """Add one part to the source folder, newer than those before it."""
    path = os.path.join(folder, f"part-{number:03d}.parquet")
    days.to_parquet(path, index=False, coerce_timestamps="us")
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


@pytest.fixture
def folders():
    return tempfile.mkdtemp(prefix="days-"), tempfile.mkdtemp(prefix="signals-")


def test_queue_keeps_the_extreme_of_the_last_places():
    values = np.random.default_rng(1).integers(0, 9, 400).astype(float)
    for n in (1, 5, 40):
        high, low = deque(), deque()
        for at, value in enumerate(values):
            last = values[max(0, at - n + 1):at + 1]
            assert stream.push(high, at, value, n, 1) == last.max()
            assert stream.push(low, at, value, n, -1) == last.min()
            assert len(high) <= n and len(low) <= n


def test_restarts_and_mixed_batches_give_the_batch_result(spark, sf001, folders):
    src, out = folders
    days = pd.read_parquet(f"{sf001}/market_daily.parquet")
    order = np.sort(days.trade_date.unique())
    cuts = [order[0], order[700], order[701], order[1500], order[4000], order[-1] + pd.Timedelta(days=1).to_pytimedelta()]
    shuffled = days.sample(frac=1, random_state=3)
    seen = 0
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        deliver(src, number, shuffled[(shuffled.trade_date >= start) & (shuffled.trade_date < end)])
        if number in (0, 2, 4):  # stopped in between, then started again from the checkpoint
            got = stream.stream_volatility_signals(spark, sf001, out, source=src, max_files_per_trigger=1)
            now = got.toPandas()
            assert len(now) >= seen
            seen = len(now)
            read = os.path.join(tempfile.mkdtemp(prefix="so-far-"), "market_daily.parquet")
            days[days.trade_date < end].to_parquet(read, index=False, coerce_timestamps="us")
            assert_same_rows(rows(got), rows(market.volatility_signals(spark, os.path.dirname(read))), rel=0)
    assert seen > 0 and stream.late_days(spark, out).count() == 0


def test_late_rows_change_nothing(spark, sf001, folders):
    src, out = folders
    days = pd.read_parquet(f"{sf001}/market_daily.parquet")
    deliver(src, 0, days)
    before = rows(stream.stream_volatility_signals(spark, sf001, out, source=src, max_files_per_trigger=1))
    again = days[days.series_id == days.series_id.iloc[0]].tail(40).assign(vol=90.0)
    deliver(src, 1, again)
    after = rows(stream.stream_volatility_signals(spark, sf001, out, source=src, max_files_per_trigger=1))
    assert_same_rows(after, before, rel=0)
    late = stream.late_days(spark, out).toPandas()
    assert sorted(late.trade_date) == sorted(again.trade_date) and set(late.vol) == {90.0}


def test_waiting_files_may_come_in_any_order(spark, sf001, folders):
    src, out = folders
    days = pd.read_parquet(f"{sf001}/market_daily.parquet").sort_values("trade_date", ascending=False)
    for number, start in enumerate(range(0, len(days), len(days) // 3 + 1)):
        deliver(src, number, days.iloc[start:start + len(days) // 3 + 1])
    got = stream.stream_volatility_signals(spark, sf001, out, source=src)
    assert_same_rows(rows(got), rows(market.volatility_signals(spark, sf001)), rel=0)
    assert stream.late_days(spark, out).count() == 0
