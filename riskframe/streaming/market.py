"""Volatility signals from daily prices read as a stream.

Each series keeps a small state between micro-batches: its last volatilities,
two monotonic queues that hold the rolling maximum and minimum of the
volatility change, and the signals that still wait for their forward return.
A new day costs a few steps, however long the series already is.

A signal is written twice: when its day arrives, and again when the closing
price of its forward return is known. :func:`signals` merges the two. Rows that
are not later than the last day of an earlier batch change nothing and go to a
table of their own (:func:`late_days`).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskframe.plans.base import job_folder
from riskframe.plans.market import DELTA, HORIZON, LOOKBACK
from riskframe.session import ship_package
from riskframe.sources.snapshot import append_batch, read_batches
from riskframe.streaming.common import read_stream, run_available

EVENTS = ("late boolean, series_id string, trade_date date, vol double, price double, "
          "d21 double, fwd_252 double")
LATE = "series_id string, trade_date date, vol double, price double"
SIGNALS = "series_id string, trade_date date, d21 double, fwd_252 double"
# n_rows: rows so far, placeholders left out; n_known: how many of the latest have a volatility change.
# The queues and the open signals are stored as parallel arrays.
STATE = ("last_day date, n_rows bigint, n_known bigint, vols array<double>, "
         "high_at array<bigint>, high array<double>, low_at array<bigint>, low array<double>, "
         "open_at array<bigint>, open_day array<date>, open_d21 array<double>, open_price array<double>")


def push(queue: deque, at: int, value: float, n: int, sign: int) -> float:
    """Add a value to a monotonic queue of (place, value); returns the extreme of the last ``n`` places.

    With ``sign`` 1 the queue keeps the maximum, with -1 the minimum. A value
    that a later one matches or beats can never be the extreme again, so it is
    dropped; each value enters and leaves once.
    """
    while queue and sign * queue[-1][1] <= sign * value:
        queue.pop()
    queue.append((at, value))
    while queue[0][0] <= at - n:
        queue.popleft()
    return queue[0][1]


class SeriesSignals:
    """One series' state: takes its days in order and returns new and completed signals."""

    def __init__(self, delta: int, lookback: int, horizon: int, stored: tuple | None = None):
        self.delta, self.lookback, self.horizon = delta, lookback, horizon
        (self.last_day, self.n_rows, self.n_known, vols, high_at, high, low_at, low,
         *waiting) = stored or (None, 0, 0, *[[]] * 9)
        self.vols = deque(vols, maxlen=delta)
        self.high, self.low = deque(zip(high_at, high)), deque(zip(low_at, low))
        self.waiting = deque(zip(*waiting))

    def stored(self) -> tuple:
        columns = lambda rows, n: [list(c) for c in zip(*rows)] if rows else [[] for _ in range(n)]
        return (self.last_day, self.n_rows, self.n_known, list(self.vols), *columns(self.high, 2),
                *columns(self.low, 2), *columns(self.waiting, 4))

    def add(self, day, vol: float, price: float) -> Iterator[tuple]:
        """(trade_date, d21, forward return) of the signal that ends its wait and of a new one.

        Missing numbers are NaN. A day with the placeholder volatility 0 is skipped.
        """
        self.last_day = day
        if vol == 0:
            return
        at = self.n_rows
        self.n_rows += 1
        if self.waiting and self.waiting[0][0] == at - self.horizon:
            _, start, change, paid = self.waiting.popleft()
            yield start, change, price / paid if paid else None
        change = vol - self.vols[0] if len(self.vols) == self.delta else float("nan")
        self.vols.append(vol)
        if change != change:  # the window must hold no gap, so it starts anew
            self.n_known = 0
            self.high.clear()
            self.low.clear()
            return
        self.n_known += 1
        high = push(self.high, at, change, self.lookback, 1)
        low = push(self.low, at, change, self.lookback, -1)
        # The batch job's score, worked out alike so that rounding can't tell them apart.
        if self.n_known >= self.lookback and high > low and 1.0 + (change - low) / (high - low) * 49.0 == 50.0:
            self.waiting.append((at, day, change, price))
            yield day, change, None


def _advance(delta: int, lookback: int, horizon: int) -> Callable:
    """The state function of the stream: one call per series and micro-batch."""

    def run(key: tuple, parts: Iterator, state: GroupState) -> Iterator:
        import pandas as pd

        series = SeriesSignals(delta, lookback, horizon, state.get if state.exists else None)
        before = series.last_day
        days = pd.concat(list(parts)).sort_values("trade_date")
        events = []
        for day, vol, price in zip(days["trade_date"], days["vol"], days["price"]):
            if before is not None and day <= before:
                events.append((True, key[0], day, vol, price, None, None))
            else:
                events += [(False, key[0], start, None, None, change, gross)
                           for start, change, gross in series.add(day, vol, price)]
        state.update(series.stored())
        if events:
            names = ["late", "series_id", "trade_date", "vol", "price", "d21", "fwd_252"]
            yield pd.DataFrame(events, columns=names).astype(dict.fromkeys(names[3:], "float64"))

    return run


def signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The signals of a stream run in ``out_dir`` so far; fwd_252 is NULL until its closing day has arrived."""
    return read_batches(spark, f"{out_dir}/signals", SIGNALS).groupBy("series_id", "trade_date").agg(
        F.max("d21").alias("d21"), F.max("fwd_252").alias("fwd_252"))


def late_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late rows of a stream run in ``out_dir``."""
    return read_batches(spark, f"{out_dir}/late", LATE)


def stream_volatility_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise volatility signals as prices arrive and complete them later; return all signals."""
    out = job_folder(spark, "stream_volatility_signals", out_dir)
    ship_package(spark)

    def store(events: DataFrame, batch_id: int) -> None:
        # Stored once: a second pass over the batch would run the state function again.
        stored = append_batch(events, f"{out}/events", batch_id)
        append_batch(stored.where("NOT late").select("series_id", "trade_date", "d21", "fwd_252"),
                     f"{out}/signals", batch_id)
        append_batch(stored.where("late").select("series_id", "trade_date", "vol", "price"), f"{out}/late", batch_id)

    days = read_stream(spark, data_dir, "market_daily", source, max_files_per_trigger).select(
        "series_id", "trade_date", "vol", "price")
    events = days.groupBy("series_id").applyInPandasWithState(
        _advance(DELTA, LOOKBACK, HORIZON), EVENTS, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (events.writeStream.foreachBatch(store).outputMode("append")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return signals(spark, out)
