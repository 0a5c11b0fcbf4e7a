"""Find stretches of a text that repeat the same few words over and over, and collapse them.

A run is a stretch of words with period q (words q apart are identical) that
covers at least ``LEAST_PERIODS`` periods and can't be extended. Words are read
one by one. Blocks of 2, 4, 8, ... words get a catcher once they are complete:
it watches whether the words that follow end in the same block again, at a
distance that fits the block's size. If so, the common suffix of the two places
tells when a square (one period twice) is complete. New squares join the run of
their period, which grows until a word breaks it.

Each word meets at most one catcher for each block size, so the time grows with
n log n at most. Within a run, catchers of blocks as long as its period could only
find the run again, so they rest until it ends. Most texts repeat
little, so only places where runs of four words come back are read this way.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import WordHashes, Windows, hash_words, map_texts, owned, split_all, utf8, window_owner

LEAST_PERIODS = 4
LEAST_LENGTH = 6
_PRIME, _BASE = (1 << 61) - 1, 0x1D8F3B5A7C6E9425 % ((1 << 61) - 1)
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class RunCatcher:
    """Runs of a word sequence that arrives one word at a time; words are integers."""

    _powers = [1]

    def __init__(self) -> None:
        self._words: list[int] = []
        self._sums = [0]
        self._levels: list[list[int]] = []  # block size, shortest and longest distance, end of the watched block
        self._resting: dict[int, list[list[int]]] = {}  # period of an open run -> levels that wait for its end
        self._open: dict[int, int] = {}  # period -> start of the run that lasts until now
        self._due: dict[int, list[tuple[int, int]]] = {}  # position -> squares that may be complete there
        self._runs: dict[tuple[int, int], int] = {}

    def _same(self, i: int, j: int, n: int) -> bool:
        """Whether the ``n`` words up to position i equal those up to j."""
        sums, power = self._sums, self._powers[n]
        return (sums[i + 1] - sums[i + 1 - n] * power - sums[j + 1] + sums[j + 1 - n] * power) % _PRIME == 0

    def _common_suffix(self, i: int, j: int, known: int) -> int:
        """How many words up to i equal those up to j < i, at least ``known``."""
        step = known
        while known + step <= j + 1 and self._same(i, j, known + step):
            known += step
            step *= 2
        while step:
            if known + step <= j + 1 and self._same(i, j, known + step):
                known += step
            step //= 2
        return known

    def _explained(self, distance: int, start: int) -> int:
        """The period of an open run in which words from ``start`` on return at this distance; 0 if there is none."""
        for period, begun in self._open.items():
            if distance % period == 0 and begun <= start:
                return period
        return 0

    def _begin(self, period: int, start: int) -> None:
        """Open a run, unless a shorter period explains it."""
        if not self._explained(period, start):
            self._open[period] = start

    def _close(self, period: int, end: int) -> None:
        start = self._open.pop(period)
        if end - start >= max(LEAST_LENGTH, LEAST_PERIODS * period):
            self._runs[start, end] = min(period, self._runs.get((start, end), period))
        if period in self._resting:
            self._levels = sorted(self._levels + self._resting.pop(period))

    def append(self, word: int) -> None:
        """Take the next word."""
        words, i = self._words, len(self._words)
        words.append(word)
        self._sums.append((self._sums[-1] * _BASE + word) % _PRIME)
        if len(self._powers) <= i + 1:
            self._powers.append(self._powers[-1] * _BASE % _PRIME)
        if self._open:
            for period in [p for p in self._open if words[i - p] != word]:
                self._close(period, i)
        if i in self._due:
            for period, start in sorted(self._due.pop(i)):
                if self._same(i, i - period, period):
                    self._begin(period, start)
        for level in self._levels:
            size, least, most, end = level
            distance = i - end
            if distance > most:
                moved = (distance - most + size - 1) // size * size
                level[3] = end = end + moved
                distance -= moved
            if distance >= least and words[end] == word and words[end - size + 1] == words[i - size + 1]:
                period = self._explained(distance, end - size + 1)
                if not period:
                    if self._same(i, end, size):
                        self._suspect(i, end, size)
                elif period <= size:
                    self._resting.setdefault(period, []).append(level)
                    self._levels = [other for other in self._levels if other is not level]
        if (i + 1) & i == 0 and i:
            size = i + 1
            self._levels.append([size, (2 * size + 1) // 3, (4 * size + 1) // 3 - 1, i])

    def _suspect(self, i: int, end: int, size: int) -> None:
        """A block came back: find out when that makes a square."""
        period = i - end
        common = self._common_suffix(i, end, size)
        start = end - common + 1
        if common >= period:
            self._begin(period, start)
        else:
            self._due.setdefault(i + period - common, []).append((period, start))

    def runs(self) -> list[tuple[int, int, int]]:
        """All runs as (start, length, period) in order; ends the sequence."""
        for period in list(self._open):
            self._close(period, len(self._words))
        return sorted((start, end - start, period) for (start, end), period in self._runs.items())


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unbroken series of set flags begins, and where it ends."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return change[::2], change[1::2]


def repetitive_places(hashes: np.ndarray, starts: np.ndarray, windows: Windows) -> list[tuple[int, int, int]]:
    """(text, first word, end) of all places that can hold runs, by positions among all words.

    After its first period, every place of a run starts four words that came
    before. So a stretch of s such places can only belong to runs of periods up
    to s / 3 + 1, and these begin at most one period before it. Words that
    last came further back than such a period are no part of a run.
    """
    owner, inside = window_owner(starts, 4)
    keys = owned(windows(hashes, 4), owner)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    later = order[same + 1]
    back = np.zeros(len(owner), np.int64)  # distance to the same four words before, 0 if there are none
    back[later] = later - order[same]
    again = (back > 0) & inside
    first, end = stretches(again)
    again[again] = back[again] <= np.repeat((end - first) // 3 + 1, end - first)
    places: list[tuple[int, int, int]] = []
    for first, end in zip(*(edges.tolist() for edges in stretches(again))):
        if end - first < LEAST_LENGTH - 4:
            continue
        text = int(owner[first])
        low = max(int(starts[text]), first - (end - first) // 3 - 2)
        high = min(int(starts[text + 1]), end + 4)
        while places and places[-1][0] == text and places[-1][2] >= low:
            low = min(low, places.pop()[1])
        places.append((text, low, high))
    return places


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length, period; counted in words from 0) and text with every run cut to one period.

    A run spans at least four periods and six words, is as long as possible,
    and has its smallest period. Words are compared by 64-bit hashes; the text's
    words are joined by one blank. NULL texts are empty. Rows are handled one by
    one, so repeated or missing ids do no harm.

    Python's own hashes are enough to find the places to read, as equal words
    have equal ones within a process; only these places are hashed for good.
    """
    def work(batches):
        memory, windows = WordHashes(), Windows()
        for batch in batches:
            words, starts = split_all(utf8(batch.column("text")))
            keys = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, int(starts[-1])).view(np.uint64)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for text, low, high in repetitive_places(keys, starts, windows):
                catcher, offset = RunCatcher(), low - int(starts[text])
                place = words[text][offset:offset + high - low]
                for word in hash_words([place], len(place), memory).tolist():
                    catcher.append(word)
                runs[text] += [(start + offset, length, period) for start, length, period in catcher.runs()]
            for i, found in enumerate(runs):
                if found:
                    edges = np.zeros(len(words[i]) + 1, np.int64)
                    for start, length, period in found:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    words[i] = [w for w, gone in zip(words[i], np.cumsum(edges).tolist()) if not gone]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, _RUN_TYPE),
                 pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return map_texts(docs.select("doc_id", "text"), work, f"doc_id bigint, runs {_RUNS}, text string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. A document without runs has NULL there. exponent_milli is the
    number of periods in thousandths, rounded down.
    """
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return (found.select("doc_id", "runs", "text", longest.alias("longest"))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
