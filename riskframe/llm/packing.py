"""Pack documents into sequences of fixed length by bin completion.

Documents become pieces of token ids; only those longer than a sequence are
cut. Pieces are dealt into groups of bounded size, and each group is packed on
its own: what a group wastes is at most about one sequence. Within a group
only the lengths matter, so the search runs on a table of length -> count.

Best fit gives the first solution. If it misses the lower bound, a branch and
bound takes the largest remaining piece and tries the undominated ways to
fill up its sequence with any number of pieces, fullest first. A branch ends
as soon as its waste shows that it can't need fewer sequences than the best
solution so far. Only the number of steps, which grows with the number of
sequences, ends the search early.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.texts import map_texts, read_corpus, utf8
from riskframe.llm.tokenizing import vocabulary_file, word_ids
from riskframe.plans.base import write_table
from riskframe.session import run_folder, ship_package

CAPACITY = 4096
GROUP_PIECES = 40_000
LEAST_STEPS = 20_000
SEARCH_STEPS = 100
STARTS = (0.0, 0.75, 1.0)
PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_fit(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest sequence that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for length in range(capacity, 0, -1):
        for _ in range(int(counts[length])):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                chosen = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, chosen = capacity, len(bins)
                bins.append([])
            bins[chosen].append(length)
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """No packing needs fewer sequences: total length, and large pieces that can't share one."""
    n, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * np.arange(len(counts)))])
    least = -(-int(total[-1]) // capacity)
    half = capacity // 2
    for small in range(0, half + 1):
        alone = n[-1] - n[capacity - small + 1]
        large = n[capacity - small + 1] - n[half + 1]
        room = large * capacity - (total[capacity - small + 1] - total[half + 1])
        rest = total[half + 1] - total[small]
        least = max(least, int(alone + large + max(0, -(-(rest - room) // capacity))))
    return least


def reachable(counts: np.ndarray, capacity: int) -> list[int]:
    """For every length l, a number whose bit s is set if pieces of at most l can add up to s."""
    sums, found = 1, [1]
    for length in range(1, capacity + 1):
        rest, some = min(int(counts[length]), capacity // length), 1
        while rest:  # 1, 2, 4, ... pieces at once give every number of them
            some = min(some, rest)
            sums |= sums << some * length
            rest, some = rest - some, 2 * some
        sums &= (2 << capacity) - 1
        found.append(sums)
    return found


def dominated(filling: list[int], slack: int, left: int) -> bool:
    """Whether a piece left over could take the place of several pieces, of a shorter one, or of none.

    What it replaces would fit wherever that piece goes otherwise, so the
    filling need not be tried. ``left`` has bit l set if a piece of length l
    is left over.
    """
    one = several = 0  # sums of one piece, and of more
    for length in filling:
        several |= (several | one) << length
        one |= 1 << length
    longer, width = (1 | one | several) << 1 if slack else 0, 1
    while width < slack:
        more = min(width, slack - width)
        longer |= longer << more
        width += more
    return bool(left & (several | longer))


class Search:
    """The pieces not placed yet, and the steps left to place them."""

    def __init__(self, counts: np.ndarray, capacity: int, steps: int, start: float) -> None:
        self.counts, self.reach = counts.tolist(), reachable(counts, capacity)
        self.steps, self.start = steps, start
        self.present = sum(1 << int(length) for length in np.flatnonzero(counts))  # bit l: a piece of length l
        self.mirrored = sum(1 << capacity - int(length) for length in np.flatnonzero(counts))
        self.capacity, self.total = capacity, int((counts * np.arange(len(counts))).sum())

    def take(self, pieces: list[int]) -> None:
        for length in pieces:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length
                self.mirrored ^= 1 << self.capacity - length
        self.total -= sum(pieces)

    def put_back(self, pieces: list[int]) -> None:
        for length in pieces:
            if not self.counts[length]:
                self.present ^= 1 << length
                self.mirrored ^= 1 << self.capacity - length
            self.counts[length] += 1
        self.total += sum(pieces)

    def next_pieces(self, present: int, rest: int, most: int) -> Iterator[int]:
        """Lengths up to ``most`` that can start to fill ``rest``: from ``start`` upwards, then the shorter ones."""
        present &= (2 << min(rest, most)) - 1
        longest = present.bit_length() - 1
        if longest < 1 or not self.reach[longest] >> rest & 1:
            return
        share = -(-rest // -(-rest // longest))
        share += int((longest + 1 - share) * self.start)
        shortest = (present & -present).bit_length() - 1
        # One piece is all of the rest, or another one completes it, or there is room for two more.
        present &= 1 << rest | self.mirrored >> (self.capacity - rest) | (1 << max(0, rest - 2 * shortest + 1)) - 1
        above, below = present >> share, present & ((1 << share) - 1)
        while (above or below) and self.steps > 0:
            self.steps -= 1
            if above:
                length = share + (above & -above).bit_length() - 1
                above &= above - 1
            else:
                length = below.bit_length() - 1
                below ^= 1 << length
            if self.reach[length] >> (rest - length) & 1:
                yield length

    def fillings(self, room: int, least: int) -> Iterator[list[int]]:
        """Undominated ways to fill ``room`` with at least ``least``, fullest first.

        Pieces must be back in place whenever the next way is asked for.
        """
        counts, present = self.counts, self.present
        goals = self.reach[max(0, present.bit_length() - 1)] & ((2 << min(room, self.total)) - 1)
        while self.steps > 0 and (goal := goals.bit_length() - 1) >= max(least, 0):
            goals ^= 1 << goal
            self.steps -= 1
            filling, rest, left = [], goal, present  # pieces are chosen in falling order
            open_choices = [self.next_pieces(present, goal, goal)]
            while open_choices:
                if not rest and not dominated(filling, room - goal, left):
                    yield filling
                length = next(open_choices[-1], None)
                if length is not None:
                    filling.append(length)
                    rest -= length
                    if filling.count(length) == counts[length]:
                        left ^= 1 << length
                    open_choices.append(self.next_pieces(left, rest, length))
                else:
                    open_choices.pop()
                    if filling:
                        length = filling.pop()
                        rest += length
                        left |= 1 << length


def bin_completion(counts: np.ndarray, capacity: int, incumbent: list[list[int]], steps: int,
                   start: float = 0.0) -> list[list[int]]:
    """Look for a packing with fewer sequences than ``incumbent``; returns the best one found.

    ``steps`` bounds the pieces tried, so the time is bounded too. ``start``
    orders equally full ways: with 0, pieces of similar length come first,
    with 1, those with the longest piece. No way is left out for it.
    """
    search, least, best = Search(counts, capacity, steps, start), lower_bound(counts, capacity), incumbent
    total, waste, forward = search.total, 0, True
    path: list[list[int]] = []
    ways: list[Iterator[list[int]]] = []
    while len(best) > least and search.steps > 0:
        search.steps -= 1
        if forward and not search.present:
            best, forward = [list(sequence) for sequence in path], False
        allowed = (len(best) - 1) * capacity - total
        if forward:
            largest = search.present.bit_length() - 1
            search.take([largest])
            path.append([largest])
            room = capacity - largest
            ways.append(search.fillings(room, room - (allowed - waste)))
        elif path:
            waste -= capacity - sum(path[-1])
            search.put_back(path[-1][1:])
            del path[-1][1:]
        else:
            break
        filling = next(ways[-1], None)
        forward = filling is not None and waste + capacity - path[-1][0] - sum(filling) <= allowed
        if forward:
            search.take(filling)
            path[-1] += filling
            waste += capacity - sum(path[-1])
        else:  # other ways waste even more
            search.put_back(path.pop())
            ways.pop()
    return best


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Sequences as lists of piece lengths, as few as the search finds with ``steps`` for each sequence.

    Which order finds a good packing soon depends on the lengths, so each of
    ``STARTS`` has its turn.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    full, counts[capacity] = [[capacity] for _ in range(counts[capacity])], 0
    bins = best_fit(counts, capacity)
    for start in STARTS:
        if len(bins) > lower_bound(counts, capacity):
            bins = bin_completion(counts, capacity, bins, LEAST_STEPS + steps * len(bins), start)
    return full + bins


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids and ``end_id``, cut after each ``capacity`` ids: where pieces start, length, crc32."""
    end = np.array([end_id], "<u4").tobytes()

    def work(batches):
        words = word_ids(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs.select("doc_id", "text"), work, PIECE)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to stored pieces; offsets in a sequence leave no gap."""
    groups = -(-pieces.count() // group_pieces) or 1

    def work(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        waiting: dict[int, list[int]] = {}
        for row, length in enumerate(lengths.tolist()):
            waiting.setdefault(length, []).append(row)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, contents in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for length in contents:
                row = waiting[length].pop()
                sequence[row], offset[row] = (key[0].as_py() << 32) + number, at
                at += length
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    ship_package(pieces.sparkSession)
    # Stored rows keep their numbering, so a repeated task deals them out alike.
    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInArrow(work, f"{PIECE}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1,
                   capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document into sequences of at most ``capacity`` ids.

    A NULL text counts as empty and gives one piece with the end id. Repeated
    rows are packed as often as they occur. An empty table gives no pieces.
    """
    pieces = write_table(document_pieces(docs, vocabulary, end_id, capacity), f"{folder}/pieces")
    return place_pieces(pieces, capacity)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Sequence and offset of every piece of the corpus, for sequences of 4096 ids."""
    return pack_documents(read_corpus(spark, data_dir), run_folder(spark, "packing"), vocabulary_file(vocabulary))
