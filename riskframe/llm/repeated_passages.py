"""Remove passages that a document with a smaller id already has.

A passage counts from 50 words. Hashing the window at every word would shuffle
several times the corpus, so windows are found through anchors. Anchors are
shorter runs of 20 words that start at chosen positions modulo 31. The chosen
positions form a difference cover: whatever two places a passage starts at,
some offset below 31 is a chosen position in both. So two equal windows always
share an anchor, though only a fifth of all positions has one.

Anchors that several documents share are then extended: just the windows
around them are compared, by hash, and each one's smallest document keeps it.

A passage may occur in a third of all documents. So a task looks at its own
documents first. Those that share a passage there need no answer from others;
their rows are spread over all tasks, and only one or two go where the passage is
compared with the rest of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.sorted_groups import Leaders, shared_by_several
from riskframe.llm.texts import (WordHashes, Windows, contained, hash_words, map_texts, owned, per_text, read_corpus,
                                 split_all, utf8, window_owner)
from riskframe.plans.base import write_table
from riskframe.session import run_folder

WIDTH = 50
PERIOD = 31
SALTS = 1 << 16
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs


def _anchor_length(width: int) -> int:
    return width - PERIOD + 1


def _covered(at: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(PERIOD), COVER)[at % PERIOD]


def _rows(keys: np.ndarray, owner: np.ndarray, doc_ids: np.ndarray, open_rows: int, name: str) -> pa.RecordBatch:
    """Each key of each document once, with a salt.

    The first ``open_rows`` documents of a key have salt 0: they meet the rest of
    the corpus. For the others the matter is settled, so their salt spreads them.
    """
    _, once = np.unique(owned(keys, owner), return_index=True)
    keys, ids = keys[once].view(np.int64), doc_ids[owner[once]]
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])  # rows may repeat a document
    keys, ids = keys[new], ids[new]
    change = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    place = np.arange(len(keys)) - np.repeat(change, np.diff(np.append(change, len(keys))))
    salt = np.where(place < open_rows, 0, 1 + ids % SALTS)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(salt.astype(np.int32))], [name, "doc_id", "salt"])


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows with the same key and salt in one task, in order."""
    return rows.repartition(key, "salt").sortWithinPartitions(key, "salt", "doc_id")


def _open(batches: Iterator[pa.RecordBatch], settled: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with salt 0; all others go to ``settled``."""
    for batch in batches:
        decided = pc.not_equal(batch.column("salt"), 0)
        settled.append(batch.filter(decided))
        yield batch.filter(pc.invert(decided)).select([0, 1])


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    """anchor and doc_id for the covered positions of every document that has a window."""
    def work(batches):
        memory, windows = WordHashes(), Windows()
        for batch in batches:
            words, starts = split_all(utf8(batch.column("text")))
            keys = windows(hash_words(words, int(starts[-1]), memory), _anchor_length(width))
            owner, inside = window_owner(starts, _anchor_length(width))
            at = np.arange(len(owner)) - starts[owner]
            rows = np.flatnonzero(inside & _covered(at) & (np.diff(starts)[owner] >= width))
            yield _rows(keys[rows], owner[rows], batch.column("doc_id").to_numpy(), 2, "anchor")

    return map_texts(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), work,
                     "anchor bigint, doc_id bigint, salt int")


def _shared_anchors(anchors: DataFrame) -> DataFrame:
    """The anchors that several documents have, as one list per document."""
    def work(batches):
        settled: list[pa.RecordBatch] = []
        for keys, doc_ids in shared_by_several(_open(batches, settled)):
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(keys)], ["doc_id", "anchor"])
            while settled:
                yield settled.pop().select(["doc_id", "anchor"])
        yield from (rows.select(["doc_id", "anchor"]) for rows in settled)

    return (_by_key(anchors, "anchor")
            .mapInArrow(work, "doc_id bigint, anchor bigint")
            .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _settle(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The result of documents without shared anchors; text and anchors of the others."""
    def work(batches):
        for batch in batches:
            texts, anchors = utf8(batch.column("text")), batch.column("anchors")
            done = anchors.is_null().to_numpy(zero_copy_only=False)
            words = [t.split() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([_digest(w) if d else None for w, d in zip(words, done)], pa.string()),
                 pa.array([None if d else t for t, d in zip(texts, done)], pa.binary()).cast(pa.string()), anchors],
                ["doc_id", "n_words", "kept_sha256", "text", "anchors"])

    return map_texts(docs.select("doc_id", "text").join(shared.hint("merge"), "doc_id", "left"), work,
                     "doc_id bigint, n_words bigint, kept_sha256 string, text string, anchors array<bigint>")


def _listed(lists: pa.ListArray) -> np.ndarray:
    """Values of all lists, each marked with its row."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    return owned(lists.flatten().to_numpy().view(np.uint64), rows)


def _windows_to_drop(candidates: DataFrame, width: int) -> DataFrame:
    """The windows that a smaller document has too, as one list per document."""
    def near_anchors(batches):
        memory, windows = WordHashes(), Windows()
        for batch in batches:
            words, starts = split_all(utf8(batch.column("text")))
            hashes = hash_words(words, int(starts[-1]), memory)
            owner, _ = window_owner(starts, _anchor_length(width))
            at = np.flatnonzero(_covered(np.arange(len(owner)) - starts[owner]))
            known = contained(owned(windows(hashes, _anchor_length(width))[at], owner[at]),
                              _listed(batch.column("anchors")))
            at = at[known]
            near = np.zeros(len(hashes) + 2, np.int64)  # an anchor serves the windows that start up to a period before
            np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
            near[at + 1] -= 1
            owner, inside = window_owner(starts, width)
            rows = np.flatnonzero(inside & (np.cumsum(near)[:len(owner)] > 0))
            yield _rows(windows(hashes, width)[rows], owner[rows], batch.column("doc_id").to_numpy(), 1, "window")

    def later(batches):
        leaders, settled = Leaders(), []
        for batch in _open(batches, settled):
            yield settled.pop().select(["doc_id", "window"])
            if batch.num_rows:
                keys, doc_ids = (c.to_numpy() for c in batch.columns)
                (first,) = leaders(keys, doc_ids)
                drop = doc_ids != first
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[drop]), pa.array(keys[drop])], ["doc_id", "window"])

    windows = map_texts(candidates.select("doc_id", "text", "anchors"), near_anchors,
                        "window bigint, doc_id bigint, salt int")
    return (_by_key(windows, "window")
            .mapInArrow(later, "doc_id bigint, window bigint")
            .groupBy("doc_id").agg(F.collect_list("window").alias("drop")))


def without_repeats(docs: DataFrame, folder: str, width: int = WIDTH) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, if words were removed, the kept text.

    A word goes if a window of ``width`` words over it also starts in a
    document with a smaller doc_id; all windows are judged on the input. Kept
    words are joined by one blank. NULL texts have no words. A document
    without doc_id is left whole and takes nothing from others. Rows that
    repeat a doc_id must repeat its text too; they are treated alike.
    """
    if width <= PERIOD:
        raise ValueError(f"passages must be longer than {PERIOD} words")

    def remove(batches):
        memory, windows = WordHashes(), Windows()
        for batch in batches:
            words, starts = split_all(utf8(batch.column("text")))
            owner, inside = window_owner(starts, width)
            keys = owned(windows(hash_words(words, int(starts[-1]), memory), width), owner)
            first = np.flatnonzero(inside & contained(keys, _listed(batch.column("drop"))))
            covered = np.zeros(int(starts[-1]) + 1, np.int64)
            covered[first] += 1
            covered[first + width] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            removed = per_text(gone, starts)
            kept = [[w for w, g in zip(text, gone[start:start + len(text)].tolist() if n else repeat(False)) if not g]
                    for text, start, n in zip(words, starts, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()),
                 pa.array(map(_digest, kept), pa.string()),
                 pa.array([b" ".join(w) if n else None for w, n in zip(kept, removed)], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
    settled = write_table(_settle(docs, _shared_anchors(_anchors(docs, width))), f"{folder}/settled")
    candidates = settled.where("text IS NOT NULL")
    drop = _windows_to_drop(candidates, width)
    cut = map_texts(candidates.select("doc_id", "n_words", "text").join(drop.hint("merge"), "doc_id", "left"),
                    remove, schema)
    whole = settled.where("text IS NULL").select(
        "doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept_sha256",
        F.lit(None).cast("string").alias("kept_text"))
    return whole.union(cut)


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    found = without_repeats(read_corpus(spark, data_dir), run_folder(spark, "repeated_passages"))
    return found.drop("kept_text")
