"""Counts that describe the form of a text, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.texts import (SEPARATORS, WordHashes, Windows, contained, hash_words, joined_bytes, map_texts,
                                 owned, per_text, split_all, sum_bytes, utf8, window_owner)

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits",
          "n_lines")


def _bytes_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


# Every byte that starts a character, apart from separators.
WORD_CHARACTERS = ~SEPARATORS & ((np.arange(256) & 0xC0) != 0x80)
SYMBOLS = _bytes_of(b"#*$%&|<>")
CAPITALS = _bytes_of(bytes(range(65, 91)))
DIGITS = _bytes_of(b"0123456789")
MARKS = _bytes_of(b"!?.,;:")


def repeated_words(hashes: np.ndarray, starts: np.ndarray, windows: Windows, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words in windows of ``width`` words that occur twice or more in that text."""
    owner, inside = window_owner(starts, width)
    keys = owned(windows(hashes, width), owner)
    ordered = np.sort(keys[inside])
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(again):
        first = np.flatnonzero(inside & contained(keys, np.unique(again)))
        covered[first] += 1
        covered[first + width] -= 1
    return per_text(np.cumsum(covered[:-1]) > 0, starts)


def describe(texts: list[bytes], memory: WordHashes, windows: Windows) -> dict[str, np.ndarray]:
    """``COUNTS`` for every text.

    word_chars: characters in words. n_symbols: characters of ``#*$%&|<>``.
    n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words in repeated 8-word windows, the first included.
    n_marks: characters of ``!?.,;:``. n_lines: lines with a word.
    """
    words, starts = split_all(texts)
    data, at = joined_bytes(texts)
    lines = [[line for line in text.split(b"\n") if line and not line.isspace()] for text in texts]
    n_lines = np.array([len(x) for x in lines], np.int64)
    return {
        "n_words": np.diff(starts),
        "word_chars": sum_bytes(WORD_CHARACTERS[data], at),
        "n_symbols": sum_bytes(SYMBOLS[data], at),
        "n_dup_lines": n_lines - np.array([len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated_words(hash_words(words, int(starts[-1]), memory), starts, windows),
        "n_capitals": sum_bytes(CAPITALS[data], at),
        "n_marks": sum_bytes(MARKS[data], at),
        "n_digits": sum_bytes(DIGITS[data], at),
        "n_lines": n_lines,
    }


def text_statistics(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keys`` and ``COUNTS`` of every document; a NULL text has none of anything."""
    def work(batches):
        memory, windows = WordHashes(), Windows()
        for batch in batches:
            found = describe(utf8(batch.column("text")), memory, windows)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keys), *(pa.array(found[c], pa.int64()) for c in COUNTS)], [*keys, *COUNTS])

    types = [f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys] + [f"{c} bigint" for c in COUNTS]
    return map_texts(docs.select(*keys, "text"), work, ", ".join(types))
