"""Token ids of whole texts, one tokenizer call per new word.

The vocabularies used here never join characters across white space, so a
text's ids are those of its words in order. Words repeat, so each Python
worker remembers the ids of the words it has seen, over all its tasks, and asks
the tokenizer for new ones only.
"""

from __future__ import annotations

import os
from array import array
from functools import cache
from unicodedata import is_normalized, normalize

import numpy as np

REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


def vocabulary_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


BYTE_LETTERS = _byte_letters()
MARKS = ".,!?;:#$%&*|"


def _ends_in_letter(text: str) -> bool:
    """Whether a letter comes last even in normal form and lower case.

    Some letters turn into a letter and a combining mark, which belongs with the punctuation behind it.
    """
    return text[-1].isalpha() and (text[-1].isascii() or normalize("NFC", text).lower()[-1].isalpha())


class WordIds(dict):
    """word -> its ids as little-endian unsigned 32-bit integers.

    Most new words are Latin letters, perhaps with marks after them. If the
    vocabulary lowers case and splits off marks, such a word goes straight to
    its model, which is several times as fast as the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._direct = True
        probe = "Na\u00efve!! \u00c9t\u00e9, stra\u00dfe; WORDS### a |".encode()
        self._direct = self.encode(probe) == self._whole(probe)
        self.clear()

    def _whole(self, word: bytes) -> bytes:
        return np.array(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _find(self, word: bytes) -> bytes:
        if not self._direct:
            return self._whole(word)
        text = word.decode()
        letters = text.rstrip(MARKS)
        if letters and len(letters) < len(text) and _ends_in_letter(letters) and "<" not in letters:
            return self[letters.encode()] + self[text[len(letters):].encode()]
        text = text.lower()
        if text.isalpha():
            if not text.isascii():
                if max(text) >= "\u0250" or not is_normalized("NFC", text):
                    return self._whole(word)
                text = "".join([BYTE_LETTERS[b] for b in text.encode()])
            return array("I", [t.id for t in self._tokenizer.model.tokenize(text)]).tobytes()
        return self._whole(word)

    def __missing__(self, word: bytes) -> bytes:
        value = self._find(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, without special tokens."""
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """The memory that all tasks of this process share."""
    return WordIds(path)
