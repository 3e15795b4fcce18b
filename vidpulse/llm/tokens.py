"""Token ids of whole texts, cached by word."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 2

_SPACE_RUN = re.compile(r"\s\s")
#: Any run of white space but one blank line inside a text, which is always two line ends.
_OTHER_RUN = re.compile(r"\s\s(?:(?<!\n\n)|(?!\S))")


def _byte_characters() -> dict[int, int]:
    """The printable character that a byte-level vocabulary writes for each byte: itself, or one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The file of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words:
    """Ids of words, as bytes, learned when first asked for; ``lead`` is the space before each, if any.

    Once ``most`` words are known they are set aside, and those still in use are taken over one by one.
    """

    def __init__(self, tokenizer, lead: str, most: int):
        self._tokenizer, self._model, self._lead, self._most = tokenizer, tokenizer.model, lead, most
        self._shown = _byte_characters()
        self._space = chr(self._shown[ord(" ")])
        self._marks: dict[str, bytes] = {}
        self._aside: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}  # a plain dict of plain values costs the garbage collector nothing

    def ids(self, words: list[str]) -> bytes:
        found = list(map(self._known.get, words))
        if None in found:
            found = [self._learn(word) if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)

    def _learn(self, word: str) -> bytes:
        ids = self._known.get(word) or self._aside.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self._known) >= self._most:
            self._known, self._aside = {}, self._known
        if len(word) <= 100:
            self._known[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return array("I", self._tokenizer.encode(self._lead + word, add_special_tokens=False).ids).tobytes()
        if letters != word:
            # The tokenizer splits between letters and the marks after them, of which there are few.
            marks = word[len(letters) :]
            if (end := self._marks.get(marks)) is None:
                end = self._merged(marks)
                if len(self._marks) < 10_000:
                    self._marks[marks] = end
            return self._learn(letters) + end
        return self._merged(self._lead + word)

    def _merged(self, word: str) -> bytes:
        """Ids of a string that the tokenizer would not split any further."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._shown)
        elif word[0] == " ":
            word = self._space + word[1:]
        return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, with the ids that it gives itself.

    Such a tokenizer never joins characters across the border between a word
    and the space before the next, so each distinct word is encoded once and
    then looked up. Texts with runs of white space other than blank lines, whose
    splitting depends on what follows, and texts that hold the string of a special
    token are encoded as they are. At most twice ``most`` words are remembered.
    """

    def __init__(self, path: str, most: int = 350_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._first, self._later = _Words(self._tokenizer, "", most // 6), _Words(self._tokenizer, " ", most)
        self._line_end = np.array(self._tokenizer.encode("\n", add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str | None, end: int | None = END_OF_TEXT) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, with ``end`` after them."""
        text = text or ""
        if (_SPACE_RUN.search(text) and _OTHER_RUN.search(text)) or any(token in text for token in self._special):
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            lines = []
            for line in text.split("\n"):
                words = line.split(" ")
                lines.append((self._first.ids(words[:1]) if words[0] else b"") + self._later.ids(words[1:]))
            ids = self._line_end.join(lines)
        return ids if end is None else ids + end.to_bytes(4, "little")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)
