"""Token ids of whole texts, each distinct word encoded once per worker.

The vocabulary's pre-tokenizer drops white space and never joins characters
across it, so the ids of a text are the ids of its words in a row. Words
repeat far more often than they are new; keeping their ids as bytes makes a
text's ids one lookup a word and one join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from tokenizers import Tokenizer

END_ID = 1
# str.split() also splits at these four; the pre-tokenizer does not.
_OTHER_SPLITS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"\s")
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SLICE_CHARS = 1 << 20
_LONGEST_KEPT_WORD = 64
# Byte-level vocabularies write printable bytes as themselves and the others,
# in order, as the characters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_MARKS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(0x100, 0x200), strict=False))


def slices(text: str, chars: int = _SLICE_CHARS) -> Iterator[str]:
    """The text in slices of about ``chars`` characters, cut only at white space."""
    start = 0
    while len(text) - start > chars:
        space = _SPACE.search(text, start + chars)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers.

    Holds the latest ``most`` words at most, in two generations of half as
    many; a forgotten word is encoded again.
    """

    def __init__(self, path: str, most: int = 300_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most = most
        self.older: dict[str, bytes] = {}

    def _encoded(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._new(word)
        if len(word) <= _LONGEST_KEPT_WORD:
            if len(self) >= self.most // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem.isalpha():
            return self[stem] + self[word[len(stem) :]]
        if word.isalpha() and max(word) < "\u0250" and len(lower := word.lower()) == len(word):
            # Latin letters are normalized already, so the model can be asked directly.
            if lower != word:
                return self[lower]
            marked = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_MARKS)
            return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(marked)])
        return self._encoded(word)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, null counting as empty, without special tokens."""
        if not text:
            return b""
        if _OTHER_SPLITS.search(text):
            return self._encoded(text)
        look_up = self.__getitem__
        return b"".join([b"".join(map(look_up, part.split())) for part in slices(text)])

    def document(self, text: str | None) -> bytes:
        """Ids of a whole text followed by the end id."""
        return self.encode(text) + END_ID.to_bytes(4, "little")


_OPEN: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _OPEN:
        _OPEN[path] = WordIds(path)
    return _OPEN[path]
