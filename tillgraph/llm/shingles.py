"""Distinct word shingles of whole texts as 64-bit hashes, computed on arrays of bytes."""

from __future__ import annotations

import numpy as np

WORDS = 5
_SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_TABLES: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _tables() -> dict[str, np.ndarray]:
    if not _TABLES:
        blank = np.zeros(256, dtype=bool)
        blank[[9, 10, 11, 12, 13, 32]] = True
        _TABLES["blank"] = blank
        _TABLES["byte"] = mixed(np.arange(1, 257, dtype=np.uint64))
        for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(_SLICE_BYTES + 1, base, dtype=np.uint64)
            steps[0] = 1
            _TABLES[name] = np.multiply.accumulate(steps)
        _TABLES["place"] = mixed(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)
    return _TABLES


def _word_hashes(text: bytes) -> np.ndarray:
    tables = _tables()
    codes = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    blank = tables["blank"][codes]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    codes = codes[1:-1]
    if len(codes) > _SLICE_BYTES:
        # One word longer than a slice: hash it in steps.
        return np.array([_long_word(text[a:b]) for a, b in zip(starts, ends, strict=True)], dtype=np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(tables["byte"][codes] * tables["power"][: len(codes)])))
    return mixed((sums[ends] - sums[starts]) * tables["inverse"][starts])


def _long_word(word: bytes) -> int:
    total, scale = 0, 1
    for at in range(0, len(word), _SLICE_BYTES):
        codes = np.frombuffer(word[at : at + _SLICE_BYTES], dtype=np.uint8)
        part = int(np.sum(_tables()["byte"][codes] * _tables()["power"][: len(codes)], dtype=np.uint64))
        total = (total + part * scale) % (1 << 64)
        scale = scale * pow(_BASE, len(codes), 1 << 64) % (1 << 64)
    return int(mixed(np.array([total], dtype=np.uint64))[0])


def _cut(text: bytes) -> list[bytes]:
    """Slices of at most _SLICE_BYTES that end at white space, unless a word is longer."""
    parts, start = [], 0
    while len(text) - start > _SLICE_BYTES:
        limit = start + _SLICE_BYTES
        cut = max(text.rfind(mark, start, limit) for mark in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if cut <= start:
            cut = min([x for m in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c") if (x := text.find(m, limit)) > 0] or [len(text)])
        parts.append(text[start:cut])
        start = cut
    return [*parts, text[start:]]


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's five-word shingles, A-Z lower-cased.

    Words are what blanks, tabs and line breaks (U+0009 to U+000D) separate. A
    text of fewer than five words has one shingle, the whole sequence; a text
    without words, an empty one and null have none.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    words = np.concatenate([_word_hashes(part) for part in _cut(text.lower()) if part])
    if not len(words):
        return words
    length = min(WORDS, len(words))
    size = len(words) - length + 1
    found = np.full(size, np.uint64(length))
    for i in range(length):
        found += words[i : i + size] * _tables()["place"][i]
    found = np.sort(mixed(found))
    return found[np.append(True, found[1:] != found[:-1])]
