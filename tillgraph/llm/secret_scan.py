"""Secret scans: keyword automaton first, anchored expressions near its hits, then checksums.

One pass of an Aho-Corasick automaton over the lower-cased text finds every
place where a keyed secret can begin; only there is the kind's expression
tried. Long runs of hexadecimal digits carry no keyword and are searched for
directly. Tokens that embed a checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillgraph.llm.memory import released
from tillgraph.session import ship_package

KINDS = ["assign", "access", "hex", "github", "npm"]
FOUND = "doc_id long, kinds array<string>, starts array<long>, ends array<long>"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Thirty random characters and their crc32 in six base-62 digits.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
_AUTOMATON: list = []


def _automaton():
    if not _AUTOMATON:
        found = ahocorasick.Automaton()
        for kind, words in _KEYWORDS.items():
            for word in words:
                found.add_word(word, (kind, len(word) - 1))
        found.make_automaton()
        _AUTOMATON.append(found)
    return _AUTOMATON[0]


def checksum_digits(body: str) -> str:
    """The six base-62 digits that end a checked token with this body."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _lower(text: str) -> str:
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(x if len(x := c.lower()) == 1 else c for c in text)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; positions count code points.

    Within a kind, matches don't overlap and the leftmost wins, also over a
    match that is then dropped as too short. Null and empty texts have none.
    """
    if not text:
        return []
    found = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    hits = sorted((end - back, kind) for end, (kind, back) in _automaton().iter(_lower(text)))
    for start, kind in hits:
        if start < free[kind]:
            continue
        if kind == "assign":
            if match := _ASSIGN.match(text, start):
                free[kind] = match.end()
                if len(match[2]) >= 8:
                    found.append((kind, start, match.end()))
        elif kind == "access":
            if match := _ACCESS.match(text, start):
                free[kind] = match.end()
                if len(match[0]) >= 16:
                    found.append((kind, start, match.end()))
        elif (match := _CHECKED.match(text, start)) and checksum_digits(match[1]) == match[2]:
            free[kind] = match.end()
            found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str | None) -> str | None:
    """The text with every secret's characters replaced by the mark ``[SECRET]``; overlapping ones share a mark."""
    kept, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return text if not kept else "".join(kept) + text[at:]


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; a few texts at a time are held besides their batch."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at in range(0, batch.num_rows, 256):
                columns = batch.slice(at, 256).columns
                texts = [mask_secrets(text) for text in columns[place].to_pylist()]
                columns[place] = pa.array(texts, columns[place].type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(masked, docs.schema)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the kinds, starts and ends of its secrets, in step (empty arrays if none)."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [find_secrets(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).cast(pa.int64()),
                        pa.array([[k for k, _, _ in own] for own in found], pa.list_(pa.string())),
                        pa.array([[s for _, s, _ in own] for own in found], pa.list_(pa.int64())),
                        pa.array([[e for _, _, e in own] for own in found], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "kinds", "starts", "ends"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)
