"""Fingerprints of whole texts whose likeness follows edit distance (order MinHash).

A text's k-mers are its overlapping runs of eight code points, each numbered by
how often it occurred before, so that repeats count. Their hashes lie on a ring.
Every coordinate starts at another place of the ring, which gives it an order of its
own, takes the two least k-mers, puts these back into text order and hashes the
pair. Two texts agree in a coordinate when they share the pair in the same order, so
moved passages lower the likeness as edits do, unlike a comparison of sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgraph.llm.memory import release_freed_memory
from tillgraph.llm.shingles import mixed
from tillgraph.session import ship_package

LETTERS, COORDINATES = 8, 64
_DIGITS = 4
_STARTS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_PLACES = mixed(np.arange(501, 501 + LETTERS, dtype=np.uint64)) | np.uint64(1)


def _kmers(text: str) -> np.ndarray:
    """A hash of each run of eight code points, or of the whole of a shorter text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    length = min(LETTERS, len(codes))
    size = len(codes) - length + 1
    found = np.full(size, np.uint64(length))
    for place in range(length):
        found += codes[place : place + size] * _PLACES[place]
    return mixed(found)


def _sorted_places(hashes: np.ndarray, places: np.ndarray, bits: np.uint64) -> np.ndarray:
    """The hashes in order, each with its place in the lowest ``bits`` bits."""
    return np.sort((hashes >> bits << bits) | places)


def coordinates(text: str | None) -> np.ndarray:
    """The 64 coordinates of a text as unsigned 16-bit integers; all 0 for an empty one."""
    if not text:
        return np.zeros(COORDINATES, dtype=np.uint16)
    kmers = _kmers(text)
    count, bits = len(kmers), np.uint64(len(kmers).bit_length())
    mask = (np.uint64(1) << bits) - np.uint64(1)
    # Equal k-mers lie side by side, in text order.
    ordered = _sorted_places(kmers, np.arange(count, dtype=np.uint64), bits)
    own = ordered >> bits
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    earlier = np.arange(count) - np.repeat(starts, np.diff(np.append(starts, count)))
    ring = _sorted_places(mixed(own + (earlier.astype(np.uint64) << (np.uint64(64) - bits))), ordered & mask, bits)
    least = (np.searchsorted(ring, _STARTS) + np.arange(2)[:, None]) % count
    first, second = kmers[np.sort(ring[least] & mask, axis=0).astype(np.int64)]
    return (mixed(first * np.uint64(3) + second) >> np.uint64(48)).astype(np.uint16)


def fingerprint(text: str | None) -> str:
    """The coordinates as four hexadecimal digits each; null counts as empty."""
    return coordinates(text).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column added as ``name``, which replaces a column of that name.

    Every row stays; equal texts have equal fingerprints, and null counts as empty.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        release_freed_memory()
        return texts.map(fingerprint)

    return docs.withColumn(name, fingerprints(F.coalesce(column, F.lit(""))))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of coordinates, from 0 to 1, in which two fingerprints agree; null if one is null."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))

    def same(place: Column) -> Column:
        return F.substring(a, place, _DIGITS) == F.substring(b, place, _DIGITS)

    places = F.array(*[F.lit(1 + _DIGITS * i) for i in range(COORDINATES)])
    return F.when(a.isNotNull() & b.isNotNull(), F.size(F.filter(places, same)) / COORDINATES)
