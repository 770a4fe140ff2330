"""Memory of long-lived Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa


def release_freed_memory() -> None:
    """Hand memory that is free, but still held by an allocator, back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with freed memory released before each one.

    Workers serve many tasks of different stages; without this each keeps the
    most that any of them ever needed.
    """
    while True:
        release_freed_memory()
        batch = next(batches, None)
        if batch is None:
            return
        yield batch
        del batch
