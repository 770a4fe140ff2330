"""Compressed files of token ids: a static range coder over interleaved lanes.

A file holds *sections* of about two million ids. Every section has one
frequency table, counted over all its ids and shared by its blocks. A block is
``LANES`` interleaved coder lanes of ``STEPS`` ids each; it starts from its own
stored lane states and its own place in the payload (the checkpoint), and a
crc32 of its ids guards it, so any block can be decoded without the others.

The coder is an asymmetric numeral system: a lane's state ``x`` takes in a
symbol of frequency ``f`` (out of ``2**bits``) as
``(x // f << bits) + x % f + c``, where ``c`` is the sum of the frequencies
before it, and gives off 32 bits whenever it would leave ``[2**31, 2**63)``.
Numpy runs all lanes of a section at once.

Sections travel as rows of a Parquet table: written by Spark's committer, so a
lost executor leaves no half file, and readable from any storage Spark reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgraph.llm.memory import released
from tillgraph.llm.word_ids import word_ids
from tillgraph.session import ship_package

LANES, STEPS = 64, 512
BLOCK = LANES * STEPS
SECTION_TOKENS = 2_000_000
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

_SECTION_FIELDS = [
    ("part", pa.int64()),
    ("section", pa.int64()),
    ("before", pa.int64()),
    ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.binary()),
    ("frequencies", pa.binary()),
    ("states", pa.binary()),
    ("words", pa.binary()),
    ("checksums", pa.binary()),
    ("payload", pa.binary()),
]
SECTIONS = (
    "part long, section long, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "symbols binary, frequencies binary, states binary, words binary, checksums binary, payload binary"
)
TOKENS = "part long, doc_id long, start long, n_tokens long, ids binary"


def scaled_frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least one that add up to ``2**bits``, close to the counts' shares."""
    bits = min(24, max(12, int(len(counts)).bit_length() + 3))
    spare = (1 << bits) - len(counts)
    shares = counts * (spare / counts.sum())
    found = np.floor(shares).astype(np.int64) + 1
    short = (1 << bits) - int(found.sum())
    found[np.argsort(np.floor(shares) - shares, kind="stable")[:short]] += 1
    return found, bits


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, each id's index among them, and their counts."""
    if int(ids.max()) >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    index = np.zeros(len(counts), dtype=np.int64)
    index[symbols] = np.arange(len(symbols))
    return symbols, index[ids], counts[symbols]


def encode_section(ids: np.ndarray) -> dict[str, bytes]:
    """Code one section's ids (unsigned 32-bit, at least one)."""
    symbols, index, counts = _distinct(ids)
    frequencies, bits = scaled_frequencies(counts)
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, int(np.argmax(counts)), dtype=np.int64)
    padded[: len(ids)] = index
    steps = np.ascontiguousarray(padded.reshape(blocks, STEPS, LANES).transpose(1, 0, 2)).reshape(STEPS, -1)
    f_of = frequencies.astype(np.uint64)
    c_of = np.cumsum(f_of) - f_of
    shift, top = np.uint64(bits), np.uint64(63 - bits)
    state = np.full(steps.shape[1], _LOW)
    words = np.empty(steps.shape, dtype=np.uint32)
    given = np.empty(steps.shape, dtype=bool)
    for t in range(STEPS - 1, -1, -1):
        f = f_of[steps[t]]
        np.greater_equal(state, f << top, out=given[t])
        words[t] = state
        state >>= given[t] * _WORD
        whole = state // f
        state = (whole << shift) + (state - whole * f) + c_of[steps[t]]
    by_block = given.reshape(STEPS, blocks, LANES).transpose(1, 0, 2)
    payload = words.reshape(STEPS, blocks, LANES).transpose(1, 0, 2)[by_block]
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(),
        "words": by_block.sum(axis=(1, 2)).astype("<u4").tobytes(),
        "checksums": np.array(
            [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)], dtype="<u4"
        ).tobytes(),
        "payload": payload.astype("<u4").tobytes(),
    }


def decode_blocks(section: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks ``first`` to ``last`` (exclusive; all by default) of a section, checked."""
    lengths = np.frombuffer(section["words"], dtype="<u4").astype(np.int64)
    last = len(lengths) if last is None else last
    symbols = np.frombuffer(section["symbols"], dtype="<u4")
    f_of = np.frombuffer(section["frequencies"], dtype="<u4").astype(np.uint64)
    c_of = np.cumsum(f_of) - f_of
    size = int(f_of.sum())
    bits, mask = np.uint64(size.bit_length() - 1), np.uint64(size - 1)
    of_slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), f_of.astype(np.int64))
    words = np.append(np.frombuffer(section["payload"], dtype="<u4"), np.uint32(0)).astype(np.uint64)
    place = (np.cumsum(lengths) - lengths)[first:last]
    state = np.frombuffer(section["states"], dtype="<u8").reshape(-1, LANES)[first:last].astype(np.uint64)
    out = np.empty((STEPS, last - first, LANES), dtype=np.uint32)
    for t in range(STEPS):
        slot = state & mask
        found = of_slot[slot]
        out[t] = found
        state = f_of[found] * (state >> bits) + slot - c_of[found]
        empty = state < _LOW
        reads = np.cumsum(empty, axis=1)
        lane = np.nonzero(empty)
        state[lane] = (state[lane] << _WORD) | words[(place[:, None] + reads - 1)[lane]]
        place = place + reads[:, -1]
    ids = symbols[out.transpose(1, 0, 2).reshape(-1)][: section["n_tokens"] - first * BLOCK]
    sums = np.frombuffer(section["checksums"], dtype="<u4")[first:last]
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].tobytes()) != expected:
            raise ValueError(f"token file: block {first + i} of section {section['section']} is damaged")
    return ids


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> None:
    """Encode every document and write its ids and end id in ascending doc_id order.

    A null text is empty; a null doc_id comes first; rows that repeat a doc_id
    stay separate documents. An empty table gives an empty folder of files.
    """
    ship_package(docs.sparkSession)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        part = TaskContext.get().partitionId()
        doc_ids, texts, held, before, number = [], [], 0, 0, 0

        def section() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            row = encode_section(ids) | {
                "part": part,
                "section": number,
                "before": before,
                "n_tokens": len(ids),
                "doc_ids": doc_ids,
                "lengths": [len(t) // 4 for t in texts],
            }
            return pa.RecordBatch.from_arrays(
                [pa.array([row[name]], kind) for name, kind in _SECTION_FIELDS], names=[n for n, _ in _SECTION_FIELDS]
            )

        for batch in released(batches):
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(encoder.document(text))
                    held += len(texts[-1]) // 4
                    if held >= SECTION_TOKENS:
                        yield section()
                        before, number = before + held, number + 1
                        doc_ids, texts, held = [], [], 0
        if texts:
            yield section()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, SECTIONS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and its ids."""
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = decode_blocks(row).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), row["part"])),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + starts),
                        pa.array(lengths),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["part", "doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.schema(SECTIONS).parquet(folder)
    # One row per written partition.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("part_start"))
    found = files.mapInArrow(decode, TOKENS).join(F.broadcast(parts), "part")
    return found.select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids")
