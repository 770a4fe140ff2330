"""Best-fit packing of documents into fixed-length training sequences.

A document longer than a sequence is cut into full pieces and a rest. Pieces
are then range-sorted by length, longest first, and packed in rounds, one
round per length: all pieces of the round look up their successor, the
smallest gap that still takes them; where several want the same gaps, their
rank in the sort decides; the gaps shrink and the next round begins. The
result equals best-fit-decreasing on one long list.

Pieces of one length are interchangeable, and so are sequences with equal
gaps. A round therefore moves *runs* of ranks and sequences, never single
rows: what the rounds hold depends on the sequence length alone (at most a few
runs per length), not on the number of documents. The rows themselves stay
distributed; each finds its run by its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.llm.memory import released
from tillgraph.llm.word_ids import word_ids
from tillgraph.session import new_work_folder, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
_ROWS = 256


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of every document's ids and end id.

    A null text is empty: its only token is the end id. Repeated doc_ids are
    separate documents, a null doc_id is kept.
    """
    ship_package(docs.sparkSession)
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        for batch in released(batches):
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.document(text)
                    for piece, first in enumerate(range(0, len(ids), width)):
                        own = ids[first : first + width]
                        rows.append((doc_id, piece, first // 4, len(own) // 4, zlib.crc32(own)))
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Runs of ranks with their places: columns rank, length, pieces per sequence, sequence, offset.

    ``counts`` maps a length to its number of pieces; ranks number all pieces
    from the longest to the shortest. Piece ``rank + j`` of a run goes to
    sequence ``sequence + j // per`` at ``offset + (j % per) * length``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    open_gap = np.zeros(capacity + 1, dtype=bool)
    runs, rank, sequences = [], 0, 0

    def put(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            gaps[gap].append((sequence, number))
            open_gap[gap] = True

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = length + int(np.argmax(open_gap[length:]))
            if not open_gap[gap]:
                gap, number = capacity, -(-left // (capacity // length))
                put(gap, sequences, number)
                sequences += number
            sequence, number = gaps[gap].pop()
            per = min(gap // length, left)
            used = min(number, left // per)
            put(gap, sequence + used, number - used)
            put(gap - per * length, sequence, used)
            open_gap[gap] = bool(gaps[gap])
            runs.append((rank, length, per, sequence, capacity - gap))
            rank += used * per
            left -= used * per
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its sequence and offset; sequences have no gaps before their last token.

    ``pieces`` has the columns of :func:`token_pieces`; lengths lie between 1
    and ``capacity``.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    folder = new_work_folder(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    ordered = (
        spark.read.parquet(f"{folder}/pieces")
        .repartitionByRange(F.desc("length"), F.asc("doc_id"), F.asc("piece"))
        .sortWithinPartitions(F.desc("length"), F.asc("doc_id"), F.asc("piece"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ordered.write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered").withColumn("_part", F.shiftright("_row", 33))
    # At most one row per partition and one per possible length.
    sizes = {r["_part"]: r["count"] for r in ordered.groupBy("_part").count().collect()}
    counts = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part] = total
        total += sizes[part]
    runs = best_fit_runs(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            if not batch.num_rows:
                continue
            row = batch.column("_row").to_numpy()
            parts, which = np.unique(row >> 33, return_inverse=True)
            rank = np.array([before[int(p)] for p in parts])[which] + (row & ((1 << 33) - 1))
            run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            step = rank - run[:, 0]
            own = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            own.append(pa.array(run[:, 3] + step // run[:, 2]))
            own.append(pa.array(run[:, 4] + step % run[:, 2] * run[:, 1]))
            yield pa.RecordBatch.from_arrays(
                own, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            )

    return ordered.drop("_part").mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """Pack every document's tokens into as few sequences of ``capacity`` tokens as best fit finds."""
    return pack(token_pieces(docs, vocabulary, capacity), capacity)
