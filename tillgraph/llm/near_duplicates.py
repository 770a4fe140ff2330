"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is its set of five-word shingles. Its signature takes two
permutations only: the first scatters the set over the 32-bit integers, the
second, shifted circularly by k, gives coordinate k as the smallest value
reached. Bands of coordinates put similar documents into common buckets.

A bucket never turns into all of its pairs while its members hang together:
documents with equal sets count as one; then each round every member is
compared, on full shingle sets, with one leader of its bucket, confirmed links
merge groups, and only pairs of members that are still in different groups go
on. Once a round no longer halves the number of such pairs, the rest is
compared in blocks of a bucket's members: a task holds the sets of two blocks,
counts what each set shares with all others in one pass, and returns only links
that join two groups. So no link that could join groups is left out, and no
table of pairs is ever made. A sketch of one bit per coordinate, whose expected
distance follows from the similarity, spares comparing texts far from alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.llm.memory import released
from tillgraph.llm.shingles import mixed, shingle_set
from tillgraph.operators.components import connected_components
from tillgraph.session import new_work_folder, ship_package

BANDS, ROWS = 32, 5
SIGNATURES = "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>"
# Shingles signed at once: bounds memory however long a text is, and fits a processor cache.
_AT_ONCE = 2048
# At most this many sets can each hold more than the same fraction of all documents.
_COMMON_SETS = 10_000
_BLOCK_MEMBERS = 500


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of a non-empty set of 64-bit hashes."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(scattered), _AT_ONCE):
        reached = _second_permutation(scattered[at : at + _AT_ONCE] - shifts)
        np.minimum(least, reached.min(axis=1), out=least)
    return least


def sketch(coordinates: np.ndarray) -> np.ndarray:
    """The lowest bit of every coordinate, 64 to an integer."""
    bits = np.zeros(-(-len(coordinates) // 64) * 64, dtype=np.uint8)
    bits[: len(coordinates)] = coordinates & 1
    return np.packbits(bits).view(np.int64)


def furthest(percent: int, coordinates: int = BANDS * ROWS) -> int:
    """Sketch distance that sets of this similarity stay within but for one in a million pairs."""
    share = (1 - percent / 100) / 2
    return int(coordinates * share + 5 * (coordinates * share * (1 - share)) ** 0.5) + 1


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS coordinates."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).astype(np.uint64).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, an id that equal sets share, and band keys of every document (none for an empty set)."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, ids, bands, sketches = [], [], [], []
                for text in part.column(1).to_pylist():
                    shingles = shingle_set(text)
                    sizes.append(len(shingles))
                    # Two independent sums over a set identify it.
                    ids.append(shingles.sum().tobytes() + mixed(shingles).sum().tobytes() if len(shingles) else None)
                    coordinates = signature(shingles) if len(shingles) else None
                    bands.append(band_keys(coordinates) if len(shingles) else [])
                    sketches.append(sketch(coordinates) if len(shingles) else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "bands", "sketch"],
                )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(sign, SIGNATURES)


def similar(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    small, large = sorted((first, second), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(small) + len(large) - common)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Every b is compared with its a's in turn: its set is held while their
    texts stream by, so a task holds two texts at a time. A b with many
    partners is spread over several tasks.
    """
    ship_package(pairs.sparkSession)
    spread = pairs.withColumn("_salt", F.pmod(F.xxhash64("a"), F.lit(64)))
    rows = spread.select("b", "_salt", F.col("a").alias("doc_id"), F.lit(1).alias("_turn")).unionByName(
        spread.select("b", "_salt", F.col("b").alias("doc_id"), F.lit(0).alias("_turn")).distinct()
    )
    rows = rows.join(texts, "doc_id").repartition("b", "_salt").sortWithinPartitions("b", "_salt", "_turn")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in released(batches):
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                a, b = [], []
                for leader, turn, doc, text in zip(*(part.column(i).to_pylist() for i in range(4)), strict=True):
                    shingles = shingle_set(text)
                    if not turn:
                        held = shingles
                    elif similar(held, shingles, percent):
                        a.append(doc)
                        b.append(leader)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.select("b", "_turn", "doc_id", F.col("text").cast("binary")).mapInArrow(compare, "a long, b long")


def _can_link(percent: int) -> str:
    """Condition for a bucket's entries m and o, of different groups, that can be similar enough."""
    apart = " + ".join(f"bit_count(m.sketch[{i}] ^ o.sketch[{i}])" for i in range(-(-BANDS * ROWS // 64)))
    return (
        "m.band = o.band and m.group <> o.group"
        f" and 100 * least(m.n_shingles, o.n_shingles) >= {percent} * greatest(m.n_shingles, o.n_shingles)"
        f" and {apart} <= {furthest(percent)}"
    )


def _linked_with_leader(members: DataFrame, texts: DataFrame, number: int, percent: int) -> DataFrame:
    """Confirmed links between each bucket's members and one of them, another one each round."""
    turn = F.xxhash64("doc_id", F.lit(number)).alias("turn")
    leader = F.min(F.struct(turn, "doc_id", "group", "n_shingles", "sketch")).alias("leader")
    leaders = members.groupBy("band").agg(leader).select("band", "leader.*")
    pairs = members.alias("m").join(leaders.alias("o"), F.expr(_can_link(percent)))
    return confirmed(pairs.select(F.col("m.doc_id").alias("a"), F.col("o.doc_id").alias("b")).distinct(), texts, percent)


def joining_links(groups: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs of similar sets that join all groups which any similar pair joins."""
    root = np.unique(groups, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    owner, everything = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    links = []
    # A pair is seen from either end, so the largest group's members need no turn.
    largest = np.bincount(root).argmax()
    for x in np.flatnonzero(root != largest):
        if (root == root[x]).all():
            break
        at = np.minimum(np.searchsorted(sets[x], everything), sizes[x] - 1)
        common = np.bincount(owner[sets[x][at] == everything], minlength=len(sets))
        near = (100 * common >= percent * (sizes + sizes[x] - common)) & (root != root[x])
        for y in np.flatnonzero(near):
            if root[y] != root[x]:
                links.append((int(x), int(y)))
                root[root == root[y]] = root[x]
    return links


def _linked_in_blocks(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join the groups of each bucket, found block against block."""
    near = members.alias("m").join(members.alias("o"), F.expr(_can_link(percent)), "left_semi")
    blocks = near.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_MEMBERS).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    units = (
        near.join(blocks, "band")
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"), "doc_id", "group")
        .join(texts, "doc_id")
        .select("band", "i", "j", "doc_id", "group", F.col("text").cast("binary"))
        .repartition("band", "i", "j")
        .sortWithinPartitions("band", "i", "j")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, docs, groups, sets = None, [], [], []

        def found() -> pa.RecordBatch:
            pairs = joining_links(groups, sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([docs[pair[side]] for pair in pairs], pa.int64()) for side in (0, 1)], names=["a", "b"]
            )

        for batch in released(batches):
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                for *key, doc, group, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if key != unit:
                        yield found()
                        unit, docs, groups, sets = key, [], [], []
                    docs.append(doc)
                    groups.append(group)
                    sets.append(shingle_set(text))
        yield found()

    return units.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents link if ``100 * |intersection| >= percent * |union|``;
    component_id is the smallest doc_id reachable over links. Null, empty and
    blank texts have no shingles and link with nothing. A null doc_id cannot be
    referred to: its row has a null component_id and is kept. Other doc_ids are
    unique; rows that repeat one count as one document.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs), "signatures")
    first = signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    entries = (
        signed.join(first.select(F.col("first").alias("doc_id")), "doc_id")
        .select("doc_id", "n_shingles", "sketch", F.explode("bands").alias("band"))
    )
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    entries = stored(entries.join(shared, "band").distinct(), "entries")
    texts = stored(docs.select("doc_id", "text").join(entries.select("doc_id").distinct(), "doc_id"), "texts")

    links = spark.createDataFrame([], "a long, b long")
    groups = entries.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    left, number, last = None, 0, False
    while not last:
        members = stored(
            entries.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("group", F.coalesce("component", "doc_id"))
            .drop("component"),
            f"members-{number}",
        )
        held = members.groupBy("band", "group").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("band")
        split = held.agg(((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs")).where("pairs > 0")
        before, left = left, split.agg(F.sum("pairs")).first()[0] or 0
        if not left:
            break
        last = before is not None and left > before / 2
        number += 1
        members = members.join(split.select("band"), "band")
        found = _linked_in_blocks(members, texts, percent) if last else _linked_with_leader(members, texts, number, percent)
        links = links.union(stored(found, f"links-{number}"))
        groups = stored(connected_components(links), f"groups-{number}")

    # Every document's set, the set's first document, and that one's group.
    components = stored(
        first.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
            "set_id", F.coalesce("component", "first").alias("component_id"), "copies"
        ),
        "components",
    )
    # Sets with very many copies are few by their definition, so they need no shuffle of their copies.
    common = F.broadcast(components.where(F.col("copies") > signed.count() / _COMMON_SETS).drop("copies"))
    signed = signed.select("doc_id", "n_shingles", "set_id")
    texts_with_set = signed.where("set_id is not null")
    labelled = (
        texts_with_set.join(common, "set_id")
        .unionByName(texts_with_set.join(common, "set_id", "left_anti").join(components.drop("copies"), "set_id", "left"))
        .unionByName(signed.where("set_id is null").withColumn("component_id", F.lit(None).cast("long")))
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
    )
