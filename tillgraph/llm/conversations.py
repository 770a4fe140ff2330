"""Repair of conversations by the cheapest edits of their turns.

A repaired conversation has no blank and no repeated turn, and its roles are an
optional system turn followed by user and assistant in turn, or nothing. Each
turn is kept (K, free), given the role user or assistant (R, 1) or deleted (D, 2;
the only edit of blank and repeated turns); empty turns of user or assistant can
be inserted anywhere (I, 5). A truncated turn that stays costs 5 more. Of equally
cheap edits the ones whose letters come first in ASCII order are taken.

The edits are a shortest path over a lattice of (turns passed, kind of the last
role). An auction finds it: every node has a price that never exceeds the cost
from there to the end. A path grows from a node along the arc that explains its
price; where none does, the price rises and the path shrinks. Arcs whose cost is
exactly the difference of settled prices are the shortest ways on, and the letters
are traced along them.

Turns are sorted over all partitions, so a conversation of any length is cut where
partitions meet. Only the first and last conversation of a partition can go on in
another one. They are solved for every pair of states at their two ends, and those
few sums are joined up on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.llm.memory import released
from tillgraph.session import new_work_folder, ship_package

# States: nothing kept yet, or the last role was system, user or assistant.
STATES = range(4)
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
# What is left to insert, and its cost, when the turns end in each state.
TAILS = ("", "IuIa", "Ia", "")
TAIL_COSTS = (0, 10, 5, 0)
_INITIALS = "-sua"
_MUST_GO, _TRUNCATED = 4, 8
_BLOCK = 16
_FAR = 1 << 60

SOLVED = (
    "conv_id long, turn long, role string, text string, fault string, place long, edits array<string>, "
    "piece long, sums array<long>"
)


@lru_cache(maxsize=None)
def _arcs(code: int, state: int) -> list[tuple[str, int, int, int]]:
    """(edit with its role's initial, cost, turns passed, next state) of every edit open before a turn."""
    initial = _INITIALS[code & 3]
    extra = 5 if code & _TRUNCATED else 0
    found = [("D-", 2, 1, state)]
    if not code & _MUST_GO:
        found += [("K" + initial, extra, 1, _AFTER[state, initial])] if (state, initial) in _AFTER else []
        found += [("R" + role, 1 + extra, 1, _AFTER[state, role]) for role in "ua" if (state, role) in _AFTER]
    return found + [("I" + role, 5, 0, _AFTER[state, role]) for role in "ua" if (state, role) in _AFTER]


class Lattice:
    """Prices of one conversation's nodes; node 4 * i + state lies before turn i."""

    def __init__(self, codes: bytes, end_costs: tuple[int, ...] = TAIL_COSTS):
        self.codes = codes
        # Behind a system turn or nothing lies every state, but no way back to them.
        ends = [end for end in STATES if end_costs[end] < _FAR]
        closed = [not any(end >= state or end > 1 for end in ends) for state in STATES]
        self.prices = [_FAR if shut else 0 for shut in closed] * len(codes) + list(end_costs)
        self.settled = bytearray(closed) * len(codes) + b"\1" * 4
        # Backwards in short blocks, so that no path has to shrink over many turns. No
        # node of a block is nearer to the end than the nearest one behind the block.
        behind = last = 4 * len(codes)
        for start in range((last - 4) // (4 * _BLOCK) * 4 * _BLOCK, -1, -4 * _BLOCK):
            least = min(self.prices[behind : behind + 4])
            self.prices[start:behind] = [max(price, least) for price in self.prices[start:behind]]
            for state in STATES:
                self.settle(start + state)
            behind = start

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        turn, state = divmod(node, 4)
        return ((edit, cost, 4 * (turn + step) + after) for edit, cost, step, after in _arcs(self.codes[turn], state))

    def settle(self, node: int) -> None:
        """Raise prices until a path of exact arcs leads from ``node`` to a settled one."""
        path, prices = [node], self.prices
        while not self.settled[path[-1]]:
            here = path[-1]
            best, to = min((cost + prices[to], to) for _, cost, to in self.arcs(here))
            if prices[here] < best:
                prices[here] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for passed in path:
            self.settled[passed] = 1

    def trace(self, state: int) -> list[str] | None:
        """The cheapest edits from ``state`` on, first in ASCII order: one text per turn, inserts before it.

        None if the end can't be reached at a finite cost.
        """
        if self.prices[state] >= _FAR:
            return None
        end = 4 * len(self.codes)
        ahead, steps = {state: None}, []
        while min(ahead) < end:
            ways = []
            for node in ahead:
                for edit, cost, to in self.arcs(node):
                    if cost + self.prices[to] == self.prices[node]:
                        self.settle(to)
                        if cost + self.prices[to] == self.prices[node]:
                            ways.append((edit, node, to))
            letter = min(edit[0] for edit, _, _ in ways)
            ahead = {to: (edit, node) for edit, node, to in ways if edit[0] == letter}
            steps.append(ahead)
        node, edits, own = min(ahead), [], ""
        for step in reversed(steps):
            edit, node = step[node]
            if edit[0] != "I" and own:
                edits.append(own)
                own = ""
            own = edit + own
        return [*reversed([*edits, own])] if own else []


def whole_edits(codes: bytes) -> list[str]:
    """The edits of a whole conversation, one text per turn; what is inserted behind the last turn is with it."""
    lattice = Lattice(codes)
    edits = lattice.trace(0)
    last = 0
    for edit, role in zip("".join(edits)[::2], "".join(edits)[1::2], strict=True):
        last = last if edit == "D" else _AFTER[last, role]
    return [*edits[:-1], edits[-1] + TAILS[last]]


_short_edits = lru_cache(maxsize=50_000)(whole_edits)


def piece_edits(codes: bytes) -> tuple[list[list[str]], list[int]]:
    """Edits per turn for each pair of states at a piece's two ends; the pairs' costs, their ranks, and the piece's length.

    The rank of a pair is the place of its letters among those of all pairs.
    """
    traces, costs = [], np.full((4, 4), _FAR)
    for end in STATES:
        lattice = Lattice(codes, tuple(0 if state == end else _FAR for state in STATES))
        costs[:, end] = np.minimum(lattice.prices[:4], _FAR)
        traces.append([lattice.trace(state) for state in STATES])
    pairs = [traces[end][start] for start in STATES for end in STATES]
    letters = ["".join(own)[::2] if own else "~" for own in pairs]
    order = sorted(set(letters))
    edits = [[own[i] if own else "" for own in pairs] for i in range(len(codes))]
    return edits, [*costs.ravel().tolist(), *map(order.index, letters), len(codes)]


def join_pieces(pieces: list[list[int]]) -> list[int]:
    """The pair of states that each piece of one conversation takes, from the sums of all in order."""
    need = [list(TAIL_COSTS)]
    for sums in reversed(pieces):
        need.append([min(sums[4 * a + b] + need[-1][b] for b in STATES) for a in STATES])
    need.reverse()
    ahead, steps = {0: None}, []
    for i, sums in enumerate(pieces):
        ways = [(sums[16 + 4 * a + b], a, b) for a in ahead for b in STATES if sums[4 * a + b] + need[i + 1][b] == need[i][a]]
        least = min(ways)[0]
        ahead = {b: a for rank, a, b in ways if rank == least}
        steps.append(ahead)
    state, taken = min(ahead, key=lambda b: (need[-1][b], b)), []
    for step in reversed(steps):
        taken.append(4 * step[state] + state)
        state = step[state]
    return taken[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Runs of whole conversations as tables; True marks the first and the last one, which stand alone."""
    held: list[pa.RecordBatch] = []
    first = True
    for batch in released(batches):
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").fill_null(-_FAR).to_numpy()
        starts = [*(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist()]
        if held and held[-1].column("conv_id")[-1].as_py() != batch.column("conv_id")[0].as_py():
            starts.insert(0, 0)
        if not starts:
            held.append(batch)
            continue
        done = pa.Table.from_batches([*held, batch.slice(0, starts[0])])
        held = [batch.slice(starts[-1])]
        if done.num_rows:
            yield done, first
            first = False
        if starts[-1] > starts[0]:
            yield pa.Table.from_batches([batch.slice(starts[0], starts[-1] - starts[0])]), False
    if held:
        yield pa.Table.from_batches(held), True


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the edits of every turn to turns sorted by conversation."""
    place = TaskContext.get().partitionId() << 33
    for table, open_ended in _conversations(batches):
        ids, said = table.column("conv_id").to_pylist(), table.column("said").to_pylist()
        turns, again = table.column("turn").to_pylist(), table.column("again").to_pylist()
        codes, faults = table.column("code").to_numpy().astype(np.uint8), table.column("fault").to_pylist()
        for i, later in enumerate(again):
            if later or (later is False and i and (ids[i], turns[i], said[i]) == (ids[i - 1], turns[i - 1], said[i - 1])):
                if faults[i] != "blank":
                    faults[i] = "duplicate"
                    codes[i] |= _MUST_GO
        codes, sums = codes.tobytes(), [None] * len(ids)
        if open_ended:
            edits, sums[0] = piece_edits(codes)
        else:
            edits, at = [], 0
            for _, own in groupby(ids):
                length = sum(1 for _ in own)
                solve = _short_edits if length <= 64 else whole_edits
                edits += [[edit] for edit in solve(codes[at : at + length])]
                at += length
        added = {
            "fault": pa.array(faults, pa.string()),
            "place": pa.array(range(place, place + len(ids)), pa.int64()),
            "edits": pa.array(edits, pa.list_(pa.string())),
            "piece": pa.array([place if open_ended else None] * len(ids), pa.int64()),
            "sums": pa.array(sums, pa.list_(pa.int64())),
        }
        place += len(ids)
        kept = table.select(["conv_id", "turn", "role", "text"])
        for name, values in added.items():
            kept = kept.append_column(name, values)
        yield from kept.combine_chunks().to_batches(max_chunksize=2048)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with their faults, but for repeats within one turn number, and what the solver needs of them."""
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    said = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"))
    # A missing turn number comes before all others.
    number = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = (
        turns.select(said.alias("said"), number.alias("number"))
        .groupBy("said")
        .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("said", "first")
    )
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    truncated = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.lit(0)
    for i, letter in enumerate(_INITIALS[1:], 1):
        initial = F.when(F.startswith("role", F.lit(letter)), i).otherwise(initial)
    return (
        turns.withColumn("said", said)
        .join(repeated, "said", "left")
        .withColumn("again", number > F.col("first"))
        .withColumn("fault", F.when(blank, "blank").when(truncated, "truncated"))
        .withColumn("code", initial + F.when(blank, _MUST_GO).when(truncated, _TRUNCATED).otherwise(0))
        .drop("first")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role, text), one row per edit.

    Columns: conv_id; place and step, which order the edits; turn (null for an
    inserted one); role_before; role and text of the repaired turn; fault (blank,
    duplicate or truncated, the first that applies); edit (K, R, D or I) and its
    cost. Deleted turns are listed with their text.

    Turns are taken by number, missing numbers first, then by role and text. A null
    role or text is empty; turns without conv_id form one conversation. Repeated
    rows are repeated turns. Other columns are left out. No turns give no rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_work_folder(spark, "conversations")
    order = ["conv_id", "turn", "role"]
    (
        _marked(turns)
        .repartitionByRange(*order, F.substring("text", 1, 64))
        .sortWithinPartitions(*order, "text")
        .mapInArrow(_solve, SOLVED)
        .write.parquet(folder)
    )
    solved = spark.read.schema(SOLVED).parquet(folder)
    # At most two pieces per partition.
    pieces = solved.where("sums is not null").select("conv_id", "piece", "sums").collect()
    chosen = []
    for _, own in groupby(sorted(pieces, key=lambda p: p["piece"]), key=lambda p: p["conv_id"]):
        own = list(own)
        pairs = join_pieces([p["sums"] for p in own])
        chosen += [(p["piece"], pair, None, "") for p, pair in zip(own, pairs, strict=True)]
        chosen[-1] = (own[-1]["piece"], pairs[-1], own[-1]["piece"] + own[-1]["sums"][-1] - 1, TAILS[pairs[-1] % 4])
    picked = spark.createDataFrame(chosen, "piece long, pair int, last_place long, tail string")
    behind = F.when(F.col("place") == F.col("last_place"), F.col("tail")).otherwise("")
    edits = F.when(F.col("piece").isNull(), F.col("edits")[0]).otherwise(F.concat(F.get("edits", F.col("pair")), behind))
    steps = solved.join(F.broadcast(picked), "piece", "left").select(
        "*", F.posexplode(F.regexp_extract_all(edits, F.lit("(..)"), F.lit(1))).alias("step", "made")
    )
    edit = F.substring("made", 1, 1)
    inserted = edit == "I"
    role = F.when(edit.isin("K", "D"), F.col("role")).when(F.substring("made", 2, 1) == "u", "user").otherwise("assistant")
    base = F.when(inserted, 5).when(edit == "D", 2).when(edit == "R", 1).otherwise(0)
    stays = (F.col("fault") == "truncated") & edit.isin("K", "R")
    return steps.select(
        "conv_id",
        "place",
        "step",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("role")).alias("role_before"),
        role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(~inserted, F.col("fault")).alias("fault"),
        edit.alias("edit"),
        (base + F.when(stays, 5).otherwise(0)).cast("long").alias("cost"),
    )
