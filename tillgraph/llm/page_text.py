"""Main text of web pages, chosen block by block with a recurrent labeller.

A page becomes the sequence of its text blocks. Each block is described by
hashed features of the tags around it, of its words, and of its length and
links. Two small LSTMs read the sequence from either end, so that every block
is judged with the whole page in view; blocks judged as main text are kept.

The labeller is trained here, on a bounded sample of pages. Its labels come
from the pages' own mark-up where that is explicit, and each training page also
gets blocks of kinds that pages mark in many ways (comments, notices, forms and
so on), so that the labeller knows their names and places.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.session import ship_package

# Elements whose text is never shown as text.
_HIDDEN = "script style noscript template title textarea select svg iframe object".split()
# Those that hold mere text: without an end tag they run on to the end of the page.
_RAW = frozenset("script style title textarea".split())
_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _HIDDEN}
# Elements that run on within a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names of elements, classes and ids that mark what isn't main text.
ASIDE = (
    "nav menu header footer aside sidebar ad ads advert banner promo sponsored cookie notice consent form login"
    " newsletter subscribe comment comments reply share social related breadcrumb pagination popup"
).split()
# Names that mark the main text.
MAIN = "article main content post entry story".split()
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_HIDDEN)})(?=[\s/>])[^>]*+>"
    r"""|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PATH, _WORDS, _OTHER = 256, 32, 4
_SIZE = _PATH + _WORDS + _OTHER


@dataclass
class Block:
    """A run of text with the names of the elements around it and its share of linked text."""

    path: tuple[str, ...]
    text: str
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space made single blanks.

    Elements left open end with the element around them; a new paragraph or
    list item ends the one before. A null or empty page has no blocks.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = at = 0
    page = page or ""

    def close() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            path = tuple(dict.fromkeys(n for _, names in stack for n in names))
            found.append(Block(path, whole, min(1.0, linked / len(whole))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        if any(tag == "a" for tag, _ in stack[-3:]):
            linked += len(part)

    endless: set[str] = set()
    while match := _TOKEN.search(page, at):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        hidden = (match[1] or "").lower()
        if hidden and hidden not in endless and not (hidden == "svg" and match[0].endswith("/>")):
            if end := _END[hidden].search(page, at):
                at = end.end()
            elif hidden in _RAW:
                at = len(page)
            else:
                # No later one has an end tag either.
                endless.add(hidden)
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                if match[2]:
                    stack = stack[:-1] if stack and stack[-1][0] == "a" else stack
                else:
                    stack.append(("a", ()))
            continue
        close()
        stack = [own for own in stack if own[0] != "a"]
        if match[2]:
            open_at = max((i for i, own in enumerate(stack) if own[0] == tag), default=None)
            stack = stack if open_at is None else stack[:open_at]
        elif tag not in VOID:
            if tag in ("p", "li") and stack and stack[-1][0] in ("p", tag):
                stack.pop()
            names = [w.lower() for groups in _NAMES.findall(match[4]) for w in re.split(r"[\s_-]+", "".join(groups)) if w]
            stack.append((tag, (tag, *names)))
    add(page[at:])
    close()
    return found


def features(own: list[Block]) -> np.ndarray:
    """One row per block: hashed path names, hashed words, and length, links and final mark."""
    rows = np.zeros((len(own), _SIZE), dtype=np.float32)
    for row, block in zip(rows, own, strict=True):
        for name in block.path:
            row[zlib.crc32(name.encode()) % _PATH] = 1
        words = block.text.split()
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % _WORDS for w in words], minlength=_WORDS)
        row[_PATH : _PATH + _WORDS] = hashed / len(words)
        row[-_OTHER:] = np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?", 1
    return rows


def _gates(sums: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, ...]:
    size = cell.shape[1]
    opened = 1 / (1 + np.exp(-np.clip(sums[:, : 3 * size], -30, 30)))
    new = np.tanh(sums[:, 3 * size :])
    take, keep, give = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
    cell_now = keep * cell + take * new
    return take, keep, give, new, cell_now, give * np.tanh(cell_now)


@dataclass
class BlockLabeller:
    """Weights of the two LSTMs (input, recurrent) and of the output layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int = 12, seed: int = 7) -> BlockLabeller:
        """Untrained weights."""
        draw = np.random.default_rng(seed)
        own = {"out": draw.normal(0, 0.3, 2 * hidden + 1).astype(np.float32)}
        for side in ("forth", "back"):
            own[f"{side} in"] = draw.normal(0, 0.1, (_SIZE, 4 * hidden)).astype(np.float32)
            own[f"{side} own"] = draw.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
        return cls(own)

    def _read(self, side: str, rows: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        hidden = self.weights[f"{side} own"].shape[0]
        state = cell = np.zeros((len(rows), hidden), dtype=np.float32)
        sums = rows @ self.weights[f"{side} in"]
        steps = range(rows.shape[1]) if side == "forth" else range(rows.shape[1] - 1, -1, -1)
        states, kept = np.zeros((*rows.shape[:2], hidden), dtype=np.float32), []
        for t in steps:
            before = state, cell
            *gates, cell, state = _gates(sums[:, t] + state @ self.weights[f"{side} own"], cell)
            # Behind a page's last block nothing happens.
            state, cell = state * mask[:, t, None], cell * mask[:, t, None]
            states[:, t] = state
            kept.append((t, before, gates, cell))
        return states, kept

    def scores(self, rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of every block of padded pages to be main text."""
        both = [self._read(side, rows, mask)[0] for side in ("forth", "back")]
        return self._out(np.concatenate(both, axis=2))

    def _out(self, states: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(states @ self.weights["out"][:-1] + self.weights["out"][-1], -30, 30)))

    def gradients(self, rows: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over the pages' blocks."""
        read = {side: self._read(side, rows, mask) for side in ("forth", "back")}
        states = np.concatenate([read["forth"][0], read["back"][0]], axis=2)
        error = (self._out(states) - labels) * mask / mask.sum()
        found = {"out": np.append(np.einsum("bt,bth->h", error, states), error.sum()).astype(np.float32)}
        hidden = states.shape[2] // 2
        for number, (side, (_, kept)) in enumerate(read.items()):
            weight = self.weights["out"][number * hidden : (number + 1) * hidden]
            own = self.weights[f"{side} own"]
            sums = np.zeros((*rows.shape[:2], 4 * hidden), dtype=np.float32)
            found[f"{side} own"] = np.zeros_like(own)
            to_state = to_cell = np.zeros((len(rows), hidden), dtype=np.float32)
            for t, (state, cell), (take, keep, give, new), cell_now in reversed(kept):
                to_state = (to_state + error[:, t, None] * weight) * mask[:, t, None]
                bent = np.tanh(cell_now)
                to_cell = (to_cell * mask[:, t, None]) + to_state * give * (1 - bent**2)
                sums[:, t] = np.hstack(
                    [
                        to_cell * new * take * (1 - take),
                        to_cell * cell * keep * (1 - keep),
                        to_state * bent * give * (1 - give),
                        to_cell * take * (1 - new**2),
                    ]
                )
                found[f"{side} own"] += state.T @ sums[:, t]
                to_state, to_cell = sums[:, t] @ own.T, to_cell * keep
            found[f"{side} in"] = np.einsum("btf,btg->fg", rows, sums, optimize=True)
        return found

    def choose(self, pages: list[list[Block]]) -> list[list[Block]]:
        """The main blocks of each page; pages of similar length are read together."""
        chosen: list[list[Block]] = [[] for _ in pages]
        order = sorted((i for i, own in enumerate(pages) if own), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some, order = order[-max(1, 4096 // longest) :], order[: -max(1, 4096 // longest)]
            scores = self.scores(*padded([features(pages[i]) for i in some]))
            for i, own in zip(some, scores, strict=True):
                chosen[i] = [block for block, score in zip(pages[i], own, strict=False) if score >= 0.5]
        return chosen


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of equal length, and which of their rows are real."""
    rows = np.zeros((len(pages), max(map(len, pages)), pages[0].shape[1]), dtype=np.float32)
    mask = np.zeros(rows.shape[:2], dtype=np.float32)
    for i, own in enumerate(pages):
        rows[i, : len(own)], mask[i, : len(own)] = own, 1
    return rows, mask


def _examples(pages: list[list[Block]], draw: np.random.Generator) -> Iterator[tuple[list[Block], list[int]]]:
    """Labelled variants of the pages whose mark-up names the main text."""
    texts = [block.text for own in pages for block in own]
    for own in pages:
        labels = [int(any(n in MAIN for n in b.path) and not any(n in ASIDE for n in b.path)) for b in own]
        if not any(labels):
            continue
        # The main text's own element is often a plain one with a telling name.
        renamed = (*(["div"] if draw.random() < 0.6 else []), str(draw.choice(MAIN)))
        page = [
            Block(tuple(x for n in b.path for x in (renamed if n in MAIN else (n,))), b.text, b.linked) for b in own
        ]
        for name in draw.choice(ASIDE, 4):
            at = int(draw.integers(0, len(page) + 1))
            around = page[min(at, len(page) - 1)].path if draw.random() < 0.5 else ("html", "body")
            for _ in range(int(draw.integers(1, 4))):
                path = (*around, "div", str(name), *(["p"] if draw.random() < 0.5 else []))
                page.insert(at, Block(path, texts[int(draw.integers(len(texts)))], 0.0))
                labels.insert(at, 0)
        yield page, labels


def train(pages: list[list[Block]], rounds: int = 240, seed: int = 7, most_blocks: int = 200) -> BlockLabeller:
    """Train on pages given as blocks; without any that name their main text the weights stay as drawn.

    Of each training page the first ``most_blocks`` blocks are read, which bounds the training time.
    """
    labeller, draw = BlockLabeller.new(seed=seed), np.random.default_rng(seed)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in labeller.weights.items()}
    pages = [own[:most_blocks] for own in pages if own]
    for step in range(1, rounds + 1):
        some = [pages[i] for i in draw.integers(0, len(pages), 24)] if pages else []
        examples = list(_examples(some, draw))
        if not examples:
            continue
        rows, mask = padded([features(own) for own, _ in examples])
        labels = padded([np.array(own, dtype=np.float32)[:, None] for _, own in examples])[0][:, :, 0]
        for name, gradient in labeller.gradients(rows, mask, labels).items():
            first, second = moments[name]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            scaled = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            labeller.weights[name] -= 0.02 * scaled
    return labeller


def fit(pages: DataFrame, sample: int = 300) -> BlockLabeller:
    """Train on ``sample`` pages chosen by a hash of their id; only these pages reach the driver."""
    place = F.xxhash64("page_id")
    known = pages.where("html is not null and page_id is not null")
    ids = [row[0] for row in known.select("page_id").orderBy(place, "page_id").limit(sample).collect()]
    rows = known.where(F.col("page_id").isin(ids)).select(place, "page_id", "html").limit(sample).collect()
    return train([blocks(html) for _, _, html in sorted(rows)])


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``pages`` with a column main_text: the main blocks joined by empty lines, empty if there are none."""
    spark = pages.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def main_text(column):
        import pandas as pd

        texts = []
        for at in range(0, len(column), 256):
            own = held.value.choose([blocks(page) for page in column.iloc[at : at + 256]])
            texts += ["\n\n".join(block.text for block in page) for page in own]
        return pd.Series(texts, dtype=object)

    return pages.withColumn("main_text", main_text("html"))
