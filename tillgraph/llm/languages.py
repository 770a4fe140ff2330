"""Language identification with n-gram filters that answer for all languages at once.

Each language has the set of letter n-grams that a fair share of its documents
contain. The sets are stored as Bloom filters laid side by side: slot
``i`` of the table holds one bit per language, so reading an n-gram's few slots
and combining them gives every language that contains it. A text's n-grams are
counted per language, the counts are corrected for each filter's false
positives, and the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.llm.memory import release_freed_memory, released
from tillgraph.session import ship_package

GRAM = 4
UNKNOWN = "und"
# Characters looked at together: bounds memory however long a text is.
_SLICE_CHARS = 1 << 17
# N-grams of one language that a task holds before it counts them.
_HELD_GRAMS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD: list[np.ndarray] = []


def _fold() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or a space."""
    if not _FOLD:
        table = np.full(0x110000, 32, dtype=np.uint32)
        for code in range(0x110000):
            if (letter := chr(code)).isalpha():
                table[code] = ord(letter.lower()[0])
        _FOLD.append(table)
    return _FOLD[0]


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-gram hashes of the texts and the index of each one's text, a bounded slice at a time.

    Runs of other characters than letters count as one space. Slices of one
    text overlap, so that no n-gram is lost or counted twice.
    """
    fold, codes, owners, held = _fold(), [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text or ""), _SLICE_CHARS):
            raw = text[max(0, start - GRAM) : start + _SLICE_CHARS] if start else text[:_SLICE_CHARS]
            letters = fold[np.frombuffer(raw.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
            blank = letters == 32
            letters = letters[~(blank & np.append(False, blank[:-1]))]
            letters = np.concatenate(([np.uint32(32)], letters, [np.uint32(32)] * (GRAM - 1)))
            codes.append(letters)
            owners.append(np.full(len(letters), number))
            held += len(letters)
            if held >= _SLICE_CHARS:
                yield _hashes(codes, owners)
                codes, owners, held = [], [], 0
    if codes:
        yield _hashes(codes, owners)


def _hashes(codes: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    letters, owner = np.concatenate(codes).astype(np.uint64), np.concatenate(owners)
    size = len(letters) - GRAM + 1
    found = np.zeros(size, dtype=np.uint64)
    for i in range(GRAM):
        found = (found << np.uint64(16)) ^ letters[i : i + size]
    # Letters count, not the blanks around them: keep n-grams that begin inside a text and hold a letter or two.
    keep = (letters[1 : 1 + size] != 32) & (letters[2 : 2 + size] != 32)
    # A word of one letter counts too, whatever follows it.
    single = (letters[:size] == 32) & (letters[1 : 1 + size] != 32) & (letters[2 : 2 + size] == 32)
    found[single] ^= letters[GRAM - 1 : GRAM - 1 + size][single] ^ np.uint64(32)
    keep |= single
    found = found[keep] * _MIX
    return found ^ (found >> np.uint64(29)), owner[:size][keep]


@dataclass
class LanguageFilters:
    """The languages, the slot table, and each language's chance of a false positive."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray
    probes: int = 3

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], slots: int = 1 << 20, probes: int = 3) -> LanguageFilters:
        """Filters from each language's n-gram hashes; at most 64 languages."""
        languages = sorted(grams)
        if len(languages) > 64:
            raise ValueError("at most 64 languages fit one slot")
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if len(languages) <= np.dtype(k).itemsize * 8)
        table = np.zeros(slots, dtype=kind)
        for bit, language in enumerate(languages):
            for probe in range(probes):
                table[cls._slot(grams[language].astype(np.uint64), probe, slots)] |= kind(1 << bit)
        filled = np.array([np.count_nonzero(table & kind(1 << bit)) / slots for bit in range(len(languages))])
        return cls(languages, table, filled**probes, probes)

    @staticmethod
    def _slot(hashes: np.ndarray, probe: int, slots: int) -> np.ndarray:
        return ((hashes >> np.uint64(20 * probe)) % np.uint64(slots)).astype(np.int64)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text.

        The score is the share of the text's n-grams that the language knows.
        A text without letters (null and empty ones too) is ``und`` with score
        0; equal counts go to the language first in the alphabet.
        """
        counts = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        for hashes, owner in _pieces(texts):
            known = self.slots[self._slot(hashes, 0, len(self.slots))]
            for probe in range(1, self.probes):
                known = known & self.slots[self._slot(hashes, probe, len(self.slots))]
            totals += np.bincount(owner, minlength=len(texts))
            for bit in range(len(self.languages)):
                counts[:, bit] += np.bincount(owner[(known >> known.dtype.type(bit)) & 1 == 1], minlength=len(texts))
        shares = (counts / np.maximum(totals, 1)[:, None] - self.false_positives) / (1 - self.false_positives)
        shares = np.clip(shares, 0, 1)
        lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts]
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = shares.argmax(axis=1)
        return (
            [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)],
            [float(row[b]) if ok else 0.0 for row, b, ok in zip(shares, best, lettered, strict=True)],
        )


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, texts): in how many texts of a language an n-gram is, in parts to be summed."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}

    def counted(lang: str) -> pa.RecordBatch:
        grams, texts = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        del sizes[lang]
        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(grams)), pa.array(grams.view(np.int64)), pa.array(texts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "texts"])

    for batch in released(batches):
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            lang = lang.as_py()
            parts = [hashes for hashes, _ in _pieces([text.as_py()])]
            if parts:
                own = np.unique(np.concatenate(parts))
                held.setdefault(lang, []).append(own)
                sizes[lang] = sizes.get(lang, 0) + len(own)
                if sizes[lang] >= _HELD_GRAMS:
                    yield counted(lang)
    for lang in list(held):
        yield counted(lang)


def fit(labelled: DataFrame, least_share: float = 0.01) -> LanguageFilters:
    """Learn the filters from rows (doc_id, text, lang).

    An n-gram belongs to a language if at least ``least_share`` of its documents
    contain it. Rows without text or lang are ignored.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("text is not null and lang is not null")
    held = rows.mapInArrow(_count_grams, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    kept = held.join(F.broadcast(sizes), "lang").where(F.col("texts") >= F.lit(least_share) * F.col("size"))
    # Bounded by least_share: few n-grams are in that share of a language's documents.
    found = kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters.build({r["lang"]: np.array(r["grams"], dtype=np.int64).view(np.uint64) for r in found})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with lang_pred and score; see :meth:`LanguageFilters.predict`. Only text is looked at."""
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts):
        import pandas as pd

        release_freed_memory()
        names, scores = [], []
        for at in range(0, len(texts), 256):
            own = held.value.predict(texts.iloc[at : at + 256].tolist())
            names += own[0]
            scores += own[1]
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Declared so that Spark runs it once a row, also where a filter on its result follows.
    once = predicted.asNondeterministic()
    return docs.withColumn("_found", once("text")).select(*docs.columns, "_found.lang_pred", "_found.score")


def least_scores(labelled: DataFrame, filters: LanguageFilters, share: float) -> dict[str, float]:
    """For each language the score under which a text is hardly in it.

    That is ``share`` of what the language's own documents reach in the middle,
    or what all but a twentieth of them reach if that is less: scripts with many
    letters have few n-grams in common.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    found = identify(rows, filters).where("lang = lang_pred")
    reached = found.groupBy("lang").agg(F.percentile_approx("score", [0.05, 0.5]).alias("score")).collect()
    return {r["lang"]: min(r["score"][0], share * r["score"][1]) for r in reached}
