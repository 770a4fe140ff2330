"""SentencePiece models encoded and decoded by the tokenizers library.

The model file is a protocol buffer; the few fields that matter are read here
and rebuilt as a normalizer, a model (unigram scores, or merges that follow
from the pieces' scores) with byte fallback, and a decoder.

No piece of the usual models continues across a blank, so a text's ids are
those of its words, each with the blanks before it. A worker encodes every
distinct word once, new ones in multithreaded batches.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tillgraph.llm.memory import released
from tillgraph.session import ship_package

MARK = "▁"
_UNIGRAM, _NORMAL, _UNKNOWN, _BYTE = 1, 1, 2, 6
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# Short words are kept with their ids, so this many of them bound the table's bytes.
_MOST_WORDS, _LONGEST_KEPT_WORD = 300_000, 48
_BATCH_WORDS, _BATCH_CHARS = 4096, 1 << 19


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of a protocol buffer message's fields; fixed-width values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


def load(model: bytes) -> Tokenizer:
    """The tokenizers equivalent of a serialized SentencePiece model."""
    pieces, trainer, rules = [], {}, {3: 1, 4: 1, 5: 1}
    for field, value in fields(model):
        if field == 1:
            own = {1: b"", 2: b"\0\0\0\0", 3: _NORMAL} | dict(fields(value))
            pieces.append((own[1].decode(), struct.unpack("<f", own[2])[0], own[3]))
        elif field == 2:
            trainer = dict(fields(value))
        elif field == 3:
            rules |= dict(fields(value))
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == _UNKNOWN)
    fallback = any(kind == _BYTE for _, _, kind in pieces)
    if trainer.get(3, _UNIGRAM) == _UNIGRAM:
        backend = models.Unigram([(p, s) for p, s, _ in pieces], unk_id=unknown, byte_fallback=fallback)
    else:
        ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
        joins = []
        for piece, score, kind in pieces:
            if kind == _NORMAL:
                halves = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
                joins += [(-score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
        backend = models.BPE(
            ids,
            [(a, b) for *_, a, b in sorted(joins)],
            unk_token=pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=fallback,
        )
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules[4]:
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARK)] if rules[3] else []
    tokenizer = Tokenizer(backend)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if rules[3] else [])]
    )
    return tokenizer


class PieceCodec:
    """Encodes and decodes whole texts with one model."""

    def __init__(self, model: bytes):
        self.tokenizer = load(model)
        self.normalizer = self.tokenizer.normalizer
        # Texts are normalized once, before they are cut into words.
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in self.tokenizer.get_vocab())
        self.known: dict[str, bytes] = {}
        self.marked = self.normalizer.normalize_str("x").startswith(MARK)
        self.spelled = [self._spelled(i) for i in range(self.tokenizer.get_vocab_size())]
        self._verify(model)

    def _spelled(self, piece_id: int) -> bytes:
        piece = self.tokenizer.id_to_token(piece_id)
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace(MARK, " ").encode()

    def _verify(self, model: bytes) -> None:
        """Compare with the sentencepiece library on texts made of the model's own pieces."""
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [own.id_to_piece(i).replace(MARK, " ") for i in range(0, own.get_piece_size(), 7)]
        probes = ["".join(pieces[i : i + 50]) for i in range(0, len(pieces), 50)] + ["", " ", "a  b", "\U0001f600 é\n"]
        for text, ids in zip(probes, self.encode(probes), strict=True):
            if ids.tolist() != own.encode(text):
                raise ValueError(f"the rebuilt model encodes {text[:80]!r} differently")

    def normalized(self, texts: list[str | None]) -> list[str]:
        """Each text as the model sees it, blanks marked; null counts as empty."""
        return [self.normalizer.normalize_str(text) if text else "" for text in texts]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null counts as empty and has none."""
        return self.encode_normalized(self.normalized(texts))

    def encode_normalized(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts that :meth:`normalized` gave."""
        split = [_WORD.findall(text) if self.by_word else [text] for text in texts]
        new = list({word for words in split for word in words if word not in self.known})
        found = {}
        for at in range(0, len(new), _BATCH_WORDS):
            batch = new[at : at + _BATCH_WORDS]
            for word, own in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False), strict=True):
                found[word] = np.array(own.ids, dtype="<u4").tobytes()
        known = self.known
        coded = (b"".join([found[word] if word in found else known[word] for word in words]) for words in split)
        result = [np.frombuffer(ids if text else b"", dtype="<u4") for text, ids in zip(texts, coded, strict=True)]
        if len(self.known) + len(found) > _MOST_WORDS:
            self.known = {}
        if self.by_word:
            self.known.update((word, ids) for word, ids in found.items() if len(word) <= _LONGEST_KEPT_WORD)
        return result

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each sequence of ids."""
        return [self._decoded(own.tolist()) for own in ids]

    def _decoded(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self.spelled.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            # Byte pieces that form no character: the library replaces them.
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self.marked and text.startswith(" ") else text


_OPEN: dict[bytes, PieceCodec] = {}


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about half a million bytes of text; a longer text has one of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + _BATCH_CHARS, side="right")))
        yield batch.slice(at, end - at)
        at = end


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and round_trip: whether decoding the ids gives the normalized text again.

    Null and empty texts have no ids. Every row gives one row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held.value not in _OPEN:
            _OPEN[held.value] = PieceCodec(held.value)
        codec = _OPEN[held.value]
        for batch in released(batches):
            for part in _slices(batch):
                texts = part.column(1).to_pylist()
                marked = codec.normalized(texts)
                ids = codec.encode_normalized(marked)
                plain = [text.replace(MARK, " ") for text in marked]
                same = [a == b or " " + a == b for a, b in zip(codec.decode(ids), plain, strict=True)]
                ends = np.cumsum([0, *map(len, ids)])
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(same)],
                    names=["doc_id", "ids", "round_trip"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, round_trip boolean")
