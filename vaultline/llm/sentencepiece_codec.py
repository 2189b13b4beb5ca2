"""SentencePiece models run by the tokenizers library.

The model file's protobuf is read directly: its pieces with scores and types, its trainer settings
and its normaliser.  From these the same model is rebuilt for the tokenizers library - unigram
scores as they are, or merges in score order for BPE models - with the marker character for spaces
and byte fallback for characters outside the vocabulary.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.pieces import PieceEncoder
from vaultline.llm.tables import text_of

MARK = "▁"
# Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class ModelFile:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of one protobuf message: number and raw value."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at:at + size]
        at += size


def read_model_file(data: bytes) -> ModelFile:
    """Parse a SentencePiece model."""
    model = ModelFile()
    for number, value in _fields(data):
        if number == 1:
            piece, score, kind = "", 0.0, NORMAL
            for n, v in _fields(value):
                if n == 1:
                    piece = v.decode()
                elif n == 2:
                    score = struct.unpack("<f", v)[0]
                elif n == 3:
                    kind = v
            model.pieces.append((piece, score, kind))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(value))
            model.charsmap = normaliser.get(2, b"")
            model.dummy_prefix = bool(normaliser.get(3, 1))
            model.single_spaces = bool(normaliser.get(4, 1))
    return model


def merges_by_score(scores: dict[str, float]) -> list[tuple[str, str]]:
    """BPE merges in the order in which scores prefer them: every split of every piece into two pieces."""
    found = []
    for rank, piece in enumerate(sorted(scores, key=lambda p: -scores[p])):
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((rank, -scores[left], -scores[right], left, right))
    return [(left, right) for _, _, _, left, right in sorted(found)]


class SentencePieceCodec:
    """Encode and decode with a SentencePiece model through the tokenizers library."""

    def __init__(self, data: bytes, check: bool = False) -> None:
        """``check`` compares every whole text that is encoded with the sentencepiece library."""
        from tokenizers import Regex, Tokenizer, models, normalizers

        spec = self.spec = read_model_file(data)
        self.pieces = [p for p, _, _ in spec.pieces]
        self.unknown = next(i for i, (_, _, kind) in enumerate(spec.pieces) if kind == UNKNOWN)
        self._bytes = {i: int(p[1:-1], 16) for i, (p, _, kind) in enumerate(spec.pieces) if kind == BYTE}
        self._silent = {i for i, (_, _, kind) in enumerate(spec.pieces) if kind == CONTROL}
        plain = {NORMAL, USER_DEFINED, UNUSED}
        self._shown = [p.replace(MARK, " ") if kind in plain else None for p, _, kind in spec.pieces]
        if spec.model_type == BPE:
            usable = {p: s for p, s, kind in spec.pieces if kind in (NORMAL, USER_DEFINED)}
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, merges_by_score(usable),
                               unk_token=self.pieces[self.unknown], fuse_unk=True, byte_fallback=spec.byte_fallback)
        elif spec.model_type == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in spec.pieces], self.unknown, spec.byte_fallback)
        else:
            raise ValueError(f"model type {spec.model_type} is neither unigram nor BPE")
        self._clean = normalizers.Precompiled(spec.charsmap) if spec.charsmap else None
        self._tokenizer = Tokenizer(model)
        self._tokenizer.normalizer = normalizers.Replace(Regex(" "), MARK)
        # Where a piece continues past a marker, texts cannot be cut at spaces.
        self._cut = not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.pieces)
        self._encoder = PieceEncoder(self._encode_many, self._encode_word, keeps_space=True)
        self._judge = None
        # Texts given to ``encode`` on which the two libraries differ.
        self.differing: set[str] = set()
        if check:
            from sentencepiece import SentencePieceProcessor

            self._judge = SentencePieceProcessor(model_proto=data)

    def _encode_many(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_word(self, word: str) -> list[int]:
        return [t.id for t in self._tokenizer.model.tokenize(word.replace(" ", MARK))]

    def agrees(self, texts: list[str], ids: list[list[int]]) -> list[bool]:
        """Whether the sentencepiece library gives each whole text, normalised by its own rules, the same ids."""
        return [own == other for own, other in zip(ids, self._judge.encode(texts, num_threads=1))] if texts else []

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with spaces still spaces."""
        if self._clean:
            text = self._clean.normalize_str(text)
        if self.spec.single_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        return " " + text if self.spec.dummy_prefix and text else text

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        encoded = self.encode_normalised([self.normalise(t) for t in texts])
        if self._judge:
            same = self.agrees(texts, [np.frombuffer(e, "<u4").tolist() for e in encoded])
            self.differing.update(text for text, agreed in zip(texts, same) if not agreed)
        return encoded

    def encode_normalised(self, ready: list[str]) -> list[bytes]:
        """The same for texts as ``normalise`` gives them, without a comparison."""
        if self._cut:
            return list(self._encoder.encode(ready))
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in self._encode_many(ready)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: markers become spaces again and byte pieces are joined into characters."""
        try:
            text = "".join(map(self._shown.__getitem__, ids))
        except TypeError:
            text = self._decode_each(ids)
        return text[1:] if self.spec.dummy_prefix and text.startswith(" ") else text

    def _decode_each(self, ids: list[int]) -> str:
        out = bytearray()
        for i in ids:
            if i in self._bytes:
                out.append(self._bytes[i])
            elif i == self.unknown:
                out += " ⁇ ".encode()
            elif i not in self._silent:
                out += self.pieces[i].replace(MARK, " ").encode()
        return out.decode(errors="replace")


@lru_cache(maxsize=2)
def model_codec(data: bytes, check: bool) -> SentencePieceCodec:
    """The codec of a model, kept for the life of a worker process."""
    return SentencePieceCodec(data, check)


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode it again, and compare the encoding with the sentencepiece library.

    Columns: the id, ``ids`` (array of piece ids), ``n_tokens``, ``round_trip`` (decoding gives the
    normalised text back; false where a character has no piece) and ``parity`` (both libraries
    encode the whole text alike).  Null texts count as empty and have no ids.  Rows are
    kept one to one, repeated and null ids included; other columns of ``docs`` are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = model_codec(model, True)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part.column(1).to_pylist()
                ready = [codec.normalise(t) for t in texts]
                encoded = [np.frombuffer(e, "<i4") for e in codec.encode_normalised(ready)]
                lengths = np.array([len(e) for e in encoded], np.int64)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate(encoded)))
                lists = [e.tolist() for e in encoded]
                back = [codec.decode(e) == t.removeprefix(" " * codec.spec.dummy_prefix) for e, t in zip(lists, ready)]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(lengths), pa.array(back), pa.array(codec.agrees(texts, lists))],
                                                 ["id", "ids", "n_tokens", "round_trip", "parity"])

    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, n_tokens long, round_trip boolean, parity boolean").withColumnRenamed("id", id_column)