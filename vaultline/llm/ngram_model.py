"""Language-model scores from a word n-gram trie that is spread over the cluster.

The model is a trie of words and the words that follow them, split by context word.  Each part is
a compact binary value: sorted contexts, pointers to their successors and the successors themselves
are monotone sequences in Elias-Fano form, and smoothed probabilities take one byte.  A worker maps
a part into memory and finds a successor by searching within its context's range.

Texts are read in blocks.  A block sends each part of the trie only its distinct word pairs, once,
and gets their probabilities back, so neither the model nor the corpus has to fit on one machine.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import byte_planes, from_byte_planes, new_folder, stored, text_of
from vaultline.llm.token_files import pack_bits, unpack_bits

BLOCK_BYTES = 16 << 20
END_HASH = 0x9E3779B97F4A7C15
# One byte holds a log10 probability in steps of 1/32; 0 means that the pair was never seen.
STEP = 32


class EliasFano:
    """A monotone sequence of integers in about two bits an item more than their spacing needs."""

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n = len(values)
        low = max(0, min(56, (int(values[-1]) // n).bit_length() - 1)) if n else 0
        high = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
        bitmap = np.zeros((int(high[-1]) // 64 + 1) * 64 if n else 0, np.uint8)
        bitmap[high] = 1
        lows = pack_bits(values & np.uint64((1 << low) - 1), low) if low else b""
        packed = np.packbits(bitmap, bitorder="little").tobytes()
        return np.array([n, low, len(lows), len(packed)], np.int64).tobytes() + lows + packed

    @staticmethod
    def decode(data: memoryview) -> tuple[np.ndarray, int]:
        """The sequence and the bytes it took."""
        n, low, size, packed = (int(x) for x in np.frombuffer(data, np.int64, 4))
        bits = np.unpackbits(np.frombuffer(data, np.uint8, packed, 32 + size), bitorder="little")
        values = (np.flatnonzero(bits) - np.arange(n)).astype(np.uint64) << np.uint64(low)
        if low:
            values |= unpack_bits(np.frombuffer(data, np.uint8, size, 32), low, np.uint64)[:n]
        return values, 32 + size + packed


def _codes(shares: np.ndarray) -> np.ndarray:
    return np.clip(255 + np.rint(STEP * np.log10(shares)), 1, 255).astype(np.uint8)


def build_trie(contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray) -> tuple[bytes, int, int, int, int]:
    """One part of the trie from (context hash, successor hash, count) triples.

    Also its tokens and contexts, and how many pairs occur once and twice.  Smoothing needs the
    latter two of all parts, so the part holds counts and gets its probabilities when it is opened.
    """
    words, rank = np.unique(contexts, return_inverse=True)
    pairs, place = np.unique(rank.astype(np.uint64) << np.uint64(32) | successors, return_inverse=True)
    seen = np.bincount(place, counts, len(pairs)).astype(np.int64)
    first = np.searchsorted(pairs, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(32))
    totals = np.add.reduceat(seen, first[:-1])
    levels = [EliasFano.encode(words), EliasFano.encode(first), EliasFano.encode(pairs)]
    return b"".join([*levels, byte_planes(totals), byte_planes(seen)]), int(totals.sum()), len(words), int((seen == 1).sum()), int((seen == 2).sum())


class Trie:
    """A part of the trie, mapped from a file that is gone from its folder as soon as it is open."""

    def __init__(self, data: bytes, discount: float = 0.75) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            self._map = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        self.words, at = EliasFano.decode(self._map)
        self.first, size = EliasFano.decode(self._map[at:])
        at += size
        self._pairs, size = EliasFano.decode(self._map[at:])
        at += size
        n = len(self.words)
        self.totals = from_byte_planes(self._map[at:at + 8 * n], np.int64)
        seen = from_byte_planes(self._map[at + 8 * n:], np.int64)
        successors = np.diff(self.first.astype(np.int64))
        self.backoff = _codes(discount * successors / self.totals)
        self._codes = _codes(np.maximum(seen - discount, 1e-3) / np.repeat(self.totals, successors))

    def find(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count and back-off weight of each context, and the probability code of each successor."""
        rank = np.minimum(np.searchsorted(self.words, contexts), len(self.words) - 1)
        known = self.words[rank] == contexts
        wanted = np.repeat(rank, sizes).astype(np.uint64) << np.uint64(32) | successors
        place = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        hit = (self._pairs[place] == wanted) & np.repeat(known, sizes)
        return np.where(known, self.totals[rank], 0), np.where(known, self.backoff[rank], 255).astype(np.uint8), np.where(hit, self._codes[place], 0).astype(np.uint8)


BLOCK_SCHEMA = "block string, ids binary, lengths binary, train binary, codes binary, words binary"


def read_blocks(docs: DataFrame, train: Column, id_column: str, text_column: str) -> DataFrame:
    """Texts as word codes, many documents to a row; words are kept as 64-bit hashes.  Code 0 ends a text."""
    import xxhash

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = 0, 0
        ids, lengths, flags, codes = [], [], [], []
        known: dict[bytes, int] = {b"": 0}

        def block() -> pa.RecordBatch:
            words = np.array([END_HASH, *(xxhash.xxh64_intdigest(w) for w in list(known)[1:])], np.uint64)
            values = [f"{TaskContext.get().partitionId()}-{number}", np.array(ids, np.int64).tobytes(), np.array(lengths, np.int64).tobytes(),
                      np.array(flags, np.uint8).tobytes(), byte_planes(np.concatenate(codes)), words.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([values[0]]), *(pa.array([v], pa.binary()) for v in values[1:])], ["block", "ids", "lengths", "train", "codes", "words"])

        for batch in batches:
            for doc_id, text, flag in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode().lower()  # bytes: lower-cases A-Z only, splits at ASCII white space only
                words = raw.split()
                for w in words:
                    if w not in known:
                        known[w] = len(known)
                codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                codes.append(np.zeros(1, np.int32))
                ids.append(doc_id)
                lengths.append(len(words) + 1)
                flags.append(flag)
                held += len(raw)
                if held >= BLOCK_BYTES:
                    yield block()
                    number, held = number + 1, 0
                    ids, lengths, flags, codes = [], [], [], []
                    known = {b"": 0}
        if ids:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train")).filter("id is not null")
    return rows.mapInArrow(read, BLOCK_SCHEMA)


def _pair_keys(codes: np.ndarray, words: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key per token for the pair it forms with the word before it, ordered by part, context and successor.

    Also the block's words in the order of the keys, and each code's place in it.
    """
    order = np.lexsort((words, words % np.uint64(parts)))
    rank = np.empty(len(words), np.uint64)
    rank[order] = np.arange(len(words), dtype=np.uint64)
    before = np.concatenate([np.zeros(1, codes.dtype), codes[:-1]])
    return rank[before] << np.uint64(32) | (words & np.uint64(0xFFFFFFFF))[codes], words[order], rank


def word_pairs(blocks: DataFrame, parts: int, training: bool) -> DataFrame:
    """Each block's distinct word pairs, one row per part of the trie; counts only for training."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, words = from_byte_planes(row["codes"], np.int32), np.frombuffer(row["words"], np.uint64)
                keys, words, _ = _pair_keys(codes, words, parts)
                if training:
                    keys = keys[np.repeat(np.frombuffer(row["train"], bool), np.frombuffer(row["lengths"], np.int64))]
                pairs, counts = np.unique(keys, return_counts=True)
                used, sizes = np.unique(pairs >> np.uint64(32), return_counts=True)
                contexts, borders = words[used.astype(np.int64)], np.concatenate([[0], np.cumsum(sizes)])
                cuts = np.searchsorted(contexts % np.uint64(parts), np.arange(parts + 1))
                out = []
                for part in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[part], cuts[part + 1]
                    low, top = borders[a], borders[b]
                    out.append((int(part), row["block"], contexts[a:b].tobytes(), byte_planes(sizes[a:b].astype(np.uint32)), pairs[low:top].astype(np.uint32).tobytes(), byte_planes(counts[low:top].astype(np.uint32)) if training else b""))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.string(), *[pa.binary()] * 4))], ["part", "block", "contexts", "sizes", "successors", "counts"])

    return blocks.select("block", "lengths", "train", "codes", "words").mapInArrow(send, "part int, block string, contexts binary, sizes binary, successors binary, counts binary")


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _joined_planes(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([from_byte_planes(data, kind) for data in column])


def train_trie(blocks: DataFrame, parts: int) -> DataFrame:
    """The trie of the blocks' training texts, stored: part, trie, tokens, types, once and twice."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        contexts = np.repeat(_joined(group["contexts"], np.uint64), _joined_planes(group["sizes"], np.uint32))
        part = build_trie(contexts, _joined(group["successors"], np.uint32), _joined_planes(group["counts"], np.uint32))
        return pd.DataFrame([(group["part"].iloc[0], *part)], columns=["part", "trie", "tokens", "types", "once", "twice"])

    return stored(word_pairs(blocks, parts, True).groupBy("part").applyInPandas(build, "part int, trie binary, tokens long, types long, once long, twice long"), "ngram-trie")


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts where ``train`` holds.

    Words are lower-cased (A-Z) and separated by white space; an end follows each text and counts
    as a token.  Returns per row the id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by single words, each count raised by one half, with all unseen words
    as one) and score (by word pairs with absolute discounting over those).  Null texts count as
    empty.  Rows with a null id are left out; ids are integers.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_folder(docs, "word-blocks")
    read_blocks(docs, train, id_column, text_column).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    model = train_trie(blocks, parts)
    tokens, types, once, twice = model.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "once", "twice"))).first()
    # One discount for the whole corpus, so that scores don't depend on how the trie is split.
    discount = once / (once + 2 * twice) if once else 0.5

    def answer(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        trie = Trie(part["trie"].iloc[0], discount) if len(part) else None
        rows = []
        for row in asked.itertuples():
            contexts, sizes, successors = np.frombuffer(row.contexts, np.uint64), from_byte_planes(row.sizes, np.uint32), np.frombuffer(row.successors, np.uint32)
            found = trie.find(contexts, sizes, successors) if trie else (np.zeros(len(contexts), np.int64), np.full(len(contexts), 255, np.uint8), np.zeros(len(successors), np.uint8))
            rows.append((row.block, row.part, byte_planes(found[0]), found[1].tobytes(), found[2].tobytes()))
        return pd.DataFrame(rows, columns=["block", "part", "seen", "backoff", "codes"])

    answers = word_pairs(blocks, parts, False).groupBy("part").cogroup(model.groupBy("part")).applyInPandas(answer, "block string, part int, seen binary, backoff binary, codes binary")

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, found = texts.iloc[0], found.sort_values("part")
        codes, lengths = from_byte_planes(row["codes"], np.int32), np.frombuffer(row["lengths"], np.int64)
        keys, _, rank = _pair_keys(codes, np.frombuffer(row["words"], np.uint64), parts)
        pair = np.unique(keys, return_inverse=True)[1]
        seen = _joined_planes(found["seen"], np.int64)[rank.astype(np.int64)][codes]
        single = (seen + 0.5) / (tokens + 0.5 * (types + 1))
        code = _joined(found["codes"], np.uint8)[pair]
        both = np.where(code > 0, 10 ** ((code - 255.0) / STEP), 0) + 10 ** ((_joined(found["backoff"], np.uint8) - 255.0) / STEP)[(keys >> np.uint64(32)).astype(np.int64)] * single
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({"id": np.frombuffer(row["ids"], np.int64), "n_tokens": lengths, "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts), "train_tokens": tokens,
                             "base_score": np.add.reduceat(np.log10(single), starts), "score": np.add.reduceat(np.log10(both), starts)})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_column)
