"""Token ids in fixed-width bit-packed shards that can be read whole or in part.

A shard is one binary value: a header, the documents' ids and first positions, byte offsets of
its blocks, and the packed token ids.  Every token id takes the smallest number of bits that holds
the vocabulary.  Blocks hold a fixed count of ids, so any document is found by two divisions and
unpacked with vectorised numpy, without touching the rest.  Shards are written as rows of a Parquet table,
so Spark's own writers make them safe against lost executors on any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.llm.pieces import END_ID, file_encoder
from vaultline.llm.tables import text_of
from vaultline.session import bounded_broadcast

MAGIC = 0x544B4250
BLOCK_IDS = 8192
# A shard is closed once it holds this many ids; a longer document still stays whole.
SHARD_IDS = 1 << 20

# A shard's place is its task's place in the order, then its number within the task.
SHARD_SCHEMA = "task int, number int, documents long, tokens long, shard binary"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of ``bits`` bits each, low bits first; eight ids fill exactly ``bits`` bytes."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(packed: np.ndarray, bits: int, kind: type = np.uint32) -> np.ndarray:
    """All ids of a packed byte array, padding included."""
    rows = packed.reshape(-1, bits)
    out = np.empty((len(rows), 8), kind)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)


def write_shard(doc_ids: list[int], token_ids: list[bytes], bits: int) -> bytes:
    """One shard from documents' ids, each given as little-endian unsigned 32-bit integers."""
    lengths = np.array([len(t) // 4 for t in token_ids], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    ids = np.frombuffer(b"".join(token_ids), "<u4")
    blocks = [pack_bits(ids[i:i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype(np.int64)
    header = np.array([MAGIC, bits, len(doc_ids), len(blocks)], np.int64)
    return b"".join([header.tobytes(), np.array(doc_ids, np.int64).tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


class Shard:
    """Read access to one shard; works on bytes and on a memory-mapped file alike."""

    def __init__(self, data: bytes) -> None:
        magic, self.bits, n_docs, n_blocks = (int(x) for x in np.frombuffer(data, np.int64, 4))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = 32
        self.doc_ids = np.frombuffer(data, np.int64, n_docs, at)
        self.starts = np.frombuffer(data, np.int64, n_docs + 1, at := at + 8 * n_docs)
        self._offsets = np.frombuffer(data, np.int64, n_blocks + 1, at := at + 8 * (n_docs + 1))
        self._packed = np.frombuffer(data, np.uint8, offset=at + 8 * (n_blocks + 1))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, unpacking only the blocks that hold them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        ids = unpack_bits(self._packed[self._offsets[first]:self._offsets[last]], self.bits)
        return ids[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def document(self, index: int) -> np.ndarray:
        """The ids of the document at ``index`` in the shard."""
        return self.tokens(int(self.starts[index]), int(self.starts[index + 1]))


def vocabulary_size(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, append the end id, and write bit-packed shards in ascending id order.

    ``docs`` needs an integer id and a text column; other columns are ignored.  Null texts count
    as empty and hold the end id alone; rows with a null id are left out, as they have no place
    in the order.  Rows with equal ids follow each other.  Rows are range-partitioned by id, so
    each task encodes and writes one stretch of the order.
    """
    bits = bits_for(vocabulary_size(tokenizer_file))
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        doc_ids: list[int] = []
        tokens: list[bytes] = []
        held = number = 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"task": task, "number": number, "documents": len(doc_ids), "tokens": held // 4, "shard": write_shard(doc_ids, tokens, bits)}],
                pa.schema([("task", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("shard", pa.binary())]))

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), file_encoder(tokenizer_file).encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                tokens.append(ids + end)
                held += len(ids) + 4
                if held >= 4 * SHARD_IDS:
                    yield shard()
                    doc_ids, tokens, held, number = [], [], 0, number + 1
        if doc_ids:
            yield shard()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")).filter("id is not null")
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards below ``path``.

    Columns: doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the CRC-32
    of the document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row per shard: how many ids lie before it.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("task", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    placed = shards.join(bounded_broadcast(places), ["task", "number"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = Shard(data.as_buffer())
                ids = shard.tokens(0, int(shard.starts[-1])).astype("<u4")
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(shard.starts[:-1], shard.starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids), pa.array(shard.starts[:-1] + before), pa.array(np.diff(shard.starts)), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("before", "shard").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
