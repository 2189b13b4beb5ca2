"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; all pieces are then placed by the sum-of-squares rule:
a piece goes to the open sequence that leaves the counts of open sequences per remaining gap with
the smallest sum of squares, so gaps stay varied and later pieces keep finding a fit.  Pieces come
longest first and a sequence is opened only when none has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.pieces import END_ID, file_encoder
from vaultline.llm.tables import stored, text_of

# Pieces that one task packs together; a group leaves two or three sequences partly filled.
GROUP_PIECES = 50_000


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_column: str = "doc_id",
                    text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text, append the end id, and cut what is longer than ``capacity`` tokens.

    Columns: the id, piece (from 0), start (the document's ids before the piece), length,
    ids_crc32 (CRC-32 of the piece's ids as little-endian unsigned 32-bit integers) and, with
    ``with_ids``, those ids as ``ids``.  The first piece of a cut document takes the remainder; all
    others are full.  Null texts count as empty and give one piece with the end id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    schema = pa.schema([("row", pa.int32()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.binary())] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for row, ids in enumerate(file_encoder(tokenizer_file).encode(batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                at = 0
                stops = range(n % capacity or min(n, capacity), n + 1, capacity)
                for piece, stop in enumerate(stops):
                    part = ids[4 * at:4 * stop]
                    pieces.append((row, piece, at, stop - at, zlib.crc32(part)) + (part,) * with_ids)
                    at = stop
            table = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema) if pieces else schema.empty_table().to_batches()[0]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(table.column(0)), *table.columns[1:]], ["id", *schema.names[1:]])

    kind = rows.schema["id"].dataType.simpleString()
    out = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(cut, out).withColumnRenamed("id", id_column)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are from 1 to ``capacity``."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity, np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
        change = np.where(count[size:] > 0, count[:capacity - size] - count[size:] + 1, np.iinfo(np.int64).max)
        if size < capacity and count[size]:
            change[0] = -count[size]  # an exact fit closes the sequence
        best = int(change.argmin()) if len(change) else 0
        if len(change) and count[size + best]:
            gap = size + best
            count[gap] -= 1
            place = gaps[gap].pop()
        else:
            gap, place, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = place, capacity - gap
        if gap > size:
            count[gap - size] += 1
            gaps[gap - size].append(place)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to a table with a ``length`` column (1 to ``capacity``).

    All columns of ``pieces`` are kept.  Pieces are dealt at random into groups of about
    ``GROUP_PIECES``, each packed by one task, so the work grows in tasks and not in their size.
    ``pieces`` should be stored: it is counted first.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place_by_squares(group["length"].to_numpy(), capacity)
        first = int(group.pop("group_number").iloc[0]) << 32
        return group.assign(sequence_id=first + sequence, offset=offset)

    dealt = pieces.withColumn("group_number", F.pmod(F.xxhash64(*(c for c in pieces.columns if c != "ids")), F.lit(groups)).cast("int"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("group_number").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: the columns of ``cut_into_pieces`` with sequence_id and offset.  An empty
    table gives an empty result; repeated rows are packed as often as they occur.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer_file, capacity, id_column, text_column, with_ids), "pieces")
    return pack(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves, from a packing made with ids: sequence_id and ``ids`` as bytes."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(in_order, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))
