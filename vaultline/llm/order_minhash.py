"""Document fingerprints that follow the edit distance: Order MinHash.

A text is a list of character k-mers, each numbered by how often it occurred before.  Every part of
the fingerprint picks the few numbered k-mers that one random order ranks lowest, puts them back in
text order and hashes the tuple.  Two texts agree in a part only if they share these k-mers in the
same order, so moved passages lower the likeness as an edit distance would, which plain MinHash
does not see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import text_of

KMER = 6
PICKED = 2
PARTS = 64
# Numbered k-mers that are ranked at once, which bounds the memory of a long text.
SLICE = 1 << 14

_RANDOM = np.random.default_rng(29)
_LETTERS = _RANDOM.integers(1, 2**63, KMER, dtype=np.uint64) | np.uint64(1)
_ORDERS = _RANDOM.integers(1, 2**32, (PARTS, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's k-mers in text order, plain and with their occurrence number.

    A text shorter than a k-mer is one k-mer, filled up at its end; an empty text has none.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(letters):
        return letters, letters
    if len(letters) < KMER:
        letters = np.concatenate([letters, np.zeros(KMER - len(letters), np.uint64)])
    n = len(letters) - KMER + 1
    plain = np.zeros(n, np.uint64)
    for i in range(KMER):
        plain += letters[i:i + n] * _LETTERS[i]
    plain = _mixed(plain)
    # Sorted with their places in the low bits, equal k-mers lie together in text order.
    bits = np.uint64(n.bit_length())
    places = np.arange(n, dtype=np.uint64)
    ranked = np.sort(plain >> bits << bits | places)
    order = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ranked >>= bits
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    seen = np.empty(n, np.uint64)
    seen[order] = places - np.maximum.accumulate(np.where(first, places, np.uint64(0)))
    return plain, _mixed(plain + seen * np.uint64(0xC2B2AE3D27D4EB4F))


def fingerprint(text: str) -> np.ndarray | None:
    """One 32-bit number for each of the ``PARTS`` random orders; None for an empty text."""
    plain, numbered = numbered_kmers(text)
    if not len(plain):
        return None
    short = (numbered >> np.uint64(32)).astype(np.uint32)
    places, values = [], []
    for start in range(0, len(short), SLICE):
        ranks = short[start:start + SLICE] * _ORDERS
        for _ in range(min(PICKED, ranks.shape[1])):
            lowest = ranks.argmin(1)[:, None]
            places.append(lowest + start)
            values.append(np.take_along_axis(ranks, lowest, 1))
            np.put_along_axis(ranks, lowest, np.uint32(0xFFFFFFFF), 1)
    places, values = np.hstack(places), np.hstack(values)
    best = np.argsort(values, axis=1, kind="stable")[:, :PICKED]
    chosen = plain[np.sort(np.take_along_axis(places, best, 1), axis=1)]
    tuples = np.zeros(PARTS, np.uint64)
    for column in chosen.T:
        tuples = _mixed(tuples * np.uint64(0x165667B19E3779F9) + column)
    return (tuples >> np.uint64(32)).astype(">u4")


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """Share of equal parts, from 0 to 1; two empty texts are alike, an empty and another one aren't."""
    if a is None or b is None:
        return float(a is b)
    return float((a == b).mean())


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``other``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + other[:quarter]


def _in_order(docs: DataFrame, id_column: str, text_column: str, partitions: int) -> DataFrame:
    """Texts dealt to partitions in ascending id order, each partition followed by the next one's first text.

    Columns: part, borrowed, id, text.  The last partition is followed by the very first text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")).filter("id is not null")
    borders = sorted(set(rows.approxQuantile("id", [k / partitions for k in range(1, partitions)], 0.2 / partitions))) if partitions > 1 else []
    # How many borders are not above the id: a number below the partition count, by binary search.
    table = F.array(*(F.lit(int(b)) for b in borders)) if borders else None
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(borders).bit_length()))))
    part = F.lit(0) if table is None else F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.coalesce(F.get(table, low + step - 1) <= F.col("id"), F.lit(False)), low + step).otherwise(low))
    # One number per partition.
    firsts = [(r["part"], r["id"]) for r in rows.select("id", part.alias("part")).groupBy("part").agg(F.min("id").alias("id")).orderBy("part").collect()]
    if not firsts:
        return rows.select(F.lit(0).alias("part"), F.lit(False).alias("borrowed"), "id", "text")
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lender = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("id")]
    own = F.struct(part.alias("part"), F.lit(False).alias("borrowed"))
    lent = F.struct(lender.cast("int").alias("part"), F.lit(True).alias("borrowed"))
    dealt = rows.select(F.explode(F.when(lender.isNotNull(), F.array(own, lent)).otherwise(F.array(own))).alias("to"), "id", "text").select("to.part", "to.borrowed", "id", "text")
    return dealt.repartitionById(len(borders) + 1, "part").sortWithinPartitions("borrowed", "id", "text")


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text, and test each against an edit and against its neighbour.

    The edited text is the text with its last quarter replaced by the start of the next text in
    ascending id order (after the last: the first).  Returns per row the id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (hex; empty for empty texts), near_edited and near_next: the
    likeness, 0 to 1, of the fingerprint to those of the edited text and of the next one.

    Null texts count as empty; rows with a null id are left out, as they have no place in the order.
    Rows with equal ids follow each other by text.  A single text is its own neighbour.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if held:
                    last_id, last_text, last = held
                    changed = edited(last_text, text)
                    new = last if changed == last_text else fingerprint(changed)
                    out.append((last_id, len(last_text), hashlib.sha256(changed.encode()).hexdigest(), "" if last is None else last.tobytes().hex(),
                                "" if new is None else new.tobytes().hex(), likeness(last, new), likeness(last, own)))
                held = None if borrowed else (doc_id, text, own)
                if borrowed:
                    break  # rows with the same id may follow; the first of them was the neighbour
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out])
            if held is None:
                break

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return _in_order(docs, id_column, text_column, partitions).select("borrowed", "id", "text").mapInArrow(
        work, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_column)
