"""Near duplicates: a similarity join of documents on their sets of word n-grams.

Texts with equal n-gram sets are first joined into one.  MinHash signatures are cut into bands whose
number follows from the wanted recall, and only band hashes are shuffled to find texts that may be
similar.  Linked candidates form small groups; their full n-gram sets are then compared exactly, in
blocks, so that neither pairs nor a large group ever pass through one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import SPACES, stored, text_of

BLOCK = 800
MAX_HASHES = 128
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def bands_for(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that finds a pair at ``similarity`` with ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= MAX_HASHES:
            return bands, rows
    raise ValueError("no banding reaches this recall")


def _ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of many texts at once, and where each text's begin; texts have no or at least n words."""
    size = max(0, len(hashes) - n + 1)
    grams = np.zeros(size, np.uint64)
    for k in range(n):
        grams += (hashes[k:k + size] ^ (hashes[k:k + size] >> np.uint64(29))) * _MIX[k % len(_MIX)]
        grams ^= grams >> np.uint64(31)
    lengths = np.maximum(np.diff(offsets) - n + 1, 0)
    inside = np.ones(size, bool)
    for k in range(1, n):
        borders = offsets[1:-1] - k
        inside[borders[(borders >= 0) & (borders < size)]] = False
    return grams[inside], np.concatenate([[0], np.cumsum(lengths)])


def _word_hashes(docs: DataFrame, n: int) -> DataFrame:
    """Each text's lower-cased words as 64-bit hashes; a text of fewer than n words is filled up to n."""
    words = F.array_remove(F.split(F.lower("text"), SPACES), "")
    return docs.withColumn("words", words).withColumn("words", F.when(F.size("words").between(1, n - 1), F.concat("words", F.array_repeat(F.lit(""), F.lit(n) - F.size("words")))).otherwise(F.col("words"))).select(
        "id", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))


def _texts_of(batch: pa.RecordBatch, n: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for start in range(0, batch.num_rows, 1000):
        part = batch.slice(start, 1000)
        lists = part.column(1)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        hashes = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)[offsets[0]:offsets[-1]]
        yield part.column(0), *_ngrams(hashes, offsets - offsets[0], n)


def sketches(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per text with words: id, two hashes of its whole n-gram set (set_a, set_b) and its band hashes."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)
    adds = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, grams, starts in _texts_of(batch, n):
                filled = np.flatnonzero(np.diff(starts))
                if not len(filled):
                    continue
                begin = starts[filled]
                band = np.zeros((len(filled), bands), np.uint64)
                for k in range(bands * rows):
                    low = np.minimum.reduceat(grams * factors[k] + adds[k], begin)
                    band[:, k // rows] = (band[:, k // rows] ^ low ^ (low >> np.uint64(32))) * _MIX[k % rows % len(_MIX)]
                band += np.arange(bands, dtype=np.uint64) * _MIX[5]
                both = np.empty((len(filled), 2), np.uint64)
                for i, f in enumerate(filled):
                    own = np.unique(grams[starts[f]:starts[f + 1]])
                    both[i] = (own * _MIX[0] ^ (own >> np.uint64(30))).sum(), (own * _MIX[1] ^ (own >> np.uint64(27))).sum()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, bands), pa.int32()), pa.array(band.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(filled)), pa.array(both[:, 0].copy().view(np.int64)), pa.array(both[:, 1].copy().view(np.int64)), lists], ["id", "set_a", "set_b", "bands"])

    return _word_hashes(docs, n).mapInArrow(sketch, "id long, set_a long, set_b long, bands array<long>")


def components(members: DataFrame) -> DataFrame:
    """Connected components of ids that share buckets: id and component, its smallest id.

    Smallest labels spread through the buckets until nothing changes; each round is stored.
    """
    members = stored(members.select("bucket", "id"), "buckets")
    labels = members.select("id").distinct().withColumn("component", F.col("id"))
    while True:
        lowest = members.join(labels, "id").groupBy("bucket").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
        spread = stored(members.join(lowest, "bucket").groupBy("id").agg(F.min("lowest").alias("component"), F.max(F.col("lowest") < F.col("highest")).alias("open")), "labels")
        labels = spread.select("id", "component")
        if not spread.filter("open").limit(1).count():
            return labels


def _compare(similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Exact similarities of all pairs between the two sides of a block pair, or within one block."""
        sets = [np.frombuffer(s, np.uint64) for s in group["grams"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
        _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen > 1
        column = np.cumsum(shared) - 1
        keep = shared[place]
        owner, column = owner[keep], column[place[keep]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        # The small tolerance keeps exact ties such as 4 of 5.
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        side = group["side"].to_numpy()
        if side.min() != side.max():
            linked &= side[:, None] != side
        np.fill_diagonal(linked, False)
        ids = group["id"].to_numpy()
        roots = ids.copy()
        while True:
            lower = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(1))
            if (lower == roots).all():
                break
            roots = lower
        return pd.DataFrame({"id": ids, "links": linked @ group["copies"].to_numpy(), "root": roots, "left": group["left"], "right": group["right"]})
    return compare


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least ``similarity``.

    Words are lower-cased and separated by white space.  Returns one row per document: the id,
    class_id (the smallest id that links lead to) and n_links (how many other documents are at
    least that similar).  Texts shorter than n words count as one n-gram; null, empty and blank texts
    have none and link to nothing.  Ids are integers; rows with a null id are left out and repeated
    ids are read once.  A pair right at the threshold is found with probability ``recall``.
    """
    bands, rows = bands_for(similarity, recall)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")).filter("id is not null")
    sketched = stored(sketches(texts, n, bands, rows), "sketches")
    # One text stands for all with the same n-gram set.
    alike = stored(sketched.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies"), F.first("bands").alias("bands")), "distinct-texts")
    exploded = alike.select("id", F.explode("bands").alias("bucket"))
    crowded = exploded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    cells = components(exploded.join(crowded, "bucket"))
    sizes = cells.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = cells.join(sizes, "component").join(alike.select("id", "copies"), "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, starts in _texts_of(batch, n):
                yield pa.RecordBatch.from_arrays([ids, pa.array([np.unique(values[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())], ["id", "grams"])

    wanted = _word_hashes(texts.join(placed.select("id"), "id", "left_semi").dropDuplicates(["id"]), n).mapInArrow(grams, "id long, grams binary")
    # A block meets itself and every other block of its group.
    meeting = placed.join(wanted, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "grams", "copies", F.col("block").alias("side"), "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    compared = stored(meeting.groupBy("component", "left", "right").applyInPandas(_compare(similarity), "id long, links long, root long, left int, right int"), "links")
    linked = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(compared.select("id", F.xxhash64("root", "left", "right").alias("bucket")))

    found = alike.select("set_a", "set_b", "id", "copies").join(linked, "id", "left").join(classes, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    described = sketched.select("id", "set_a", "set_b").dropDuplicates(["id"]).join(found, ["set_a", "set_b"]).select("id", "class_id", "n_links")
    return texts.select("id").distinct().join(described, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
