"""Collocations: phrases whose words occur together far more often than chance would have it.

A phrase's count is the number of text positions it starts at.  Every position is a pointer to the
words that follow.  Pointers are sent to tasks by their two leading words, and each task sorts its
own by multikey three-way quicksort: a partition of equal words is a phrase and its size the count,
and a partition smaller than the least count is abandoned with all that lies below it.

Most positions start no frequent phrase.  A table of hashed words and word pairs, whose size is
bounded, tells nearly all of these apart before anything is sent; it only ever lets too many pass,
never too few.  Once it is full, on many terabytes, more pointers are sent and the results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.llm.tables import byte_planes, from_byte_planes, stored, text_of

LONGEST = 5
BLOCK_BYTES = 8 << 20
# Text behind one task's pointers.
TASK_BYTES = 64 << 20
# A pair of words found more often than this is spread over several tasks.
CROWDED = 1_000_000
# The table of words and pairs holds a bit for each bucket: 64 MB at most.
LEAST_BITS, MOST_BITS = 16, 29

_BREAK = b"\xff"  # in no UTF-8 text
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words and the texts as one sequence of word numbers; 0 stands between pieces."""
    known = {_BREAK: 0}
    words = b"\n".join(texts).translate(_PLAIN).replace(_BREAK, b" \xff ").split()
    for w in set(words):
        known.setdefault(w, len(known))
    return list(known), np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, a few megabytes at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _hashes(lang: str, words: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each distinct word, the positions that continue within their piece, and a hash of each such pair."""
    import xxhash

    seed = xxhash.xxh64_intdigest(lang) & 0xFFFFFFFF
    single = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    return single, at, _mixed(single[codes[at]] * np.uint64(0x9E3779B97F4A7C15) + single[codes[at + 1]])


def _bucket_counts(texts: DataFrame, bits: int, parts: int) -> DataFrame:
    """How many words and pairs fall in each bucket, per block of text and part of the table: part, steps, counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = (1 << bits) // parts
        for lang, block in _blocks(batches):
            words, codes = split_words(block)
            single, _, pairs = _hashes(lang, words, codes)
            buckets, counts = np.unique(np.concatenate([single[codes[codes > 0]], pairs]) >> np.uint64(64 - bits), return_counts=True)
            cuts = np.searchsorted(buckets, np.arange(parts + 1, dtype=np.uint64) * np.uint64(width))
            own = [k for k in range(parts) if cuts[k] < cuts[k + 1]]
            steps = [byte_planes(np.diff(buckets[cuts[k]:cuts[k + 1]], prepend=np.uint64(k * width)).astype(np.uint32)) for k in own]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(steps, pa.binary()), pa.array(
                [byte_planes(counts[cuts[k]:cuts[k + 1]].astype(np.uint32)) for k in own], pa.binary())], ["part", "steps", "counts"])

    return texts.mapInArrow(count, "part int, steps binary, counts binary")


def frequent_buckets(texts: DataFrame, bits: int, parts: int, least: int, crowded: int) -> tuple[np.ndarray, np.ndarray]:
    """One bit per bucket, set where its words and pairs together reach ``least``; and the buckets above ``crowded``."""
    width = (1 << bits) // parts

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, steps, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault(part, np.zeros(width, np.int64))
                total[np.cumsum(from_byte_planes(steps, np.uint32), dtype=np.int64)] += from_byte_planes(counts, np.uint32)
        for part, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(total >= least).tobytes()]), pa.array([np.flatnonzero(total > crowded) + part * width])], ["part", "bits", "crowded"])

    rows = _bucket_counts(texts, bits, parts).repartitionById(parts, "part").mapInArrow(add, "part int, bits binary, crowded array<long>")
    table, full = np.zeros((parts, width // 8), np.uint8), []
    for r in rows.toLocalIterator():
        table[r["part"]] = np.frombuffer(r["bits"], np.uint8)
        full += r["crowded"]
    return table.reshape(-1), np.array(sorted(full), np.uint64)


def _is_set(table: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (table[buckets >> np.uint64(3)] >> (np.uint8(7) - (buckets & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


POINTERS = "task int, lang string, total long, partial boolean, words binary, keys binary, counts binary"


def send_pointers(texts: DataFrame, table: np.ndarray, crowded: np.ndarray, bits: int, tasks: int) -> DataFrame:
    """Words and word sequences that may be frequent, many to a row, by the task that will sort them.

    ``keys`` has ``LONGEST`` numbers a sequence, places in ``words`` from 1 on; ``counts`` says how often
    the block has it.  Single words stand alone, so that the first word of a longer sequence isn't counted
    again.  ``partial`` marks sequences whose leading pair is spread over tasks.  ``total`` adds up to all words.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            words, codes = split_words(block)
            single, at, pairs = _hashes(lang, words, codes)
            seen = np.bincount(codes, minlength=len(words))
            alone = np.flatnonzero(_is_set(table, single >> np.uint64(64 - bits)) & (np.arange(len(words)) > 0))
            goes_on, leading = np.zeros(len(codes) + LONGEST, bool), np.zeros(len(codes), np.uint64)
            goes_on[at], leading[at] = _is_set(table, pairs >> np.uint64(64 - bits)), pairs
            starts = np.flatnonzero(goes_on)
            padded = np.append(codes, np.zeros(LONGEST, codes.dtype))
            columns, open_ = [padded[starts]], np.ones(len(starts), bool)
            for k in range(1, LONGEST):
                open_ = open_ & goes_on[starts + k - 1]
                columns.append(np.where(open_, padded[starts + k], 0))
            order = np.lexsort(columns[::-1])
            keys = np.stack(columns, axis=1)[order]
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))) if len(keys) else order
            counts, keys, leading = np.diff(np.append(first, len(keys))), keys[first], leading[starts[order[first]]]
            spread = np.isin(leading >> np.uint64(64 - bits), crowded)
            for k in range(2, LONGEST):
                leading = np.where(spread, _mixed(leading + single[keys[:, k]]), leading)

            keys = np.vstack([np.pad(alone[:, None], ((0, 0), (0, LONGEST - 1))), keys])
            counts, spread = np.append(seen[alone], counts), np.append(np.zeros(len(alone), bool), spread)
            task = (np.append(single[alone], leading) & np.uint64(0xFFFFFFFF)) % np.uint64(tasks)
            order = np.lexsort((task, spread))
            target = task[order] * np.uint64(2) + spread[order]
            out = [(0, lang, int(seen[1:].sum()), False, b"", b"", b"")]
            for own in np.split(order, np.flatnonzero(np.diff(target.astype(np.int64))) + 1) if len(order) else []:
                used, places = np.unique(np.append(0, keys[own]), return_inverse=True)
                out.append((int(task[own[0]]), lang, 0, bool(spread[own[0]]), b" ".join([words[u] for u in used[1:]]), byte_planes(places[1:].astype(np.uint32)), byte_planes(counts[own].astype(np.uint32))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = [part.split()[0] for part in POINTERS.split(", ")]
    kinds = [pa.int32(), pa.string(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    return texts.mapInArrow(read, POINTERS)


def equal_partitions(keys: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of the rows of ``keys`` (0 ends a row), down to partitions worth ``least``.

    Yields each partition of equal leading keys: one of its rows, how many keys are equal, and its size,
    counting a row ``counts`` times.
    """
    waiting = [(np.arange(len(keys)), 0)] if len(keys) else []
    while waiting:
        rows, depth = waiting.pop()
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        for side in (column < pivot, column > pivot):
            part = rows[side]
            if len(part) and counts[part].sum() >= least:
                waiting.append((part, depth))
        equal = rows[column == pivot]
        size = int(counts[equal].sum())
        if pivot and size >= least:
            yield int(equal[0]), depth + 1, size
            if depth + 1 < keys.shape[1]:
                waiting.append((equal, depth + 1))


def count_phrases(pointers: DataFrame, tasks: int, least: int) -> DataFrame:
    """Words and phrases that occur ``least`` times or more: lang, phrase, n."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {b"": 0}
        held: dict[tuple[str, bool, bool], list] = {}
        for batch in batches:
            for lang, partial, words, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                places = np.array([0, *(known.setdefault(w, len(known)) for w in words.split(b" "))], np.int32)
                keys, counts = places[from_byte_planes(keys, np.uint32)].reshape(-1, LONGEST), from_byte_planes(counts, np.uint32).astype(np.int64)
                alone = keys[:, 1] == 0
                for single, own in ((True, alone), (False, ~alone)):
                    held.setdefault((lang, partial, single), []).append((keys[own], counts[own]))
        names = list(known)
        for (lang, partial, single), parts in held.items():
            keys, counts = (np.concatenate(c) for c in zip(*parts))
            # Where other tasks hold pointers of the same pair, only the sum over all of them can tell.
            found = [(lang, b" ".join([names[c] for c in keys[row, :depth]]).decode(), size)
                     for row, depth, size in equal_partitions(keys, counts, 1 if partial else least) if single or depth > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["lang", "phrase", "n"])

    routed = pointers.filter("total = 0").repartitionById(tasks, "task").select("lang", "partial", "words", "keys", "counts")
    return routed.mapInArrow(sort, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _words(phrase: str | Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def score_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase's weakest cut: lang, phrase, a, l, r, n and score = floor(1000 a n / (l r)).

    ``counts`` has lang, phrase and n, single words included, ``totals`` lang and n.
    """
    size = F.size(F.split("phrase", " "))
    cuts = counts.filter(size > 1).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", _words("phrase", F.lit(1), F.col("k")).alias("left"), _words("phrase", F.col("k") + 1, F.lit(LONGEST)).alias("right"))
    cut = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    # Decimals of 38 digits hold these products exactly.
    exact = F.expr("cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0)) as decimal(38,0)) div cast(cast(l as decimal(18,0)) * cast(r as decimal(18,0)) as decimal(38,0))")
    weakest = cut.withColumn("score", exact).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, least: int = 100, best: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``best`` phrases of two to five words in each language, among those found ``least`` times or more.

    Texts are lower-cased (A-Z) and cut into pieces at the marks . , ; : ! ? and line ends; phrases lie
    within a piece, their words between spaces or tabs.  With a the phrase's count, l and r those of the
    two parts it may be cut into, and n all words of the language, the score is floor(1000 a n / (l r)) for
    the cut that makes it lowest (of equals, the first).  A phrase that occurs only inside a longer
    one is left out.  Returns lang, rank (from 1: highest score, then count, then phrase), phrase, a, l, r,
    n and score.  A null language is ``und``; null and empty texts have no words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), text_of(text_column).cast("binary").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    bits = min(MOST_BITS, max(LEAST_BITS, (size // 64).bit_length()))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 1 << min(10, (wanted - 1).bit_length())
    tasks = max(wanted, size // TASK_BYTES)

    # At most some hundred buckets are crowded, as each holds a fixed share of all words.
    table, crowded = frequent_buckets(texts, bits, parts, least, max(CROWDED, size // 4000))
    pointers = stored(send_pointers(texts, table, crowded, bits, tasks), "phrase-pointers")
    totals = pointers.groupBy("lang").agg(F.sum("total").alias("n"))
    phrases = stored(count_phrases(pointers, tasks, least), "phrases")

    longer = phrases.withColumn("size", F.size(F.split("phrase", " "))).filter("size > 2")
    inner = longer.select("lang", F.explode(F.array(_words("phrase", F.lit(1), F.col("size") - 1), _words("phrase", F.lit(2), F.col("size") - 1))).alias("phrase"), F.col("n").alias("a"))
    scored = score_phrases(phrases, totals).join(inner, ["lang", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each share of a language, so that no task sorts all of them.
    shares = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    leaders = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
