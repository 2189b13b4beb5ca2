"""Shards of bounded size by extendible hashing.

A document belongs to the shard whose hash prefix it carries.  All shards start with the same
number of prefix bits; only a shard above the byte limit is split on one more bit, again and again,
until each fits.  The directory of prefixes is small: its size follows the number of shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored, text_of
from vaultline.session import bounded_broadcast

MAX_BITS = 62
ADDED = ("shard", "shard_bytes", "oversized")
SHARD = "struct<shard: string, shard_bytes: bigint, oversized: boolean, number: int>"


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The directory for rows of ``hash`` and ``bytes``: number (from 0), bits, prefix, shard_bytes and oversized.

    A shard stays above the limit only if all its rows share one hash; ``oversized`` marks it.
    """
    spark = sizes.sparkSession
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(MAX_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))))
    shards: list[tuple[int, int, int, bool]] = []
    parents: list[int] | None = None
    while parents is None or parents:
        rows = sizes if parents is None else sizes.join(F.broadcast(spark.createDataFrame([(p,) for p in parents], "parent long")), _prefix(bits - 1) == F.col("parent"))
        cells = rows.groupBy(_prefix(bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("single")).collect()
        parents = [c["prefix"] for c in cells if c["bytes"] > limit and not c["single"] and bits < MAX_BITS]
        open_ = set(parents)
        shards += [(bits, c["prefix"], c["bytes"], c["bytes"] > limit) for c in cells if c["prefix"] not in open_]
        bits += 1
    return spark.createDataFrame([(i, *s) for i, s in enumerate(shards)], "number int, bits int, prefix long, shard_bytes long, oversized boolean")


def _find_shards(docs: DataFrame, limit: int, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """Every row of ``docs`` as ``row`` with its shard as ``found``, and the number of shards."""
    key = F.xxhash64(id_column)
    sizes = stored(docs.select(key.alias("hash"), F.octet_length(text_of(text_column)).cast("long").alias("bytes")), "shard-sizes")
    directory = stored(build_directory(sizes, limit), "shard-directory")
    # The rows travel as one column, so their names can't clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("hash"), F.lit(None).cast(SHARD).alias("found"))
    # Shards differ in few depths; each depth is one lookup.
    for (bits,) in directory.select("bits").distinct().orderBy("bits").collect():
        name = F.concat(F.lit("s"), F.lpad(F.bin("prefix"), bits, "0"))
        own = directory.filter(F.col("bits") == bits).select("prefix", F.struct(name.alias("shard"), "shard_bytes", "oversized", "number").alias("own"))
        rows = rows.join(bounded_broadcast(own, 1_000_000), _prefix(bits) == F.col("prefix"), "left").select("row", "hash", F.coalesce("found", "own").alias("found"))
    return rows, directory.count()


def _flat(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` and those added, from what ``_find_shards`` returns."""
    return [*(F.col(f"row.`{c}`") for c in docs.columns if c not in ADDED), *(F.col(f"found.{c}") for c in ADDED)]


def assign_shards(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add shard (the prefix in binary digits), shard_bytes and oversized to every row of ``docs``.

    ``limit`` bounds the UTF-8 bytes of a shard's texts; null texts count as empty.  Rows go by a
    hash of their id, so all rows of one id share a shard.  Columns of ``docs`` with these three
    names are replaced; all others are kept.
    """
    return _find_shards(docs, limit, id_column, text_column)[0].select(*_flat(docs))


def write_shards(docs: DataFrame, path: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``docs`` below ``path``, one folder with one Parquet file per shard.

    Every shard is a task of its own, so no task writes more than ``limit`` bytes of text.
    """
    rows, shards = _find_shards(docs, limit, id_column, text_column)
    rows.repartitionById(max(1, shards), F.col("found.number")).select(*_flat(docs)).write.partitionBy("shard").parquet(path)
