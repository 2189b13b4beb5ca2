"""Exact duplicates found by sorting documents on their content.

Sampled splitters cut the sorted order of all normalised texts into ranges of about equal size.
Each range is sorted by one task, which can spill to disk, so equal texts lie next to each other
and are compared in full.  A splitter also names a document, so a text with very many copies is
spread over several ranges; only texts that a splitter names can cross a border, and their few
range results are joined at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.llm.tables import SPACES, stored, text_of

# Leading characters that order texts before their digest does; keeps splitters small.
HEAD = 64
SAMPLES_PER_RANGE = 40


def _range_number(key: Column, splitters: list) -> Column:
    """How many of the sorted splitters are not above ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.array(*(F.struct(F.lit(s["head"]).alias("head"), F.lit(s["sha"]).alias("sha"), F.lit(s["id"]).cast("long").alias("id")) for s in splitters))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.coalesce(F.get(table, low + step - 1) <= key, F.lit(False)), low + step).otherwise(low))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Mark exact duplicates; of equal texts the row with the smallest id stays.

    Texts are equal when they are identical after each run of white space became one space; null
    counts as empty, so null and empty texts form one group.  Returns one row per input row: the
    id, keep_id, group_size, kept, text_sha256 (of the normalised text), and the columns named in
    ``carry``.  Of rows that repeat an id and text one is kept.  Rows with a null id stay only if
    no equal text has an id.  Ids are integers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.regexp_replace(text_of(text_column), SPACES, " ").alias("content"),
                       *(F.col(c).alias(f"carried_{c}") for c in carry)).withColumn("sha", F.sha2(F.col("content").cast("binary"), 256))
    key = F.struct(F.substring("content", 1, HEAD).alias("head"), F.col("sha"), F.col("id"))

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(1, docs.count()))
    sample = rows.sample(share, seed=17).select(key.alias("key"))
    splitters = sorted((r["key"] for r in sample.select("key", F.ntile(ranges).over(Window.orderBy("key")).alias("tile")).groupBy("tile").agg(F.min("key").alias("key")).orderBy("tile").collect()[1:]),
                       key=lambda k: (k["head"].encode(), k["sha"], k["id"] is not None, k["id"] or 0))

    equal = Window.partitionBy("range", "content").orderBy(F.asc_nulls_last("id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = stored(
        rows.withColumn("range", _range_number(key, splitters)).repartitionById(ranges, "range").select(
            "id", "sha", *(f"carried_{c}" for c in carry), F.min("id").over(whole).alias("range_keep"), F.count("*").over(whole).alias("range_size"),
            F.row_number().over(equal).alias("place")), "exact-duplicates")

    crossing = marked.filter(F.col("sha").isin([s["sha"] for s in splitters])).groupBy("sha").agg(F.min("id").alias("all_keep"), F.count("*").alias("all_size"))
    # At most one row per splitter.
    joined = marked.join(F.broadcast(crossing), "sha", "left")
    keep = F.when(F.col("all_size").isNull(), F.col("range_keep")).otherwise(F.col("all_keep"))
    return joined.select(F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("all_size", "range_size").alias("group_size"),
                         ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"), F.col("sha").alias("text_sha256"),
                         *(F.col(f"carried_{c}").alias(c) for c in carry if c != id_column))
