"""Key-ordered extracts for initial deliveries and backfills.

Slices are defined on distinct keys in ascending order.  ``first_n`` and
``key_slice`` use a bounded top-k (Spark's TakeOrderedAndProject keeps at most
``offset + size`` keys per task); ``next_batch`` pages by key value instead of
rank, so deep pages cost the same as the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import BROADCAST_MAX_ROWS


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def first_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """All rows of the ``n`` lowest distinct non-NULL keys; ``n <= 0`` keeps every row."""
    if n <= 0:
        return df
    keys = _keys(df, key).orderBy(key).limit(n)
    # At most n keys: broadcast when that bound is small, shuffle otherwise.
    if n <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    return df.join(keys, key, "left_semi")


def key_slice(df: DataFrame, key: str, batch: int, size: int) -> DataFrame:
    """Distinct keys ranked ``(batch-1)*size+1`` to ``batch*size``: key and KEY_RANK."""
    offset = (batch - 1) * size
    page = _keys(df, key).orderBy(key).offset(offset).limit(size)
    # The page holds at most ``size`` keys, so numbering it in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(key)) + F.lit(offset)
    return page.select(key, rank.cast("bigint").alias("KEY_RANK"))


def next_batch(df: DataFrame, key: str, after: Column | int | None, n: int) -> DataFrame:
    """The ``n`` smallest distinct keys greater than ``after`` (all keys when None)."""
    keys = _keys(df, key)
    if after is not None:
        keys = keys.where(F.col(key) > (after if isinstance(after, Column) else F.lit(after)))
    return keys.orderBy(key).limit(n)
