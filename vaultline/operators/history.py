"""Per-key history operators: first and latest rows, change detection, stored-state joins.

Earliest and latest rows per key are aggregates of an ordered struct, not
windows: Spark combines them map-side, so a key holding a large share of the
rows never lands whole in one task.  Change detection needs the previous row
of each key; it first collapses identical (key, time, hashdiff) rows with an
aggregate, then looks for neighbours within each key's days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

HIGH_WATER_FLOOR = "1900-01-01 00:00:00"


def _pick(df: DataFrame, key: str | Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_r")
    picked = df.groupBy(*keys).agg(agg(packed).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest]).select(*df.columns)


def first_seen(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Earliest row of each key by ``order`` ascending (NULLs first), then remaining columns."""
    return _pick(df, key, order, F.min)


def current_rows(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Latest row of each key: the greatest by ``order``, then remaining columns."""
    return _pick(df, key, order, F.max)


def latest_stored(existing: DataFrame, key: str, ldts: str, hashdiff: str) -> DataFrame:
    """Each stored key's latest load time and hashdiff (ties by greater hashdiff)."""
    latest = existing.groupBy(key).agg(F.max(F.struct(F.col(ldts), F.col(hashdiff))).alias("_l"))
    return latest.select(key, F.col(f"_l.{ldts}").alias("STORED_LDTS"), F.col(f"_l.{hashdiff}").alias("STORED_HASHDIFF"))


def _segment(df: DataFrame, column: str) -> Column:
    """The part of a key's history a row falls in: its day, or one part for columns without a day."""
    timed = isinstance(df.schema[column].dataType, (DateType, TimestampType, TimestampNTZType))
    return F.to_date(column) if timed else F.lit(None).cast("date")


def neighbour_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or, with ``following``, the next) row of
    the same key in ``order`` (ascending, NULLs first).  Order columns must make rows of
    a key distinct.

    Rows are dealt by key and day, so a key with a long history is spread over many
    tasks.  What crosses a day's border comes from an aggregate with one row per key and
    day: the neighbouring day's edge value joins the day's rows as one extra row.
    """
    pick, edge = (F.lead, F.min) if following else (F.lag, F.max)
    rows = df.withColumns({"_day": _segment(df, order[0]), "_own": F.lit(True)})
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    edges = rows.groupBy(key, "_day").agg(edge(packed).alias("_edge"))
    across = pick(F.col("_edge._v")).over(Window.partitionBy(key).orderBy("_day"))
    borders = edges.select(key, "_day", across.alias(value), F.lit(False).alias("_own")).where(F.col(value).isNotNull())
    # The border row comes before the day's rows, or after them when the next value is wanted.
    first = F.col("_own").desc() if following else F.col("_own").asc()
    window = Window.partitionBy(key, "_day").orderBy(first, *[F.col(c).asc_nulls_first() for c in order])
    both = rows.unionByName(borders, allowMissingColumns=True)
    return both.withColumn(out, pick(F.col(value)).over(window)).where("_own").drop("_own", "_day")


def changed_rows(
    df: DataFrame,
    key: str,
    hashdiff: str,
    order: Sequence[str],
    seed: str | None = None,
) -> DataFrame:
    """Rows whose hashdiff differs from the previous row of the same key.

    Rows are ordered per key by ``order``, which must start with the load time
    and the hashdiff.  The first row of a key is compared with the ``seed``
    column (a stored hashdiff, NULL for none), so it is kept unless it repeats
    the seed.  Identical (key, order[:2]) rows collapse to their first.
    """
    head = list(order[:2])
    tail = [c for c in order[2:] if c in df.columns and c != key]
    tail += [c for c in df.columns if c not in [key, *head, *tail]]
    collapsed = df.groupBy(key, *head).agg(F.min(F.struct(*[F.col(c) for c in tail])).alias("_r"))
    collapsed = collapsed.select(key, *head, *[F.col(f"_r.{c}").alias(c) for c in tail])
    with_prev = neighbour_value(collapsed, key, head, hashdiff, "_prev")
    prev = F.col("_prev")
    if seed is not None:
        prev = F.coalesce(prev, F.col(seed))
    kept = with_prev.where(~F.col(hashdiff).eqNullSafe(prev))
    return kept.select(*df.columns)


def versions_at(moments: DataFrame, versions: DataFrame, key: str, at: str, ldts: str, hashdiff: str) -> DataFrame:
    """The stored version of ``key`` that was current at each distinct (key, ``at``) of ``moments``.

    Adds the version's load time and hashdiff, NULL where the key had none yet.  A version counts
    from its load time on; of two at one time the greater hashdiff wins.  As in
    ``neighbour_value``, rows are dealt by key and day and one row a day carries over what came before.
    """
    version = F.struct(F.col(ldts), F.col(hashdiff))
    stored = versions.groupBy(key, F.col(ldts).alias("_at")).agg(F.max(version).alias("_version"))
    rows = moments.select(key, F.col(at).alias("_at"), F.lit(True).alias("_asked")).distinct().unionByName(
        stored.withColumn("_asked", F.lit(False)), allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(key, "_day").agg(F.max("_version").alias("_version")).select(
        key, "_day", F.max("_version").over(earlier).alias("_version"), F.lit(False).alias("_asked"))
    # Rows without a time sort first; rows of one time see each other.
    current = F.max("_version").over(Window.partitionBy(key, "_day").orderBy(F.col("_at").asc_nulls_first()))
    found = rows.unionByName(before, allowMissingColumns=True).withColumn("_version", current).where("_asked")
    return found.select(key, F.col("_at").alias(at), F.col(f"_version.{ldts}").alias(ldts), F.col(f"_version.{hashdiff}").alias(hashdiff))


def new_keys(df: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows whose ``key`` is not stored in ``existing`` (anti join)."""
    if existing is None:
        return df
    return df.join(existing.select(key), key, "left_anti")


def newer_than_stored(df: DataFrame, existing: DataFrame | None, key: str, ldts: str, hashdiff: str) -> DataFrame:
    """Rows of unknown keys or strictly later than the key's latest stored load time.

    Adds STORED_LDTS and STORED_HASHDIFF (NULL for new keys).  The stored side is
    reduced to one row per key before the join.
    """
    if existing is None:
        return df.withColumns({
            "STORED_LDTS": F.lit(None).cast("timestamp_ntz"),
            "STORED_HASHDIFF": F.lit(None).cast("binary"),
        })
    latest = latest_stored(existing, key, ldts, hashdiff)
    joined = df.join(latest, key, "left")
    return joined.where(F.col("STORED_LDTS").isNull() | (F.col(ldts) > F.col("STORED_LDTS")))


def high_water_mark(existing: DataFrame | None, ldts: str) -> Column:
    """Table-wide greatest load time of ``existing`` as a scalar column (floor if empty)."""
    floor = F.lit(HIGH_WATER_FLOOR).cast("timestamp_ntz")
    if existing is None:
        return floor
    return existing.agg(F.coalesce(F.max(ldts), floor)).scalar()


def after_high_water(df: DataFrame, existing: DataFrame | None, ldts: str) -> DataFrame:
    """Rows strictly newer than the table-wide high-water mark of ``existing``."""
    return df.where(F.col(ldts) > high_water_mark(existing, ldts))
