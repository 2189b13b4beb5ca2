"""As-of spine, point-in-time (PIT) tables and state-as-of lookups.

A PIT row points, for each key and daily as-of time, at the latest satellite
version loaded at or before that time.  Instead of a range join, every version
is mapped to the first as-of day that sees it and reduced with an aggregate to
one row per (key, day); a running maximum over these rows carries pointers
forward, and each row then stands for the days up to the next one.  Windows and
sorts therefore see only days on which something changed; the spine itself (at most
``max_days`` days) is generated last, with ``explode``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.model import LDTS

MAX_SPINE_DAYS = 3660
# Target PIT rows per task once the spine is expanded after the key shuffle.
PIT_ROWS_PER_PARTITION = 4_000_000
# The as-of time of a day is its last millisecond.
END_OF_DAY = "INTERVAL '23:59:59.999' HOUR TO SECOND"


def end_of_day(day: Column) -> Column:
    """The as-of timestamp of a date: 23:59:59.999 that day, without time zone."""
    return day.cast("timestamp_ntz") + F.expr(END_OF_DAY)


def first_as_of_day(ldts: Column) -> Column:
    """The first day whose as-of time is at or after ``ldts``."""
    d = F.to_date(ldts)
    return F.when(ldts <= end_of_day(d), d).otherwise(F.date_add(d, 1))


def spine_bounds(sat: DataFrame, today: str, max_days: int = MAX_SPINE_DAYS, ldts: str = LDTS) -> tuple[Column, Column]:
    """First and last spine day as scalar columns: the satellite's first load day
    and ``today``, capped at ``max_days`` days."""
    first = sat.agg(F.to_date(F.min(ldts))).scalar()
    last = F.least(F.lit(today).cast("date"), F.date_add(first, max_days - 1))
    return first, last


def as_of_dates(sat: DataFrame, today: str, *, max_days: int = MAX_SPINE_DAYS, ldts: str = LDTS) -> DataFrame:
    """One AS_OF_DATE per day from the satellite's first load day to ``today``.

    Empty if the satellite is empty or starts after ``today``; silently stops
    after ``max_days`` days.
    """
    spark = sat.sparkSession
    first, last = spine_bounds(sat, today, max_days, ldts)
    days = spark.range(max_days).select(F.date_add(first, F.col("id").cast("int")).alias("_d"))
    return days.where(F.col("_d") <= last).select(end_of_day(F.col("_d")).alias("AS_OF_DATE"))


def _day_sequence(first: Column, last: Column) -> Column:
    # An empty array when the range is empty: sequence would count down otherwise.
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def pit_grid(hub: DataFrame, key: str, first: Column, last: Column) -> DataFrame:
    """Every hub key with every spine day from ``first`` to ``last``, as AS_OF_DATE."""
    g = hub.select(key, F.explode(_day_sequence(first, last)).alias("_d"))
    return g.select(key, end_of_day(F.col("_d")).alias("AS_OF_DATE"))


def pit(
    hub: DataFrame,
    key: str,
    sats: Mapping[str, DataFrame],
    first: Column,
    last: Column,
    *,
    ldts: str = LDTS,
    rows_per_partition: int = PIT_ROWS_PER_PARTITION,
) -> DataFrame:
    """Point-in-time table over the days ``first`` to ``last``.

    ``sats`` maps a pointer prefix (e.g. 'SAT_CUSTOMER_DETAILS') to a satellite
    keyed by ``key``.  For every hub key and day: ``<prefix>_PK`` and
    ``<prefix>_LDTS`` name the latest row of that satellite loaded at or before
    the day's as-of time, both NULL when there is none.  Versions older than
    ``first`` count from ``first``.
    """
    return each_day(pit_spans(hub, key, sats, first, last, ldts=ldts, rows_per_partition=rows_per_partition), key)


def each_day(spans: DataFrame, key: str) -> DataFrame:
    """Rows of ``pit_spans``, with any columns joined to them, as one row for every day of their span."""
    rest = [c for c in spans.columns if c not in (key, "FIRST_DAY", "LAST_DAY")]
    days = spans.select(key, *rest, F.explode(F.sequence("FIRST_DAY", "LAST_DAY")).alias("_d"))
    return days.select(key, end_of_day(F.col("_d")).alias("AS_OF_DATE"), *rest)


def pit_spans(
    hub: DataFrame,
    key: str,
    sats: Mapping[str, DataFrame],
    first: Column,
    last: Column,
    *,
    ldts: str = LDTS,
    rows_per_partition: int = PIT_ROWS_PER_PARTITION,
) -> DataFrame:
    """The point-in-time table with one row for all days, FIRST_DAY to LAST_DAY, on which a key's pointers are the same.

    What is joined to the pointers is joined once for each of these rows, not once a day.
    """
    names = list(sats)
    ptr = {n: f"_p{i}" for i, n in enumerate(names)}
    null_ts = F.lit(None).cast("timestamp_ntz")
    # A hub row starts its key's spine; satellite rows without one give no rows.
    parts = [hub.select(F.col(key), F.lit(1).alias("_n"), first.alias("_d"), *[null_ts.alias(ptr[n]) for n in names]).where(F.col("_d") <= last)]
    for n in names:
        s = sats[n]
        day = F.greatest(first_as_of_day(F.col(ldts)), first)
        daily = s.select(key, day.alias("_d"), F.col(ldts)).where(F.col("_d") <= last)
        daily = daily.groupBy(key, "_d").agg(F.max(ldts).alias(ptr[n]))
        parts.append(daily.select(F.col(key), F.lit(0).alias("_n"), F.col("_d"), *[(F.col(ptr[m]) if m == n else null_ts).alias(ptr[m]) for m in names]))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # Shuffle hub and daily rows by key once; the spine is expanded after the shuffle.  The
    # partition count is fixed from the output size (keys x days), because the shuffle's own
    # input is small and adaptive execution would otherwise merge it into a few large tasks.
    u = u.repartition(pit_partitions(hub, first, last, rows_per_partition), key)
    u = u.groupBy(key, "_d").agg(F.sum("_n").alias("_n"), *[F.max(ptr[n]).alias(ptr[n]) for n in names])
    by_day = Window.partitionBy(key).orderBy("_d")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("_d").over(by_day), 1), last)
    spans = u.select(key, "_d", until.alias("_until"), F.sum("_n").over(so_far).cast("int").alias("_n"), *[F.max(ptr[n]).over(so_far).alias(ptr[n]) for n in names])
    # A key that the hub holds more than once has as many rows a day.
    spans = spans.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_n"))))
    out = [F.col(key), F.col("_d").alias("FIRST_DAY"), F.col("_until").alias("LAST_DAY")]
    for n in names:
        out += [F.when(F.col(ptr[n]).isNotNull(), F.col(key)).alias(f"{n}_PK"), F.col(ptr[n]).alias(f"{n}_LDTS")]
    return spans.select(*out)


def pit_partitions(hub: DataFrame, first: Column, last: Column, rows_per_partition: int = PIT_ROWS_PER_PARTITION) -> int:
    """How many tasks should write every hub key with every day from ``first`` to ``last``."""
    spark = hub.sparkSession
    bounds = spark.range(1).select(F.datediff(last, first).alias("d")).first()
    days = max(0, (bounds.d or 0) + 1)
    keys = hub.count()
    wanted = -(-keys * days // rows_per_partition)
    return max(spark.sparkContext.defaultParallelism, wanted)


def pointed_versions(sat: DataFrame, key: str, hashdiff: str, *, ldts: str = LDTS) -> DataFrame:
    """One satellite row per (key, load time): the greater hashdiff when two share it."""
    rest = [c for c in sat.columns if c not in (key, ldts, hashdiff)]
    picked = sat.groupBy(key, ldts).agg(F.max(F.struct(F.col(hashdiff), *[F.col(c) for c in rest])).alias("_r"))
    return picked.select(key, ldts, *[F.col(f"_r.{c}").alias(c) for c in [hashdiff, *rest]])


def state_as_of(pit_rows: DataFrame, sat: DataFrame, key: str, hashdiff: str, prefix: str, *, ldts: str = LDTS) -> DataFrame:
    """Attach the satellite row each PIT pointer names (equi-join on key and load time).

    Rows whose pointer is NULL keep NULL attributes.
    """
    versions = pointed_versions(sat, key, hashdiff, ldts=ldts)
    versions = versions.withColumnRenamed(key, "_pk").withColumn("_pl", F.col(ldts))
    cond = (F.col(f"{prefix}_PK") == F.col("_pk")) & (F.col(f"{prefix}_LDTS") == F.col("_pl"))
    return pit_rows.join(versions, cond, "left").drop("_pk", "_pl")
