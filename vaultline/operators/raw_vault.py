"""Insert-only loaders for hubs, links and satellites.

Each loader returns only the rows to insert; the store appends them.  Passing
``existing=None`` means a first load.  All loaders drop NULL keys, pick the
earliest row per key with an aggregate (skew-safe), and compare with the stored
table through an anti join or a one-row-per-key latest-state join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.model import LDTS, RSRC, HubSpec, LinkSpec, SatSpec
from vaultline.operators import history


def hub_delta(stage: DataFrame, spec: HubSpec, existing: DataFrame | None = None) -> DataFrame:
    """Hub rows to insert: each new key's earliest sighting (ties by record source)."""
    rows = stage.where(F.col(spec.pk).isNotNull()).select(spec.pk, spec.nk, LDTS, RSRC)
    first = history.first_seen(rows, spec.pk, [LDTS, RSRC])
    return history.new_keys(first, existing, spec.pk)


def link_delta(stage: DataFrame, spec: LinkSpec, existing: DataFrame | None = None) -> DataFrame:
    """Link rows to insert: each new key combination's earliest sighting.

    Rows with a NULL link key or any NULL parent key are dropped; parents need
    not exist in their hubs.
    """
    cols = [spec.pk, *spec.fks]
    rows = stage.dropna(subset=cols).select(*cols, LDTS, RSRC)
    # Grouped by the parents too where that is the same, as rows dealt by a parent then stay where they are.
    first = history.first_seen(rows, cols if spec.whole_numbers else spec.pk, [LDTS, RSRC])
    return new_links(first, spec, existing)


def new_links(first: DataFrame, spec: LinkSpec, existing: DataFrame | None) -> DataFrame:
    """Link rows that are not stored yet.

    Where a load deals rows by a parent, the stored keys come to them and meet them in one group, as a
    join on the link key would move the new rows too.
    """
    if existing is None or spec.dealt_by is None:
        return history.new_keys(first, existing, spec.pk)
    keys = [spec.pk, spec.dealt_by]
    stored = existing.select(*keys).repartition(spec.dealt_by).withColumn("_stored", F.lit(True))
    both = first.withColumn("_stored", F.lit(False)).unionByName(stored, allowMissingColumns=True)
    rest = [c for c in first.columns if c not in keys]
    met = both.groupBy(*keys).agg(F.max("_stored").alias("_stored"), F.max(F.struct(*rest)).alias("_r"))
    return met.where(~F.col("_stored")).select(*keys, "_r.*").select(*first.columns)


def sat_order_columns(spec: SatSpec) -> list[str]:
    """Per-key order of satellite rows: load time, hashdiff, record source, payload."""
    return [LDTS, spec.hashdiff, RSRC, *spec.payload]


def sat_delta(
    stage: DataFrame,
    spec: SatSpec,
    existing: DataFrame | None = None,
    *,
    source_filter: bool = True,
) -> DataFrame:
    """Satellite rows to insert: first versions and every hashdiff change.

    On a later load, candidates are rows of unknown keys or (with
    ``source_filter``) rows strictly later than the key's latest stored row; the
    first candidate is compared with that stored hashdiff.  Without the filter
    every row is a candidate, which re-inserts old versions of a re-read feed.
    """
    rows = stage.where(F.col(spec.pk).isNotNull()).select(*spec.columns)
    order = sat_order_columns(spec)
    if existing is None:
        return history.changed_rows(rows, spec.pk, spec.hashdiff, order)
    if source_filter:
        cand = history.newer_than_stored(rows, existing, spec.pk, LDTS, spec.hashdiff)
    else:
        latest = history.latest_stored(existing, spec.pk, LDTS, spec.hashdiff)
        cand = rows.join(latest, spec.pk, "left")
    cand = cand.drop("STORED_LDTS")
    kept = history.changed_rows(cand, spec.pk, spec.hashdiff, order, seed="STORED_HASHDIFF")
    return kept.select(*spec.columns)
