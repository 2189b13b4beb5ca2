"""Business vault: derived satellites and enrichment with reference lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.rules import priority_tier
from vaultline.model import BV_SAT_ORDER_COLUMNS, LDTS, SAT_CUSTOMER, SAT_ORDER
from vaultline.operators import history
from vaultline.session import bounded_broadcast


def with_priority_tier(sat_order: DataFrame) -> DataFrame:
    """Order satellite rows with their derived tier, in business-satellite column order."""
    return sat_order.withColumn("ORDER_PRIORITY_BUCKET", priority_tier()).select(*BV_SAT_ORDER_COLUMNS)


def business_sat_delta(sat_order: DataFrame, existing: DataFrame | None = None, *, per_key: bool = False) -> DataFrame:
    """Business order satellite rows to insert.

    By default rows newer than the business satellite's table-wide greatest load
    time are taken (all rows on a first load).  With ``per_key`` each order's rows
    newer than its own latest stored business row are taken instead, so a new
    order loaded at an old time is not skipped.
    """
    if existing is None:
        rows = sat_order
    elif per_key:
        latest = existing.groupBy("ORDER_HK").agg(F.max(LDTS).alias("_stored"))
        rows = sat_order.join(latest, "ORDER_HK", "left").where(
            F.col("_stored").isNull() | (F.col(LDTS) > F.col("_stored"))
        )
    else:
        rows = history.after_high_water(sat_order, existing, LDTS)
    return with_priority_tier(rows)


def current_satellite(sat: DataFrame, key: str, hashdiff: str) -> DataFrame:
    """Latest row per key by load time, ties by the greater hashdiff."""
    return history.current_rows(sat, key, [LDTS, hashdiff])


def nation_region_lookup(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nation key to nation and region names; both inputs are small reference lists."""
    n = nation.select(
        F.col("n_nationkey").cast("decimal(38,0)").alias("_nk"),
        F.col("n_name").alias("NATION_NAME"),
        F.col("n_regionkey").alias("_rk"),
    )
    r = region.select(F.col("r_regionkey").alias("_rk"), F.col("r_name").alias("REGION_NAME"))
    return n.join(bounded_broadcast(r), "_rk", "left").drop("_rk")


def enrich_with_names(df: DataFrame, nationkey: str, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Left-join nation and region names on ``nationkey``; unknown or NULL keys keep the row."""
    lookup = bounded_broadcast(nation_region_lookup(nation, region))
    return df.join(lookup, df[nationkey] == lookup["_nk"], "left").drop("_nk")


BUSINESS_SAT_CUSTOMER_COLUMNS = [
    "CUSTOMER_HK", LDTS, "C_NAME", "C_ADDRESS", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT", "C_COMMENT",
    "C_NATIONKEY", "RECORD_SOURCE", "NATION_NAME", "REGION_NAME",
]


def business_sat_customer(sat_customer: DataFrame, nation: DataFrame, region: DataFrame,
                          columns: Sequence[str] = BUSINESS_SAT_CUSTOMER_COLUMNS) -> DataFrame:
    """Each customer's current satellite version with nation and region names; only the ``columns`` asked for move with it."""
    needed = {SAT_CUSTOMER.pk, SAT_CUSTOMER.hashdiff, LDTS, "C_NATIONKEY", *columns}
    versions = sat_customer.select(*(c for c in sat_customer.columns if c in needed))
    current = current_satellite(versions, SAT_CUSTOMER.pk, SAT_CUSTOMER.hashdiff)
    return enrich_with_names(current, "C_NATIONKEY", nation, region).select(*columns)


def current_business_order(bv_sat_order: DataFrame) -> DataFrame:
    """Latest business-satellite row per order (ties by the greater hashdiff)."""
    return current_satellite(bv_sat_order, SAT_ORDER.pk, SAT_ORDER.hashdiff)
