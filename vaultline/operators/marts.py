"""Star-schema marts over the vault: dimensions, the customer-order fact and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.model import LDTS, ORDER_PAYLOAD, RSRC
from vaultline.operators.business import current_business_order

DIM_CUSTOMER_COLUMNS = [
    "CUSTOMER_ID", "C_NAME", "C_ADDRESS", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT", "C_COMMENT",
    "NATION_NAME", "REGION_NAME", "EFFECTIVE_DTS", RSRC,
]
DIM_ORDER_COLUMNS = ["ORDER_ID", *ORDER_PAYLOAD, "ORDER_PRIORITY_BUCKET", "EFFECTIVE_DTS", RSRC]
REPORT_GROUPS = ["REGION_NAME", "NATION_NAME", "ORDER_PRIORITY_BUCKET"]


def dim_customer(hub_customer: DataFrame, bv_sat_customer: DataFrame, columns: Sequence[str] = DIM_CUSTOMER_COLUMNS) -> DataFrame:
    """Current customer attributes for every hub customer with a business row."""
    hub = hub_customer.select("CUSTOMER_HK", F.col("C_CUSTKEY").alias("CUSTOMER_ID"))
    bv = bv_sat_customer.withColumnRenamed(LDTS, "EFFECTIVE_DTS")
    return hub.join(bv, "CUSTOMER_HK").select(*columns)


def dim_order(hub_order: DataFrame, bv_sat_order: DataFrame, columns: Sequence[str] = DIM_ORDER_COLUMNS) -> DataFrame:
    """Latest business-satellite version of every hub order, with its tier.

    Only the ``columns`` asked for move with the versions; load time and hashdiff decide which is the latest.
    """
    hub = hub_order.select("ORDER_HK", F.col("O_ORDERKEY").alias("ORDER_ID"))
    needed = {"ORDER_HK", LDTS, "ORDER_HASHDIFF", *columns}
    versions = bv_sat_order.select(*(c for c in bv_sat_order.columns if c in needed))
    cur = current_business_order(versions).withColumnRenamed(LDTS, "EFFECTIVE_DTS")
    return hub.join(cur, "ORDER_HK").select(*columns)


def fct_customer_order(link: DataFrame, hub_customer: DataFrame, hub_order: DataFrame) -> DataFrame:
    """Link rows as business keys; links whose customer or order is not in its hub are hidden."""
    c = hub_customer.select("CUSTOMER_HK", F.col("C_CUSTKEY").alias("CUSTOMER_ID"))
    o = hub_order.select("ORDER_HK", F.col("O_ORDERKEY").alias("ORDER_ID"))
    return (
        link.join(c, "CUSTOMER_HK")
        .join(o, "ORDER_HK")
        .select("CUSTOMER_ID", "ORDER_ID", F.col(LDTS).alias("EFFECTIVE_DTS"), RSRC)
    )


def sort_report(df: DataFrame) -> DataFrame:
    """Report order: region, nation, tier ascending with NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in REPORT_GROUPS])


def orders_by_region_tier(fct: DataFrame, dim_cust: DataFrame, dim_ord: DataFrame) -> DataFrame:
    """Count of fact rows by customer region, nation and order tier (inner joins)."""
    joined = (
        fct.join(dim_cust.select("CUSTOMER_ID", "REGION_NAME", "NATION_NAME"), "CUSTOMER_ID")
        .join(dim_ord.select("ORDER_ID", "ORDER_PRIORITY_BUCKET"), "ORDER_ID")
    )
    return sort_report(joined.groupBy(*REPORT_GROUPS).agg(F.count(F.lit(1)).alias("CNT_ORDERS")))


def orders_by_region_tier_keyed(link: DataFrame, customer_names: DataFrame, order_tiers: DataFrame) -> DataFrame:
    """The region/nation/tier report computed on hash keys with early aggregation.

    ``customer_names`` has one row per customer key present in both the hub and
    the current business satellite (CUSTOMER_HK, REGION_NAME, NATION_NAME);
    ``order_tiers`` one row per order key in the hub with its current tier
    (ORDER_HK, ORDER_PRIORITY_BUCKET).  Because hub keys and business keys map
    one to one, this equals joining the fact with both dimensions.  Link rows
    are first counted per (customer key, tier), so a customer who places a large
    share of orders is reduced map-side before the customer join.
    """
    per_customer = (
        link.select("CUSTOMER_HK", "ORDER_HK")
        .join(order_tiers, "ORDER_HK")
        .groupBy("CUSTOMER_HK", "ORDER_PRIORITY_BUCKET")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_customer.join(customer_names, "CUSTOMER_HK")
    return sort_report(joined.groupBy(*REPORT_GROUPS).agg(F.sum("_n").cast("bigint").alias("CNT_ORDERS")))
