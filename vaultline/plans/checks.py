"""The vault's data checks, over any built vault, and the suite that turns them into one status each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.rules import TIER_LABELS, tier1_violation
from vaultline.model import LDTS, RSRC
from vaultline.operators import quality
from vaultline.plans.vault import Vault
from vaultline.sources.landing import conform_orders

ORDER_STATUSES = ("O", "F", "P")
ORDER_PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
RESULTS_TABLE = "check_results"
# Which checks only warn; all others fail the build.
WARN_ONLY = ("duplicate_hashdiffs", "source_freshness", "check_unique_combination")


class CheckFailed(RuntimeError):
    """Raised when a check of the suite fails the build."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def unique_columns(v: Vault, dim_customer: DataFrame, dim_order: DataFrame, order_landing: DataFrame) -> DataFrame:
    """Values repeated in columns that must be unique."""
    return _union([
        quality.unique(v.hub_customer, "CUSTOMER_HK", "hub_customer"),
        quality.unique(v.hub_order, "ORDER_HK", "hub_order"),
        quality.unique(v.link_customer_order, "CUSTOMER_ORDER_HK", "link_customer_order"),
        quality.unique(dim_customer, "CUSTOMER_ID", "dim_customer"),
        quality.unique(dim_order, "ORDER_ID", "dim_order"),
        quality.unique(conform_orders(order_landing), "O_ORDERKEY", "orders_landing_typed"),
    ])


def filled_columns(v: Vault) -> DataFrame:
    """NULL counts of columns that must be filled, zeros included."""
    return _union([
        quality.not_null(v.hub_customer, v.hub_customer.columns, "hub_customer"),
        quality.not_null(v.hub_order, v.hub_order.columns, "hub_order"),
        quality.not_null(v.link_customer_order, v.link_customer_order.columns, "link_customer_order"),
        quality.not_null(v.sat_customer_details, ["CUSTOMER_HK", "CUSTOMER_HASHDIFF", LDTS, RSRC], "sat_customer_details"),
        quality.not_null(v.sat_order_details, ["ORDER_HK", "ORDER_HASHDIFF", LDTS, RSRC], "sat_order_details"),
    ])


def parents(v: Vault, pit_customer: DataFrame) -> DataFrame:
    """Child rows without a parent, per checked relationship."""
    link, customers, orders = v.link_customer_order, v.hub_customer, v.hub_order
    return _union([
        quality.relationships(link, "CUSTOMER_HK", customers, "CUSTOMER_HK", "link_customer_order", "hub_customer"),
        quality.relationships(link, "ORDER_HK", orders, "ORDER_HK", "link_customer_order", "hub_order"),
        quality.relationships(v.sat_customer_details, "CUSTOMER_HK", customers, "CUSTOMER_HK", "sat_customer_details", "hub_customer"),
        quality.relationships(v.sat_order_details, "ORDER_HK", orders, "ORDER_HK", "sat_order_details", "hub_order"),
        quality.relationships(pit_customer, "SAT_CUSTOMER_DETAILS_PK", customers, "CUSTOMER_HK", "pit_customer", "hub_customer"),
    ])


def listed_values(dim_order: DataFrame, order_landing: DataFrame) -> DataFrame:
    """Values outside accepted lists, with counts."""
    typed = conform_orders(order_landing)
    return _union([
        quality.accepted_values(dim_order, "ORDER_PRIORITY_BUCKET", TIER_LABELS, "dim_order"),
        quality.accepted_values(typed, "O_ORDERSTATUS", ORDER_STATUSES, "orders_landing_typed"),
        quality.accepted_values(typed, "O_ORDERPRIORITY", ORDER_PRIORITIES, "orders_landing_typed"),
    ])


def grains(v: Vault, pit_customer: DataFrame) -> DataFrame:
    """Repeated combinations where the grain must be unique."""
    return _union([
        quality.unique_combination(pit_customer, ["CUSTOMER_HK", "AS_OF_DATE"], "pit_customer"),
        quality.unique_combination(v.sat_customer_details, ["CUSTOMER_HK", LDTS], "sat_customer_details"),
        quality.unique_combination(v.sat_order_details, ["ORDER_HK", LDTS], "sat_order_details"),
    ])


def tier1_rule(v: Vault) -> DataFrame:
    """Business-satellite rows labelled Tier-1 that break the Tier-1 rule."""
    bad = quality.rule_violations(v.bv_sat_order, F.col("ORDER_PRIORITY_BUCKET") == F.lit("Tier-1"), tier1_violation())
    return bad.select("ORDER_HK", LDTS, "O_ORDERPRIORITY", "O_TOTALPRICE", "ORDER_PRIORITY_BUCKET")


def repeated_versions(v: Vault) -> DataFrame:
    """(key, hashdiff) pairs stored more than once in either satellite."""
    return _union([quality.repeated_pairs(v.sat_customer_details, "CUSTOMER_HK", "CUSTOMER_HASHDIFF", "sat_customer_details"),
                   quality.repeated_pairs(v.sat_order_details, "ORDER_HK", "ORDER_HASHDIFF", "sat_order_details")])


def feed_ages(cust_landing: DataFrame, order_landing: DataFrame, now: str) -> DataFrame:
    """Newest load time and age of each landing table at ``now``, with a warning past 24 hours."""
    return _union([quality.freshness(cust_landing, "ldts", now, 24, "cust_landing"),
                   quality.freshness(order_landing, "ldts", now, 24, "order_landing")])


def run_suite(v: Vault, dim_customer: DataFrame, dim_order: DataFrame, pit_customer: DataFrame,
              cust_landing: DataFrame, order_landing: DataFrame, now: str) -> DataFrame:
    """One row per check: CHECK_NAME, FAILURES, STATUS ('pass', 'warn' or 'fail')."""
    rows = F.count(F.lit(1)).cast("bigint").alias("FAILURES")
    summed = F.coalesce(F.sum("FAILURES"), F.lit(0)).cast("bigint").alias("FAILURES")
    results = {
        "check_unique": unique_columns(v, dim_customer, dim_order, order_landing).agg(rows),
        "check_not_null": filled_columns(v).agg(summed),
        "check_relationships": parents(v, pit_customer).agg(summed),
        "check_accepted_values": listed_values(dim_order, order_landing).agg(rows),
        "check_unique_combination": grains(v, pit_customer).agg(summed),
        "check_tier1_rule": tier1_rule(v).agg(rows),
        "duplicate_hashdiffs": repeated_versions(v).agg(rows),
        "source_freshness": feed_ages(cust_landing, order_landing, now).where(F.col("STATUS") == "warn").agg(rows),
    }
    out = _union([df.select(F.lit(name).alias("CHECK_NAME"), "FAILURES") for name, df in results.items()])
    status = F.when(F.col("FAILURES") == 0, F.lit("pass")).when(
        F.col("CHECK_NAME").isin(*WARN_ONLY), F.lit("warn")).otherwise(F.lit("fail"))
    return out.withColumn("STATUS", status)


def raise_for_failures(results: DataFrame) -> None:
    """Raise CheckFailed if any stored status is 'fail'; warnings pass."""
    failed = [r.CHECK_NAME for r in results.where("STATUS = 'fail'").orderBy("CHECK_NAME").collect()]
    if failed:
        raise CheckFailed(f"checks failed: {', '.join(failed)}")
