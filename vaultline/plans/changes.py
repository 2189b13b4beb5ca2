"""Reports that read the vault as it stood at other times than now."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key
from vaultline.model import LDTS, SAT_CUSTOMER
from vaultline.operators import history
from vaultline.operators.business import enrich_with_names
from vaultline.operators.marts import REPORT_GROUPS
from vaultline.plans import queries as q

CHANGES_FROM, CHANGES_TO = "2026-03-31 23:59:59.999", "2026-06-30 23:59:59.999"


def fct_customer_order_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer-order fact with its customer's segment, nation and region when the order arrived.

    Facts whose customer arrived only later keep their row, with NULL attributes.
    """
    v = q.vault(spark, folder)
    nation, region = q.names(spark, folder)
    facts = v.link_customer_order.select("CUSTOMER_HK", "ORDER_HK", F.col(LDTS).alias("EFFECTIVE_DTS")).join(
        v.hub_customer.select("CUSTOMER_HK", F.col("C_CUSTKEY").alias("CUSTOMER_ID")), "CUSTOMER_HK").join(
        v.hub_order.select("ORDER_HK", F.col("O_ORDERKEY").alias("ORDER_ID")), "ORDER_HK")
    version = [SAT_CUSTOMER.pk, LDTS, SAT_CUSTOMER.hashdiff]
    current = history.versions_at(facts, v.sat_customer_details, SAT_CUSTOMER.pk, "EFFECTIVE_DTS", LDTS, SAT_CUSTOMER.hashdiff)
    states = current.join(v.sat_customer_details.select(*version, "C_MKTSEGMENT", "C_NATIONKEY"), version)
    named = enrich_with_names(states, "C_NATIONKEY", nation, region).withColumnRenamed(LDTS, "CUSTOMER_DTS")
    # Joined by customer and time, so a customer with very many orders is spread over their arrivals.
    return facts.join(named, ["CUSTOMER_HK", "EFFECTIVE_DTS"], "left").select(
        "CUSTOMER_ID", "ORDER_ID", "EFFECTIVE_DTS", "CUSTOMER_DTS", "C_MKTSEGMENT", "NATION_NAME", "REGION_NAME")


def _at_both(df: DataFrame, key: str, since: str, order: list[str], value: str, moments: tuple[str, str]) -> DataFrame:
    """Per key, ``value`` of the latest row by ``order`` at the first and at the second moment.

    The columns ``value_0`` and ``value_1`` are structs, NULL where the key had no row yet.
    """
    latest = F.struct(*order, F.col(value).alias("value"))
    then = [F.max(F.when(F.col(since) <= F.lit(m).cast("timestamp_ntz"), latest)) for m in moments]
    picked = df.groupBy(key).agg(*(t.alias(f"_{i}") for i, t in enumerate(then)))
    return picked.select(key, *(F.when(F.col(f"_{i}").isNotNull(), F.struct(F.col(f"_{i}.value").alias("value"))).alias(f"{value}_{i}") for i in (0, 1)))


def explain_changes(owners: DataFrame, sat_customer: DataFrame, bv_sat_order: DataFrame, nation: DataFrame, region: DataFrame,
                    moments: tuple[str, str]) -> DataFrame:
    """Orders per region, nation and tier at two moments, and what led from one count to the other.

    ``owners`` has a row per order and period of ownership (ORDER_ID, CUSTOMER_ID, VALID_FROM).  Each
    order counts once a moment, for the customer that owned it then; one whose customer or own
    version was not stored yet does not count.
    """
    owned = _at_both(owners, "ORDER_ID", "VALID_FROM", ["VALID_FROM", "CUSTOMER_ID"], "CUSTOMER_ID", moments)
    tiers = _at_both(bv_sat_order, "ORDER_HK", LDTS, [LDTS, "ORDER_HASHDIFF"], "ORDER_PRIORITY_BUCKET", moments)
    # Counted per pair of owners and tiers first: few rows reach the joins with customers.
    counted = owned.withColumn("ORDER_HK", hash_key("ORDER_ID")).join(tiers, "ORDER_HK").groupBy(
        *(F.col(f"CUSTOMER_ID_{i}.value").alias(f"_owner_{i}") for i in (0, 1)), "ORDER_PRIORITY_BUCKET_0", "ORDER_PRIORITY_BUCKET_1").agg(
        F.count(F.lit(1)).alias("_n"))
    nations = _at_both(sat_customer, "CUSTOMER_HK", LDTS, [LDTS, SAT_CUSTOMER.hashdiff], "C_NATIONKEY", moments)
    for i in (0, 1):
        known = nations.where(F.col(f"C_NATIONKEY_{i}").isNotNull()).select("CUSTOMER_HK", F.col(f"C_NATIONKEY_{i}.value").alias("_nation"))
        names = enrich_with_names(known, "_nation", nation, region).select(
            F.col("CUSTOMER_HK").alias(f"_hk_{i}"), F.struct("REGION_NAME", "NATION_NAME").alias(f"_names_{i}"))
        counted = counted.withColumn(f"_hk_{i}", hash_key(f"_owner_{i}")).join(names, f"_hk_{i}", "left")
    groups = [F.when(F.col(f"_names_{i}").isNotNull() & F.col(f"ORDER_PRIORITY_BUCKET_{i}").isNotNull(), F.struct(
        F.col(f"_names_{i}.REGION_NAME"), F.col(f"_names_{i}.NATION_NAME"), F.col(f"ORDER_PRIORITY_BUCKET_{i}.value").alias("ORDER_PRIORITY_BUCKET")))
        for i in (0, 1)]
    moves = counted.select(groups[0].alias("_from"), groups[1].alias("_to"), "_n").groupBy("_from", "_to").agg(F.sum("_n").alias("_n"))
    start, end = F.col("_from"), F.col("_to")
    sides = [
        (start, {"CNT_BEFORE": F.lit(True), "MOVED_OUT": end.isNotNull() & ~end.eqNullSafe(start), "DROPPED": end.isNull()}),
        (end, {"CNT_AFTER": F.lit(True), "MOVED_IN": start.isNotNull() & ~end.eqNullSafe(start), "ADDED": start.isNull()}),
    ]
    columns = ["CNT_BEFORE", "CNT_AFTER", "ADDED", "MOVED_IN", "MOVED_OUT", "DROPPED"]

    def side(group: Column, tests: dict[str, Column]) -> DataFrame:
        counts = [F.when(tests.get(c, F.lit(False)), F.col("_n")).otherwise(0).alias(c) for c in columns]
        return moves.where(group.isNotNull()).select(group.alias("_group"), *counts).select("_group.*", *columns)

    both = reduce(DataFrame.unionByName, [side(*s) for s in sides])
    return both.groupBy(*REPORT_GROUPS).agg(*(F.sum(c).cast("bigint").alias(c) for c in columns))


def report_changes_explained(spark: SparkSession, folder: str) -> DataFrame:
    """How the order counts by region, nation and tier changed within a quarter: added, moved or dropped."""
    v = q.vault(spark, folder)
    return explain_changes(q.order_owner_history(spark, folder), v.sat_customer_details, v.bv_sat_order, *q.names(spark, folder),
                           (CHANGES_FROM, CHANGES_TO))
