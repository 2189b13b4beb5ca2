"""Load-job laws on the smallest delivery: repeats insert nothing, runs agree with one pass."""

import pytest
from pyspark.sql import functions as F

from vaultline.plans import queries as q


def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_direct_feed_report_counts(spark, data_dir):
    f = folder(data_dir)
    rows = q.direct_feed_orders_by_region_tier(spark, f).collect()
    assert len(rows) == 74 and sum(r.CNT_ORDERS for r in rows) == 1500
    tiers = {}
    for r in rows:
        tiers[r.ORDER_PRIORITY_BUCKET] = tiers.get(r.ORDER_PRIORITY_BUCKET, 0) + r.CNT_ORDERS
    assert tiers == {"Tier-1": 330, "Tier-2": 94, "Tier-3": 1076}


def test_flagship_sums_to_fact_rows_with_a_customer_dimension(spark, data_dir):
    f = folder(data_dir)
    report = q.orders_by_region_tier(spark, f)
    fct, dc, do = q.fct_customer_order(spark, f), q.dim_customer(spark, f), q.dim_order(spark, f)
    expected = fct.join(dc, "CUSTOMER_ID").join(do, "ORDER_ID").count()
    assert report.agg(F.sum("CNT_ORDERS")).first()[0] == expected


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("later,first", [
    ("hub_incremental", "hub_customer"),
    ("link_incremental", "link_customer_order"),
    ("sat_incremental", "sat_customer"),
])
def test_later_loads_insert_the_one_pass_rows_after_the_split(spark, data_dir, sub, later, first):
    f = f"{data_dir}/{sub}"
    got = getattr(q, later)(spark, f)
    want = getattr(q, first)(spark, f).where(F.col("LOAD_DATETIME") > F.lit(q.SPLIT_TS).cast("timestamp_ntz"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_per_key_business_load_inserts_rows_after_the_split(spark, data_dir):
    f = f"{data_dir}/sf0.001"
    got = q.business_sat_order_per_key(spark, f)
    want = q.business_sat_order(spark, f).where(F.col("LOAD_DATETIME") > F.lit(q.SPLIT_TS).cast("timestamp_ntz"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
