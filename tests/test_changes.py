"""Reports over the vault at other times, against plain Python over the same rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from vaultline.functions.hashing import hash_key
from vaultline.plans import changes
from vaultline.plans import queries as q


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_facts_carry_the_customer_of_their_time(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    keys = {bytes(r.CUSTOMER_HK): r.C_CUSTKEY for r in q.hub_customer(spark, folder).collect()}
    versions = {}
    for r in q.sat_customer(spark, folder).collect():
        versions.setdefault(keys[bytes(r.CUSTOMER_HK)], []).append((r.LOAD_DATETIME, bytes(r.CUSTOMER_HASHDIFF), r.C_MKTSEGMENT, r.C_NATIONKEY))
    nations = {r.n_nationkey: r.n_name for r in spark.read.parquet(f"{folder}/nation_feed.parquet").collect()}
    want = Counter()
    for f in q.fct_customer_order(spark, folder).collect():
        then = max((v for v in versions[f.CUSTOMER_ID] if v[0] <= f.EFFECTIVE_DTS), key=lambda v: v[:2], default=(None, None, None, None))
        want[(f.CUSTOMER_ID, f.ORDER_ID, f.EFFECTIVE_DTS, then[0], then[2], nations.get(then[3]))] += 1
    got = Counter(tuple(r)[:6] for r in changes.fct_customer_order_at_time(spark, folder).collect())
    assert got == want


def test_changes_are_added_moved_or_dropped(spark):
    # Made-up orders: 1 stays, 2 changes its tier, 3 its customer, 4 is new, 5 goes to an unknown customer, 6 is never counted.
    day = lambda d: dt.datetime(2026, 1, d)
    owners = spark.createDataFrame([(1, 7, day(1)), (2, 7, day(1)), (3, 7, day(1)), (3, 8, day(5)), (4, 8, day(5)), (5, 7, day(1)), (5, 99, day(5)), (6, 99, day(1)),
                                    (1, 8, day(20))], "ORDER_ID long, CUSTOMER_ID long, VALID_FROM timestamp_ntz")
    tiers = [(1, day(1), "A"), (2, day(1), "A"), (2, day(6), "B"), (3, day(1), "A"), (4, day(5), "A"), (5, day(1), "A"), (6, day(1), "A")]
    orders = spark.createDataFrame([(o, t, b"x", tier) for o, t, tier in tiers], "o long, LOAD_DATETIME timestamp_ntz, ORDER_HASHDIFF binary, ORDER_PRIORITY_BUCKET string")
    customers = spark.createDataFrame([(7, day(1), b"x", Decimal(1)), (8, day(4), b"x", None)], "c long, LOAD_DATETIME timestamp_ntz, CUSTOMER_HASHDIFF binary, C_NATIONKEY decimal(38,0)")
    nation = spark.createDataFrame([(1, "N", 1)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(1, "R")], "r_regionkey int, r_name string")
    rows = changes.explain_changes(owners, customers.withColumn("CUSTOMER_HK", hash_key("c")), orders.withColumn("ORDER_HK", hash_key("o")),
                                   nation, region, ("2026-01-03 00:00:00", "2026-01-10 00:00:00")).collect()
    # Counts: before, after, added, moved in, moved out, dropped.
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == {
        ("R", "N", "A"): (4, 1, 0, 0, 2, 1), ("R", "N", "B"): (0, 1, 0, 1, 0, 0), (None, None, "A"): (0, 2, 1, 1, 0, 0)}
