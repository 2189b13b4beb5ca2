"""Rows staged by key move once, with one digest each, and serve hub, link and satellite from there."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from vaultline.model import HUB_ORDER, LDTS, LINK_CUSTOMER_ORDER, SAT_ORDER
from vaultline.operators.raw_vault import hub_delta, link_delta
from vaultline.plans import queries as q
from vaultline.plans.mapping import ORDER_FEED, SUPPLY_SOURCES, new_rows, staged_source
from vaultline.plans.staging import STAGE_ORDER_COLUMNS, stage_orders, staged_by_key
from vaultline.sources.landing import conform_orders

ORDERS = ("o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice decimal(38,0), o_orderdate date, o_orderpriority string, "
          "o_clerk string, o_shippriority int, o_comment string, ldts timestamp_ntz, rsrc string, filename string, file_row_seq long")


def landing(spark):
    """Made-up landing rows, one of them without a key."""
    rows = [(k, c, s, None, None, None, None, None, None, dt.datetime(2026, 1, d), "S", f"f{d}", 1)
            for k, c, s, d in ((7, 1, "O", 1), (7, 2, "F", 2), (8, None, "O", 1), (None, 1, "O", 1))]
    return spark.createDataFrame(rows, ORDERS)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def staged(spark):
    return staged_by_key(conform_orders(landing(spark)), ORDER_FEED, SAT_ORDER, [LDTS, SAT_ORDER.hashdiff], small=True)


def test_only_the_key_digest_moves_with_the_rows(spark):
    above, below = physical(staged(spark)).split("Exchange hashpartitioning")
    assert below.count("sha1(") == 1 and above.count("sha1(") == 3


def test_staged_rows_equal_the_plain_stage(spark):
    plain = stage_orders(landing(spark)).where("ORDER_HK IS NOT NULL")
    assert sorted(map(repr, staged(spark).select(*STAGE_ORDER_COLUMNS).collect())) == sorted(map(repr, plain.collect()))


@pytest.fixture
def fixed_plans(spark):
    """Plans as they run, not to be adapted first."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_hub_and_link_take_staged_rows_where_they_are(spark, fixed_plans):
    kept = staged(spark).persist()
    for delta in (hub_delta(kept, HUB_ORDER), link_delta(kept, LINK_CUSTOMER_ORDER)):
        assert physical(delta).count("Exchange hashpartitioning") == 1  # the one that staged them
    kept.unpersist()


def test_declared_sources_fill_link_and_satellite_where_their_rows_are(spark, fixed_plans):
    # A made-up order line.
    lines = spark.createDataFrame([(7, 2, 3, 1, 2.0, 3.0, 0.0, 0.0, "A", "F", None)],
                                  "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, l_extendedprice double, "
                                  "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp")
    source = SUPPLY_SOURCES[2]
    kept = staged_source(lines, source, "2024-02-01 00:00:00").persist()
    for target in source.fills[1:]:
        plan = physical(new_rows(kept, target, None))
        # A plan shows the exchange that staged the rows wherever it reads them, and has no other.
        assert plan.count("Exchange hashpartitioning") == plan.count("InMemoryRelation") > 0
    kept.unpersist()


def test_stored_links_come_to_the_staged_rows(spark, fixed_plans):
    kept = staged_by_key(conform_orders(landing(spark)), ORDER_FEED, SAT_ORDER, [LDTS, SAT_ORDER.hashdiff], small=False).persist()
    links = link_delta(kept, LINK_CUSTOMER_ORDER)
    assert links.count() == 2
    stored = spark.createDataFrame(links.orderBy(LDTS).limit(1).collect(), links.schema)
    new = link_delta(kept, LINK_CUSTOMER_ORDER, stored)
    assert new.collect() == links.orderBy(F.desc(LDTS)).limit(1).collect()
    assert physical(new).count("Exchange hashpartitioning") == 2  # the one that staged the rows and that of the stored links
    kept.unpersist()


def test_owner_history_deals_rows_by_order_alone(spark, fixed_plans, tmp_path):
    landing(spark).write.parquet(f"{tmp_path}/order_landing.parquet")
    periods = q.order_owner_history(spark, str(tmp_path))
    assert {(r.CUSTOMER_ID, r.VALID_FROM.day, r.IS_CURRENT) for r in periods.collect()} == {(1, 1, False), (2, 2, True)}
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", physical(periods))
    assert dealt and all(re.fullmatch(r"O_ORDERKEY#\d+L?, \d+", keys) for keys in dealt)
