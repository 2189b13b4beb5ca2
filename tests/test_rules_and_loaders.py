"""Tier rules and the insert-only loaders on small hand-built deliveries (odd rows included)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.functions.rules import priority_tier
from vaultline.model import HUB_CUSTOMER, SatSpec
from vaultline.operators import history
from vaultline.operators.raw_vault import hub_delta, sat_delta

SAT = SatSpec("sat", "HK", "HD", ("P",))


def ts(h):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)


def stage(spark, rows):
    """rows: (key, payload, hour); hashdiff is the upper-cased trimmed payload."""
    df = spark.createDataFrame([(k, p, ts(h), "SRC") for k, p, h in rows],
                               "HK string, P string, LOAD_DATETIME timestamp_ntz, RECORD_SOURCE string")
    return df.withColumn("HD", F.upper(F.trim("P"))).select("HK", "HD", "P", "LOAD_DATETIME", "RECORD_SOURCE")


def kept(df):
    return sorted((r.HK, r.HD, r.LOAD_DATETIME.hour) for r in df.collect())


@pytest.mark.parametrize("prio,price,tier", [
    ("1-URGENT", "149999.99", "Tier-3"), ("1-URGENT", "150000.00", "Tier-2"), ("2-HIGH", "199999.99", "Tier-2"),
    ("2-HIGH", "200000.00", "Tier-1"), ("1-URGENT", "200000.01", "Tier-1"), ("1-URGENT", None, "Tier-3"),
    ("3-MEDIUM", "200000.00", "Tier-2"), ("3-MEDIUM", "200000.01", "Tier-3"), ("3-MEDIUM", "150000.00", "Tier-2"),
    ("4-NOT SPECIFIED", "250000.00", "Tier-3"), (None, "250000.00", "Tier-3"), (" 2-HIGH", "250000.00", "Tier-3"),
    ("1-urgent", "250000.00", "Tier-3"),
])
def test_priority_tier_boundaries(spark, prio, price, tier):
    df = spark.createDataFrame([(prio, None if price is None else Decimal(price))], "p string, v decimal(12,2)")
    assert df.select(priority_tier("p", "v").alias("t")).first().t == tier


def test_sat_first_load_keeps_changes_and_reverts(spark):
    s = stage(spark, [("k", "A", 1), ("k", "A", 1), ("k", "A", 2), ("j", "A", 1), ("j", "B", 2), ("j", "A", 3),
                      ("n", "A", 1), ("n", "B", 1), (None, "Z", 1)])
    assert kept(sat_delta(s, SAT)) == [("j", "A", 1), ("j", "A", 3), ("j", "B", 2), ("k", "A", 1),
                                       ("n", "A", 1), ("n", "B", 1)]


@pytest.mark.parametrize("stored,delivered,expected", [
    ([("k", "A", 1)], [("k", " a ", 2)], []),
    ([("k", "A", 1)], [("k", "A", 2), ("k", "B", 3)], [("k", "B", 3)]),
    ([("k", "A", 1), ("k", "B", 2)], [("k", "A", 1), ("k", "B", 2)], []),
    ([("k", "A", 1), ("k", "C", 5)], [("k", "B", 3), ("k", "D", 5)], []),
])
def test_sat_later_load(spark, stored, delivered, expected):
    existing = stage(spark, stored)
    got = kept(sat_delta(stage(spark, delivered), SAT, existing))
    assert got == sorted(expected)


def test_sat_unfiltered_reinserts_old_versions(spark):
    existing = stage(spark, [("k", "A", 1), ("k", "B", 2)])
    got = kept(sat_delta(stage(spark, [("k", "A", 1), ("k", "B", 2)]), SAT, existing, source_filter=False))
    assert got == [("k", "A", 1), ("k", "B", 2)]


def test_hub_keeps_first_stamp(spark):
    df = spark.createDataFrame([("k", "1", ts(2), "S"), ("k", "1", ts(1), "S"), (None, None, ts(0), "S")],
                               "CUSTOMER_HK string, C_CUSTKEY string, LOAD_DATETIME timestamp_ntz, RECORD_SOURCE string")
    first = hub_delta(df, HUB_CUSTOMER)
    assert [(r.CUSTOMER_HK, r.LOAD_DATETIME.hour) for r in first.collect()] == [("k", 1)]
    stored = df.where("LOAD_DATETIME = '2026-01-01 02:00:00'")
    assert hub_delta(df.where("LOAD_DATETIME = '2026-01-01 01:00:00'"), HUB_CUSTOMER, stored).count() == 0


def test_current_rows_breaks_ties_by_greater_hashdiff(spark):
    s = stage(spark, [("k", "A", 1), ("k", "B", 1)])
    cur = history.current_rows(s, "HK", ["LOAD_DATETIME", "HD"]).collect()
    assert [(r.HK, r.HD) for r in cur] == [("k", "B")]
