"""Loader properties on random small deliveries: repeats insert nothing, in-order batches equal one pass."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultline.model import HubSpec, SatSpec
from vaultline.operators.raw_vault import hub_delta, sat_delta

SAT = SatSpec("sat", "HK", "HD", ("P",))
HUB = HubSpec("hub", "HK", "NK")
BASE = dt.datetime(2026, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", " x ", "z"]), st.integers(0, 6)),
    min_size=1, max_size=14)


def frame(spark, rows):
    df = spark.createDataFrame([(k, p, BASE + dt.timedelta(hours=h), "SRC") for k, p, h in rows],
                               "HK string, P string, LOAD_DATETIME timestamp_ntz, RECORD_SOURCE string")
    return df.withColumns({"HD": F.upper(F.trim("P")), "NK": F.col("HK")})


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 6))
def test_in_order_batches_equal_one_pass_and_repeats_insert_nothing(spark, rows, cut):
    df = frame(spark, rows)
    early = df.where(F.col("LOAD_DATETIME") <= F.lit(BASE + dt.timedelta(hours=cut)))
    sat_cols = ["HK", "HD", "P", "LOAD_DATETIME", "RECORD_SOURCE"]
    one_pass = sat_delta(df, SAT)
    first = sat_delta(early, SAT)
    stored = spark.createDataFrame(first.collect(), first.schema)
    second = sat_delta(df, SAT, stored)
    assert as_set(stored.unionByName(second.select(*stored.columns)), sat_cols) == as_set(one_pass, sat_cols)
    full = spark.createDataFrame(one_pass.collect(), one_pass.schema)
    assert sat_delta(df, SAT, full).count() == 0

    hub_cols = ["HK", "NK", "LOAD_DATETIME", "RECORD_SOURCE"]
    hub_first = spark.createDataFrame(hub_delta(early, HUB).collect(), "HK string, NK string, LOAD_DATETIME timestamp_ntz, RECORD_SOURCE string")
    hub_second = hub_delta(df, HUB, hub_first)
    assert as_set(hub_first.unionByName(hub_second), hub_cols) == as_set(hub_delta(df, HUB), hub_cols)
