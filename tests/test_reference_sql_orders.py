"""Jobs against their reference SQL, run by DuckDB over the same landing tables."""

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from vaultline.plans import queries as q
from vaultline.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "orders_landing_typed": q.orders_landing_typed,
    "stage_orders": q.stage_orders,
    "hash_settings_md5": q.hash_settings_md5,
    "hash_key": q.hash_key_query,
    "composite_hash_key": q.composite_hash_key_query,
    "hashdiff": q.hashdiff_query,
    "priority_tier": q.priority_tier_query,
    "first_n_by_key": q.first_n_by_key,
    "key_slice": q.key_slice,
    "keyset_extract": q.keyset_extract,
    "hub_order": q.hub_order,
    "link_customer_order": q.link_customer_order,
    "sat_order": q.sat_order,
    "business_sat_order": q.business_sat_order,
    "dim_order": q.dim_order,
    "tier_changes": q.tier_changes,
    "reassigned_orders": q.reassigned_orders,
    "check_tier1_rule": q.check_tier1_rule,
    "high_water_filter": q.high_water_filter,
    "business_sat_order_per_key": q.business_sat_order_per_key,
    "source_freshness": q.source_freshness,
    "hub_customer": q.hub_customer,
}


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (Decimal, date, datetime)) or v is None:
        return v
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in ("order_landing", "cust_landing"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, con, name):
    got = JOBS[name](spark, folder)
    want = con.execute(REFERENCE_SQL[name])
    assert [d[0] for d in want.description] == got.columns
    assert rows(got.collect()) == rows(want.fetchall())
